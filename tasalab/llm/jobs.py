"""Jobs that apply the training-data operators to whole tables.

Each takes the session and the folder of the Parquet tables.  The operators
return texts, spans and token ids; the jobs here reduce them to columns that
are easy to compare between runs, such as digests.
"""

from __future__ import annotations

import string
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tasalab.llm import (byte_bpe, decontamination, html_text, merkle_manifest, pii, quality, repeated_passages,
                         sequence_packing, simhash, token_alignment, token_packing, toxicity, vector_search)
from tasalab.llm.common import staged, vocabulary_path
from tasalab.plans.common import table


def _fold(parts: int) -> Column:
    """A fold of the documents that is the same in every run and at every size."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts))


def deduplicated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that earlier documents hold, and where these stood."""
    return (repeated_passages.without_repeats(table(spark, root, "documents", "doc_id", "text"))
            .select("doc_id", "text", "removed", F.size("removed").alias("n_removed")))


def packed_tokens(spark: SparkSession, root: str) -> DataFrame:
    """All documents as rows of 2048 token ids."""
    return token_packing.pack(table(spark, root, "documents", "doc_id", "text"), byte_bpe.load_ranks(vocabulary_path()))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    return (html_text.with_main_text(table(spark, root, "pages", "page_id", "url", "html"))
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, with the quarter of them that no label was learnt from marked."""
    docs = table(spark, root, "documents", "doc_id", "text")
    model = toxicity.fit(docs, table(spark, root, "labels").where(_fold(4) != 2))
    return (toxicity.scored(docs, model)
            .select("doc_id", (_fold(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best matches of every twentieth vector by inner product."""
    return vector_search.nearest(table(spark, root, "embeddings", "vec_id", "embedding"), F.col("vec_id") % 20 == 0)


def quality_model(spark: SparkSession, root: str) -> quality.QualityModel:
    """A quality model that knows two thirds of the labels."""
    return quality.fit(table(spark, root, "documents"), table(spark, root, "labels").where(_fold(3) != 1))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, with the third of them that no label was learnt from marked."""
    docs = table(spark, root, "documents", "doc_id", "text")
    return (quality.scored(docs, quality_model(spark, root))
            .select("doc_id", (_fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of the token ids and of the decoded bytes of every document."""
    ranks = byte_bpe.load_ranks(vocabulary_path())
    coded = byte_bpe.encode(table(spark, root, "documents", "doc_id", "text"), ranks).select("doc_id", "token_ids")
    return (byte_bpe.decode(coded, ranks)
            .select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                    F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                    F.sha2("decoded", 256).alias("decoded_sha256")))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near-duplicates that it belongs to."""
    return (simhash.near_duplicates(table(spark, root, "documents", "doc_id", "text"))
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every document: counts of the exact formats, a digest of their places, and all places."""
    docs = table(spark, root, "documents", "doc_id", "text")
    exact = F.filter("spans", lambda span: span["kind"].isin(*pii.KINDS))

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return (pii.with_spans(docs, pii.fit(docs)).select("doc_id", "spans")
            .select("doc_id", *[count(kind) for kind in pii.KINDS], F.sha2(places(exact), 256).alias("base_sha256"),
                    places(F.col("spans")).alias("spans")))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item found in a document, with its place there and how closely it matches."""
    docs = table(spark, root, "documents", "doc_id", "text")
    return (decontamination.with_matches(docs, table(spark, root, "benchmark"))
            .select("doc_id", F.explode("matches").alias("match")).select("doc_id", "match.*"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each document's tokens stand in training sequences of 4096 tokens, with a checksum of every piece."""
    tokenizer = Path(vocabulary_path(name="word_bpe_49k.json")).read_text(encoding="utf-8")
    packed = sequence_packing.pack(table(spark, root, "documents", "doc_id", "text"), tokenizer)
    return packed.select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"),
                         F.crc32("input_ids").alias("ids_crc32"), "sequence_id", "offset")


def document_proofs(spark: SparkSession, root: str) -> DataFrame:
    """Hash and proof of every document, and whether the proof notices that a third of the texts lost their capitals."""
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)

    def digest(text: Column) -> Column:
        return merkle_manifest.row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)

    found = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, digest(lowered)).otherwise(digest(F.col("text")))
    made = merkle_manifest.manifest(table(spark, root, "documents"), digest(F.col("text")), "lang", ["doc_id"],
                                    [F.col("doc_id"), found.alias("found")])
    return (made.select("row.doc_id", "leaf", "subroot", "root", merkle_manifest.proof(F.col("path")).alias("proof_sha256"),
                        merkle_manifest.folded(F.col("row.found"), F.col("path")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))


def aligned_vocabularies(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two vocabularies match in every document, and how usual these matches are."""
    ranks, model = (Path(vocabulary_path(name=name)).read_bytes() for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"))
    aligned = token_alignment.align(table(spark, root, "documents", "doc_id", "text"), ranks, model).select(
        F.col("doc_id").cast("long").alias("doc_id"), *[f"aligned.{name}" for name in ("n_a", "n_b", "n_groups", "n_links")],
        F.coalesce(F.sha2("aligned.groups", 256), F.lit("")).alias("groups_sha256"), "aligned.pairs", "aligned.times")
    aligned = staged(aligned, "aligned")
    counts = staged(token_alignment.pair_counts(aligned), "pair-counts")
    return (token_alignment.with_link_counts(aligned, counts)
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"))
