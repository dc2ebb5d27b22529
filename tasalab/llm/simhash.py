"""Near-duplicate documents by 64-bit SimHash fingerprints.

Word shingles vote on the bits of a document's fingerprint, so documents that
share most shingles differ in few bits.  To find fingerprints that differ in
at most ``d`` bits without comparing all of them, the bits are cut into more
than ``d`` blocks: two close fingerprints then agree in all blocks but ``d``.
Fingerprints meet only where those blocks are equal, and the true distance is
checked there.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasalab.llm.common import staged, whole_text
from tasalab.llm.components import connected_components

SLICE = 1 << 15
TILE = 4096


def fingerprint(text: str, words: int = 3, seed: int = 42) -> int:
    """Signed 64-bit SimHash of one text.

    A-Z count as a-z and words end at ASCII white space.  A bit is set when it
    is set in over half of the XXH64 values of all ``words``-word shingles.  A
    shorter text is one shingle; a text without words has fingerprint 0.
    """
    tokens = text.encode().lower().split()
    if not tokens:
        return 0
    grams = map(b" ".join, zip(*(tokens[i:] for i in range(words)), strict=False)) if len(tokens) >= words \
        else [b" ".join(tokens)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(gram, seed) for gram in grams], dtype="<u8")
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SLICE):
        bits = np.unpackbits(hashes[start:start + SLICE].view(np.uint8), bitorder="little")
        counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words: int = 3, seed: int = 42, name: str = "fingerprint") -> DataFrame:
    """``docs`` with a BIGINT column of fingerprints; an older column of that name is replaced."""

    @F.pandas_udf("long")
    def per_text(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(text, words, seed) for text in texts], dtype="int64")

    return docs.withColumn(name, per_text(whole_text()))


def near_duplicates(docs: DataFrame, words: int = 3, max_distance: int = 3, blocks: int = 6,
                    seed: int = 42) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_distance`` bits.

    Returns ``doc_id, fingerprint, component_id`` with one row per row of
    ``docs``; ``component_id`` is the smallest doc_id reachable.  NULL and
    empty texts have fingerprint 0 and link like any other.  Rows that repeat a
    doc_id are grouped each by its own text.  A row without a doc_id gets the
    component of its fingerprint, and adds no id.  An empty table gives an
    empty result.

    More ``blocks`` make rarer keys but more rows per fingerprint: 6 suit up to
    some thousand million distinct fingerprints.
    """
    prints = staged(fingerprints(docs.select("doc_id", "text"), words, seed).select("doc_id", "fingerprint"), "simhash")
    classes = staged(prints.groupBy("fingerprint")
                     .agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).dropna(), "simhash")
    components = connected_components(close_pairs(classes, max_distance, blocks))
    grouped = (classes.join(components.withColumnRenamed("id", "first"), "first", "left")
               .where("component IS NOT NULL OR first < last")
               .select("fingerprint", F.coalesce("component", "first").alias("component")))
    return (prints.join(staged(grouped, "simhash"), "fingerprint", "left")
            .select("doc_id", "fingerprint", F.coalesce("component", "doc_id").alias("component_id")))


def close_pairs(classes: DataFrame, max_distance: int = 3, blocks: int = 6) -> DataFrame:
    """Links that connect all fingerprints within ``max_distance`` bits of each other.

    ``classes`` has distinct ``fingerprint`` values and the id ``first`` that
    stands for each.  Returns links ``a, b`` between such ids.  Within a set of
    equal blocks only a spanning forest of the close pairs is returned, which
    joins the same documents as all pairs would.  Sets of over ``TILE``
    fingerprints are dealt into parts, and each pair of parts is compared in a
    task of its own.
    """
    edges = [round(i * 64 / blocks) for i in range(blocks + 1)]
    parts = [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(edges, edges[1:], strict=False)]
    masks = [sum(kept) for kept in combinations(parts, blocks - max_distance)]
    keys = F.explode(F.array(*[
        F.struct(F.lit(i).cast("short").alias("mask"),
                 F.col("fingerprint").bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask)).alias("bits"))
        for i, mask in enumerate(masks)]))
    keyed = classes.select("fingerprint", "first", keys.alias("key")).select("fingerprint", "first", "key.*")
    shared = staged(keyed.groupBy("mask", "bits").count().where("count > 1"), "simhash-keys")
    n_parts = F.ceil(F.col("count") / TILE).cast("int")
    tiles = (keyed.join(shared, ["mask", "bits"])
             .withColumn("parts", n_parts)
             .withColumn("own", F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("mask", "bits", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                     "fingerprint", "first"))
    place = ["mask", "bits", "i", "j"]
    return (tiles.repartition(*place).sortWithinPartitions(*place, "first")
            .mapInPandas(lambda batches: _link_tiles(batches, max_distance), "a long, b long").distinct())


def _link_tiles(batches: Iterator[pd.DataFrame], max_distance: int) -> Iterator[pd.DataFrame]:
    """Compare the fingerprints of each tile; rows arrive sorted by tile, and a tile may span batches."""
    place, rest = ["mask", "bits", "i", "j"], None
    for batch in batches:
        batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        where = batch[place].to_numpy()
        starts = np.flatnonzero(np.r_[True, (where[1:] != where[:-1]).any(axis=1)]) if len(batch) else np.array([0])
        rest = batch.iloc[starts[-1]:]
        yield _forests(batch, starts, max_distance)
    if rest is not None and len(rest):
        yield _forests(rest, np.array([0, len(rest)]), max_distance)


def _forests(rows: pd.DataFrame, starts: np.ndarray, max_distance: int) -> pd.DataFrame:
    prints, ids = rows["fingerprint"].to_numpy().view(np.uint64), rows["first"].to_numpy()
    found_a, found_b = [], []
    pairs = starts[:-1][np.diff(starts) == 2]
    close = np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= max_distance
    found_a.append(ids[pairs[close] + 1])
    found_b.append(ids[pairs[close]])
    for lo, hi in zip(starts, starts[1:], strict=False):
        if hi - lo > 2:
            left = np.arange(lo, hi)
            while len(left):
                root, reach, left = left[0], left[:1], left[1:]
                while len(reach) and len(left):
                    near = np.zeros(len(left), bool)
                    for some in np.array_split(reach, -(-len(reach) // 256)):
                        near |= (np.bitwise_count(prints[some, None] ^ prints[left]) <= max_distance).any(axis=0)
                    reach, left = left[near], left[~near]
                    found_a.append(ids[reach])
                    found_b.append(np.full(len(reach), ids[root]))
    return pd.DataFrame({"a": np.concatenate(found_a), "b": np.concatenate(found_b)})


def keep_first(docs: DataFrame, max_distance: int = 3, blocks: int = 6, **settings: int) -> DataFrame:
    """``docs`` without near-duplicates: of each group one row stays, that with the smallest doc_id.

    Takes the settings of :func:`near_duplicates`.  Each row is grouped by its
    own text, whether its doc_id is repeated or NULL; a row without a doc_id
    stays only if none of its group has one.
    """
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", whole_text()))
    prints = staged(fingerprints(keyed.select("doc_id", "_row", "text"), **settings, name="_print").drop("text"), "simhash")
    classes = staged(prints.select(F.col("_print").alias("fingerprint"), F.col("_print").alias("first")).distinct(), "simhash")
    components = connected_components(close_pairs(classes, max_distance, blocks)).withColumnRenamed("id", "_print")
    # The smallest row of each fingerprint first, so that the join meets no fingerprint twice.
    smallest = F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "_row")).alias("kept")
    kept = (prints.groupBy("_print").agg(smallest).join(components, "_print", "left")
            .groupBy(F.coalesce("component", "_print")).agg(F.min("kept").alias("kept")))
    # One column names a row for both steps below, so that they share one shuffle of the texts.
    key = F.to_json(F.struct("doc_id", "_row"))
    kept = staged(kept.select("kept.*").select(key.alias("_key")), "simhash-kept")
    return keyed.withColumn("_key", key).dropDuplicates(["_key"]).join(kept, "_key", "left_semi").select(*docs.columns)
