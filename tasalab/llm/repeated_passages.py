"""Removal of passages that other documents, or earlier parts of the same one, already hold.

The lines of a text are cut at sentence ends into units.  A unit's normalised
words are hashed, and the hashes of all documents meet in one aggregate that
finds each unit's first document.  Later occurrences go, where enough of them
stand together to be a passage and not a chance phrase.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasalab.llm.common import staged, whole_text

UNITS = "doc_id long, row long, start int, end int, again boolean, high long, low long"

_units = re.compile(r"[^\s.!?][^\n.!?]*(?:[.!?]+(?![\s])[^\n.!?]*)*[.!?]*").finditer
_word = re.compile(r"[^\W_]+").findall


def units(text: str, min_words: int = 3) -> Iterator[tuple[int, int, bytes]]:
    """Start, end and 16-byte digest of each sentence or line of at least ``min_words`` words.

    Case, punctuation and white space don't count.
    """
    for match in _units(text):
        words = _word(match[0].lower())
        if len(words) >= min_words:
            yield *match.span(), xxhash.xxh3_128_digest(" ".join(words))


def repeated_units(docs: DataFrame) -> DataFrame:
    """Units that an earlier document has, or that came before in the same one: ``row`` and its ``spans`` in order.

    Documents rank by doc_id, those without one last; ``row`` is the hash of a document's id and text.
    """

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in range(0, len(batch), 1000):
                out = []
                for doc_id, row, text in batch[part:part + 1000].itertuples(index=False):
                    seen = set()
                    for start, end, digest in units(text):
                        out.append((doc_id, row, start, end, digest in seen, int.from_bytes(digest[:8], "big", signed=True),
                                    int.from_bytes(digest[8:], "big", signed=True)))
                        seen.add(digest)
                frame = pd.DataFrame(out, columns=["doc_id", "row", "start", "end", "again", "high", "low"])
                yield frame.astype({"doc_id": "Int64"})

    found = staged(docs.select(F.col("doc_id").cast("long"), _row_key().alias("row"), whole_text().alias("text"))
                   .mapInPandas(split, UNITS), "units")
    shared = staged(found.groupBy("high", "low").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
                    .where("n > 1").drop("n"), "units-shared")
    later = (found.join(shared, ["high", "low"])
             .where("again OR doc_id > first OR (doc_id IS NULL AND first IS NOT NULL)"))
    return staged(later.groupBy("row").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")),
                  "units-repeated")


def _row_key() -> Column:
    return F.xxhash64("doc_id", whole_text())


def without_repeats(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, and the places they had in it.

    Repeated units that follow each other, with no more than two other words
    between them, form a passage; it is removed if it has ``min_words`` words
    or more.  ``removed`` holds its start and end in code points of the
    original text.  NULL texts stay NULL and empty ones empty.  Rows that are
    equal in doc_id and text are one document, and are all treated alike.
    """

    @F.pandas_udf("struct<text string, removed array<struct<start int, end int>>>")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_cut(text, marks, min_words) for text, marks in zip(texts, spans, strict=True)],
                            columns=["text", "removed"])

    marked = (docs.drop("removed").withColumn("_row", _row_key())
              .join(repeated_units(docs).select(F.col("row").alias("_row"), F.col("spans").alias("_spans")), "_row", "left"))
    repeated = F.col("_spans").isNotNull()
    # Documents without repeats don't pass through Python.
    parts = marked.withColumn("_cut", F.when(repeated, cut(F.when(repeated, F.col("text")), "_spans")))
    none = F.array().cast("array<struct<start int, end int>>")
    return parts.select(*[F.when(repeated, F.col("_cut.text")).otherwise(F.col("text")).alias("text") if c == "text"
                          else F.col(c) for c in docs.columns if c != "removed"],
                        F.coalesce("_cut.removed", none).alias("removed"))


def _cut(text: str | None, spans: list[dict] | None, min_words: int) -> tuple[str | None, list[dict]]:
    if text is None or spans is None:
        return text, []
    passages: list[list[int]] = []
    for span in spans:
        if passages and len(_word(text[passages[-1][1]:span["start"]])) <= 2:
            passages[-1][1] = span["end"]
        else:
            passages.append([span["start"], span["end"]])
    kept, done, removed = [], 0, []
    for start, end in passages:
        if len(_word(text[start:end])) >= min_words:
            while end < len(text) and text[end].isspace():
                end += 1
            kept.append(text[done:start])
            removed.append({"start": start, "end": end})
            done = end
    return "".join([*kept, text[done:]]), removed
