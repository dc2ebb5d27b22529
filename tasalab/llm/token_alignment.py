"""Which tokens of two vocabularies stand for the same stretch of text.

A byte-level vocabulary (A) and a SentencePiece one (B) cut a text at different
places.  Where both end a token at the same byte, the text falls into groups,
and the A and B tokens of a group are linked.  Counting in how many documents a
pair of tokens is linked gives a table for carrying embeddings or labels from
one vocabulary to the other.

The written groups and the pairs take several times the room of the text, so
tasks hand them on after every few texts instead of once per Arrow batch.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tasalab.llm.byte_bpe import PATTERN, text_chunks
from tasalab.llm.common import staged, whole_text

ALIGNED = """n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<long>"""
COMMON_PAIRS = 1 << 19
LARGE_GROUP = 1 << 16  # links above which a group is counted by distinct tokens
JOINED = 1 << 16  # byte strings that are joined at once
LOOKED_UP = 1 << 18  # pairs that are looked up at once, or those of one text


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of A and of B lie before the end of each group, given the last byte of each token."""
    ends = np.zeros((2, a[-1] + 1), bool)
    ends[0, a] = ends[1, b] = True
    return np.flatnonzero(ends[1, a]) + 1, np.flatnonzero(ends[0, b]) + 1


def _linked(a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct linked pairs (id of A times 2^32 plus id of B) and how many links each has."""
    size_a, size_b = np.diff(ends_a, prepend=0), np.diff(ends_b, prepend=0)
    large = np.flatnonzero(size_a * size_b > LARGE_GROUP)
    per_token = size_b.copy()
    per_token[large] = 0
    partners = np.repeat(per_token, size_a)  # of each A token
    first = np.repeat(ends_b - size_b, size_a)
    nth = np.arange(partners.sum()) - np.repeat(np.cumsum(partners) - partners, partners)
    pairs, times = np.unique(np.repeat(a, partners) << 32 | b[np.repeat(first, partners) + nth], return_counts=True)
    if len(large):
        all_pairs, all_times = [pairs], [times]
        for group in large:
            (ids_a, n_a), (ids_b, n_b) = (np.unique(ids[end[group] - size[group]:end[group]], return_counts=True)
                                          for ids, end, size in ((a, ends_a, size_a), (b, ends_b, size_b)))
            all_pairs.append((ids_a[:, None] << 32 | ids_b).ravel())
            all_times.append((n_a[:, None] * n_b).ravel())
        pairs, place = np.unique(np.concatenate(all_pairs), return_inverse=True)
        times = np.zeros(len(pairs), np.int64)
        np.add.at(times, place, np.concatenate(all_times))
    return pairs, times


class ByteStrings:
    """Numbered byte strings that numpy joins in any order."""

    def __init__(self, strings: list[bytes]) -> None:
        self.sizes = np.array(list(map(len, strings)))
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.flat = np.frombuffer(b"".join(strings), np.uint8)

    def join(self, numbers: np.ndarray) -> bytes:
        """The strings of these numbers, one after another."""
        return b"".join(self._joined(numbers[at:at + JOINED]) for at in range(0, len(numbers), JOINED))

    def _joined(self, numbers: np.ndarray) -> bytes:
        sizes = self.sizes[numbers]
        ends = np.cumsum(sizes)
        return self.flat[np.repeat(self.starts[numbers] - ends + sizes, sizes) + np.arange(ends[-1])].tobytes()


class Aligner:
    """Two vocabularies, with the bytes of each token and its id as text before each separator."""

    def __init__(self, ranks: bytes, model: bytes) -> None:
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.encode_a = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=table, special_tokens={}).encode_ordinary
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.encode_b = pieces.encode
        bytes_a = [b""] * (max(table.values()) + 1)
        for token, rank in table.items():
            bytes_a[rank] = token
        names = pieces.id_to_piece(list(range(pieces.get_piece_size())))
        bytes_b = [bytes([int(name[3:5], 16)]) if pieces.is_byte(i) else name.replace("▁", " ").encode()
                   for i, name in enumerate(names)]
        self.bytes_a, self.bytes_b, self.size_a = ByteStrings(bytes_a), ByteStrings(bytes_b), len(bytes_a)
        self.words = ByteStrings([b"%d%c" % (i, mark) for ids, marks in ((bytes_a, b",|"), (bytes_b, b",;"))
                                  for i in range(len(ids)) for mark in marks])

    def __call__(self, text: str) -> tuple:
        """The fields of ``ALIGNED`` for one text."""
        none = (0, 0, 0, 0, None, [], [])
        if not text:
            return none
        whole = " " + text
        a, b = np.array(self.encode_a(whole), np.int64), self.encode_b(text, return_type="numpy").astype(np.int64)
        if not self.bytes_a.join(a) == whole.encode() == self.bytes_b.join(b):
            return none
        ends_a, ends_b = common_ends(np.cumsum(self.bytes_a.sizes[a]) - 1, np.cumsum(self.bytes_b.sizes[b]) - 1)
        size_a, size_b = np.diff(ends_a, prepend=0), np.diff(ends_b, prepend=0)
        pairs, times = _linked(a, b, ends_a, ends_b)
        written = np.empty(len(a) + len(b), np.int64)  # the tokens of A and then of B, group by group
        last_a, last_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        last_a[ends_a - 1] = last_b[ends_b - 1] = 1
        written[np.arange(len(a)) + np.repeat(ends_b - size_b, size_a)] = 2 * a + last_a
        written[np.arange(len(b)) + np.repeat(ends_a, size_b)] = 2 * (self.size_a + b) + last_b
        groups = self.words.join(written)[:-1].decode()
        return len(a), len(b), len(ends_a), int(size_a @ size_b), groups, pairs, times


@lru_cache(maxsize=1)
def _aligner(ranks: bytes, model: bytes) -> Aligner:
    return Aligner(ranks, model)


def _align_batch(texts: pd.Series, aligner: Aligner) -> Iterator[pd.DataFrame]:
    """The fields of ``ALIGNED``, a row for each text, for some texts at a time."""
    for chunk in text_chunks(texts):
        yield pd.DataFrame(list(map(aligner, chunk)), columns=["n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"])


def align(docs: DataFrame, ranks: bytes, model: bytes, name: str = "aligned") -> DataFrame:
    """``docs`` with the alignment of each text in a struct column.

    ``ranks`` and ``model`` are the contents of a ``.tiktoken`` and of a
    SentencePiece file.  A space is put before each text, as the second
    vocabulary does by itself.  ``groups`` reads ``1,2|3;4|5,6``: ids of A, ids
    of B, next group.  ``pairs`` has each linked pair once and ``times`` how many links it has.

    NULL and empty texts, and texts that a vocabulary can't give back byte by
    byte, have no tokens: zeros, no pairs and NULL groups.
    """
    shared = docs.sparkSession.sparkContext.broadcast((ranks, model))  # bounded by the vocabularies

    @F.pandas_udf(ALIGNED)
    def per_text(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield from _align_batch(texts, _aligner(*shared.value))

    return docs.withColumn(name, per_text(whole_text()))


def pair_counts(aligned: DataFrame) -> DataFrame:
    """In how many rows each pair of ``pairs`` is linked, and whether no pair of the same A token is in more."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n"))
    same_token = Window.partitionBy(F.shiftright("pair", 32))  # at most as many rows as B has tokens
    return counts.withColumn("best", F.col("n") == F.max("n").over(same_token))


def _most_common(counts: DataFrame, limit: int) -> Column:
    """A condition that holds for the most frequent pairs, for at most ``limit`` of them."""
    doubling = F.floor(F.log2("n")).cast("int")
    level, held = 64, 0
    for step, pairs in sorted(counts.groupBy(doubling).count().collect(), reverse=True):  # a row per power of two
        held += pairs
        if held > limit:
            break
        level = step
    return doubling >= level


def _look_up(pairs: pd.Series, times: pd.Series, known: np.ndarray, n: np.ndarray, best: np.ndarray) -> Iterator[pd.DataFrame]:
    """Added counts and best links of the ``known`` pairs of each row, and the other pairs, for some rows at a time."""
    block = np.cumsum(list(map(len, pairs))) // LOOKED_UP
    for rows in np.split(np.arange(len(pairs)), np.flatnonzero(np.diff(block)) + 1):
        out = []
        for pair, many in zip(pairs.iloc[rows], times.iloc[rows], strict=True):
            place = np.searchsorted(known, pair)
            place[place == len(known)] = 0
            hit = known[place] == pair if len(known) else np.zeros(len(pair), bool)
            at, links = place[hit], many[hit]
            out.append((int(n[at] @ links), int(links[best[at]].sum()), pair[~hit], many[~hit]))
        yield pd.DataFrame(out, columns=["count_sum", "n_best", "rare", "rare_times"])


def with_link_counts(aligned: DataFrame, counts: DataFrame, common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """``aligned`` with ``count_sum``, the counts of all links added up, and ``n_best``, the links with the best count.

    The most frequent pairs stand in nearly every document, so every task gets
    these; they are at most ``common_pairs``.  All other pairs are looked up by
    a join, in which none of them is frequent.
    """
    common = _most_common(counts, common_pairs)
    table = counts.where(common).orderBy("pair").toPandas()
    shared = aligned.sparkSession.sparkContext.broadcast(tuple(table[name].to_numpy() for name in ("pair", "n", "best")))

    @F.pandas_udf("count_sum long, n_best long, rare array<long>, rare_times array<long>")
    def look_up(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for pairs, times in batches:
            yield from _look_up(pairs, times, *shared.value)

    found = staged(aligned.withColumn("found", look_up("pairs", "times")).drop("pairs", "times"), "common-links")
    found = found.withColumn("row", F.monotonically_increasing_id())
    rare = found.select("row", F.inline(F.arrays_zip("found.rare", "found.rare_times"))).toDF("row", "pair", "times")
    rare = (rare.join(counts.where(~common), "pair").groupBy("row")
            .agg(F.sum(F.col("n") * F.col("times")).alias("more"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("more_best")))
    total = [(F.col(f"found.{name}") + F.coalesce(more, F.lit(0))).alias(name)
             for name, more in (("count_sum", F.col("more")), ("n_best", F.col("more_best")))]
    return found.join(rare, "row", "left").select(*[name for name in found.columns if name not in ("found", "row")], *total)
