"""Byte-level BPE: texts to token ids and back.

The pieces of many texts are merged together.  Pieces of similar length form a
padded matrix with one piece a row, and each pass merges the leftmost pair of
least rank in every row.  A hash table in two numpy arrays gives the rank of a
pair of tokens, so a pass is a handful of array operations.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasalab.llm.common import whole_text

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

NONE = np.iinfo(np.int32).max
CHUNK_CHARS = 1 << 20
CACHED_PIECES = 1 << 17
LONGEST_ROW = 128


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks from a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def token_bytes(ranks: dict[bytes, int]) -> dict[int, bytes]:
    """The bytes of each token id."""
    return {rank: token for token, rank in ranks.items()}


class PairTable:
    """Rank of the token that two neighbouring tokens form, by open addressing in numpy arrays."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        pairs = [(ranks[token[:cut]], ranks[token[cut:]], rank) for token, rank in ranks.items()
                 for cut in range(1, len(token)) if token[:cut] in ranks and token[cut:] in ranks]
        left, right, merged = np.array(pairs or [(0, 0, NONE)], np.int64).T
        keys = left << 32 | right
        self.bits = int(2 * len(keys)).bit_length()
        self.keys, self.ranks = np.full(1 << self.bits, -1, np.int64), np.full(1 << self.bits, NONE, np.int32)
        slots, waiting = self._slots(keys), np.arange(len(keys))
        while len(waiting):
            free = np.flatnonzero(self.keys[slots[waiting]] == -1)
            _, first = np.unique(slots[waiting[free]], return_index=True)
            put = waiting[free[first]]
            self.keys[slots[put]], self.ranks[slots[put]] = keys[put], merged[put]
            waiting = waiting[self.keys[slots[waiting]] != keys[waiting]]
            slots[waiting] = (slots[waiting] + 1) & ((1 << self.bits) - 1)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of the pairs, ``NONE`` where no token results; padding is -1."""
        keys = (left.astype(np.int64) << 32 | right).ravel()
        slots, found = self._slots(keys), np.full(len(keys), NONE, np.int32)
        open_ = np.flatnonzero((left.ravel() >= 0) & (right.ravel() >= 0))
        while len(open_):
            held = self.keys[slots[open_]]
            hit = held == keys[open_]
            found[open_[hit]] = self.ranks[slots[open_[hit]]]
            open_ = open_[~hit & (held != -1)]
            slots[open_] = (slots[open_] + 1) & ((1 << self.bits) - 1)
        return found.reshape(left.shape)


class ByteBpe:
    """A vocabulary with its pair table; made once and sent to the executors."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN) -> None:
        self.ranks, self.tokens, self.pattern = ranks, token_bytes(ranks), pattern
        self.pairs = PairTable(ranks)
        self.byte_ids = np.array([ranks[bytes([value])] for value in range(256)], np.int32)

    def encode_pieces(self, pieces: list[bytes]) -> tuple[list[int], np.ndarray, np.ndarray]:
        """Encode pieces; a piece that is itself a token is that token.

        Returns the numbers of the pieces in the order they were done, the
        number of ids of each, and all ids one after another.
        """
        order: list[int] = []
        sizes, flat = [np.zeros(0, np.int64)], [np.zeros(0, np.int32)]
        whole = list(map(self.ranks.get, pieces))
        by_length: dict[int, list[int]] = {}
        for i, (piece, rank) in enumerate(zip(pieces, whole, strict=True)):
            if rank is not None:
                order.append(i)
            else:
                by_length.setdefault(-(-len(piece) // 4), []).append(i)
        flat.append(np.array([whole[i] for i in order], np.int32))
        sizes.append(np.ones(len(order), np.int64))
        for quarter, members in by_length.items():
            width = 4 * quarter
            if width > LONGEST_ROW:
                done = [(np.array([row]), self._merge_long(pieces[i])[None]) for row, i in enumerate(members)]
            else:
                rows = np.frombuffer(b"".join(pieces[i].ljust(width, b"\0") for i in members), np.uint8)
                lengths = np.array([len(pieces[i]) for i in members])
                done = self._merge(np.where(np.arange(width) < lengths[:, None],
                                            self.byte_ids[rows.reshape(-1, width)], np.int32(-1)))
            for where, ids in done:
                order += [members[row] for row in where.tolist()]
                sizes.append((ids >= 0).sum(axis=1))
                flat.append(ids[ids >= 0])
        return order, np.concatenate(sizes), np.concatenate(flat)

    def _merge(self, ids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge the rows of a padded matrix; gives the row numbers and ids of rows as they are done."""
        rows, ranks = np.arange(len(ids)), self.pairs(ids[:, :-1], ids[:, 1:])
        while len(rows):
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(rows)), at]
            live = best != NONE
            yield rows[~live], ids[~live]
            rows, ids, ranks, at, best = rows[live], ids[live], ranks[live], at[live], best[live]
            every = np.arange(len(rows))
            ids[every, at] = best
            columns = np.arange(ids.shape[1] - 1)
            ids = np.take_along_axis(ids, columns + (columns > at[:, None]), axis=1)
            if ids.shape[1] == 1:
                yield rows, ids
                return
            columns = columns[:-1]
            ranks = np.take_along_axis(ranks, columns + (columns >= at[:, None]), axis=1)
            before, after = every[at > 0], every[at < len(columns)]
            ranks[before, at[before] - 1] = self.pairs(ids[before, at[before] - 1], ids[before, at[before]])
            ranks[after, at[after]] = self.pairs(ids[after, at[after]], ids[after, at[after] + 1])

    def _merge_long(self, piece: bytes) -> np.ndarray:
        """The same merges for one very long piece, with the pairs in a heap so that time stays near its length."""
        ids = self.byte_ids[np.frombuffer(piece, np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))

        def rank(i: int) -> int | None:
            return self.ranks.get(self.tokens[ids[i]] + self.tokens[ids[after[i]]]) if after[i] < len(ids) else None

        first = self.pairs(np.array(ids[:-1], np.int32), np.array(ids[1:], np.int32))
        heap = [(int(first[i]), i, ids[i], ids[i + 1]) for i in np.flatnonzero(first != NONE).tolist()]
        heapq.heapify(heap)
        while heap:
            merged, i, left, right = heapq.heappop(heap)
            if ids[i] != left or after[i] >= len(ids) or ids[after[i]] != right:
                continue  # one of the two has merged since
            gone, ids[i] = after[i], merged
            after[i], ids[gone] = after[gone], -1
            if after[i] < len(ids):
                before[after[i]] = i
            for start in (before[i], i):
                if start >= 0 and (new := rank(start)) is not None:
                    heapq.heappush(heap, (new, start, ids[start], ids[after[start]]))
        return np.array([token for token in ids if token >= 0], np.int32)


class _Encoder:
    """Encodes texts in one task; keeps the ids of a bounded number of pieces that it has met."""

    def __init__(self, bpe: ByteBpe) -> None:
        self.bpe, self.split = bpe, regex.compile(bpe.pattern).findall
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.flat, self.starts = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        split = [self.split(text) for text in texts]
        new = list(set().union(*split).difference(self.known))
        if len(self.known) + len(new) > CACHED_PIECES:
            self.forget()
            new = list(set().union(*split))
        if new:
            order, sizes, ids = self.bpe.encode_pieces([piece.encode() for piece in new])
            self.known.update(zip(map(new.__getitem__, order), range(len(self.known), len(self.known) + len(new)),
                                  strict=True))
            self.flat = np.concatenate([self.flat, ids])
            self.starts = np.r_[self.starts, self.starts[-1] + np.cumsum(sizes)]
        out = []
        for pieces in split:
            at = np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))
            sizes = self.starts[at + 1] - self.starts[at]
            ends = np.cumsum(sizes)
            out.append(self.flat[np.repeat(self.starts[at] - ends + sizes, sizes) + np.arange(sizes.sum())])
        return out


def text_chunks(texts: pd.Series) -> Iterator[list[str]]:
    """The texts in lists of at most ``CHUNK_CHARS`` characters; a longer text has a list to itself."""
    chunk, size = [], 0
    for text in texts:
        if chunk and size + len(text) > CHUNK_CHARS:
            yield chunk
            chunk, size = [], 0
        chunk.append(text)
        size += len(text)
    yield chunk


def encode(docs: DataFrame, ranks: dict[bytes, int], pattern: str = PATTERN, name: str = "token_ids") -> DataFrame:
    """``docs`` with an array column of token ids; an older column of that name is replaced.

    NULL and empty texts give an empty array.  Special tokens are not
    recognised: their strings are ordinary text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ByteBpe(ranks, pattern))  # bounded by the vocabulary

    @F.pandas_udf("array<int>")
    def per_text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = _Encoder(shared.value)
        for texts in batches:
            for chunk in text_chunks(texts):
                yield pd.Series(encoder.encode(chunk), dtype=object)

    return docs.withColumn(name, per_text(whole_text()))


def decode(docs: DataFrame, ranks: dict[bytes, int], ids: str = "token_ids", name: str = "decoded") -> DataFrame:
    """``docs`` with a binary column of the bytes that the token ids stand for; NULL ids give no bytes."""
    shared = docs.sparkSession.sparkContext.broadcast(token_bytes(ranks))

    @F.pandas_udf("binary")
    def per_row(rows: pd.Series) -> pd.Series:
        token = shared.value.__getitem__
        return pd.Series([b"" if row is None else b"".join(map(token, row.tolist())) for row in rows], dtype=object)

    return docs.withColumn(name, per_row(F.col(ids)))
