"""Benchmark passages in documents, copied or reworded.

Word windows of every document and the benchmark's passages meet in a latent
semantic space, the leading singular vectors of the passages' TF-IDF matrix.
Close pairs are candidates.  Word weights come from the passages alone, so
that a passage weighs the same however many documents hold it.  The longest common subsequence of their words,
and for reworded passages the words of the answer, then decide.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from functools import reduce
from itertools import chain, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasalab.llm.common import staged, whole_text

HALF = 32  # words; a window is two halves, and windows start at each half
CHUNK_CHARS = 1 << 18
MATCHES = "array<struct<item_id long, start int, end int, similarity float, overlap float>>"

_words = re.compile(r"[^\W_]+").findall


def common_words(where: dict[str, int], length: int, words: list[str]) -> int:
    """Length of the longest common subsequence; ``where`` has the positions of each passage word as bits."""
    row = full = (1 << length) - 1
    for word in words:
        if hit := row & where.get(word, 0):
            row = ((row + hit) | (row - hit)) & full
    return length - row.bit_count()


def _bits(words: list[str]) -> dict[str, int]:
    where: dict[str, int] = defaultdict(int)
    for i, word in enumerate(words):
        where[word] |= 1 << i
    return dict(where)


@dataclass(frozen=True)
class Words:
    """A run of words, with what comparing it with many others needs."""

    all: list[str]
    counts: dict[str, int]
    places: dict[str, int]

    @staticmethod
    def of(words: list[str]) -> Words:
        return Words(words, dict(Counter(words)), _bits(words))

    def share_in(self, words: list[str], distinct: set[str], least: float) -> float:
        """Share of these words that follow in order in ``words``, or 0 if it is below ``least``.

        The subsequence can't hold words that are missing, which rules out most cases by one look at the sets.
        """
        length = len(self.all)
        if not length or sum(map(self.counts.__getitem__, self.counts.keys() & distinct)) < least * length:
            return 0.0
        share = common_words(self.places, length, words) / length
        return share if share >= least else 0.0

    def in_one_piece(self, words: list[str]) -> bool:
        return bool(self.all) and f" {' '.join(self.all)} " in f" {' '.join(words)} "


@dataclass(frozen=True)
class Passage:
    item_id: int
    words: Words
    answer: Words
    rarer: Words  # stands for the answer where the item has none of use

    def answered(self, words: list[str], distinct: set[str], same: float, reworded: float) -> bool:
        if len(self.answer.all) > 2:
            return self.answer.share_in(words, distinct, same) > 0
        return self.answer.in_one_piece(words) or self.rarer.share_in(words, distinct, reworded) > 0


def passages(items: pd.DataFrame) -> list[Passage]:
    """Parts of at most one window of each item.

    Without an ``answer`` column the item's last sentence stands for it.  If
    that is the whole item or only a word or two, the half of a part's words
    that the fewest items have will do as well.
    """
    out = []
    split = [_words((text or "").lower()) for text in items["text"]]
    frequency = Counter(chain.from_iterable(map(set, split)))
    for row, words in zip(items.itertuples(), split, strict=True):
        given = _words((getattr(row, "answer", None) or "").lower())
        last = _words(re.split(r"[.!?]\s+", (row.text or "").strip())[-1].lower())
        answer = given or (last if len(last) < len(words) else [])
        parts = max(1, -(-len(words) // (2 * HALF)))
        for part in np.array_split(np.array(words, object), parts):
            rare = sorted(range(len(part)), key=lambda i: frequency[part[i]])[:-(-len(part) // 2)]
            rarer = [] if given or len(answer) > 2 else part[sorted(rare)].tolist()
            if len(part):
                out.append(Passage(row.item_id, Words.of(part.tolist()), Words.of(answer), Words.of(rarer)))
    return out


@dataclass(frozen=True)
class PassageIndex:
    """Passages in a latent space that has an axis for each, so that none of them is only approximated."""

    parts: list[Passage]
    terms: dict[str, int]
    axes: np.ndarray  # TF-IDF weight of each term times its place in the latent space
    latent: np.ndarray  # directions of the passages
    norms: np.ndarray  # and their lengths

    def search(self, texts: list[str], split: list[list[str]], near: float, same: float, reworded: float) -> list[list[dict]]:
        """Passages that occur in each text, each with its best window; ``split`` has the words of the texts."""
        sizes = np.array([len(words) for words in split])
        halves = -(-sizes // HALF) + 1  # one empty half keeps neighbours apart
        first = np.cumsum(halves) - halves
        codes = np.fromiter(map(self.terms.get, chain.from_iterable(split), repeat(-1)), np.int32, sizes.sum())
        at = np.repeat(first, sizes) + (np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)) // HALF
        at, codes = at[codes >= 0], codes[codes >= 0]
        found: list[dict[int, tuple]] = [{} for _ in texts]
        if len(codes):
            sums = np.zeros((halves.sum(), self.axes.shape[1]), np.float32)
            starts = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
            sums[at[starts]] = np.add.reduceat(self.axes[codes], starts)
            windows = sums[:-1] + sums[1:]
            norms = np.maximum(np.linalg.norm(windows, axis=1, keepdims=True), 1e-9)
            cosine = windows @ self.latent.T / norms
            # Other words of a window must not hide a short passage: it is near if enough of its own weight is there.
            close = cosine * np.maximum(norms / self.norms, 1) >= near
            for window in np.flatnonzero(close.any(axis=1)).tolist():
                doc = int(np.searchsorted(first, window, "right")) - 1
                start = max(0, (window - int(first[doc])) * HALF - HALF // 2)
                words = split[doc][start:start + 3 * HALF]
                distinct = set(words)
                for part in np.flatnonzero(close[window]).tolist():
                    overlap = self._overlap(self.parts[part], words, distinct, same, reworded)
                    best = (overlap, float(cosine[window, part]), start)
                    if overlap and best > found[doc].get(part, (0,)):
                        found[doc][part] = best
        return [[self._match(part, *best, text) for part, best in sorted(hits.items())]
                for text, hits in zip(texts, found, strict=True)]

    def _overlap(self, part: Passage, words: list[str], distinct: set[str], same: float, reworded: float) -> float:
        """Share of the passage's words that follow in order, or 0 if that is too little."""
        share = part.words.share_in(words, distinct, reworded)
        if not share:
            return 0.0
        if len(part.words.all) < 8:  # too short to tell from common phrases unless it stands there in one piece
            return float(part.words.in_one_piece(words))
        return share if share >= same or part.answered(words, distinct, same, reworded) else 0.0

    def _match(self, part: int, overlap: float, cosine: float, start: int, text: str) -> dict:
        spans = [m.span() for m in re.finditer(r"[^\W_]+", text)][start:start + 3 * HALF]
        return {"item_id": self.parts[part].item_id, "start": spans[0][0], "end": spans[-1][1], "similarity": cosine,
                "overlap": overlap}


def build_indexes(items: pd.DataFrame, rank: int = 256) -> list[PassageIndex]:
    """Index the passages of ``items``, at most ``rank`` together, as so many singular vectors hold them exactly."""
    parts = passages(items)
    size = -(-len(parts) // max(1, -(-len(parts) // rank)))
    return [build_index(parts[start:start + size]) for start in range(0, len(parts), max(1, size))]


def build_index(parts: list[Passage]) -> PassageIndex:
    """The latent space of some passages.  A word weighs more the fewer of them have it, and none weighs nothing."""
    frequency = Counter(chain.from_iterable(part.words.counts for part in parts))
    terms = {term: i for i, term in enumerate(sorted(frequency))}
    weight = np.log((len(parts) + 1) / (np.array([frequency[term] for term in terms]) + 0.5))
    counts = np.zeros((len(parts), len(terms)))
    for row, part in zip(counts, parts, strict=True):
        row[[terms[word] for word in part.words.counts]] = list(part.words.counts.values())
    _, _, vectors = np.linalg.svd(counts * weight, full_matrices=False)
    axes = weight[:, None] * vectors.T
    latent = counts @ axes
    norms = np.maximum(np.linalg.norm(latent, axis=1), 1e-9)
    latent /= norms[:, None]
    return PassageIndex(parts, terms, axes.astype(np.float32), latent.astype(np.float32), norms.astype(np.float32))


def with_matches(docs: DataFrame, benchmark: DataFrame, near: float = 0.5, same: float = 0.8, reworded: float = 0.6,
                 block_items: int = 2000, name: str = "matches") -> DataFrame:
    """``docs`` with an array of the benchmark items found in each text.

    ``benchmark`` has ``item_id, text`` and perhaps ``answer``; any number of
    items is searched, ``block_items`` at a time.  A candidate is a window
    with cosine ``near`` or more to a passage, or with that share of the
    passage's weight.  It counts if ``same`` of the
    passage's words follow in order there, or if ``reworded`` of them do and
    the answer is there too, one of a word or two in one piece.  A match tells the item, the code points of the
    window, the cosine and that share.  NULL and empty texts match nothing,
    and NULL or empty items are never found.  An older column of that name is
    replaced.
    """
    items = benchmark.where("text IS NOT NULL AND item_id IS NOT NULL")
    items = staged(items.select("item_id", "text", *[c for c in benchmark.columns if c == "answer"]), "benchmark")
    blocks = max(1, -(-items.count() // block_items))
    columns = []
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        columns.append(_searcher(docs.sparkSession.sparkContext.broadcast(build_indexes(part.toPandas())), near, same, reworded))
    return docs.withColumn(name, reduce(F.concat, [search(whole_text()) for search in columns]))


def _searcher(indexes, near: float, same: float, reworded: float):
    @F.pandas_udf(MATCHES)
    def search(texts: pd.Series) -> pd.Series:
        ends, out = texts.str.len().cumsum() // CHUNK_CHARS, []
        for _, chunk in texts.groupby(ends.to_numpy(), sort=False):
            split = [_words(text.lower()) for text in chunk]
            found = [index.search(chunk.tolist(), split, near, same, reworded) for index in indexes.value]
            out += [list(chain.from_iterable(hits)) for hits in zip(*found, strict=True)] if found else [[] for _ in split]
        return pd.Series(out, dtype=object)

    return search


def keep_clean(docs: DataFrame, benchmark: DataFrame, **settings: float) -> DataFrame:
    """The rows of ``docs`` in whose text no benchmark item is found; takes the settings of :func:`with_matches`."""
    return with_matches(docs, benchmark, name="_matches", **settings).where(F.size("_matches") == 0).select(*docs.columns)
