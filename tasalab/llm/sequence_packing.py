"""Documents packed into as few fixed-length training sequences as possible.

How many documents have each length is all that the packing needs, so the
choice of what shares a sequence is a linear program over sequence contents
("configurations"): use each some number of times, cover every length as often
as it occurs, and use as few sequences as possible.  Multiplicative weights
solve it.  A length that is covered well loses weight, and a knapsack over the
weights prices the next contents.  The counts are then rounded to whole
sequences, and the few pieces left over are placed by best fit.

That part sees one number per length, however large the corpus.  Tokenizing,
numbering and placing the pieces run on Spark.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tasalab.llm.common import staged, whole_text

Contents = tuple[tuple[int, int], ...]  # (length, how many pieces of it)

ROUNDS = 8
RATE = 0.1
UNPLACED = 0.001  # share of the tokens without a place at which the rounds end
CHOICE = 16  # lengths that one knapsack chooses from
PREFER_LONG = 1.01  # keeps short pieces for the gaps at the end
NOT_PLAIN = r"[^\t\r\n -~À-ÖØ-öø-ÿ]|<\|"  # a special token begins with <|
PARTS = r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^ \t\r\na-z0-9ß-öø-ÿ]+"
CACHED_WORDS = 1 << 18
BATCH_TOKENS = 1 << 21
PIECES = "piece int, start long, length int, input_ids binary, task int, place long"
PLACED = "sequence_id long, offset long"


def knapsack(room: int, lengths: list[int], limits: list[int], worth: list[float]) -> dict[int, int]:
    """How many pieces of each length to put into ``room`` for the most worth, at most ``limits`` of each."""
    parts = []  # a number of pieces is a sum of powers of two and a rest
    for length, limit, value in zip(lengths, limits, worth, strict=True):
        many, left = 1, min(limit, room // length)
        while left > 0:
            parts.append((length, min(many, left), value))
            left -= many
            many *= 2
    best, taken = np.zeros(room + 1), np.zeros((len(parts), room + 1), bool)
    for row, (length, many, value) in zip(taken, parts, strict=True):
        with_it = best[:room + 1 - length * many] + value * many
        np.greater(with_it, best[length * many:], out=row[length * many:])
        np.maximum(with_it, best[length * many:], out=best[length * many:])
    held: dict[int, int] = defaultdict(int)
    for row, (length, many, _) in zip(taken[::-1], parts[::-1], strict=True):
        if row[room]:
            held[length] += many
            room -= length * many
    return held


def priced_contents(counts: np.ndarray, worth: np.ndarray) -> list[tuple[Contents, int]]:
    """Whole sequences for all pieces, those of the most worth first.

    Each sequence has a piece of the length with the most worth.  A knapsack
    fills the rest from lengths spread evenly over those that are left.
    """
    largest, left, out = len(counts) - 1, counts.copy(), []
    while len(lengths := np.flatnonzero(left)):
        start = int(lengths[worth[lengths].argmax()])
        left[start] -= 1
        fitting = lengths[(lengths <= largest - start) & (left[lengths] > 0)]
        choice = fitting[(np.arange(CHOICE) * len(fitting) // CHOICE + len(out)) % len(fitting)] if len(fitting) else fitting
        choice = np.unique(choice)
        held = knapsack(largest - start, choice.tolist(), left[choice].tolist(), worth[choice].tolist())
        left[start] += 1
        held[start] += 1
        times = min(int(left[size]) // many for size, many in held.items())
        out.append((tuple(sorted(held.items(), reverse=True)), times))
        for size, many in held.items():
            left[size] -= times * many
    return out


def fractional_packing(counts: np.ndarray) -> dict[Contents, float]:
    """How often to use which contents, by multiplicative weights.

    ``counts`` has the number of pieces by length.  Each round fills as many
    sequences as all tokens need at least, and lengths that found no place
    there gain worth.  The mean over the rounds is the solution.
    """
    sizes = np.arange(len(counts))
    worth, tokens = (sizes / (len(counts) - 1)) ** PREFER_LONG, int(counts @ sizes)
    used: dict[Contents, float] = defaultdict(float)
    for rounds in range(1, ROUNDS + 1):
        room, left = -(-tokens // (len(counts) - 1)), counts.copy()
        for contents, times in priced_contents(counts, worth):
            times = min(times, room)
            used[contents] += times
            room -= times
            for size, held in contents:
                left[size] -= times * held
        if left @ sizes <= UNPLACED * tokens:
            break
        worth = worth * np.exp(RATE * left / np.maximum(counts, 1))
    return {contents: times / rounds for contents, times in used.items()}


def best_fit(counts: np.ndarray) -> list[tuple[Contents, int]]:
    """Contents and their number by best fit, longest pieces first, all pieces of a length together."""
    largest = len(counts) - 1
    rows: dict[int, list[tuple[Contents, int]]] = defaultdict(list)  # by room left
    number = np.zeros(len(counts), np.int64)
    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        while left:
            fitting = np.flatnonzero(number[length:largest])
            room = length + int(fitting[0]) if len(fitting) else largest
            contents, many = rows[room].pop() if len(fitting) else ((), left)
            each = min(room // length, left)
            filled = min(many, left // each)
            if len(fitting):
                number[room] -= 1
                if filled < many:
                    rows[room].append((contents, many - filled))
                    number[room] += 1
            after = room - each * length
            rows[after].append(((*contents, (length, each)), filled))
            number[after] += 1
            left -= each * filled
    return [row for group in rows.values() for row in group]


def packing(counts: np.ndarray) -> list[tuple[Contents, int]]:
    """Whole sequences for ``counts`` pieces by length: contents, and how many sequences have them.

    The fractional counts are rounded down, and the pieces that this leaves are placed by best fit.
    """
    left, out = counts.astype(np.int64), []
    for contents, times in fractional_packing(counts).items():
        whole = int(times + 1e-9)
        if whole:
            out.append((contents, whole))
            for size, held in contents:
                left[size] -= whole * held
    return out + best_fit(left)


class Plan:
    """Where the n-th piece of each length goes."""

    def __init__(self, rows: list[tuple[Contents, int]]) -> None:
        table, given, sequence = [], defaultdict(int), 0
        for contents, times in rows:
            offset = 0
            for length, held in contents:
                table.append((length << 44 | given[length], held, sequence, offset))
                given[length] += times * held
                offset += length * held
            sequence += times
        self.sequences = sequence
        self.first, self.held, self.sequence, self.offset = np.array(sorted(table) or [(0, 1, 0, 0)], np.int64).T

    def __call__(self, length: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = length.astype(np.int64) << 44 | place
        row = np.searchsorted(self.first, key, "right") - 1
        nth = key - self.first[row]
        return self.sequence[row] + nth // self.held[row], self.offset[row] + nth % self.held[row] * length


def _byte_letters() -> dict[int, str]:
    """How a byte-level vocabulary writes the UTF-8 bytes of each accented letter: visible bytes as themselves."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    letters = [chr(byte if byte in visible else next(hidden)) for byte in range(256)]
    return {code: "".join(letters[byte] for byte in chr(code).encode()) for code in range(192, 256)}


class _TextEncoder:
    """Token ids of texts for vocabularies whose tokens never cross white space; keeps those of a bounded number of words.

    A text of ASCII and western accented letters is lower-cased and split here by
    the vocabulary's own rule, so that its parts go straight to the merges.
    Other texts go through the whole tokenizer word by word.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer, self.letters = Tokenizer.from_str(definition), _byte_letters()
        self.other, self.parts = re.compile(NOT_PLAIN).search, re.compile(PARTS).findall
        self.words = re.compile(r"[^ \t\r\n]+").findall
        self.known_parts: dict[str, tuple[int, ...]] = {}
        self.known_words: dict[str, tuple[int, ...]] = {}

    def _merged(self, part: str) -> tuple[int, ...]:
        written = part if part.isascii() else part.translate(self.letters)
        return tuple(token.id for token in self.tokenizer.model.tokenize(written))

    def _encoded(self, word: str) -> tuple[int, ...]:
        return tuple(self.tokenizer.encode(word, add_special_tokens=False).ids)

    def __call__(self, text: str) -> list[int]:
        if self.other(text):
            units, known, encode = self.words(text), self.known_words, self._encoded
        else:
            units, known, encode = self.parts(text.lower()), self.known_parts, self._merged
        new = {unit: encode(unit) for unit in set(units).difference(known)}
        known.update(new)
        ids = list(chain.from_iterable(map(known.__getitem__, units)))
        if len(known) > CACHED_WORDS:  # the earlier ones stay, which are the usual ones
            for unit in new:
                del known[unit]
        return ids


@lru_cache(maxsize=1)
def _encoder(definition: str) -> _TextEncoder:
    """One encoder for all tasks of a Python process, so that the words it knows last."""
    return _TextEncoder(definition)


def _pieces(docs: DataFrame, definition: str, length: int, end_id: int) -> DataFrame:
    """Every document's token ids in pieces of at most ``length``, numbered within task and length."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)  # bounded by the vocabulary

    def per_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, task = _encoder(shared.value), TaskContext.get().partitionId()
        seen: dict[int, int] = defaultdict(int)
        rows, held = [], 0
        names = ["doc_id", "piece", "start", "length", "input_ids", "task", "place"]
        for batch in batches:
            for doc_id, text in batch.itertuples(index=False):
                ids = np.array([*encode(text), end_id], "<u4")
                for piece, start in enumerate(range(0, len(ids), length)):
                    part = ids[start:start + length]
                    rows.append((None if pd.isna(doc_id) else doc_id, piece, start, len(part), part.tobytes(), task,
                                 seen[len(part)]))
                    seen[len(part)] += 1
                held += len(ids)
                if held >= BATCH_TOKENS:
                    yield pd.DataFrame(rows, columns=names).astype({"doc_id": object})
                    rows, held = [], 0
        yield pd.DataFrame(rows, columns=names).astype({"doc_id": object})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", whole_text().alias("text")).mapInPandas(per_task, f"doc_id {kind}, {PIECES}")


def pack(docs: DataFrame, tokenizer: str, length: int = 4096, end_id: int = 1) -> DataFrame:
    """Every document's tokens placed in sequences of at most ``length`` tokens, as few as possible.

    ``tokenizer`` is the definition of a ``tokenizers`` vocabulary (the text of
    its JSON file) that drops white space.  ``end_id`` follows each document.
    Only documents longer than a sequence are cut.  Gives a row per piece:
    ``doc_id``, ``piece`` from 0, ``start`` in the document, ``length``,
    ``input_ids`` (little-endian, 4 bytes an id), ``sequence_id`` and
    ``offset`` in that sequence.

    A NULL or empty text is a piece with ``end_id`` alone.  Repeated rows and
    ids are documents of their own, and other columns are ignored.  An empty
    table gives no rows.
    """
    pieces = staged(_pieces(docs, tokenizer, length, end_id), "pieces")
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = staged(pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n"))
                   .select("length", "task", "n", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")), "piece-counts")
    counts = np.zeros(length + 1, np.int64)
    for size, n in tasks.groupBy("length").agg(F.sum("n")).collect():  # at most one row per length
        counts[size] = n
    plan = docs.sparkSession.sparkContext.broadcast(Plan(packing(counts)))  # bounded by lengths and rounds

    @F.pandas_udf(PLACED)
    def place(size: pd.Series, nth: pd.Series) -> pd.DataFrame:
        sequence, offset = plan.value(size.to_numpy(), nth.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    return (pieces.join(tasks.select("length", "task", "before"), ["length", "task"])
            .withColumn("at", place("length", F.col("place") + F.col("before")))
            .select("doc_id", "piece", "start", "length", "input_ids", "at.sequence_id", "at.offset"))
