"""Documents packed into rows of a fixed number of token ids.

Each task packs what it reads.  The longest pieces go first, each into the row
with the least room that still holds it; a segment tree over the free room
finds that row in a few steps.  Longer documents are cut into whole rows and a
rest, so no token is lost.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasalab.llm.byte_bpe import PATTERN
from tasalab.llm.common import whole_text

PACKED = """input_ids binary, position_ids binary, cu_seqlens array<int>, n_tokens int, doc_ids array<long>,
            doc_starts array<int>"""
BUFFER_TOKENS = 1 << 22


class RoomTree:
    """Rows by free room: each node of the tree counts the rows below it."""

    def __init__(self, room: int) -> None:
        self.leaves = 1 << room.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.rows: dict[int, list[int]] = defaultdict(list)

    def put(self, row: int, room: int) -> None:
        self.rows[room].append(row)
        self._add(room, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the row with the least room of at least ``size``, and that room."""
        node = size + self.leaves
        while not self.count[node]:
            while node & 1:  # a right child: what follows is to the right of its parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.count[2 * node])
        room = node - self.leaves
        self._add(room, -1)
        return self.rows[room].pop(), room

    def _add(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += change
            node >>= 1


def best_fit(sizes: list[int], length: int) -> list[list[int]]:
    """Rows of piece numbers: best fit, longest pieces first, equal ones in their order."""
    tree, rows = RoomTree(length), []
    for piece in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        row, room = tree.take(sizes[piece]) or (len(rows), length)
        if row == len(rows):
            rows.append([])
        rows[row].append(piece)
        tree.put(row, room - sizes[piece])
    return rows


def pack(docs: DataFrame, ranks: dict[bytes, int], length: int = 2048, pattern: str = PATTERN,
         pad: int | None = None) -> DataFrame:
    """Rows of ``length`` token ids that together hold every token of every text once.

    ``input_ids`` and ``position_ids`` are little-endian arrays of 2 bytes an
    id, or 4 if the vocabulary or the length needs it, so the joined column is the id matrix.
    Positions restart at 0 with each segment.  ``cu_seqlens`` has the
    segments' bounds, ``doc_ids`` the document of each and ``doc_starts`` the
    place of its first token in that document.  Room after ``n_tokens`` holds
    ``pad``, by default the first id after the vocabulary.  NULL and empty
    texts have no tokens and so no segment.
    """
    pad = max(ranks.values()) + 1 if pad is None else pad
    kind = "<u2" if max(pad, length) < 1 << 16 else "<u4"
    shared = docs.sparkSession.sparkContext.broadcast(ranks)  # bounded by the vocabulary

    def rows(pieces: list[tuple]) -> pd.DataFrame:
        out = []
        for row in best_fit([len(ids) for _, _, ids in pieces], length):
            parts = [pieces[i] for i in row]
            ends = np.cumsum([0] + [len(ids) for _, _, ids in parts])
            matrix = np.full((2, length), [[pad], [0]], kind)
            for start, end, (_, _, ids) in zip(ends, ends[1:], parts, strict=False):
                matrix[:, start:end] = ids, np.arange(end - start)
            out.append((matrix[0].tobytes(), matrix[1].tobytes(), ends.tolist(), int(ends[-1]),
                        [doc for doc, _, _ in parts], [at for _, at, _ in parts]))
        return pd.DataFrame(out, columns=["input_ids", "position_ids", "cu_seqlens", "n_tokens", "doc_ids", "doc_starts"])

    def per_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=shared.value, special_tokens={}).encode_ordinary
        pieces, held = [], 0
        for batch in batches:
            for doc_id, text in batch.itertuples(index=False):
                ids = np.array(encode(text), kind)
                doc_id = None if pd.isna(doc_id) else int(doc_id)
                for at in range(0, len(ids), length):
                    pieces.append((doc_id, at, ids[at:at + length]))
                held += len(ids)
                if held >= BUFFER_TOKENS:
                    yield rows(pieces)
                    pieces, held = [], 0
        yield rows(pieces)

    return docs.select(F.col("doc_id").cast("long"), whole_text().alias("text")).mapInPandas(per_task, PACKED)
