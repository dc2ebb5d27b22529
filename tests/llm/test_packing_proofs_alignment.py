"""Sequence packing, table proofs and token alignment against plain versions on small made-up rows."""

from __future__ import annotations

import base64
import hashlib
import os
from collections import Counter
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tasalab.llm import merkle_manifest, sequence_packing, token_alignment

FOLDER = Path(os.environ["TOKENIZER_DIR"])
TEXTS = ["The cat sat on the mat.", "Ünïcode, DON'T stop — naïve café 12345", "", None, "The cat sat on the mat.", " spaced   out\n\ttext ",
         "<|endoftext|> is plain? İstanbul ΣΑΣ", "word " * 900, "日本語のテキスト 🙂", "=-=-=-=-=-=-" * 40, "x" * 3000, "▁ lower"]


def _docs(spark, texts=TEXTS):
    rows = [(i if i != 4 else None, text, "clash") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, length string")


@pytest.fixture(scope="module")
def packed(spark):
    definition = (FOLDER / "word_bpe_49k.json").read_text(encoding="utf-8")
    return sequence_packing.pack(_docs(spark).repartition(3), definition, length=256).collect()


def test_pieces_hold_every_token_once(packed):
    tokenizer = Tokenizer.from_file(str(FOLDER / "word_bpe_49k.json"))
    found: dict = {}
    for row in sorted(packed, key=lambda row: row["start"]):
        found.setdefault(row["doc_id"], []).extend(np.frombuffer(row["input_ids"], "<u4").tolist())
        assert row["start"] == 256 * row["piece"] and row["length"] == len(row["input_ids"]) // 4
    assert found == {i if i != 4 else None: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1] for i, text in enumerate(TEXTS)}


def test_sequences_have_no_gaps_and_are_few(packed):
    sequences: dict = {}
    for row in packed:
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for parts in sequences.values():
        ends = np.cumsum([0] + [length for _, length in sorted(parts)])
        assert [offset for offset, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= 256
    assert len(sequences) <= -(-sum(row["length"] for row in packed) // 256) + 1


@pytest.mark.parametrize("seed", range(6))
def test_packing_covers_all_lengths_in_nearly_the_least_sequences(seed):
    random = np.random.default_rng(seed)
    lengths = np.minimum(512, random.lognormal(4, 1, 3000).astype(int) + 1)
    counts = np.bincount(lengths, minlength=513)
    rows = sequence_packing.packing(counts)
    held = Counter()
    for contents, times in rows:
        assert sum(size * many for size, many in contents) <= 512
        held.update({size: many * times for size, many in contents})
    assert held == Counter(lengths.tolist())
    assert sum(times for _, times in rows) <= 1.005 * lengths.sum() / 512 + 1


def test_packing_finds_the_best_thirds():
    counts = np.zeros(4097, np.int64)
    counts[[1366, 1365, 1364]] = 300  # one of each fills a sequence, three alike don't
    assert sum(times for _, times in sequence_packing.packing(counts)) <= 301


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _tree(leaves):
    """Root of a plain tree with eight children a node, and the siblings (left, right) of each leaf on the way up."""
    paths, place, nodes = [[] for _ in leaves], list(range(len(leaves))), list(leaves)
    while len(nodes) > 1:
        for i, at in enumerate(place):
            run = nodes[at // 8 * 8:at // 8 * 8 + 8]
            paths[i].append((run[:at % 8], run[at % 8 + 1:]))
            place[i] = at // 8
        nodes = [_hash(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], paths


def test_proofs_match_a_plain_tree(spark):
    groups = {None: 1, "a": 8, "b": 9, "c": 75, "é": 600}
    rows = [(i, group, f"text {i % 50}") for group, size in groups.items() for i in range(size)] + [(None, "c", None), (3, "a", "text 3")]
    digest = merkle_manifest.row_digest(F.col("id"), F.col("text"))
    docs = spark.createDataFrame(rows, "id long, part string, text string").repartition(5)
    made = merkle_manifest.manifest(docs, digest, "part", ["id"], [F.col("id"), F.col("part")])
    got = Counter((r["id"], r["part"], r["leaf"], r["subroot"], r["root"], r["proof"], r["folded"]) for r in made.select(
        "row.*", "leaf", "subroot", "root", merkle_manifest.proof(F.col("path")).alias("proof"),
        merkle_manifest.folded(F.col("leaf"), F.col("path")).alias("folded")).collect())

    def leaf(i, text):
        return _hash(*["-" if value is None else f"{len(str(value).encode())}:{value}" for value in (i, text)])

    trees = {}
    for group in groups:
        leaves = sorted(((i is not None, i or 0, leaf(i, text), i) for i, part, text in rows if part == group), key=lambda r: r[:3])
        trees[group] = (leaves, *_tree([row[2] for row in leaves]))
    root, above = _tree([subroot for _, subroot, _ in trees.values()])
    want = Counter()
    for (group, (leaves, subroot, paths)), top in zip(trees.items(), above, strict=True):
        for (_, _, own, i), path in zip(leaves, paths, strict=True):
            want[i, group, own, subroot, root, _hash(*[h for left, right in path + top for h in left + right]), root] += 1
    assert got == want


def test_manifest_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "id long, part string")
    assert merkle_manifest.manifest(docs, merkle_manifest.row_digest(F.col("id")), "part", ["id"], [F.col("id")]).count() == 0


def _plain_alignment(text):
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, (FOLDER / "byte_bpe_50k.tiktoken").read_bytes().splitlines())}
    names = {rank: token for token, rank in table.items()}
    first = Tokenizer.from_file(str(FOLDER / "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=str(FOLDER / "piece_bpe_32k.model"))
    a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
    bytes_b = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
               for i in b]
    whole = (" " + text).encode()
    if not text or b"".join(names[i] for i in a) != whole or b"".join(bytes_b) != whole:
        return None
    ends_a, ends_b = np.cumsum([len(names[i]) for i in a]).tolist(), np.cumsum(list(map(len, bytes_b))).tolist()
    groups, start = [], 0
    for end in sorted(set(ends_a) & set(ends_b)):
        groups.append(([i for i, e in zip(a, ends_a, strict=True) if start < e <= end],
                       [i for i, e in zip(b, ends_b, strict=True) if start < e <= end]))
        start = end
    return groups


@pytest.mark.parametrize("common_pairs", [0, 5, 1 << 19])
def test_alignment_matches_a_plain_version(spark, common_pairs):
    ranks, model = (FOLDER / "byte_bpe_50k.tiktoken").read_bytes(), (FOLDER / "piece_bpe_32k.model").read_bytes()
    aligned = token_alignment.align(_docs(spark), ranks, model).select(F.coalesce("doc_id", F.lit(4)).alias("doc_id"), "aligned.*").cache()
    got = {row["doc_id"]: row for row in token_alignment.with_link_counts(aligned, token_alignment.pair_counts(aligned), common_pairs).collect()}
    groups = {i: _plain_alignment(text or "") for i, text in enumerate(TEXTS)}
    links = {i: Counter((a, b) for group in found or [] for a in group[0] for b in group[1]) for i, found in groups.items()}
    counts = Counter(pair for found in links.values() for pair in found)
    highest: dict = {}
    for (a, _), n in counts.items():
        highest[a] = max(n, highest.get(a, 0))
    for i, found in groups.items():
        row = got[i]
        written = None if found is None else ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in found)
        assert (row["groups"], row["n_groups"], row["n_links"]) == (written, len(found or []), sum(links[i].values()))
        assert row["count_sum"] == sum(times * counts[pair] for pair, times in links[i].items())
        assert row["n_best"] == sum(times for pair, times in links[i].items() if counts[pair] == highest[pair[0]])
    aligned.unpersist()


def test_large_groups_are_counted_by_distinct_tokens(monkeypatch):
    random = np.random.default_rng(3)
    a, b = random.integers(0, 9, 300), random.integers(0, 9, 280)
    ends = np.array([100, 101, 300]), np.array([90, 91, 280])
    plain = token_alignment._linked(a, b, *ends)
    monkeypatch.setattr(token_alignment, "LARGE_GROUP", 50)
    counted = token_alignment._linked(a, b, *ends)
    assert all((x == y).all() for x, y in zip(plain, counted, strict=True))


def test_alignments_leave_a_task_a_few_texts_at_a_time():
    aligner = token_alignment.Aligner((FOLDER / "byte_bpe_50k.tiktoken").read_bytes(), (FOLDER / "piece_bpe_32k.model").read_bytes())
    texts = pd.Series([f"{i} harbour lights, " * 200 for i in range(900)])
    sizes = [frame["groups"].str.len().sum() for frame in token_alignment._align_batch(texts, aligner)]
    assert len(sizes) > 1 and max(sizes) < sum(sizes) / 2


def test_pairs_are_looked_up_a_few_rows_at_a_time(monkeypatch):
    monkeypatch.setattr(token_alignment, "LOOKED_UP", 4)
    pairs = pd.Series([np.array(row, np.int64) for row in ([1, 5], [], [2, 5, 9], [5], [1, 2, 3, 4, 5, 6])])
    known, n, best = np.array([1, 5]), np.array([10, 3]), np.array([True, False])
    frames = list(token_alignment._look_up(pairs, pairs.map(np.ones_like), known, n, best))
    found = pd.concat(frames)
    assert len(frames) > 1 and max(map(len, frames)) < len(pairs)
    assert (found["count_sum"].tolist(), found["n_best"].tolist()) == ([13, 0, 3, 3, 13], [1, 0, 0, 0, 1])
    assert [row.tolist() for row in found["rare"]] == [[], [], [2, 9], [], [2, 3, 4, 6]]
