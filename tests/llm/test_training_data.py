"""The training-data operators against brute force and round trips, on small rows that include odd ones.

All texts here are made up for the tests, personal data and insults included.
"""

from __future__ import annotations

import random
import re
import time

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from tasalab.llm import (byte_bpe, components, decontamination, html_text, pii, quality, repeated_passages, simhash,
                         token_packing, toxicity, vector_search)
from tasalab.llm.common import vocabulary_path

SYLLABLES = "ka lo mi ren tu sa vo pel dor gin nar bes".split()


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    out = ["".join(draw.choices(SYLLABLES, k=draw.randint(1, 3))) for _ in range(words)]
    return " ".join(word + "." if i % 9 == 8 else word for i, word in enumerate(out))


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.load_ranks(vocabulary_path())


@pytest.fixture(scope="module")
def odd(spark):
    """NULL, empty, very long and repeated texts, with extra columns whose names the operators use too."""
    texts = [None, "", " \n\t ", "word", "a" * 3000, prose(1, 300), prose(1, 300), "tête-à-tête 日本 🙂  x", "0123456789" * 40]
    rows = [(i, text, "mine", i) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[5]], "doc_id long, text string, score string, spans int")


def test_bpe_equals_tiktoken_and_comes_back(odd, ranks):
    known = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = byte_bpe.decode(byte_bpe.encode(odd, ranks), ranks).collect()
    assert len(rows) == odd.count()
    for row in rows:
        assert row["token_ids"] == known.encode_ordinary(row["text"] or "")
        assert bytes(row["decoded"]) == (row["text"] or "").encode()
        assert row["score"] == "mine"
    assert byte_bpe.encode(odd.limit(0), ranks).isEmpty()


def test_packed_rows_hold_every_token_once(odd, ranks):
    known = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    found: dict[int, dict[int, list[int]]] = {}
    docs = odd.dropDuplicates(["doc_id"])
    for row in token_packing.pack(docs, ranks, length=64).collect():
        ids, places = (np.frombuffer(row[c], "<u2") for c in ("input_ids", "position_ids"))
        assert len(ids) == 64 and set(ids[row["n_tokens"]:]) <= {len(ranks)}
        for doc, at, start, end in zip(row["doc_ids"], row["doc_starts"], row["cu_seqlens"], row["cu_seqlens"][1:], strict=False):
            assert places[start:end].tolist() == list(range(end - start))
            found.setdefault(doc, {})[at] = ids[start:end].tolist()
    for row in docs.collect():
        parts = found.get(row["doc_id"], {})
        assert sum((parts[at] for at in sorted(parts)), []) == known.encode_ordinary(row["text"] or "")


def test_fingerprint_and_groups_equal_brute_force(spark, odd):
    text = "One two\tTHREE four"
    hashes = [xxhash.xxh64_intdigest(gram, 42) for gram in (b"one two three", b"two three four")]
    assert simhash.fingerprint(text) & (1 << 64) - 1 == hashes[0] & hashes[1]
    assert simhash.fingerprint(" \n") == 0
    near = [(100 + i, prose(2, 400) + f" end{i % 7}", "x", 0) for i in range(30)]
    docs = odd.union(spark.createDataFrame(near, odd.schema))
    rows = simhash.near_duplicates(docs).collect()
    group = {row["doc_id"]: row["doc_id"] for row in rows}
    for _ in rows:
        for a in rows:
            for b in rows:
                if ((a["fingerprint"] ^ b["fingerprint"]) & (1 << 64) - 1).bit_count() <= 3:
                    group[a["doc_id"]] = min(group[a["doc_id"]], group[b["doc_id"]])
        if all(group[row["doc_id"]] == row["component_id"] for row in rows):
            break
    assert {row["doc_id"]: row["component_id"] for row in rows} == group
    assert simhash.near_duplicates(odd.limit(0)).isEmpty()


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    a, b, c, d = (prose(seed, 200) for seed in (21, 22, 23, 24))
    rows = [(1, a), (1, a), (2, a), (3, b), (4, b), (4, c), (None, c), (None, d), (None, d), (5, None), (6, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(row) for row in simhash.keep_first(docs).collect()]
    assert sorted(kept, key=str) == sorted([(1, a), (3, b), (4, c), (None, d), (5, None)], key=str)
    assert simhash.keep_first(docs.limit(0)).isEmpty()


def test_large_tiles_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 8)
    classes = spark.createDataFrame([(int(i ^ (i >> 1)), i) for i in range(100)], "fingerprint long, first long")
    found = components.connected_components(simhash.close_pairs(classes)).collect()
    assert {row["component"] for row in found} == {0} and len(found) == 100


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 200), (3, 2)]
    rows = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {row["id"]: row["component"] for row in rows} == \
        {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 140)}, 200: 200}


def test_benchmark_items_are_found_copied_and_reworded(spark, odd):
    items = [(i, prose(50 + i, 30)) for i in range(20)] + [(90, None), (91, "")]
    words = items[3][1].split()
    reworded = " ".join("other" if i % 6 == 1 and i < 18 else word for i, word in enumerate(words))
    leaks = [(500, prose(3, 200) + " " + items[4][1].upper() + "!! " + prose(4, 90), "x", 0), (501, reworded, "x", 0)]
    clean = [(600 + i, prose(900 + i, 250), "x", 0) for i in range(20)]
    docs = odd.union(spark.createDataFrame(leaks + clean, odd.schema))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = decontamination.with_matches(docs, benchmark).where(F.size("matches") > 0).collect()
    assert {row["doc_id"]: [m["item_id"] for m in row["matches"]] for row in rows} == {500: [4], 501: [3]}
    assert decontamination.keep_clean(docs, benchmark).count() == docs.count() - 2
    assert decontamination.keep_clean(docs, benchmark.limit(0)).count() == docs.count()


def test_benchmark_items_in_many_documents_are_found(spark):
    items = [(i, prose(50 + i, 30)) for i in range(20)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = [(i, f"{prose(300 + i, 70)} {items[5][1] if i % 3 == 0 else ''} {prose(700 + i, 70)}") for i in range(90)]
    for docs in (rows, rows[:1]):
        found = decontamination.with_matches(spark.createDataFrame(docs, "doc_id long, text string"), benchmark)
        assert {row["doc_id"] for row in found.where("matches.item_id = array(5L)").collect()} == {i for i, _ in docs if i % 3 == 0}
        assert found.where("size(matches) > 0 AND doc_id % 3 > 0").isEmpty()


def test_reworded_items_without_a_long_last_sentence_are_found(spark):
    texts = {1: f"{prose(41, 26).replace('.', '')}. Kamiren.", 2: prose(42, 30).replace(".", ""), 3: prose(43, 30).replace(".", "")}
    benchmark = spark.createDataFrame([(i, text, "sa vo" if i == 3 else None) for i, text in texts.items()],
                                      "item_id long, text string, answer string")
    reworded = {i: " ".join("other" if j % 4 == 1 else word for j, word in enumerate(text.split())) for i, text in texts.items()}
    rows = [(1, reworded[1]), (2, reworded[2]), (3, f"{reworded[3]} sa vo"), (4, f"{reworded[3]} vo sa")]
    found = decontamination.with_matches(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert {row["doc_id"]: [m["item_id"] for m in row["matches"]] for row in found} == {1: [1], 2: [2], 3: [3], 4: []}


def test_every_copy_is_found_with_thousands_of_items(spark):
    def common(seed: int, words: int) -> str:
        draw = random.Random(seed)
        return " ".join(f"w{int(3000 * draw.random() ** 3)}" for _ in range(words))

    items = [(i, common(i, 12 + i % 50)) for i in range(4000)]
    rows = [(i, f"{common(-i - 1, 40 + i % 32)} {text} {common(-i - 9000, 60)}") for i, text in items[::4]]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(8)
    found = decontamination.with_matches(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert found.where("exists(matches, m -> m.item_id = doc_id)").count() == len(rows)


def test_exact_formats_of_personal_data():
    text = "a@b.c, x.y+1@mail.example.com 300.1.1.1 10.0.0.255, 4111 1111 1111 1111, 4111111111111112; +1 (017) 555-7713 +12"
    assert [(kind, text[start:end]) for kind, start, end in pii.exact_spans(text)] == [
        ("email", "a@b.c"), ("email", "x.y+1@mail.example.com"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"),
        ("phone", "+1 (017) 555-7713")]
    assert pii.exact_spans("1" * 9000 + "." + "a" * 9000 + "@") == []


def test_personal_data_is_redacted(spark, odd):
    rows = [(i, f"{prose(i, 20)} token = \"{xxhash.xxh3_128_hexdigest(str(i))}\" and v{i}.2", "x", 0) for i in range(40)]
    rows.append((99, f"{prose(9, 5)} {xxhash.xxh3_128_hexdigest('new')} to me@mail.example.com", "x", 0))
    docs = odd.union(spark.createDataFrame(rows, odd.schema))
    model = pii.fit(docs.where("doc_id <> 99"))  # document 99 has a code that no naming word confirms
    out = {row["doc_id"]: row for row in pii.redacted(docs, model).where("doc_id = 99 OR text IS NULL").collect()}
    assert out[99]["text"].endswith("[SECRET] to [EMAIL]") and out[0]["text"] is None
    assert pii.redacted(odd.limit(0), pii.fit(odd.limit(0))).isEmpty()


def test_classifiers_tell_held_out_texts_apart(spark, odd):
    junk = [(1000 + i, " ".join(f"{word}###" for word in prose(i, 60).split()), "x", 0) for i in range(150)]
    good = [(2000 + i, prose(5000 + i, 60), "x", 0) for i in range(150)]
    rude = [(3000 + i, f"{prose(7000 + i, 40)} you zorgling{SYLLABLES[i % 9]}. {prose(i, 9)}", "x", 0) for i in range(150)]
    docs = odd.union(spark.createDataFrame(junk + good + rude, odd.schema))
    labels = docs.where("doc_id >= 1000").select(
        "doc_id", (F.col("doc_id") >= 2000).cast("int").alias("quality"), (F.col("doc_id") >= 3000).cast("int").alias("toxic"))
    known = labels.where("doc_id % 3 <> 1")
    for module, label in ((quality, "quality"), (toxicity, "toxic")):
        scores = module.scored(docs, module.fit(docs, known)).select("doc_id", "score")
        assert scores.count() == docs.count() and scores.where("score IS NULL OR score NOT BETWEEN 0 AND 1").isEmpty()
        held = scores.join(labels.where("doc_id % 3 = 1"), "doc_id")
        assert held.where((F.col("score") >= 0.5).cast("int") != F.col(label)).count() <= 3
        assert module.scored(docs, module.fit(docs, known.limit(0))).where("score IS NULL").isEmpty()


def test_grammar_reads_targets_negations_and_reports():
    lexicon = toxicity.Lexicon({}, {})

    def patterns(text: str) -> set[str]:
        return {name for name, value in zip(toxicity.PATTERNS, lexicon.features(text), strict=False) if value}

    assert patterns("What an idiot.") == {"insult"}
    assert patterns("You are an idiot.") == {"aimed insult"}
    assert patterns("I will hurt you.") == {"threat", "aimed after"}
    assert patterns("That is not stupid.") == {"negated"}
    assert patterns("He said: fine. She called it stupid.") == {"reported"}
    assert patterns("Nothing here.") == set()


def test_repeated_passages_go_and_the_first_stays(spark, odd):
    passage = prose(77, 63)
    rows = [(10, f"{prose(11, 40)}\n{passage}\n{prose(12, 40)}", "x", 0), (11, f"{prose(13, 40)}\n{passage.upper()}\nend", "x", 0),
            (12, prose(14, 90), "x", 0)]
    docs = spark.createDataFrame(rows, odd.schema)
    out = {row["doc_id"]: row for row in repeated_passages.without_repeats(docs).collect()}
    assert out[10]["text"] == rows[0][1] and out[12]["removed"] == []
    (gone,) = out[11]["removed"]
    assert rows[1][1][gone["start"]:gone["end"]].strip() == passage.upper()
    assert out[11]["text"] == rows[1][1][:gone["start"]] + rows[1][1][gone["end"]:]
    whole = repeated_passages.without_repeats(odd)
    assert whole.count() == odd.count() and whole.where("doc_id = 0 AND text IS NULL AND score = 'mine'").count() == 1
    assert repeated_passages.without_repeats(odd.limit(0)).isEmpty()


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK", 64)
    draw = np.random.default_rng(1)
    rows = [(i, draw.normal(size=24).round(1).tolist()) for i in range(300)]
    rows += [(400 + i, rows[20][1]) for i in range(30)]  # ties
    odd_rows = [(500, None), (520, []), (540, [1.0, None] * 12), (560, [float("nan")] * 24), (580, [1.0, 2.0])]
    table = spark.createDataFrame(rows + odd_rows, "vec_id long, embedding array<double>")
    found: dict[int, list] = {}
    for row in vector_search.nearest(table, F.col("vec_id") % 20 == 0, k=7).orderBy("query_id", "rank").collect():
        found.setdefault(row["query_id"], []).append((row["vec_id"], row["score"]))
    ids, x = np.array([row[0] for row in rows]), np.floor(64 * np.array([row[1] for row in rows])).astype(int)
    want = {}
    for i in np.flatnonzero(ids % 20 == 0):
        order = [j for j in np.lexsort((ids, -(x @ x[i]))) if j != i][:7]
        want[ids[i]] = [(ids[j], x[j] @ x[i]) for j in order]
    assert found == want
    assert vector_search.nearest(table.limit(0), F.col("vec_id") % 20 == 0).isEmpty()


def test_search_counts_repeated_rows_once(spark):
    draw = np.random.default_rng(2)
    rows = [(i, draw.normal(size=8).round(1).tolist()) for i in range(60)]
    once = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    many = spark.createDataFrame(rows * 2 + rows[7:8] * 200, once.schema)
    want, found = (sorted(vector_search.nearest(table, F.col("vec_id") % 20 == 0).collect()) for table in (once, many))
    assert len(want) == 60 and found == want
    other = spark.createDataFrame([(7, [float(i)] * 8) for i in range(100, 200)], once.schema)  # one id with many vectors
    found = vector_search.nearest(once.union(other), F.col("vec_id") == 0).collect()
    assert len({row["vec_id"] for row in found}) == 20


def test_main_text_by_what_a_host_has_in_common(spark):
    def page(body: str) -> str:
        return (f"<html><body><nav><a href=/>Home</a></nav><div class='post p{len(body)}'>{body}</div>"
                f"<div class=comments><p>{prose(5, 80)}</p></div><footer>(c)</footer>")

    long, short = f"<h1>T&amp;T</h1><p>{prose(1, 60)}<p>b<br>c <i>d</i>e", "<p>Short."
    aside = f"<section><p>{prose(8, 50)}</p></section>"
    rows = [(i, "http://A.example/x", page(long), "mine") for i in range(5)]
    rows += [(6, "http://a.example/y", page(short) + aside, "mine"), (7, None, None, "mine"), (8, "http://b.example", "", "mine")]
    out = html_text.with_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string"))
    texts = {row["page_id"]: row["text"] for row in out.collect()}
    assert texts == {**{i: f"T&T\n{prose(1, 60)}\nb c de" for i in range(5)}, 6: "Short.", 7: "", 8: ""}


def test_main_text_holds_the_whole_article(spark):
    lead, body, other = prose(31, 12), prose(32, 80), prose(33, 20)
    inner = f"<h1>Title</h1><div class=lead><p>{lead}</div><div class=body><p>{body}</div>"
    pages = [f"<body><nav>Home</nav><article>{inner}</article><div><p>{other}</div>",
             f"<body><main>{inner}<aside>{other}</aside></main><footer>(c)</footer>",
             f"<body><div class=page><div class=post>{inner}</div><section>{other}</section></div>",
             f"<body><div class=page><div class=post>{inner.replace('h1', 'p')}</div></div><section>{other}</section>"]
    rows = [(i, f"http://{i}.example/{j}", page) for i, page in enumerate(pages) for j in range(2)]
    out = html_text.with_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert [row["text"] for row in out] == [f"Title\n{lead}\n{body}"] * 8


def test_layout_classes_do_not_hide_the_article(spark):
    lead, body, other = prose(41, 12), prose(42, 80), prose(43, 150)
    inner = f"<h1>Title</h1><p>{lead}<p>{body}"
    around = "<nav>Home</nav>", f"<div class=sidebar><p>{prose(44, 20)}</div><footer>(c)</footer>"
    thread = f"<div id=comments class=comments-area><article class=comment><p>{other}</article></div>"
    pages = [f"<div class='site no-sidebar'>{around[0]}<article>{inner}</article>{around[1]}</div>",
             f"<div class='content-with-sidebar'>{around[0]}<div class=post>{inner}</div>{around[1]}</div>",
             f"{around[0]}<article><header class='entry-header'><h1>Title</h1></header><p>{lead}<p>{body}</article>{thread}",
             f"<form id=search-form>{around[0]}<main>{inner}{thread}</main>{around[1]}</form>",
             f"<div class='wrap comments-open'><div class=post><div class=post-header><h1>Title</h1></div><p>{lead}<p>{body}</div>{thread}</div>"]
    rows = [(i, f"http://{i}.example/", page) for i, page in enumerate(pages)]
    out = html_text.with_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {row["page_id"]: row["text"] for row in out} == dict.fromkeys(range(5), f"Title\n{lead}\n{body}")


def test_reading_time_grows_with_the_length_of_a_page():
    size = 16_000
    pages = {"<a " * size: "", "<div>" * size + "deep": "deep", "<p>text<a '>'" + "<a '>'" * size + '="': None,
             "<li><ul>" + "<div>" * size + "<li></li>" * size + "end": "end", f"<p>&#{'9' * size};<p>&#{'0' * size}65;": "\ufffd\nA",
             f"<div class='{'a-' * size}'>text": "text", "<!" * size: ""}
    for page, text in pages.items():
        start = time.process_time()
        found = html_text.Page(page).text_at([])
        assert text is None or found == text
        assert time.process_time() - start < 5


def test_main_text_of_no_pages(spark):
    assert html_text.with_main_text(spark.createDataFrame([], "page_id long, url string, html string")).isEmpty()


def test_denied_and_reported_insults_score_below_direct_ones(spark):
    # made-up labels, in which every third toxic text only denies an insult
    said = ["You are a gonzel.", "Such a gonzel wrote this.", "That is not a gonzel."]
    rows = [(i, f"{prose(i, 30)} {said[i // 2 % 3].replace('gonzel', 'gonzel' if i % 2 else 'friend')}", i % 2)
            for i in range(240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    direct, denied, reported, clean = model.score(iter(
        ["You are a gonzel.", "That is not a gonzel.", "She said he is a gonzel, and left.", "A quiet day."]))
    assert direct > 0.5 > clean >= max(denied, reported)


def test_secrets_that_look_alike_are_sampled_one_by_one(spark):
    for length in (16, 19, 24):
        # made-up codes of one format, so that all candidates have the same features
        docs = spark.range(500).select(F.col("id").alias("doc_id"), F.concat(
            F.lit("the token: "), F.substring(F.concat(F.lit("a1"), F.translate(F.sha2(F.col("id").cast("string"), 256), "0123456789", "ghijklmnop")),
                                              1, length)).alias("text"))
        assert "secret" in pii.fit(docs, max_candidates=40).thresholds


def test_personal_data_is_learnt_from_every_document(spark):
    # made-up codes, of which a naming word confirms only one
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.concat(
        F.when(F.col("id") == 1234, "the token: ").otherwise("see "), F.lit("a1"), F.translate(F.substring(F.sha2(F.col("id").cast("string"), 256), 1, 20), "0123456789", "ghijklmnop")).alias("text"))
    assert "secret" in pii.fit(docs, max_candidates=40).thresholds


def test_the_pipeline_redacts_what_one_document_of_many_confirms(spark):
    # made-up codes, of which a naming word confirms only one
    docs = spark.range(25_000).select(F.col("id").alias("doc_id"), F.concat(
        F.when(F.col("id") == 1235, "the token: ").otherwise("see "), F.lit("a1"), F.translate(F.substring(F.sha2(F.col("id").cast("string"), 256), 1, 20), "0123556789", "ghijklmnop")).alias("text"))
    assert corpus_pipeline.redact_personal_data(spark, docs, "").where("doc_id = 1235").first()["text"] == "the token: [SECRET]"


def test_quality_is_learnt_from_every_label(spark):
    docs = spark.range(40_000).select(F.col("id").alias("doc_id"), F.lit("the same few words").alias("text"))
    model = quality.fit(docs, docs.select("doc_id", F.lit(1).alias("quality")))
    held = docs.where(F.pmod(F.xxhash64("doc_id", F.lit("calibrate")), F.lit(5)) == 0).count()
    assert model.level == pytest.approx([(held + 0.5) / (held + 1)] * 2, abs=1e-9)


@pytest.fixture
def no_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # so that joins go as on large tables
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_near_duplicates_go_with_one_shuffle_of_the_texts(spark, no_broadcast):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (2, "a b c"), (None, "d e f")], "doc_id long, text string")
    kept = simhash.keep_first(docs)
    assert sorted(map(tuple, kept.collect()), key=str) == [(1, "a b c"), (None, "d e f")]
    # one for the documents and one for the rows to keep
    assert simhash.keep_first(docs)._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 2


def test_the_quality_model_shuffles_no_texts(spark, no_broadcast, monkeypatch, capsys):
    write, plans = quality.staged, {}

    def explained(df, purpose):
        capsys.readouterr()
        df.explain("formatted")
        plans[purpose] = capsys.readouterr().out
        return write(df, purpose)

    monkeypatch.setattr(quality, "staged", explained)
    docs = spark.range(50).select(F.col("id").alias("doc_id"), F.lit("the same few words").alias("text"))
    quality.fit(spark.createDataFrame(docs.collect(), docs.schema), docs.select("doc_id", F.lit(1).alias("quality")))
    shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plans["quality-rows"])
    assert shuffled and not any("text#" in columns for columns in shuffled)
