"""Text operators against brute force, round trips and odd rows. All texts are made up for the tests."""

from __future__ import annotations

import random
import time
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from brickwise.llm import chat_format, personal_data
from brickwise.llm.components import components
from brickwise.llm.decontaminate import benchmark_copies
from brickwise.llm.html_text import extract_text, page_text
from brickwise.llm.jaccard_join import near_duplicates
from brickwise.llm.language_mixture import identify, train
from brickwise.llm.line_templates import without_recurring_lines
from brickwise.llm.pieces import encode_documents
from brickwise.llm.repeated_passages import without_repeats
from brickwise.llm.top_k import top_k
from brickwise.session import checkpoint_root

WORDS = [a + b for a in ("ka", "lo", "mi", "nu", "pe", "ri", "so", "tu") for b in ("ba", "den", "fi", "gor", "hul", "jam")]


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


def documents(spark, texts):
    """Rows numbered from 0, with columns whose names the operators use inside."""
    rows = [(i, t, i, "x", [i], "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, key long, grp string, starts array<int>, lang_pred string")


ODD = [None, "", " \n\t", "one", "one", "x" * 70_000, "\n".join(["same line here again"] * 300), "é漢 ▁ \u00a0 <|end|>", "the end"]


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(1)
    texts = [prose(rng, rng.randint(1, 60)) for _ in range(60)]
    for base in texts[:12]:
        for _ in range(5):
            words = base.split()
            words[rng.randrange(len(words))] = rng.choice(WORDS).upper()
            texts.append(" ".join(words))
    texts += ODD

    def grams(text):
        w = (text or "").encode().lower().split()
        return {tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if w else set()

    sets, least = [grams(t) for t in texts], list(range(len(texts)))
    linked = [
        (i, j) for i in range(len(texts)) for j in range(i) if sets[i] and 100 * len(sets[i] & sets[j]) >= 70 * len(sets[i] | sets[j])
    ]
    for _ in texts:
        for i, j in linked:
            least[i] = least[j] = min(least[i], least[j])
    got = near_duplicates(documents(spark, texts), size=3, percent=70).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == {(i, len(s), c) for i, (s, c) in enumerate(zip(sets, least))}


def test_components_of_a_long_chain(spark):
    edges = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {(r.node, r.component) for r in components(edges).collect()} == {(i, 0) for i in range(201)}


def test_repeated_passages_match_brute_force(spark):
    rng = random.Random(2)
    shared = [prose(rng, 15) for _ in range(3)]
    texts = [" ".join([prose(rng, rng.randint(0, 9)), rng.choice(shared), prose(rng, rng.randint(0, 9))]) for _ in range(40)]
    texts += [texts[3], texts[3], *ODD]
    seen, expected = {}, set()
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        covered = [False] * len(words)
        for p in range(len(words) - 9):
            if seen.setdefault(tuple(words[p : p + 10]), i) < i:
                covered[p : p + 10] = [True] * 10
        kept = [w for w, c in zip(words, covered) if not c]
        expected.add((i, len(words), len(words) - len(kept), b" ".join(kept).decode()))
    assert {tuple(r) for r in without_repeats(documents(spark, texts), length=10).collect()} == expected


def test_edited_benchmark_items_are_found(spark):
    rng = random.Random(3)
    items = [prose(rng, 30) for _ in range(5)] + [None, "", "too short"]
    words = items[1].upper().split()
    words[9] = "changed"
    del words[20]
    texts = [prose(rng, 80), prose(rng, 40) + " " + items[0] + ".", prose(rng, 20) + " " + " ".join(words), *ODD]
    bench = spark.createDataFrame([(i, t) for i, t in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.similarity for r in benchmark_copies(documents(spark, texts), bench).collect()}
    assert found.keys() == {(1, 0), (2, 1)}
    assert found[1, 0] == 1.0 and 0.7 < found[2, 1] < 1.0


def test_copies_with_every_sixth_word_replaced_are_found(spark):
    rng = random.Random(12)
    items = [prose(rng, 30) for _ in range(20)]
    texts = [" ".join(f"new{i}x{n}" if n % 6 == 5 else w for n, w in enumerate(t.split())) for i, t in enumerate(items)]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = benchmark_copies(documents(spark, texts), bench).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in range(20)}


def test_a_text_in_six_languages_names_them_all(spark):
    rng = random.Random(13)
    sides = {f"l{i}": WORDS[8 * i : 8 * i + 8] for i in range(6)}
    say = lambda lang, n: " ".join(rng.choice(sides[lang]) for _ in range(n))
    labelled = spark.createDataFrame([(say(x, 60), x) for x in [*sides] * 10], "text string, lang string")
    (got,) = identify(documents(spark, [" ".join(say(x, 60) for x in sides)]), train(labelled)).collect()
    assert sorted(got.languages) == sorted(sides)


def test_languages_and_mixtures(spark):
    rng = random.Random(4)
    sides = {"aa": WORDS[:24], "bb": WORDS[24:]}
    say = lambda lang, n: " ".join(rng.choice(sides[lang]) for _ in range(n))
    labelled = spark.createDataFrame([(say(x, 40), x) for x in ("aa", "bb") * 20], "text string, lang string")
    texts = [say("aa", 30), say("bb", 30), say("aa", 60) + " " + say("bb", 30), None, "12 !?", ""]
    got = identify(documents(spark, texts), train(labelled)).orderBy("doc_id").collect()
    assert [r.lang_pred for r in got] == ["aa", "bb", "aa", "und", "und", "und"]
    assert got[2].languages == ["aa", "bb"] and abs(got[2].score - 2 / 3) < 0.1
    assert [r.score for r in got[3:]] == [0, 0, 0]


def test_pieces_restore_every_text(spark):
    got = encode_documents(documents(spark, ODD)).orderBy("doc_id").collect()
    assert all(r.restored for r in got) and got[0].token_ids is None and got[1].token_ids == []


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    vectors = rng.integers(-3, 4, (90, 6))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(200, None), (300, [1, None]), (None, [1]), (7, vectors[7].tolist())]
    got = top_k(spark.createDataFrame(rows, "id long, vector array<long>"), F.col("id") % 10 == 0, 4).collect()
    scores = vectors @ vectors.T
    expected = {
        (q, n, i, int(scores[q, i]))
        for q in range(0, 90, 10)
        for n, i in enumerate(sorted((i for i in range(90) if i != q), key=lambda i: (-scores[q, i], i))[:4], 1)
    }
    assert {tuple(r) for r in got} == expected


@pytest.mark.parametrize(
    "page, text",
    [
        (None, ""),
        ("a<p>b<p>c<br>d", "a\n\nb\n\nc\nd"),
        ("<ul><li>a<li>b<ol><li>c</ol></ul>", "- a\n- b\n  1. c"),
        ("<table><tr><th>A<th>B<tr><td>long<td>x &amp; y</table>", "A     B\nlong  x & y"),
        ("x<div hidden>no<div>no</div></div><p style='display: none'>no</p><script>'</p>'</script>y", "xy"),
        ("<pre>a\n  b</pre>1 < 2 </div> <b", "a\n  b\n\n1 < 2 <b"),
        ("<div>" * 3000 + "deep", "deep"),
        ("<p hidden>a<p>b", "b"),
        ("<ul><li hidden>a<li>b</ul>c", "- b\n\nc"),
        ("<html><head><title>t</title><h1>a</h1>b", "a\n\nb"),
        ("<p>a<template><p>b</p></template>c", "ac"),
        ("<pre><span>def</span> f(<b>x</b>):\n\n    pass</pre>", "def f(x):\n\n    pass"),
        ("a<br><br>b<br>c", "a\n\nb\nc"),
        ("<table><tr><td colspan=2>a<td>b<tr><td>1<td>2<td>3</table>", "a     b\n1  2  3"),
        ("<ol start='4'><li>a<li>b</ol>", "4. a\n5. b"),
        ("a<!-- b > c", "a"),
        ("a<!-- x --> b <!-- c", "a b"),
    ],
)
def test_pages_read_as_shown(page, text):
    assert page_text(page) == text


@pytest.mark.parametrize("piece", ["<a ", "<!", '<a "', "</p "])
def test_a_megabyte_of_broken_markup_takes_seconds(piece):
    begun = time.monotonic()
    page_text(piece * (1_000_000 // len(piece)))
    assert time.monotonic() - begun < 10


def test_a_long_conversation_keeps_every_turn(spark):
    side = F.when(F.col("id") % 2 == 0, "user").otherwise("assistant")
    turns = spark.range(12_000).select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"), side.alias("role"), F.repeat(F.lit("so it is "), F.lit(20)).alias("text"))
    (got,) = chat_format.conversation_digests(turns).collect()
    assert (got.n_turns, got.loss_chars) == (12_000, 6_000 * 180)


def test_short_texts_that_share_a_phrase_stay_apart(spark):
    texts = [f"all rights reserved by {a} {b}" for a in WORDS for b in WORDS]
    got = near_duplicates(documents(spark, texts + texts[:9]), size=4, percent=85).collect()
    assert all(r.component_id == r.doc_id % len(texts) for r in got)


def test_conversations_can_be_read_back(spark):
    rng = random.Random(6)
    rows = [(1, 0, "system", "be brief")] + [(1, i, ("assistant", "user")[i % 2], prose(rng, 50)) for i in range(1, 12)]
    rows += [(2, 0, "user", None), (2, 1, "assistant", "\\<|end|>\n<\\| |\\> <|>"), (3, 0, None, "x" * 5000), (3, 0, None, "x" * 5000)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat_format.format_conversations(turns, budget=200, history=60)
    assert windows.where("conv_id = 1").count() > 2
    assert windows.where("conv_id = 1").where(~F.startswith("text", F.lit("<|system|>"))).count() == 0
    for r in chat_format.read_back(windows).collect():
        own = [(role or "", text or "") for c, _, role, text in rows if c == r.conv_id]
        assert [tuple(t) for t in r.turns] == own
        assert r.learned == [text for role, text in own if role == "assistant"]


def test_personal_data_formats_and_judged_spans(spark):
    texts = [
        "mail a.b@c.de, x@y or q@r.st@u.vw", "10.0.0.255 and 10.0.0.256 and 1.2.3.4.5", "card 4111 1111 1111 1111 not 4111 1111 1111 1112",
        "+49 (30) 1234567 and +1 2", "1 " * 30_000, *ODD,
    ]
    found = personal_data.personal_data(documents(spark, texts), None).orderBy("doc_id").collect()
    assert [[s.value for s in found[i][k]] for i, k in enumerate(personal_data.KINDS[:4])] == [
        ["a.b@c.de", "q@r.st"], ["10.0.0.255", "1.2.3.4"], ["4111 1111 1111 1111"], ["+49 (30) 1234567"],
    ]
    rng = random.Random(7)
    # Most numbers after "call" begin with a plus sign; the judge should also take the few that do not.
    calls = [f"{prose(rng, 5)} call: {'+' if i % 40 else ''}49 30 {rng.randint(10**6, 10**7 - 1)}" for i in range(600)]
    docs = documents(spark, calls)
    judge = personal_data.train_judge(docs, precision=0.9)
    assert judge is not None
    listed = personal_data.span_list(personal_data.personal_data(docs, judge)).collect()
    assert Counter(r.n_phone for r in listed) == {1: 585, 0: 15}


def test_judge_learns_from_every_document(spark):
    # Made-up numbers, all in documents whose ids have the same remainder under a hash.
    called = F.concat(F.when(F.col("doc_id") % 3 == 0, "total 49 30 ").otherwise("call: +49 30 "), (F.col("doc_id") + 10**6).cast("string"))
    rare = (F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 1) & (F.col("doc_id") < 600)
    docs = spark.range(20_050).withColumnRenamed("id", "doc_id").withColumn("text", F.when(rare, called).otherwise("nothing here"))
    assert personal_data.train_judge(docs) is not None


def test_recurring_lines_go_and_copied_documents_stay(spark):
    rng = random.Random(8)
    notice = "Printed by order {} of the town office"
    texts = ["\n".join([prose(rng, 9), notice.format(i), prose(rng, 9)]) for i in range(20)]
    copy = "\n".join(prose(rng, 9) for _ in range(4))
    got = without_recurring_lines(documents(spark, texts + [copy] * 20 + ODD)).orderBy("doc_id").collect()
    assert all(r.n_dropped == 1 and "town office" not in r.text and r.text.count("\n") == 1 for r in got[:20])
    assert all(r.text == copy for r in got[20:40])
    assert [r.text for r in got[40:]] == ODD


def test_near_copies_keep_their_lines(spark):
    rng = random.Random(9)
    texts = []
    for size in (3, 1):
        base = [prose(rng, 30).split() for _ in range(size)]
        for i in range(12):
            lines = [list(line) for line in base]
            lines[i % size][5 + i] = f"edit{WORDS[i]}"
            texts.append("\n".join(map(" ".join, lines)))
    got = without_recurring_lines(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in got] == texts


def test_lines_are_not_stored_a_second_time(spark):
    """Lines that nothing else resembles leave little behind in the shared folder."""
    rng = random.Random(8)
    texts = ["\n".join(" ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=9)) for _ in range(12)) for _ in range(20)) for _ in range(60)]
    folder = Path(checkpoint_root(spark).removeprefix("file:"))

    def size() -> int:
        return sum(f.stat().st_size for f in folder.rglob("*") if f.is_file())

    before = size()
    without_recurring_lines(documents(spark, texts)).collect()
    assert size() - before < sum(map(len, texts)) / 4


def test_every_line_of_a_recurring_block_goes(spark):
    rng = random.Random(10)
    footer = "\n".join(prose(rng, 6) for _ in range(4))
    bodies = [prose(rng, 60) for _ in range(5)]
    got = without_recurring_lines(documents(spark, [f"{b}\n{footer}" for b in bodies])).orderBy("doc_id").collect()
    assert [r.text for r in got] == bodies


def test_lines_with_varying_words_side_by_side_go(spark):
    rng = random.Random(11)
    bodies = [prose(rng, 40) for _ in range(12)]
    texts = [f"{b}\nPosted in the forum by {WORDS[i]} {WORDS[-i - 1]}" for i, b in enumerate(bodies)]
    got = without_recurring_lines(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in got] == bodies


def test_corpus_rows_without_an_id_or_label_stay_and_repeats_go(spark):
    rng = random.Random(14)
    a, b, c = (prose(rng, 30) for _ in range(3))
    for lang in (None, "aa"):
        rows = [(None, a, lang), (1, b, lang), (1, b, lang), (1, c, lang), (2, "12 !?", lang)]
        docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
        kept = corpus_pipeline.keep_originals(spark, corpus_pipeline.keep_languages(spark, docs, ""), "")
        assert sorted(r.text for r in kept.collect()) == sorted([a, b, c])
    assert [r.lang_pred for r in identify(docs, train(docs.where("false"))).collect()] == ["und"] * 5


def test_corpus_stages_keep_columns_of_any_name_and_drop_unknown_languages(spark):
    rng = random.Random(15)
    notice = "Printed by the town office on paper"
    bodies = [prose(rng, 60) for _ in range(8)]
    rows = [(i, f"{b}\n{notice}", "aa", None, 7, "z", i) for i, b in enumerate(bodies)]
    rows.append((8, "Щ漢字 " * 60, None, None, 7, "z", 8))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, row_key int, n_lines int, n_dropped string, _doc int")
    kept = corpus_pipeline.keep_languages(spark, docs, "")
    for stage in (corpus_pipeline.drop_boilerplate, corpus_pipeline.keep_originals):
        kept = stage(spark, kept, "")
    got = sorted(kept.select(docs.columns).collect())
    assert [tuple(r) for r in got] == [(i, b, "aa", None, 7, "z", i) for i, b in enumerate(bodies)]


def test_empty_tables(spark):
    docs = documents(spark, ["x"]).where("false")
    bench = docs.select(F.col("doc_id").alias("item_id"), "text")
    results = [
        near_duplicates(docs), without_repeats(docs), benchmark_copies(docs, bench), encode_documents(docs), without_recurring_lines(docs),
        identify(docs, train(docs.withColumn("lang", F.lit("a")))), extract_text(docs.select(F.col("doc_id").alias("page_id"), F.col("text").alias("html"))),
        personal_data.personal_data(docs, personal_data.train_judge(docs)),
        top_k(docs.select(F.col("doc_id").alias("id"), F.array("doc_id").alias("vector")), F.lit(True)),
    ]
    assert [r.count() for r in results] == [0] * len(results)
