"""The conversation trie, n-gram scores and the filter audit against brute force. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from brickwise.llm import ngram_model, packing, prefix_trie
from brickwise.llm.filter_audit import counters, order_effects, start_counting

WORD = r"[^\x20\x09-\x0D]+"


# ---------------------------------------------------------------- conversation trie


def brute_trie(turns, silent=()):
    talks = {c: [] for c in silent}
    for conv, turn, role, text in turns:
        if conv is not None:
            talks.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: [t[2:] for t in sorted(talk)] for c, talk in talks.items()}
    members = defaultdict(list)
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members[tuple(path[:depth])].append(conv)
    children, leaves, saved = Counter(n[:-1] for n in members if n), Counter(), Counter()
    for node, convs in members.items():
        repeated = (len(convs) - 1) * len(re.findall(WORD, node[-1][1])) if node else 0
        for depth in range(len(node) + 1):
            saved[node[:depth]] += repeated
            leaves[node[:depth]] += not children[node]
    rows = set()
    for node, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(paths[c]) == len(node))
        above = min(members[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.add((min(convs), len(node), above, len(convs), children[node], leaves[node], saved[node], digest))
    return rows


def trie_rows(spark, turns, silent=()):
    df = spark.createDataFrame([(*t, 0, "x") for t in turns], "conv_id long, turn long, role string, text string, depth int, a string")
    others = spark.createDataFrame([(c,) for c in silent], "conv_id long") if silent else None
    rows = [tuple(r) for r in prefix_trie.prefix_trie(df, others).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("cells", [prefix_trie.MOST_CELLS, 512])
def test_trie_matches_brute_force(spark, monkeypatch, cells):
    """Also with a sketch far too small to tell prefixes apart."""
    monkeypatch.setattr(prefix_trie, "MOST_CELLS", cells)
    rng = random.Random(5)
    turns = []
    for conv in range(-3, 60):
        for turn in range(rng.randint(1, 6)):
            turns.append((conv, turn, "user" if turn % 2 == 0 else "assistant", " ".join(rng.choices("ab", k=rng.randint(0, 2)))))
    # Copies of one conversation, a null turn, nulls, and no conv_id.
    turns += [(c, t, "user", "the same  words") for c in range(100, 140) for t in range(3)]
    turns += [(200, None, None, None), (200, 5, "", ""), (None, 0, "user", "a")]
    assert trie_rows(spark, turns, silent=[300, 100]) == brute_trie(turns, [300, 100])


def test_trie_of_nothing(spark):
    assert trie_rows(spark, []) == set()
    assert trie_rows(spark, [], silent=[4]) == brute_trie([], [4])


# ---------------------------------------------------------------- n-gram scores


def brute_scores(docs, order):
    def tokens(text):
        return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]

    counts, words = {order: Counter()}, Counter()
    for _, text, training in docs:
        line = ["^"] * (order - 1) + tokens(text)
        for end in range(order, len(line) + 1) if training else ():
            counts[order][tuple(line[end - order : end])] += 1
            words[line[end - 1]] += 1
    for n in range(order - 1, 0, -1):
        counts[n] = Counter(gram[1:] for gram in counts[n + 1])
    off, after = {}, {n: defaultdict(list) for n in counts}
    for n, grams in counts.items():
        sizes = Counter(grams.values())
        off[n] = ngram_model.discounts(*(sizes[i] for i in (1, 2, 3, 4)))
        for gram, count in grams.items():
            after[n][gram[:-1]].append(count)

    def chance(gram):
        if not gram:
            return 1 / (len(words) + 1)
        n, lower = len(gram), chance(gram[1:])
        follow = after[n].get(gram[:-1])
        if not follow:
            return lower
        count, left = counts[n][gram], sum(off[n][min(c, 3)] for c in follow)
        return (count - off[n][min(count, 3)] + left * lower) / sum(follow)

    total, result = sum(words.values()), {}
    for doc, text, _ in docs:
        line, own = ["^"] * (order - 1) + tokens(text), tokens(text)
        base = sum(math.log10((words[w] + 0.5) / (total + 0.5 * (len(words) + 1))) for w in own)
        score = sum(math.log10(chance(tuple(line[end - order : end]))) for end in range(order, len(line) + 1))
        result[doc] = (len(own), sum(w in words for w in own), total, base, score)
    return result


@pytest.mark.parametrize("largest, places", [(0, 0), (255, 1), (256, 2), (2**64 - 1, 8)])
def test_packing_handles_only_the_bytes_that_values_need(monkeypatch, largest, places):
    compress, sizes = packing.pa.compress, []
    monkeypatch.setattr(packing.pa, "compress", lambda data, **how: sizes.append(memoryview(data).nbytes) or compress(data, **how))
    values = np.array([0, largest, largest // 3], np.uint64)
    assert packing.unpack(packing.pack(values)).tolist() == values.tolist()
    assert sizes == [3 * places]
    assert packing.unpack(packing.pack(values[:0])).tolist() == []


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_brute_force(spark, monkeypatch, order):
    """Over several blocks and shards; one block has a text longer than it."""
    monkeypatch.setattr(ngram_model, "BLOCK_WORDS", 200)
    monkeypatch.setattr(ngram_model, "SHARD_GRAMS", 60)
    rng = random.Random(order)
    words = "the a Cat dog sat ran on in mat hat of é漢".split()
    docs = [(i, " ".join(rng.choices(words, k=rng.randint(0, 40))), i % 4 > 0) for i in range(40)]
    docs += [(50, None, True), (51, "", False), (52, "never seen words", False), (53, " ".join(rng.choices(words, k=900)), True)]
    df = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, training boolean, block int, words string")
    got = {r["doc_id"]: tuple(r)[2:7] for r in ngram_model.document_scores(df, order).collect()}
    expected = brute_scores(docs, order)
    assert got.keys() == expected.keys()
    for doc, row in expected.items():
        assert got[doc] == pytest.approx(row, rel=1e-9), doc


def test_scores_without_documents_or_training(spark):
    kind = "doc_id long, text string, training boolean"
    assert ngram_model.document_scores(spark.createDataFrame([], kind)).collect() == []
    row = ngram_model.document_scores(spark.createDataFrame([(1, "a b", None), (1, "a b", None)], kind)).collect()
    assert [(r["n_tokens"], r["n_known"], r["train_tokens"], r["score"]) for r in row] == [(3, 0, 0, 0.0)] * 2


# ---------------------------------------------------------------- filter audit


def brute_audit(docs, labels):
    least, counts = {}, Counter()
    for doc, text, _ in docs:
        if doc is not None:
            least[text or ""] = min(doc, least.get(text or "", doc))
    good, toxic = ({x[0] for x in labels if x[i] == 1} for i in (1, 2))
    for doc, text, lang in docs:
        text = text or ""
        words = re.findall(WORD, text)
        failed = [
            len(words) < 100,
            100 * len(set(words)) < 80 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            bool(re.search(r"[#$%&*|]", text)),
            doc is not None and doc > least[text],
        ]
        if doc is not None:
            counts[lang or "", frozenset(f for f, bad in zip("ABCDE", failed) if bad), doc in good, doc in toxic] += 1
    rows, over_all = {}, Counter()
    for part in {key[0] for key in counts}:
        own = [(fails, g, t, n) for (p, fails, g, t), n in counts.items() if p == part]
        for order in itertools.permutations("ABCDE"):
            for step, name in enumerate(order, 1):
                gone = set(order[: step - 1])
                removed = [(g, t, n) for fails, g, t, n in own if name in fails and not fails & gone]
                over_all[part, name] += sum(n for *_, n in removed)
                rows[part, "".join(order), step] = (
                    sum(n for fails, _, _, n in own if not fails & (gone | {name})),
                    sum(n for *_, n in removed),
                    sum(n for fails, _, _, n in own if name in fails and fails & gone),
                    sum(n for fails, _, _, n in own if fails == {name}),
                    sum(n for g, _, n in removed if g),
                    sum(n for _, t, n in removed if t),
                )
    return {(*key, *row, over_all[key[0], key[1][key[2] - 1]]) for key, row in rows.items()}


def test_audit_takes_back_counts_when_smaller_ids_arrive(spark, tmp_path):
    rng = random.Random(8)
    texts = [None, "", "short", "SHORT", "a | b", *(" ".join(f"w{rng.randrange(m)}" for _ in range(120)) for m in (30, 900, 900, 5000))]
    docs = [(i, rng.choice(texts), rng.choice(["en", "de", None])) for i in range(150)]
    docs += [docs[7], docs[7], (None, "short", "en")]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 150, 2)]
    known = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    kind = "doc_id long, text string, lang string, part string, n int"
    table, checkpoint = (str(tmp_path / name) for name in ("counters", "checkpoint"))
    # Larger ids first, so that later files change what earlier ones said.
    shuffled = sorted(docs, key=lambda d: -(d[0] or 0))
    for read in range(1, 4):
        part = shuffled[(read - 1) * 51 : read * 51]
        rows = spark.createDataFrame([(*d, "x", 9) for d in part], kind)
        rows.repartition(2).write.mode("append").parquet(str(tmp_path / "docs"))
        stream = spark.readStream.schema(kind).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "docs"))
        start_counting(stream, known, table, checkpoint, buckets=5).awaitTermination()
        got = {tuple(r) for r in order_effects(counters(spark, table)).collect()}
        assert got == brute_audit(shuffled[: read * 51], labels)


def test_audit_of_nothing(spark, tmp_path):
    assert order_effects(counters(spark, str(tmp_path / "none"))).collect() == []
