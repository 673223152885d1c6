"""Periodic runs, the conversation trie and text quality over small rows."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from shoppulse.llm import periodic_runs, prefix_trie, quality
from tests.llm.corpus import SCHEMA, documents, words


def plain_runs(x) -> list[tuple[int, int, int]]:
    """Every run of a sequence, by trying all periods at all places."""
    found = []
    for period in range(1, len(x) // 4 + 1):
        start = 0
        while start + period < len(x):
            end = start
            while end + period < len(x) and x[end] == x[end + period]:
                end += 1
            length = end - start + period
            smallest = not any(all(x[i] == x[i + q] for i in range(start, start + length - q))
                               for q in range(1, period))
            if end > start and length >= max(6, 4 * period) and smallest:
                found.append((start, length, period))
            start = max(end, start + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_of_random_sequences():
    draw = random.Random(5)
    for _ in range(800):
        x: list[int] = []
        while len(x) < draw.randrange(80):
            x += [draw.randrange(3) for _ in range(draw.randrange(1, 8))] * draw.randrange(1, 8)
        found = periodic_runs.find_runs(np.array(x, np.int64))
        assert [tuple(map(int, r)) for r in zip(*found)] == plain_runs(x)


def test_runs_in_documents(spark):
    rows = documents() + [(900, "a b a b a b a b a b end end end end end end", *documents()[0][2:])]
    found = periodic_runs.periodic_runs(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert len(found) == len(rows)
    texts = defaultdict(list)
    for r in rows:
        if len(r[1] or "") < 5000:
            texts[r[0]].append(r[1])
    for r in found:
        if r.id not in texts:
            continue
        fits = []
        for text in texts[r.id]:
            w = (text or "").split()
            runs = plain_runs(w)
            gone = {i for start, length, period in runs for i in range(start + period, start + length)}
            fits.append((len(w), runs, " ".join(x for i, x in enumerate(w) if i not in gone)))
        assert (r.n_words, [tuple(x) for x in r.runs], r.collapsed) in fits
    report = {r.doc_id: r for r in periodic_runs.run_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    last = report[900]
    assert (last.n_runs, last.start, last.length, last.period, last.exponent_milli) == (2, 0, 10, 2, 5000)
    assert last.runs_sha256 == hashlib.sha256(b"0,10,2\n10,6,1\n").hexdigest()
    assert last.collapsed_sha256 == hashlib.sha256(b"a b end").hexdigest()
    empty = report[rows[0][0]]
    assert (empty.n_runs, empty.start, empty.runs_sha256) == (0, None, hashlib.sha256(b"").hexdigest())


def test_runs_of_a_very_long_text(spark):
    text = "x y z " * 1_000_000 + " ".join(str(i) for i in range(500_000))
    row = periodic_runs.periodic_runs(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert [tuple(r) for r in row.runs] == [(0, 3_000_000, 3)]
    assert row.n_words == 3_500_000 and row.collapsed.startswith("x y z 0 1 2 ")


def test_runs_of_nothing(spark):
    assert periodic_runs.run_report(spark.createDataFrame([], SCHEMA)).count() == 0


#: Chat turns made up for the test: repeated rows, nulls, and a long conversation.
TURNS = (
    [(c, t, role, f"hello {t}", 0) for c in (1, 2, 3) for t, role in enumerate(["user", "assistant", "user"])]
    + [(3, 3, "assistant", "only here", 0), (4, 0, "user", "hello 0", 0), (5, None, None, None, 0), (5, 0, "user", None, 0),
       (6, 1, "user", "twice", 0), (6, 1, "user", "twice", 0), (None, 0, "user", "no id", 0)]
    + [(7, t, "user", f"hello {t // 2}", 0) for t in range(150)] + [(8, t, "user", f"hello {t // 2}", 0) for t in range(120)])


def plain_trie(turns, ids):
    said = defaultdict(list)
    for conv, turn, role, text, _ in turns:
        if conv is not None:
            said[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(said[c])) for c in {*said, *ids}}
    members = defaultdict(list)
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
    rows = {}
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[:len(n)] == n for m in below)]
        saved = sum((len(members[n]) - 1) * len(words(n[-1][1])) for n in below if n)
        ends = ",".join(str(c) for c in sorted(convs) if len(paths[c]) == len(node))
        rows[min(convs), len(node)] = (min(members[node[:-1]]) if node else None, len(convs), len(children),
                                       len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest())
    return rows


def test_conversation_trie(spark):
    turns = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string, depth int").repartition(3)
    ids = spark.createDataFrame([(1,), (50,), (51,), (None,)], "conv_id long")
    found = {(r.conv_id, r.depth): tuple(r)[2:] for r in prefix_trie.trie_report(turns, ids).collect()}
    assert found == plain_trie(TURNS, [1, 50, 51])


def test_trie_of_nothing(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie.trie_report(turns).count() == 0


def test_digest_of_ids_from_several_ranges(spark):
    ids = [5, 70_000, 2, 300_000, 1_000_000_000_000]
    ends = spark.createDataFrame([(0, 0, 0, i) for i in ids], "depth long, key_a long, key_b long, conversation long")
    joined = ",".join(map(str, sorted(ids)))
    assert prefix_trie.ends_digests(ends).first().ends_sha256 == hashlib.sha256(joined.encode()).hexdigest()


def _labelled(n: int, seed: int) -> list[tuple]:
    """Plain sentences (good) and the same kind of words spoilt by marks (bad)."""
    draw = random.Random(seed)
    vocabulary = ["river", "stone", "walks", "under", "bright", "morning", "quiet", "houses", "and", "the", "of", "with"]
    rows = []
    for i in range(n):
        own = [draw.choice(vocabulary) for _ in range(draw.randint(20, 300))]
        good = draw.random() < 0.7
        rows.append((i, " ".join(own) + "." if good else "$$$ ".join(w.upper() for w in own), int(good)))
    return rows


def test_quality_on_held_out_texts(spark):
    schema = "doc_id long, text string, quality int"
    train = spark.createDataFrame(_labelled(300, 1), schema)
    model = quality.train_on_labels(train.select("doc_id", "text"), train.select("doc_id", "quality"))
    rows = _labelled(200, 2) + [(900, None, 1), (901, "", 1), (901, "", 1), (902, "the river and the stone. " * 200_000, 1)]
    # Input columns may have the names that the operator uses inside.
    docs = spark.createDataFrame([(*r, 0, 0) for r in rows], schema + ", score int, good_size int").repartition(3)
    found = quality.quality_scores(docs, model).collect()
    assert len(found) == len(rows)
    assert all(0 <= r.score <= 1 for r in found)
    label = {r[0]: r[2] for r in rows}
    right = [(r.score >= 0.5) == bool(label[r.id]) for r in found if r.id < 900]
    assert sum(right) >= 0.97 * len(right)
    assert {r.score for r in found if r.id in (900, 901)} == {model["share"]}


@pytest.mark.parametrize("labels", [[], [(1, None)], [(1, 1), (2, 1)]])
def test_quality_without_examples_of_both_kinds(spark, labels):
    docs = spark.createDataFrame([(1, "some text"), (2, "more text"), (3, None)], "doc_id long, text string")
    model = quality.train_on_labels(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
    scores = {r.score for r in quality.quality_scores(docs, model).collect()}
    assert scores == {1.0 if len(labels) == 2 else 0.5}
