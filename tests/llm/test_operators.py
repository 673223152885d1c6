"""The corpus operators against plain computations over small rows."""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoppulse.llm import (decontamination, exact_dedup, main_text, mixing, similarity_join, substring_dedup,
                           suffix_tree, token_counts, toxicity, warc)
from tests.llm.corpus import SCHEMA, documents, words


@pytest.fixture(scope="module")
def rows():
    return documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_groups(docs, rows):
    groups = defaultdict(list)
    for r in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", r[1] or "")].append(r)
    found = exact_dedup.exact_groups(docs, digest_all=True).collect()
    assert len(found) == len(rows)
    by_digest = {hashlib.sha256(k.encode()).hexdigest(): v for k, v in groups.items()}
    kept = Counter()
    for r in found:
        group = by_digest[r.digest]
        first = min(group, key=lambda g: (-len(g[1] or ""), g[0] is None, g[0]))
        assert (r.group_size, r.keep_id) == (len(group), first[0])
        kept[r.digest] += r.kept
    assert set(kept.values()) == {1}
    left = exact_dedup.without_copies(docs)
    assert left.columns == docs.columns
    assert left.count() == len(groups)


def test_exact_groups_of_nothing(empty):
    assert exact_dedup.exact_groups(empty).count() == 0
    assert exact_dedup.without_copies(empty).count() == 0


def _shingles(text, size):
    w = words(text)
    return {tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()


@pytest.mark.parametrize("size,similarity", [(3, Fraction(9, 10)), (5, Fraction(8, 10))])
def test_near_duplicates(docs, rows, size, similarity):
    sets = [_shingles(r[1], size) for r in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and len(a & b) >= similarity * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None)
             for g in group}
    expected = Counter((r[0], len(s), least[g]) for r, s, g in zip(rows, sets, group))
    found = similarity_join.near_duplicates(docs, size, similarity)
    assert Counter((r.id, r.n_shingles, r.component) for r in found.collect()) == expected
    left = similarity_join.without_near_copies(docs, size, similarity)
    blank = sum(not s for s in sets)
    assert left.columns == docs.columns
    assert left.count() == blank + len({g for g, s in zip(group, sets) if s})


def test_long_texts_link_at_the_exact_similarity(spark):
    # Texts of made-up words; each is the beginning of a copy that is just
    # similar enough, or of one that has one shingle too many.
    rows, expected = [], {}
    for k, size in enumerate([500, 616, 768, 769, 1300, 1537, 3000, 6200]):
        for case, more in enumerate((0, 1)):
            text = [f"{k}x{case}x{n}" for n in range(size * 5 // 4 + more + 4)]
            first = 10 * k + 4 * case
            rows += [(first, " ".join(text[:size + 4])), (first + 1, " ".join(text))]
            expected |= {first: first, first + 1: first + more}
    found = similarity_join.near_duplicates(
        spark.createDataFrame(rows, "doc_id long, text string"), 5, Fraction(8, 10))
    assert {r.id: r.component for r in found.collect()} == expected


def test_sketches_tell_long_texts_apart(spark):
    similarity = Fraction(8, 10)
    texts = spark.createDataFrame([(k, " ".join(f"{k}x{n}" for n in range(5000))) for k in range(2)],
                                  "row_key long, text string")
    common = spark.sparkContext.broadcast(np.zeros(similarity_join.COUNTERS, np.uint8))
    sets = similarity_join._sets(texts, common, 5, similarity)
    one, two = (sets.where(F.col("row_key") == k).select(
        *[F.col(c).alias(c + side) for c in ("n", *similarity_join.SKETCH)]) for k, side in enumerate(("_a", "_b")))
    assert one.crossJoin(two).where(similarity_join._may_be_similar("_a", "_b", similarity)).count() == 0


def test_near_duplicates_of_nothing(empty):
    assert similarity_join.near_duplicates(empty).count() == 0


def test_benchmark_hits(spark, docs, rows):
    passage = rows[6][1]
    items = [(1, passage), (2, " ".join(passage.split(" ")[5:17]).upper()), (10, "Two words"), (3, None), (None, "7"),
             (4, " ".join(["nowhere"] * 12))]
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    windows = defaultdict(set)
    for item, text in items:
        w = words(text, pattern)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[i:i + 10])].add("null" if item is None else str(item))
    expected = Counter()
    for r in rows:
        w, hit, ids = words(r[1], pattern), set(), set()
        for window, names in windows.items():
            for i in range(len(w) - len(window) + 1):
                if tuple(w[i:i + len(window)]) == window:
                    ids |= names
                    hit |= set(range(i, i + len(window)))
        expected[(r[0], len(w), len(hit), tuple(sorted(ids)))] += 1
    bench = spark.createDataFrame(items, "item_id int, text string")
    found = decontamination.benchmark_hits(docs, bench)
    assert Counter((r.id, r.n_words, r.n_hit, tuple(r["items"])) for r in found.collect()) == expected
    left = decontamination.without_benchmark_text(docs, bench)
    assert left.count() == sum(n for key, n in expected.items() if not key[2])
    assert decontamination.benchmark_hits(docs, bench.limit(0)).where("n_hit > 0").count() == 0


def test_many_separate_hits_in_one_document(spark):
    item = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(1, f"{item} between " * 20_000), (2, item.upper())], "doc_id long, text string")
    hits = {r["id"]: r for r in decontamination.benchmark_hits(
        docs, spark.createDataFrame([("a", item), ("b", "nine ten")], "item_id string, text string")).collect()}
    assert [(s["start"], s["end"]) for s in hits[1]["spans"]] == [(11 * k, 11 * k + 10) for k in range(20_000)]
    assert hits[1]["n_hit"] == 200_000 and hits[1]["items"] == hits[2]["items"] == ["a", "b"]


def test_mixing_comes_near_the_targets(spark):
    # Made-up documents: one source with a third of all words, one very small.
    rows = [(i, "w " * (1 + i % 7), "abcde"[min(i % 9, 4)] if i % 3 else None) for i in range(6000)]
    rows += [(9000, "tiny source", "z"), (9001, None, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix(docs).join(docs.select(F.col("doc_id").alias("id"), "source"), "id").collect()
    assert len(found) == len(rows)
    taken, target, size = Counter(), {}, Counter()
    for r in found:
        assert 0 <= r.copies <= 3
        taken[r.source] += r.size * r.copies
        size[r.source] += r.size
        target[r.source] = r.target
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    weights = {s: (5, 2, 1)[k % 3] for k, s in enumerate(sorted(size, key=lambda s: (s is None, s or "")))}
    level = max(target[s] / weights[s] for s in size)
    for s in size:
        assert target[s] == pytest.approx(min(3 * size[s], level * weights[s]))
        assert abs(taken[s] - target[s]) <= 7
    again = mixing.mix(docs.repartition(5)).select("id", "copies")
    assert {tuple(r) for r in again.collect()} == {(r.id, r.copies) for r in found}


def test_mixing_nothing(empty):
    assert mixing.mix(empty).count() == 0
    assert mixing.mixed(empty).columns == [*empty.columns, "copies"]


def test_token_counts(docs, rows, empty):
    tokenizers = pytest.importorskip("tokenizers")
    folder = os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR names no tokenizers")
    for name in ("word_bpe_49k.json", "byte_bpe_50k.json"):
        path = os.path.join(folder, name)
        whole = tokenizers.Tokenizer.from_file(path)
        expected = Counter((r[0], len((r[1] or "").encode()), len(whole.encode(r[1] or "", add_special_tokens=False)))
                           for r in rows)
        assert Counter(map(tuple, token_counts.with_token_counts(docs, path).collect())) == expected
        assert token_counts.with_token_counts(empty, path).count() == 0


def test_suffix_tree_scores(docs, rows, empty):
    trains = lambda i: i is None or i % 4 != 0
    tokens = [[*words(r[1]), "\n"] for r in rows]
    seen = Counter(w for r, t in zip(rows, tokens) if trains(r[0]) for w in t)
    total = sum(seen.values())
    found = suffix_tree.score(docs, F.coalesce(F.col("doc_id") % 4 != 0, F.lit(True))).collect()
    base = lambda t: sum(math.log10((seen[w] + 0.5) / (total + 0.5 * (len(seen) + 1))) for w in t)
    expected = sorted((str(r[0]), len(t), sum(seen[w] > 0 for w in t), total, round(base(t), 6))
                      for r, t in zip(rows, tokens))
    assert sorted((str(r.id), r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in found) == expected
    held_out = [r for r in found if not r.trains]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)
    assert suffix_tree.score(empty, F.lit(True)).count() == 0


def test_suffix_tree_predictions_sum_to_one(docs, rows):
    import numpy as np

    texts = docs.select("text").na.fill("").withColumn("trains", F.lit(True))
    tree, _, norm = suffix_tree.grow(texts)
    found = {r.key % 2**64: r for r in tree.collect()}
    tokens = [[*words(r[1]), "\n"] for r in rows]
    known = sorted({w for t in tokens for w in t})
    last = suffix_tree.word_keys([*known, "never seen"])
    base = np.array([found[int(k)].base if int(k) in found else math.log10(0.5 / norm) for k in last])
    assert sum(10 ** base) == pytest.approx(1)
    changed = 0
    for two, one in sorted({(t[i], t[i + 1]) for t in tokens for i in range(len(t) - 2)})[::20]:
        two, one = suffix_tree.word_keys([two, one])
        pairs = suffix_tree.joined_key(np.full_like(last, one), last)
        context = suffix_tree.joined_key(np.array([two]), np.array([one]))
        triples = suffix_tree.joined_key(np.full_like(last, context[0]), pairs)
        # A sequence's value also holds what it gives, as a context, to the word after it.
        own = lambda keys: np.array([found[int(k)].own if int(k) in found else 0.0 for k in keys])
        log_p = base + own(pairs) + own(triples) + found[int(one)].passed + (
            found[int(context[0])].passed if int(context[0]) in found else 0.0)
        changed += any(own(triples))
        assert sum(10 ** log_p) == pytest.approx(1)
    assert changed


def test_suffix_tree_keeps_rare_contexts_of_large_corpora(spark):
    passage = "a small brass key opens the oldest door"
    rows = [(i, passage) for i in range(4)] + [(4, "filler " * 5_000_000), (5, passage)]
    found = suffix_tree.score(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 5)
    held_out = found.where("id = 5").first()
    assert held_out.score > held_out.base_score + 20


def test_repeated_passages(docs, rows, empty):
    unique = sorted({(r[0], r[1] or "") for r in rows if r[0] is not None})
    seen, expected = set(), {}
    for i, text in unique:
        data, gone = text.encode(), set()
        for j in range(len(data) - 99):
            if data[j:j + 100] in seen:
                gone |= set(range(j, j + 100))
            seen.add(data[j:j + 100])
        expected[i] = bytes(b for k, b in enumerate(data) if k not in gone)
    found = substring_dedup.without_repeats(docs).where("id is not null").collect()
    assert {r.id: bytes(r.kept) for r in found} == expected
    assert substring_dedup.without_repeats(empty).count() == 0


def test_archive_round_trip(spark, scratch):
    big = "<p>" + "x" * 200
    pages = [(3, "http://a/\r\nX: y", big), (1, None, big), (2, "http://b", "small"), (4, "http://b", "small"),
             (5, "u", None), (1, None, big), (None, "v", big)]
    warc.write_archive(spark.createDataFrame(pages, "page long, url string, html string"), scratch + "/archive",
                       "page", "url", "html")
    found = warc.read_archive(spark, scratch + "/archive").collect()
    assert Counter((r.id, bytes(r.payload).decode()) for r in found) == Counter((p[0], p[2] or "") for p in pages)
    assert Counter((r.id, r.record_type, r.refers_to) for r in found) == Counter(
        [(1, "response", None), (1, "revisit", 1), (3, "revisit", 1), (None, "revisit", 1),
         (2, "response", None), (4, "response", None), (5, "response", None)])
    assert spark.read.parquet(scratch + "/archive/payloads").count() == 3
    for r in found:
        head, body = bytes(r.record).split(b"\r\n\r\n", 1)
        assert head.startswith(b"WARC/1.1\r\n") and head.count(b"\r\nX: y") == 0
        assert int(re.search(rb"Content-Length: (\d+)", head)[1]) == len(body) - 4


def test_archive_notices_damage(spark, scratch):
    warc.write_archive(spark.createDataFrame([(1, "u", "text")], "page long, url string, html string"),
                       scratch + "/archive", "page", "url", "html")
    payloads = spark.read.parquet(scratch + "/archive/payloads").select("digest", F.lit(b"other").alias("payload"))
    payloads.write.parquet(scratch + "/damaged/payloads")
    spark.read.parquet(scratch + "/archive/headers").write.parquet(scratch + "/damaged/headers")
    with pytest.raises(Exception, match="damaged payload"):
        warc.read_archive(spark, scratch + "/damaged").select("id", "payload_bytes").collect()


def test_main_text(spark):
    body = "A paragraph of the article, with a few words and more. " * 4
    pages = {
        # Page layouts made up for the test.
        f"<body><nav><ul><li><a href=/>Home</a></li></ul></nav><article><h1>Title</h1><p>{body}<p>Fish &amp;\n chips."
        "<script>var t='</p>'</script></article><footer>&copy; x</footer>": f"Title\n{body.strip()}\nFish & chips.",
        f'<div class="header"><h1>Site</h1></div><div class="cookie-notice"><p>We use cookies.</p><button>OK</button>'
        f'</div><div class="content"><p>{body}</p><div class="ad">Buy now!</div></div><div class="sidebar"><h3>More</h3>'
        f'<ul><li><a href=x>Other</a></li></ul></div><div id="comments"><p>{body}</p></div>': body.strip(),
        "": "", None: ""}
    docs = spark.createDataFrame([(i, "u", h) for i, h in enumerate(pages)], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in main_text.with_main_text(docs).collect()}
    assert [found[i] for i in range(len(pages))] == list(pages.values())
    assert main_text.with_main_text(docs.limit(0)).count() == 0


def test_main_text_on_layouts_not_trained_on():
    import random

    from shoppulse.llm.dom import Page
    from shoppulse.llm.layouts import training_page

    draw, right = random.Random(1234), 0
    for _ in range(200):
        source = training_page(draw)
        wanted = "\n".join(t for _, t, _ in Page(source).texts if t.startswith("@"))
        right += main_text.main_texts([source], *main_text.train())[0] == wanted
    assert right >= 180


def test_toxicity_on_held_out_texts(spark, empty):
    import random

    # Made-up texts: "badword" and "vile..." stand for insults.
    draw = random.Random(5)
    rows = []
    for i in range(1200):
        w = [draw.choice("the of and river stone two seven blue green".split()) for _ in range(draw.randint(3, 60))]
        toxic = i % 6 == 0
        if toxic:
            w.insert(draw.randrange(len(w)), draw.choice(["badword", "Vile" + draw.choice("abcdef")]))
        rows.append((i, " ".join(w), int(draw.random() < 0.8), int(toxic)))
    rows += [(5000, None, 1, 0), (5001, "", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    labels = docs.where("doc_id < 600").select("doc_id", "quality", "toxic")
    labels = labels.union(labels.limit(5)).union(labels.limit(1).select(F.lit(None), "quality", "toxic"))
    model = toxicity.train_on_labels(docs, labels)
    found = toxicity.with_toxicity(docs, model).where("doc_id >= 600").collect()
    assert all((r.p_toxic > 0.5) == bool(r.toxic) for r in found)
    left = toxicity.without_toxic(docs, labels)
    assert left.columns == docs.columns and left.where("toxic = 1").count() == 0
    assert toxicity.without_toxic(docs, labels.limit(0)).count() == docs.count()
    assert toxicity.without_toxic(docs.limit(0), labels).count() == 0


def test_page_records_describe_the_payloads_read_back(spark, tmp_path, monkeypatch):
    spark.createDataFrame([(1, "http://a", "<p>one</p>")], "page_id long, url string, html string").write.parquet(
        f"{tmp_path}/pages.parquet")
    read = warc.read_archive
    # Payloads changed on purpose, to tell them from what is stored beside them.
    monkeypatch.setattr(warc, "read_archive", lambda *a: read(*a).withColumn("payload", F.lit(b"other")))
    found = warc.page_records(spark, str(tmp_path)).first()
    assert (found.payload_bytes, found.payload_digest) == (5, hashlib.sha256(b"other").hexdigest())
