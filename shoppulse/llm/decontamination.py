"""Finding benchmark passages in documents by winnowing.

A text's fingerprint keeps the smallest hash of ``GRAM`` adjacent words in
every run of neighbouring hashes.  Two texts that share ``SPAN`` words in a
row have therefore at least one fingerprint in common.  Fingerprints choose
the documents worth a closer look; there, every window of a benchmark item
is looked up, which extends a hit to the whole shared passage.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoppulse.llm.tables import join_side, keep_rows, materialise, read_table, row_key, stored_result

#: Words in a row that count as a shared passage.
SPAN = 10
#: Words hashed together for a fingerprint; each fingerprint is the smallest
#: of ``SPAN - GRAM + 1`` neighbouring hashes.
GRAM = 5

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: What separates words once A-Z are lower case: ASCII without digits and a-z.
NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text_col: str) -> Column:
    """Words of a text, A-Z in lower case; none for a null text."""
    lowered = F.translate(F.coalesce(F.col(text_col).cast("string"), F.lit("")), UPPER, LOWER)
    return F.array_remove(F.split(lowered, NO_WORD), "")


def _each(array: Column, length: int, make) -> Column:
    """``make(start)`` for every start of ``length`` adjacent elements."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(array) - (length - 1), F.lit(1)))
    return F.when(F.size(array) >= length, F.transform(starts, make)).otherwise(
        F.array().cast("array<bigint>"))


def with_prints(texts: DataFrame) -> DataFrame:
    """Adds ``prints``, the fingerprint of the word hashes in ``hashes``."""
    run = SPAN - GRAM + 1
    grams = texts.withColumn("grams", _each(
        F.col("hashes"), GRAM, lambda i: F.xxhash64(F.slice("hashes", i, GRAM))))
    return grams.withColumn("prints", F.array_distinct(_each(
        F.col("grams"), run, lambda i: F.array_min(F.slice("grams", i, run))))).drop("grams")


def _hashes(words: Column) -> Column:
    return F.transform(words, lambda word: F.xxhash64(word))


def _windows(n: int) -> Column:
    """All runs of ``n`` adjacent words in ``hashes``, each as one hash."""
    return F.when(F.size("hashes") >= n, F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("hashes") - (n - 1), F.lit(1))),
        lambda i: F.struct((i - 1).alias("start"), (i - 1 + n).alias("end"),
                           F.xxhash64(F.lit(n), F.slice("hashes", i, n)).alias("window")))
    ).otherwise(F.array().cast("array<struct<start:int,end:int,window:bigint>>"))


@stored_result
def benchmark_hits(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Passages that documents share with benchmark items.

    Returns one row per document: ``row_key``, ``id``, ``n_words``,
    ``items`` (ids of the items found, as sorted strings), ``spans`` (merged
    ranges of hit words, ``start`` counted from 0 and ``end`` exclusive) and
    ``n_hit``, the words inside them.

    A document word is hit when it lies in ``SPAN`` adjacent words that also
    occur in an item, or in an occurrence of a whole shorter item.  Texts
    that are null or have no words hit nothing; items with a null id take
    part under the name ``null``.
    """
    bench = materialise(
        items.select(F.coalesce(F.col(item_col).cast("string"), F.lit("null")).alias("item"),
                     words_of(item_text_col).alias("words"))
        .where(F.size("words") > 0).withColumn("hashes", _hashes(F.col("words"))), "benchmark-items")
    # A shorter item is found by its longest word.
    longest = F.array_max(F.transform("words", lambda w: F.struct(F.length(w), F.xxhash64(w).alias("hash"))))
    short = bench.where(F.size("hashes") < SPAN)
    lengths = [r.n for r in short.select(F.size("hashes").alias("n")).distinct().collect()]
    prints = materialise(
        with_prints(bench).select(F.explode("prints").alias("print"))
        .union(short.select(longest["hash"])).distinct(), "benchmark-prints")

    rows = docs.select(row_key(id_col, text_col).alias("row_key"), F.col(id_col).alias("id"),
                       F.col(text_col).alias("text"))
    hashed = with_prints(rows.withColumn("hashes", _hashes(words_of("text"))))
    looked_up = F.concat("prints", F.array_distinct("hashes")) if lengths else F.col("prints")
    judged = materialise(
        hashed.select("row_key", "id", F.size("hashes").cast("long").alias("n_words"),
                      F.posexplode_outer(looked_up).alias("nth", "print"))
        .join(join_side(prints.withColumn("known", F.lit(True)), 24), "print", "left")
        .groupBy("row_key", "id", "n_words")
        .agg(F.count_if(F.coalesce("nth", F.lit(0)) == 0).alias("repeats"),
             F.count("known").alias("known")), "benchmark-candidates")

    suspects = judged.where("known > 0").select("row_key")
    windows = F.concat(*[_windows(n) for n in sorted({SPAN, *lengths})])
    item_windows = materialise(
        bench.select("item", F.size("hashes").alias("n"), F.explode(windows).alias("w"))
        .where((F.col("w.end") - F.col("w.start")) == F.least("n", F.lit(SPAN)))
        .select("item", "w.window").distinct(), "benchmark-windows")
    found = (
        rows.join(join_side(suspects, 16), "row_key", "left_semi").dropDuplicates(["row_key"])
        .withColumn("hashes", _hashes(words_of("text")))
        .select("row_key", F.explode(windows).alias("w")).select("row_key", "w.*")
        .join(join_side(item_windows), "window")
        .groupBy("row_key", "start").agg(F.max("end").alias("end"), F.collect_set("item").alias("items")))
    # A window that starts beyond all earlier ones begins a new span.
    earlier = Window.partitionBy("row_key").orderBy("start")
    reached = F.max("end").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    spans = (
        found.withColumn("opens", F.coalesce(F.col("start") > reached, F.lit(False)).cast("int"))
        .withColumn("span", F.sum("opens").over(earlier))
        .groupBy("row_key", "span").agg(F.min("start").alias("start"), F.max("end").alias("end"),
                                        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
        .groupBy("row_key").agg(
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
            F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans")))
    no_items, no_spans = F.array().cast("array<string>"), F.array().cast("array<struct<start:int,end:int>>")
    return (
        judged.join(spans, "row_key", "left")
        .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("repeats"))))
        .select("row_key", "id", "n_words", F.coalesce("items", no_items).alias("items"),
                F.coalesce("spans", no_spans).alias("spans"))
        .withColumn("n_hit", F.aggregate("spans", F.lit(0).cast("long"),
                                         lambda n, s: n + s["end"] - s["start"])))


def without_benchmark_text(docs: DataFrame, items: DataFrame, id_col: str = "doc_id",
                           text_col: str = "text") -> DataFrame:
    """``docs`` less those that share a passage with an item, all columns kept."""
    hit = benchmark_hits(docs, items, id_col, text_col).where("n_hit > 0").select("row_key").distinct()
    return keep_rows(docs, hit.withColumn("kept", F.lit(False)), id_col, text_col)


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the benchmark text found in it.

    Columns: ``doc_id``, ``n_words``, ``n_hit``, ``n_items``,
    ``items_sha256`` (digest of the comma-joined item ids) and
    ``contaminated``.
    """
    hits = benchmark_hits(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return hits.select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))
