"""Mixing sources to target weights with hash-threshold histograms.

Every document has a pseudo-random key.  A source's budget becomes a
threshold on that key: documents below it are taken once more.  The
threshold comes from sums per key bucket, and only the bucket in which the
budget ends is looked at more closely, so nothing is sorted.  Thresholds are
nested: a larger budget takes all that a smaller one takes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoppulse.llm.tables import WORD, join_side, materialise, read_table, row_key, stored_result

#: Weights given to the sources in the order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: A document is taken at most this many times.
MOST_COPIES = 3
#: Each refinement step looks at this many more bits of the key.
STEP_BITS = 12
STEPS = 3


def source_targets(sizes: DataFrame, weights=WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """Words to take from each source: columns ``source``, ``source_size``, ``target``.

    ``sizes`` has one row per source.  The total of all sizes is shared by
    weight; no target exceeds ``most_copies`` times its source, and what is
    above is shared again among the others by weight.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    ranked = sizes.withColumn("weight", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]),
        (F.row_number().over(by_name) - 1) % len(weights) + 1))
    ranked = ranked.withColumns({
        "cap": F.col("source_size") * float(most_copies),
        "fill": F.col("source_size") * float(most_copies) / F.col("weight")})
    # Sources reach their cap in the order of cap / weight.  The common level
    # is the first one that the source at which it is computed can still hold.
    upward = Window.orderBy("fill", F.col("source").asc_nulls_last())
    before = upward.rowsBetween(Window.unboundedPreceding, -1)
    after = upward.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    levels = ranked.withColumns({
        "place": F.row_number().over(upward),
        "level": (F.sum("source_size").over(Window.partitionBy())
                  - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(after)})
    level = F.min(F.when(F.col("level") <= F.col("fill"), F.struct("place", "level"))).over(
        Window.partitionBy())["level"]
    return levels.select("source", "source_size", F.least(
        F.col("cap"), F.coalesce(level, F.lit(float("inf"))) * F.col("weight")).alias("target"))


def thresholds(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with ``copies`` for every document and the key ``below``
    which a document is taken once more.

    ``sized`` has ``source``, ``size`` and ``key``.
    """
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    found = targets.withColumn("copies", copies.cast("long")).withColumns({
        "rest": F.col("target") - F.col("copies") * F.col("source_size"),
        "below": F.lit(0).cast("long")})
    for step in range(1, STEPS + 1):
        bucket = F.shiftrightunsigned("key", 64 - STEP_BITS * step)
        inside = (F.shiftright(bucket, STEP_BITS) == F.col("below")) & (F.col("rest") > 0)
        edges = found.select(F.col("source").alias("_source"), "below", "rest")
        sums = (
            sized.join(join_side(edges), F.col("source").eqNullSafe(F.col("_source")))
            .where(inside).groupBy("_source", bucket.alias("bucket"))
            .agg(F.sum("size").alias("size"), F.first("rest").alias("rest")))
        upward = Window.partitionBy("_source").orderBy("bucket")
        # The bucket in which the budget ends, and what is left for it.
        ends = (
            sums.withColumn("until", F.sum("size").over(upward))
            .where("until >= rest").groupBy("_source")
            .agg(F.min(F.struct("bucket", (F.col("rest") - F.col("until") + F.col("size")).alias("left"),
                                "size")).alias("end")))
        found = materialise(
            found.join(ends, F.col("source").eqNullSafe(F.col("_source")), "left").select(
                "source", "source_size", "target", "copies",
                F.coalesce("end.left", F.lit(0.0)).alias("rest"),
                F.coalesce("end.bucket", F.shiftleft("below", STEP_BITS)).alias("below"),
                F.coalesce("end.size", F.lit(0)).alias("edge_size")),
            f"mixing-step-{step}")
    # The last bucket is taken whole if that ends nearer to the budget.
    return found.select("source", "source_size", "target", "copies", (
        F.col("below") + (F.col("rest") * 2 > F.col("edge_size")).cast("long")).alias("below"))


@stored_result
def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        source_col: str = "source") -> DataFrame:
    """How often each document is taken: ``row_key``, ``id``, ``size`` (words),
    ``source_size``, ``target`` (of its source) and ``copies``.

    A null text has no words; a null source is a source of its own, last in
    order.  Rows repeated with the same id and text are taken alike.
    """
    key = row_key(id_col, text_col)
    sized = materialise(docs.select(
        key.alias("row_key"), F.xxhash64(key).alias("key"), F.col(id_col).alias("id"),
        F.col(source_col).cast("string").alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "mixing")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    limits = thresholds(sized, materialise(source_targets(totals), "mixing-targets"))
    limits = limits.withColumnRenamed("source", "_source")
    taken_again = F.shiftrightunsigned("key", 64 - STEP_BITS * STEPS) < F.col("below")
    return sized.join(join_side(limits), F.col("source").eqNullSafe(F.col("_source"))).select(
        "row_key", "id", "size", "source_size", "target",
        (F.col("copies") + taken_again.cast("long")).alias("copies"))


def mixed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          source_col: str = "source") -> DataFrame:
    """The documents that the mix takes, with ``copies``: how often it takes each."""
    taken = mix(docs, id_col, text_col, source_col).where("copies > 0")
    taken = materialise(taken.groupBy(F.col("row_key").alias("_row_key")).agg(F.max("copies").alias("copies")),
                        "mixing-taken")
    kept = docs.drop("copies").withColumn("_row_key", row_key(id_col, text_col))
    return kept.join(join_side(taken, 24), "_row_key").drop("_row_key")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the words that the mix takes from it.

    Columns: ``doc_id``, ``size``, ``source_size``, ``target`` and ``taken``
    (words, repeats counted).
    """
    return mix(read_table(spark, tables_dir, "documents")).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target",
        (F.col("size") * F.col("copies")).alias("taken"))
