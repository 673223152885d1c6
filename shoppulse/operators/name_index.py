"""A stored index of product names that finds words inside words.

The index holds, for every character of every name in lower case, the
``FRAGMENT`` characters that begin there.  A search term is cut into fragments,
and a name contains the term where they follow one another at the right
distance; a shorter term is the beginning of a fragment.  So a search of any
length reads only the matching fragments, and no names.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoppulse.operators.sales import keyword_terms

FRAGMENT = 3
# Width, in money, of the bands in which matches are numbered (see `ranked`).
BAND = 100


def write_name_index(products: DataFrame, path: str) -> None:
    """Write the index of ``products`` (``id``, ``sku_name``), in order of the
    fragments, so that Parquet's statistics lead a search to its rows."""
    name = F.lower("sku_name")
    places = products.where(F.length("sku_name") > 0).dropDuplicates(["id"]).select(
        F.col("id").alias("sku_id"), name.alias("_name"),
        F.explode(F.sequence(F.lit(1), F.length(name))).alias("place"))
    fragments = places.select(F.substring("_name", F.col("place"), F.lit(FRAGMENT)).alias("fragment"), "sku_id",
                              "place")
    fragments.repartitionByRange("fragment", "sku_id").sortWithinPartitions("fragment", "sku_id").write.mode(
        "overwrite").parquet(path)


def _pieces(term: str) -> list[tuple[str, int]]:
    """Fragments that make up a term, with their distance from its start."""
    last = max(len(term) - FRAGMENT, 0)
    return [(term[at:at + FRAGMENT], at) for at in sorted({*range(0, last, FRAGMENT), last})]


def find_products(spark: SparkSession, path: str, keywords: list[str]) -> DataFrame:
    """(keyword, sku_id) of all products whose name contains every term of the
    keyword, ignoring case.  A keyword needs at least one term."""
    terms = {keyword: sorted(set(keyword_terms(keyword))) for keyword in keywords}
    if not all(terms.values()):
        raise ValueError("a keyword needs at least one character that is not white space")
    wanted = [(term, piece, at, len(_pieces(term))) for term in sorted({t for ts in terms.values() for t in ts})
              for piece, at in _pieces(term)]
    fragment = F.col("fragment")
    hits = spark.read.schema("fragment string, sku_id bigint, place int").parquet(path).where(
        reduce(or_, [fragment == piece if len(piece) == FRAGMENT else fragment.startswith(piece)
                     for piece in sorted({piece for _, piece, _, _ in wanted})]))
    beginnings = F.array_distinct(F.array(*[F.substring("fragment", 1, n) for n in range(1, FRAGMENT + 1)]))
    # The searches are the caller's own short list.
    asked = F.broadcast(spark.createDataFrame(wanted, "term string, piece string, at int, pieces int"))
    found = hits.select("sku_id", "place", F.explode(beginnings).alias("piece")).join(asked, "piece").groupBy(
        "term", "pieces", "sku_id", (F.col("place") - F.col("at")).alias("start")).count().where("count = pieces")
    of_keyword = F.broadcast(spark.createDataFrame(
        [(keyword, term, len(ts)) for keyword, ts in terms.items() for term in ts],
        "keyword string, term string, terms int"))
    return found.select("term", "sku_id").distinct().join(of_keyword, "term").groupBy(
        "keyword", "terms", "sku_id").count().where("count = terms").select("keyword", "sku_id")


def ranked(matches: DataFrame) -> DataFrame:
    """Adds ``pos`` within keyword and day: largest amount first, then the
    smaller ``user_id`` and ``sku_id``.

    Rows are numbered within bands of amounts, and each band starts after the
    rows of the higher ones, so that no task sorts a whole day.
    """
    banded = matches.withColumn("_band", F.coalesce(F.floor(F.col("order_amount") / BAND), F.lit(-2**63)).cast("bigint"))
    day = ["keyword", "dt"]
    higher = Window.partitionBy(*day).orderBy(F.col("_band").desc()).rowsBetween(Window.unboundedPreceding, -1)
    starts = banded.groupBy(*day, "_band").count().select(
        F.col("keyword").alias("_keyword"), F.col("dt").alias("_dt"), F.col("_band").alias("_of"),
        F.coalesce(F.sum("count").over(higher), F.lit(0)).alias("_start"))
    within = Window.partitionBy(*day, "_band").orderBy(F.col("order_amount").desc(), "user_id", "sku_id")
    numbered = banded.withColumn("_nr", F.row_number().over(within))
    return numbered.join(starts, (F.col("keyword") == F.col("_keyword")) & F.col("dt").eqNullSafe(F.col("_dt"))
                         & (F.col("_band") == F.col("_of"))).withColumn("pos", F.col("_nr") + F.col("_start"))
