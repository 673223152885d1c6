"""Exact duplicates up to white space, found by progressive refinement.

Texts are compared by length first, then by a hash of their beginning, and
only texts that still have a possible partner are read and hashed in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.llm.tables import WHITE_SPACE, join_side, keep_rows, materialise, read_table, row_key, stored_result

#: Characters of the squeezed text that the second refinement step hashes.
PREFIX_CHARS = 256


@stored_result
def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 digest_all: bool = False) -> DataFrame:
    """Group texts that are equal once all white space is deleted.

    Returns one row per input row: ``row_key`` (hash of id and text), ``id``,
    ``keep_id``, ``group_size``, ``kept`` and ``digest``.  The row with the
    most characters in its original text stays, then the smallest id; ids
    that are null come last.  Of rows repeated with the same id and text, one
    stays.  A null text counts as empty.  ``digest`` is the SHA-256 of the
    squeezed text; texts without a partner have none unless ``digest_all``
    asks for it.
    """
    squeezed = F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), WHITE_SPACE + "+", "")
    texts = docs.select(
        row_key(id_col, text_col).alias("row_key"), F.col(id_col).alias("id"),
        F.coalesce(F.length(text_col), F.lit(0)).alias("n_chars"), squeezed.alias("squeezed"))
    size, start = F.length("squeezed"), F.xxhash64(F.substring("squeezed", 1, PREFIX_CHARS))
    narrow = materialise(texts.select(
        "row_key", "id", "n_chars", size.alias("size"), start.alias("start"),
        (F.sha2("squeezed", 256) if digest_all else F.lit(None).cast("string")).alias("digest")),
        "exact-dedup")

    sizes = narrow.groupBy("size").count().where("count > 1").select("size")
    shared = materialise(
        narrow.join(join_side(sizes, 16), "size", "left_semi")
        .groupBy("size", "start").count().where("count > 1").select("size", "start"),
        "exact-dedup-shared")
    shared_side = join_side(shared, 32)
    alone = narrow.join(shared_side, ["size", "start"], "left_anti")
    if digest_all:
        rivals = narrow.join(shared_side, ["size", "start"], "left_semi")
    else:
        rivals = materialise(
            texts.withColumns({"size": size, "start": start})
            .join(shared_side, ["size", "start"], "left_semi")
            .select("row_key", "id", "n_chars", F.sha2("squeezed", 256).alias("digest")),
            "exact-dedup-rivals")

    # Repeated rows are counted before any row meets its group, so that no
    # task has to hold them one by one.
    rows = rivals.groupBy("row_key", "id", "n_chars", "digest").agg(F.count("*").alias("repeats"))
    groups = rows.groupBy("digest").agg(
        F.sum("repeats").alias("group_size"),
        F.min(F.struct((-F.col("n_chars")).alias("order"), F.col("id").isNull().alias("no_id"),
                       "id", "row_key")).alias("keep"))
    grouped = (
        rows.join(groups, "digest")
        .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("repeats"))))
        .select("row_key", "id", F.col("keep.id").alias("keep_id"), "group_size",
                ((F.col("row_key") == F.col("keep.row_key")) & (F.col("copy") == 1)).alias("kept"),
                "digest"))
    return grouped.unionByName(alone.select(
        "row_key", "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "digest"))


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns kept."""
    groups = exact_groups(docs, id_col, text_col)
    verdicts = groups.where("group_size > 1").groupBy("row_key").agg(
        F.max("kept").alias("kept"), F.count("*").alias("repeats"))
    return keep_rows(docs, verdicts.where("not kept or repeats > 1"), id_col, text_col)


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy that stays for it.

    Columns: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``, the digest of the text without white space.
    """
    groups = exact_groups(read_table(spark, tables_dir, "documents"), digest_all=True)
    return groups.select(F.col("id").alias("doc_id"), "keep_id", "group_size", "kept",
                         F.col("digest").alias("text_sha256"))
