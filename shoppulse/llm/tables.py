"""Reading corpus tables, intermediate tables and size-checked joins."""

from __future__ import annotations

import functools
import threading
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.session import remove_own_dir, work_dir

#: Largest join side, in estimated bytes, that is sent to every executor.
BROADCAST_BYTES = 16 << 20

#: One white-space character / one word of a text, as regular expressions.
WHITE_SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


#: Folders that the operators running in this thread have stored.
_stored: ContextVar[list[str] | None] = ContextVar("stored", default=None)
_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_cleaning, _cleaning_lock = {"writes": 0, "before": "false"}, threading.Lock()


@contextmanager
def _without_shuffle_files(spark: SparkSession):
    """Free the shuffle files of the queries that run inside, also when
    several threads write at a time."""
    with _cleaning_lock:
        if not _cleaning["writes"]:
            _cleaning["before"] = spark.conf.get(_CLEAN_UP, "false") or "false"
            spark.conf.set(_CLEAN_UP, "true")
        _cleaning["writes"] += 1
    try:
        yield
    finally:
        with _cleaning_lock:
            _cleaning["writes"] -= 1
            if not _cleaning["writes"]:
                spark.conf.set(_CLEAN_UP, _cleaning["before"])


def materialise(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the cluster's shared work folder and read it back.

    This cuts the lineage and lets several later steps read the rows without
    computing them again; a lost executor only costs a re-read.  The shuffle
    files behind the rows are not needed any more and go at once.
    """
    spark = df.sparkSession
    path = work_dir(spark, purpose)
    made = _stored.get()
    if made is not None:
        made.append(path)
    with _without_shuffle_files(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession):
    """Delete the tables that this thread stores inside the block at its end.

    The block gets the list of their folders; what it takes out stays.
    """
    made: list[str] = []
    outer = _stored.set(made)
    try:
        yield made
    finally:
        _stored.reset(outer)
        for path in made:
            remove_own_dir(spark, path)


def stored_result(operator):
    """Decorator: store the operator's result, then delete the intermediate
    tables that it has stored."""
    @functools.wraps(operator)
    def run(*args, **kwargs) -> DataFrame:
        with temporary_tables(SparkSession.active()) as made:
            kept = materialise(operator(*args, **kwargs), operator.__name__.strip("_"))
            path = made.pop()
        outer = _stored.get()
        if outer is not None:
            outer.append(path)
        return kept
    return run


def join_side(df: DataFrame, row_bytes: int | None = None) -> DataFrame:
    """``df`` as the smaller side of a join.

    It is measured first: up to ``BROADCAST_BYTES`` it is broadcast, beyond
    that Spark shuffles both sides.  Give ``row_bytes`` where all columns have
    a fixed size; otherwise the rows' contents are added up.  Use it on stored
    or small frames.
    """
    if row_bytes is None:
        size = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    else:
        size = df.count() * row_bytes
    return F.broadcast(df) if size <= BROADCAST_BYTES else df


def row_key(id_col: str, text_col: str) -> Column:
    """64-bit key of a row's id and text; equal only for repeated rows."""
    return F.xxhash64(F.col(id_col), F.col(text_col))


def keep_rows(docs: DataFrame, verdicts: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows that ``verdicts`` rejects, all columns kept.

    ``verdicts`` has one row for each ``row_key`` of which not every row
    stays: where ``kept`` is false all of them go, else one of them stays.
    """
    side = verdicts.select(F.col("row_key").alias("_row_key"), F.col("kept").alias("_kept"))
    judged = docs.withColumn("_row_key", row_key(id_col, text_col)).join(
        join_side(materialise(side, "verdicts"), 24), "_row_key", "left")
    untouched = judged.where("_kept is null").select(*docs.columns)
    repeated = judged.where("_kept").dropDuplicates(["_row_key"]).select(*docs.columns)
    return untouched.unionByName(repeated)
