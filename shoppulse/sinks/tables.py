"""Table sinks: partitioned tables, keyed day tables and keyed snapshots.

Plain Parquet has no ``MERGE``, so keyed writes are expressed as
"union with the rows already stored, keep one row per key, rewrite":

* :func:`write_daily` rewrites only the day partitions a batch touches
  (dynamic partition overwrite), so a micro-batch costs the size of the days
  it touches, not of the table.
* :func:`write_keyed_buckets` does the same for tables without a day column,
  with hash buckets of the key in place of days.

Both keep the winner under an explicit ordering, so writing the same batch
twice, or splitting input into batches differently, gives the same table.
The merged rows are first written to a staging folder inside the table,
because Spark cannot overwrite files it is still reading; an interrupted
overwrite is completed from there by the next write.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoppulse.session import path_exists, remove_own_dir


class held:
    """Context manager that keeps a frame materialised while it is used
    several times (listing the partitions it touches, then merging it), so
    its input is read and decoded once; cached blocks lost with an executor
    are recomputed from lineage."""

    def __init__(self, df: DataFrame):
        self.df = df

    def __enter__(self) -> DataFrame:
        return self.df.persist()

    def __exit__(self, *exc) -> None:
        self.df.unpersist()


def write_partitioned(df: DataFrame, path: str, *partition_cols: str) -> None:
    """Write ``df`` as Parquet partitioned by ``partition_cols``.  Only the
    partitions present in ``df`` are replaced.

    The rows are rebalanced by the partition columns first: adaptive
    execution gathers each partition's rows into few tasks (so a task does
    not write a small file into every folder) and splits a partition that is
    too large for one task into several files.
    """
    (df.hint("rebalance", *partition_cols).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))


def in_days(col: str, days: list) -> Column:
    """Membership in a list of partition values that may include NULL (the
    partition of rows whose day is unknown)."""
    known = [d for d in days if d is not None]
    cond = F.col(col).isin(known) if known else F.lit(False)
    return cond | F.col(col).isNull() if len(known) < len(days) else cond


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first under ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


_PENDING, _DONE = "_pending-", "_done"


def _replace_staged(df: DataFrame, path: str, *partition_cols: str) -> None:
    """Replace the partitions of ``df`` in a table that ``df`` may read from.

    The rows are written next to the table first, since Spark cannot
    overwrite files it is reading.  That copy stays until the table holds
    them: if the job dies in between, :func:`finish_pending` completes it.
    """
    spark = df.sparkSession
    staging = f"{path.rstrip('/')}/{_PENDING}{uuid.uuid4().hex[:12]}"
    df.write.parquet(staging)
    write_partitioned(spark.read.schema(df.schema).parquet(staging), path, *partition_cols)
    remove_own_dir(spark, staging)


def finish_pending(spark: SparkSession, path: str, *partition_cols: str) -> None:
    """Complete replacements of a table that an earlier, interrupted job left.

    Their copies are marked as done and stay where they are.
    """
    if not path_exists(spark, path):
        return
    jvm, fs, jpath = _fs(spark, path)
    for status in fs.listStatus(jpath):
        folder = status.getPath()
        at = lambda name: jvm.org.apache.hadoop.fs.Path(folder, name)
        if folder.getName().startswith(_PENDING) and fs.exists(at("_SUCCESS")) and not fs.exists(at(_DONE)):
            write_partitioned(spark.read.parquet(folder.toString()), path, *partition_cols)
            fs.create(at(_DONE), True).close()


def rewrite_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Replace the partitions of ``df`` in a table that ``df`` itself reads from."""
    _replace_staged(df, path, partition_col)


def _has_partitions(spark: SparkSession, path: str, partition_col: str) -> bool:
    if not path_exists(spark, path):
        return False
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    prefix = f"{partition_col}="
    names = [st.getPath().getName() for st in fs.listStatus(jpath)]
    return any(n.startswith(prefix) and n != f"{prefix}{_NO_BUCKET}" for n in names)


def write_daily(df: DataFrame, path: str, date_col: str,
                keys: Sequence[str] | None = None,
                order: Sequence[Column] | None = None,
                combine=None) -> list:
    """Write rows into a day-partitioned table.

    Without ``keys`` the rows are appended.  With ``keys``, each row replaces
    the stored row of the same key when it comes first under ``order``
    (default: keep the stored row).  ``combine(rows) -> rows`` replaces that
    rule: it receives the stored and incoming rows of the touched partitions
    (with ``_incoming`` 0 or 1) and returns the merged rows.  Only the days
    present in ``df`` are read and rewritten.  Returns the list of days
    touched (collected to the driver -- one value per day, never rows).
    """
    if not keys:
        df.write.mode("append").partitionBy(date_col).parquet(path)
        return []
    with held(df) as rows:
        return _merge_daily(rows, path, date_col, keys, order, combine)


def _merge_daily(df: DataFrame, path: str, date_col: str, keys, order, combine) -> list:
    spark = df.sparkSession
    finish_pending(spark, path, date_col)
    days = [r[0] for r in df.select(date_col).distinct().collect()]
    if not days:
        return []
    order = list(order or [])
    incoming = df.withColumn("_incoming", F.lit(1))
    def merge(rows: DataFrame) -> DataFrame:
        if combine is not None:
            return combine(rows)
        return keep_first(rows, [*keys], [*order, F.col("_incoming").asc()]).drop("_incoming")

    if not _has_partitions(spark, path, date_col):
        # Nothing stored yet: no merge with earlier rows, no staging.
        write_partitioned(merge(incoming).select(*df.columns), path, date_col)
        return days
    stored = (spark.read.schema(df.schema).parquet(path)
              .where(in_days(date_col, days))
              .select(*df.columns).withColumn("_incoming", F.lit(0)))
    merged = merge(stored.unionByName(incoming))
    _replace_staged(merged.select(*df.columns), path, date_col)
    return days


_SNAPSHOT = re.compile(r"^v=(\d+)$")


def _snapshots(spark: SparkSession, path: str) -> list[int]:
    if not path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    for status in fs.listStatus(jpath):
        m = _SNAPSHOT.match(status.getPath().getName())
        if m and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append(int(m.group(1)))
    return sorted(found)


def read_keyed(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """Newest complete snapshot of a keyed table, or None if there is none."""
    versions = _snapshots(spark, path)
    if not versions:
        return None
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(f"{path.rstrip('/')}/v={versions[-1]}")


_own_snapshots: set[str] = set()


def replace_snapshot(df: DataFrame, path: str, keep_snapshots: int = 2) -> int:
    """Write ``df`` as the next complete snapshot of ``path``, replacing the
    table's content.  Of the older snapshots, those beyond ``keep_snapshots``
    that this process has written are removed."""
    spark = df.sparkSession
    versions = _snapshots(spark, path)
    nxt = (versions[-1] + 1) if versions else 0
    folder = path.rstrip("/")
    df.write.mode("overwrite").parquet(f"{folder}/v={nxt}")
    _own_snapshots.add(f"{folder}/v={nxt}")
    for old in versions[:len(versions) - keep_snapshots + 1]:
        if f"{folder}/v={old}" in _own_snapshots:
            remove_own_dir(spark, f"{folder}/v={old}")
            _own_snapshots.discard(f"{folder}/v={old}")
    return nxt


BUCKET_COL = "_bucket"
# Hash buckets of a keyed table unless its creator asks for another number.
# A write rewrites the buckets its rows fall in; choose about one bucket per
# million rows that the table will hold.
DEFAULT_BUCKETS = 16
# The bucket of a file without rows that keeps the schema of an empty table.
_NO_BUCKET = -1


def bucket_of(cols: Sequence[str], buckets: int) -> Column:
    return F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(buckets)).cast("int")


_LAYOUT = re.compile(r"^_buckets-(\d+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def table_buckets(spark: SparkSession, path: str) -> int | None:
    """Bucket count recorded when a keyed table was created (an empty
    ``_buckets-N`` marker file in its root), or None."""
    if not path_exists(spark, path):
        return None
    _, fs, jpath = _fs(spark, path)
    for st in fs.listStatus(jpath):
        m = _LAYOUT.match(st.getPath().getName())
        if m:
            return int(m.group(1))
    return None


def _create_keyed_table(df: DataFrame, path: str, buckets: int) -> None:
    jvm, fs, jpath = _fs(df.sparkSession, path)
    fs.mkdirs(jpath)
    df.limit(0).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{BUCKET_COL}={_NO_BUCKET}")
    fs.create(jvm.org.apache.hadoop.fs.Path(jpath, f"_buckets-{buckets}"), True).close()


def write_keyed_buckets(df: DataFrame, path: str, keys: Sequence[str],
                        order: Sequence[Column] | None = None, buckets: int | None = None,
                        bucket_by: Sequence[str] | None = None, combine=None) -> list:
    """Keyed table without a day column, laid out in hash buckets (of
    ``bucket_by``, default the key); a write rewrites only the buckets its
    rows fall in.

    The number of buckets is fixed when the table is created: ``buckets``, or
    ``DEFAULT_BUCKETS``.  An empty ``_buckets-N`` file in the table's root
    records it.  A table created by an empty write can be read.

    This is :func:`write_daily` with the bucket as the partition, so the same
    idempotence holds.  ``bucket_by`` must be functionally determined by the
    key (for example the user of an order).  Returns the buckets touched.
    """
    spark = df.sparkSession
    count = table_buckets(spark, path)
    if count is None:
        count = buckets or DEFAULT_BUCKETS
        _create_keyed_table(df, path, count)
    return _write_buckets(df, path, keys, order, count, bucket_by, combine)


def _write_buckets(df: DataFrame, path: str, keys, order, count: int, bucket_by,
                   combine) -> list:
    bucket = bucket_of(list(bucket_by or keys), count)
    return write_daily(df.withColumn(BUCKET_COL, bucket), path, BUCKET_COL,
                       keys=keys, order=order, combine=combine)


def read_keyed_buckets(spark: SparkSession, path: str,
                       only_buckets: list | None = None) -> DataFrame | None:
    """Rows of a table written by :func:`write_keyed_buckets`, or None;
    ``only_buckets`` prunes the read to those bucket folders."""
    if not path_exists(spark, path):
        return None
    df = spark.read.parquet(path)
    if only_buckets is not None:
        df = df.where(F.col(BUCKET_COL).isin(only_buckets))
    return df.drop(BUCKET_COL)


def buckets_for(keys: DataFrame, cols: Sequence[str], path: str) -> list | None:
    """The buckets of the keyed table at ``path`` that rows with these key
    values fall in (at most the table's bucket count, gathered on the driver
    for partition pruning); None when the table does not exist yet."""
    count = table_buckets(keys.sparkSession, path)
    if count is None:
        return None
    return [r[0] for r in keys.select(bucket_of(list(cols), count).alias("b"))
            .distinct().collect()]
