"""Content-addressed archive of WARC records.

An archive folder holds two tables: ``payloads`` keeps the bytes of each
distinct payload once, under their SHA-256 digest; ``headers`` keeps the exact
header of every record with the digest of its payload.  Joining the two gives
the original records back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.llm.tables import read_table
from shoppulse.session import work_dir

#: Payloads shorter than this are always written as responses.
LEAST_REVISIT_BYTES = 100
#: Capture time written where the records have none of their own.
NO_DATE = "1970-01-01T00:00:00Z"


def _line(name: str, value: Column) -> Column:
    """A header line, or nothing for a null value; line breaks are escaped."""
    safe = F.replace(F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.coalesce(F.concat(F.lit(f"{name}: "), safe, F.lit("\r\n")), F.lit(""))


def _urn(record_id: Column, copy: Column) -> Column:
    return F.concat(F.lit("<urn:record:"), F.coalesce(record_id.cast("string"), F.lit("none")),
                    F.lit(":"), copy.cast("string"), F.lit(">"))


def write_archive(records: DataFrame, path: str, id_col: str, uri_col: str, payload_col: str,
                  date: str = NO_DATE) -> None:
    """Write one WARC record per row of ``records`` to the archive at ``path``.

    Of rows with equal payloads the one with the smallest id is a response
    and the others revisit it; payloads under ``LEAST_REVISIT_BYTES`` are
    always responses.  A null payload is empty, a null id sorts last, and a
    null URI leaves its header line out.  Repeated rows become records of
    their own, numbered from 1.
    """
    rows = records.select(F.col(id_col).cast("long").alias("id"), F.col(uri_col).cast("string").alias("uri"),
                          F.coalesce(F.col(payload_col).cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    rows.dropDuplicates(["digest"]).select("digest", "payload").write.option(
        "compression", "zstd").parquet(f"{path}/payloads")

    # Counting repeated rows and taking minima before the join keeps a payload
    # that many records share from gathering in one task.
    each = rows.groupBy("id", "uri", "digest", F.length("payload").cast("long").alias("n")).agg(
        F.count("*").alias("repeats"))
    first = each.groupBy("digest").agg(F.min(F.struct(F.col("id").isNull().alias("no_id"), "id",
                                                      F.col("uri").isNull().alias("no_uri"), "uri")).alias("first"))
    numbered = each.join(first, "digest").withColumn(
        "copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("repeats"))))
    response = (F.col("n") < LEAST_REVISIT_BYTES) | (
        F.col("id").eqNullSafe(F.col("first.id")) & F.col("uri").eqNullSafe(F.col("first.uri"))
        & (F.col("copy") == 1))
    header = F.concat(
        F.lit("WARC/1.1\r\n"),
        _line("WARC-Type", F.when(response, "response").otherwise("revisit")),
        _line("WARC-Record-ID", _urn(F.col("id"), F.col("copy"))),
        _line("WARC-Target-URI", F.col("uri")),
        _line("WARC-Date", F.lit(date)),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        _line("WARC-Refers-To", F.when(~response, _urn(F.col("first.id"), F.lit(1)))),
        _line("Content-Length", F.when(response, F.col("n")).otherwise(0).cast("string")),
        F.lit("\r\n"))
    numbered.select("id", header.alias("header"), "digest").write.option(
        "compression", "zstd").parquet(f"{path}/headers")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of an archive: ``id``, ``record_type``, ``refers_to``,
    ``digest``, ``payload_bytes``, ``header``, ``payload`` and ``record``.

    ``payload`` is the full payload, also for revisits; ``record`` is the
    record as a WARC file holds it, where a revisit has no body.  Reading
    fails if stored bytes do not match their digest.
    """
    stored = spark.read.parquet(f"{path}/payloads")
    checked = stored.select(
        F.when(F.sha2("payload", 256) == F.col("digest"), F.col("digest")).otherwise(
            F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest")))).alias("digest"),
        F.length("payload").cast("long").alias("payload_bytes"), "payload")
    named = lambda pattern: F.regexp_extract("header", pattern, 1)
    headers = spark.read.parquet(f"{path}/headers").withColumns({
        "record_type": named(r"\r\nWARC-Type: (\w+)\r\n"),
        "refers_to": F.expr("try_cast(nullif(regexp_extract(header, "
                            r"'\r\nWARC-Refers-To: <urn:record:(-?[0-9]+):', 1), '') as bigint)")})
    body = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit(b""))
    return headers.join(checked, "digest").select(
        "id", "record_type", "refers_to", "digest", "payload_bytes", "header", "payload",
        F.concat(F.col("header").cast("binary"), body, F.lit(b"\r\n\r\n")).alias("record"))


def page_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page and read the archive back.

    Columns: ``page_id``, ``payload_bytes`` and ``payload_digest``, both taken
    from the payload as read back, ``record_type`` and ``refers_to``, the page
    whose response a revisit stands for.
    """
    path = work_dir(spark, "warc")
    write_archive(read_table(spark, tables_dir, "pages"), path, "page_id", "url", "html")
    return read_archive(spark, path).select(
        F.col("id").alias("page_id"), F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"), "record_type", "refers_to")
