"""Batch jobs over the change feeds: unpacked changes, per-table routing,
quarantine, and the user, province and product dimensions.

Each ``*_SQL`` constant is the DuckDB statement that states the same result
over the raw tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.functions import labels as L
from shoppulse.operators import cdc, dimensions
from shoppulse.plans.common import DIMENSION_AS_OF, ORDER_AGE_AS_OF, keep_keyed, table
from shoppulse.session import work_dir
from shoppulse.sinks.tables import held
from shoppulse.sources.tables import read_topic


def canal_feed_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cdc.canal_changes(read_topic(spark, tables_dir, "canal_feed"))


def maxwell_feed_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cdc.maxwell_changes(read_topic(spark, tables_dir, "maxwell_feed"))


def canal_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One change row per row element of each valid Canal envelope."""
    ch = cdc.with_data_text(canal_feed_changes(spark, tables_dir))
    return ch.select("partition", "offset", "version", "pos", "table", "op", "row_id", "data")


CANAL_ROWS_SQL = """
cb AS (
  SELECT "partition", "offset", arrival,
         CASE WHEN json_valid(value) THEN CAST(value AS JSON) END AS j
  FROM canal_feed
),
cv AS (
  SELECT * FROM cb
  WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.table') = 'VARCHAR'
    AND json_type(j, '$.type') = 'VARCHAR' AND json_type(j, '$.data') = 'ARRAY'
),
ce AS (
  SELECT "partition", "offset", arrival, j,
         unnest(range(CAST(json_array_length(j, '$.data') AS BIGINT))) AS pos
  FROM cv
),
canal AS (
  SELECT "partition", "offset", arrival,
         CAST(json_extract(j, '$.id') AS BIGINT) AS version,
         CAST(pos AS INTEGER) AS pos,
         json_extract_string(j, '$.table') AS "table",
         lower(json_extract_string(j, '$.type')) AS op,
         json_extract(j, '$.data[' || pos || ']') AS r
  FROM ce
)
"""

MAXWELL_ROWS_SQL = """
mb AS (
  SELECT "partition", "offset", arrival,
         CASE WHEN json_valid(value) THEN CAST(value AS JSON) END AS j
  FROM maxwell_feed
),
maxwell AS (
  SELECT "partition", "offset", arrival,
         CAST(json_extract(j, '$.xid') AS BIGINT) AS version, 0 AS pos,
         json_extract_string(j, '$.table') AS "table",
         json_extract_string(j, '$.type') AS op,
         json_extract(j, '$.data') AS r
  FROM mb
  WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.table') = 'VARCHAR'
    AND json_type(j, '$.type') = 'VARCHAR' AND json_type(j, '$.data') = 'OBJECT'
)
"""

CANAL_CHANGES_SQL = f"""
WITH {CANAL_ROWS_SQL}
SELECT "partition", "offset", version, pos, "table", op,
       json_extract_string(r, '$.id') AS row_id, CAST(r AS VARCHAR) AS data
FROM canal
"""


def maxwell_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One change row per valid Maxwell message, operation as sent."""
    ch = cdc.with_data_text(maxwell_feed_changes(spark, tables_dir))
    return ch.select("partition", "offset", "version", "table", "op", "row_id", "data")


MAXWELL_CHANGES_SQL = f"""
WITH {MAXWELL_ROWS_SQL}
SELECT "partition", "offset", version, "table", op,
       json_extract_string(r, '$.id') AS row_id, CAST(r AS VARCHAR) AS data
FROM maxwell
"""


def route_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canal changes of the eight business tables with their topic."""
    routed = cdc.route_changes(canal_feed_changes(spark, tables_dir))
    return cdc.with_data_text(routed).select(
        "topic", "row_id", "version", "pos", "partition", "offset", "data")


ROUTE_FILTER_SQL = """
  "table" IN ('order_info', 'order_detail', 'user_info', 'base_province', 'base_category3',
              'sku_info', 'spu_info', 'base_trademark')
  AND op IN ('insert', 'update', 'bootstrap-insert')
  AND ("table" <> 'order_info' OR op = 'insert')
"""

ROUTE_CHANGES_SQL = f"""
WITH {CANAL_ROWS_SQL}
SELECT 'ods_' || "table" AS topic, json_extract_string(r, '$.id') AS row_id, version, pos,
       "partition", "offset", CAST(r AS VARCHAR) AS data
FROM canal WHERE {ROUTE_FILTER_SQL}
"""


def cdc_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change-feed messages of both dialects that yield no change row."""
    canal = cdc.quarantine(read_topic(spark, tables_dir, "canal_feed"), "canal")
    maxwell = cdc.quarantine(read_topic(spark, tables_dir, "maxwell_feed"), "maxwell")
    cols = ["dialect", "partition", "offset", "reason"]
    return canal.select(*cols).unionByName(maxwell.select(*cols))


CDC_QUARANTINE_SQL = """
WITH cb AS (
  SELECT "partition", "offset", CASE WHEN json_valid(value) THEN CAST(value AS JSON) END AS j
  FROM canal_feed
), c AS (
  SELECT 'canal' AS dialect, "partition", "offset",
    CASE
      WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'malformed'
      WHEN json_type(j, '$.isDdl') = 'BOOLEAN' AND CAST(json_extract(j, '$.isDdl') AS BOOLEAN) THEN 'ddl'
      WHEN json_type(j, '$.table') IS DISTINCT FROM 'VARCHAR'
        OR json_type(j, '$.type') IS DISTINCT FROM 'VARCHAR' THEN 'no_table'
      WHEN json_type(j, '$.data') IS DISTINCT FROM 'ARRAY'
        OR json_array_length(j, '$.data') = 0 THEN 'no_data'
    END AS reason
  FROM cb
), mb AS (
  SELECT "partition", "offset", CASE WHEN json_valid(value) THEN CAST(value AS JSON) END AS j
  FROM maxwell_feed
), m AS (
  SELECT 'maxwell' AS dialect, "partition", "offset",
    CASE
      WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'malformed'
      WHEN json_type(j, '$.table') IS DISTINCT FROM 'VARCHAR'
        OR json_type(j, '$.type') IS DISTINCT FROM 'VARCHAR' THEN 'no_table'
      WHEN json_type(j, '$.data') IS DISTINCT FROM 'OBJECT' THEN 'no_data'
    END AS reason
  FROM mb
)
SELECT * FROM c WHERE reason IS NOT NULL
UNION ALL
SELECT * FROM m WHERE reason IS NOT NULL
"""


def user_labels_sql(src: str, as_of: str) -> str:
    return f"""
    SELECT *, CASE
        WHEN age IS NULL THEN NULL
        WHEN age <= 20 THEN '{L.AGE_LOW}' WHEN age <= 30 THEN '{L.AGE_MID}'
        ELSE '{L.AGE_HIGH}' END AS age_group,
      CASE WHEN gender IS NOT DISTINCT FROM 'F' THEN '{L.GENDER_FEMALE}'
           ELSE '{L.GENDER_MALE}' END AS gender_name
    FROM (
      SELECT *, CAST(floor(date_diff('day', birthday, DATE '{as_of}') / 365.0) AS INTEGER) AS age
      FROM (
        SELECT * REPLACE (CASE WHEN regexp_full_match(birthday, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                               THEN try_cast(birthday AS DATE) END AS birthday)
        FROM {src}
      )
    )
    """


def user_dimension(spark: SparkSession, tables_dir: str,
                   as_of: str = DIMENSION_AS_OF) -> DataFrame:
    """Typed, labelled user changes routed to ``ods_user_info``, one row per
    change with a valid birthday; the others are stored in a quarantine."""
    routed = cdc.route_changes(canal_feed_changes(spark, tables_dir))
    users = routed.where(F.col("topic") == "ods_user_info")
    valid, bad = dimensions.user_dimension(users, as_of)
    bad.select("version", "pos", "id", F.col("_birthday_text").alias("birthday")).write.parquet(
        work_dir(spark, "user_quarantine"))
    return valid.select("version", "pos", "id", "user_level", "birthday", "gender",
                        "age_group", "gender_name")


USER_DIMENSION_SQL = f"""
WITH {CANAL_ROWS_SQL},
u AS (
  SELECT version, pos, CAST(json_extract_string(r, '$.id') AS BIGINT) AS id,
         json_extract_string(r, '$.user_level') AS user_level,
         json_extract_string(r, '$.birthday') AS birthday,
         json_extract_string(r, '$.gender') AS gender
  FROM canal WHERE "table" = 'user_info' AND op IN ('insert', 'update')
)
SELECT version, pos, id, user_level, birthday, gender, age_group, gender_name
FROM ({user_labels_sql('u', DIMENSION_AS_OF)})
WHERE birthday IS NOT NULL
"""


def current_provinces(canal: DataFrame, maxwell: DataFrame) -> DataFrame:
    """Province dimension from both feeds: the newest row per id within each
    feed; where both feeds hold an id, Canal's row is kept."""
    c = dimensions.province_changes(dimensions.insert_or_update(canal, "base_province"))
    m = dimensions.province_changes(maxwell.where(
        (F.col("table") == "base_province") & F.col("op").isin(*cdc.ODS_OPS)))
    cur_c = dimensions.current_rows(c).select("id", *dimensions.PROVINCE_COLUMNS,
                                              F.lit(0).alias("_feed"))
    cur_m = dimensions.current_rows(m).select("id", *dimensions.PROVINCE_COLUMNS,
                                              F.lit(1).alias("_feed"))
    both = cur_c.unionByName(cur_m)
    return dimensions.cdc.latest_per_key(both, ["id"], [F.col("_feed").asc()]).drop("_feed")


def province_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current province rows from the Canal and Maxwell feeds."""
    return current_provinces(canal_feed_changes(spark, tables_dir),
                             maxwell_feed_changes(spark, tables_dir))


PROVINCE_DIMENSION_SQL = f"""
WITH {CANAL_ROWS_SQL}, {MAXWELL_ROWS_SQL},
p AS (
  SELECT 0 AS feed, version, pos, "offset", r FROM canal
  WHERE "table" = 'base_province' AND op IN ('insert', 'update')
  UNION ALL
  SELECT 1, version, pos, "offset", r FROM maxwell
  WHERE "table" = 'base_province' AND op IN ('insert', 'update', 'bootstrap-insert')
),
t AS (
  SELECT feed, version, pos, "offset", CAST(json_extract_string(r, '$.id') AS BIGINT) AS id,
         json_extract_string(r, '$.name') AS name,
         json_extract_string(r, '$.area_code') AS area_code,
         json_extract_string(r, '$.iso_code') AS iso_code
  FROM p
)
SELECT id, name, area_code, iso_code FROM t WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY feed, version DESC NULLS LAST, pos DESC,
                           "offset" DESC) = 1
"""


def upsert_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current user rows from the Maxwell feed, highest xid per id, kept in a
    keyed table and read back."""
    return keep_keyed(dimensions.upsert_users(maxwell_feed_changes(spark, tables_dir)), "id",
                      [F.col("version").desc()])


UPSERT_DIMENSION_SQL = f"""
WITH {MAXWELL_ROWS_SQL},
u AS (
  SELECT CAST(json_extract_string(r, '$.id') AS BIGINT) AS id,
         json_extract_string(r, '$.user_level') AS user_level,
         json_extract_string(r, '$.birthday') AS birthday,
         json_extract_string(r, '$.gender') AS gender, version, arrival, "offset"
  FROM maxwell
  WHERE "table" = 'user_info' AND op IN ('insert', 'update', 'bootstrap-insert')
)
SELECT id, user_level, birthday, gender, version FROM u WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY version DESC NULLS LAST,
                           arrival DESC, "offset" DESC) = 1
"""


def merged_users(user_info: DataFrame, canal: DataFrame) -> DataFrame:
    """User table dump with the Canal user changes applied, column by column."""
    changes = dimensions.insert_or_update(canal, "user_info")
    return dimensions.merge_columns(
        user_info, changes,
        {"user_level": "string", "birthday": "string", "gender": "string"},
        create_ops=("insert", "update"))


def user_dimension_merge(spark: SparkSession, tables_dir: str,
                         as_of: str = DIMENSION_AS_OF) -> DataFrame:
    """Each user's current labelled row: the dump plus the Canal changes.

    Users are written to a keyed table and read back; those without a valid
    birthday are stored in a quarantine.
    """
    merged = merged_users(table(spark, tables_dir, "user_info"),
                          canal_feed_changes(spark, tables_dir))
    with held(dimensions.label_users(merged, as_of)) as labelled:
        valid, bad = dimensions.split_valid_birthdays(labelled)
        bad.select("id", F.col("_birthday_text").alias("birthday")).write.parquet(
            work_dir(spark, "user_quarantine"))
        return keep_keyed(valid.select("id", "user_level", "birthday", "gender", "age_group",
                                       "gender_name"), "id")


USER_DIMENSION_MERGE_SQL = f"""
WITH {CANAL_ROWS_SQL},
ch AS (
  SELECT CAST(json_extract_string(r, '$.id') AS BIGINT) AS id, version, pos, "offset", op, r
  FROM canal WHERE "table" = 'user_info' AND op IN ('insert', 'update')
),
cur AS (
  SELECT id, 0 AS src, NULL::BIGINT AS version, 0 AS pos, NULL::BIGINT AS "offset",
         true AS creates, true AS hl, user_level, true AS hb, birthday, true AS hg, gender
  FROM user_info
  UNION ALL
  SELECT id, 1, version, pos, "offset", op = 'insert',
         json_exists(r, '$.user_level'), json_extract_string(r, '$.user_level'),
         json_exists(r, '$.birthday'), json_extract_string(r, '$.birthday'),
         json_exists(r, '$.gender'), json_extract_string(r, '$.gender')
  FROM ch
),
m AS (
  SELECT id,
    arg_max_null(user_level, (src, version, pos, "offset")) FILTER (WHERE hl) AS user_level,
    arg_max_null(birthday, (src, version, pos, "offset")) FILTER (WHERE hb) AS birthday,
    arg_max_null(gender, (src, version, pos, "offset")) FILTER (WHERE hg) AS gender
  FROM cur WHERE id IS NOT NULL
  GROUP BY id
)
SELECT id, user_level, birthday, gender, age_group, gender_name
FROM ({user_labels_sql('m', DIMENSION_AS_OF)})
WHERE birthday IS NOT NULL
"""


def users_by_age_band(spark: SparkSession, tables_dir: str,
                      as_of: str = ORDER_AGE_AS_OF) -> DataFrame:
    """Users of the user table per age band; invalid birthdays form NULL."""
    users = table(spark, tables_dir, "user_info").select("birthday")
    band = L.age_band(L.age_years(L.strict_date(F.col("birthday")), as_of))
    return users.groupBy(band.alias("age_group")).agg(F.count("*").alias("users"))


USERS_BY_AGE_BAND_SQL = f"""
SELECT age_group, count(*) AS users
FROM ({user_labels_sql('user_info', ORDER_AGE_AS_OF)})
GROUP BY age_group
"""

SKU_COLUMNS = dimensions.SKU_COLUMNS


def merged_skus(sku_info: DataFrame, canal: DataFrame) -> DataFrame:
    """Product table with the Canal product edits applied, column by column."""
    changes = dimensions.insert_or_update(canal, "sku_info")
    return dimensions.merge_columns(sku_info, changes, SKU_COLUMNS)


def sku_dimension_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's current row: the product table plus the Canal edits,
    kept in a keyed table and read back."""
    merged = merged_skus(table(spark, tables_dir, "sku_info"),
                         canal_feed_changes(spark, tables_dir))
    return keep_keyed(merged.select("id", *SKU_COLUMNS), "id")


SKU_MERGE_CTE_SQL = """
skch AS (
  SELECT CAST(json_extract_string(r, '$.id') AS BIGINT) AS id, version, pos, "offset", op, r
  FROM canal WHERE "table" = 'sku_info' AND op IN ('insert', 'update')
),
skcur AS (
  SELECT id, 0 AS src, NULL::BIGINT AS version, 0 AS pos, NULL::BIGINT AS "offset", true AS creates,
         true AS h1, spu_id, true AS h2, price, true AS h3, sku_name,
         true AS h4, tm_id, true AS h5, category3_id
  FROM sku_info
  UNION ALL
  SELECT id, 1, version, pos, "offset", op = 'insert',
         json_exists(r, '$.spu_id'), CAST(json_extract_string(r, '$.spu_id') AS BIGINT),
         json_exists(r, '$.price'), CAST(json_extract_string(r, '$.price') AS DECIMAL(10,2)),
         json_exists(r, '$.sku_name'), json_extract_string(r, '$.sku_name'),
         json_exists(r, '$.tm_id'), CAST(json_extract_string(r, '$.tm_id') AS BIGINT),
         json_exists(r, '$.category3_id'), CAST(json_extract_string(r, '$.category3_id') AS BIGINT)
  FROM skch
),
skus_merged AS (
  SELECT id,
    arg_max_null(spu_id, (src, version, pos, "offset")) FILTER (WHERE h1) AS spu_id,
    arg_max_null(price, (src, version, pos, "offset")) FILTER (WHERE h2) AS price,
    arg_max_null(sku_name, (src, version, pos, "offset")) FILTER (WHERE h3) AS sku_name,
    arg_max_null(tm_id, (src, version, pos, "offset")) FILTER (WHERE h4) AS tm_id,
    arg_max_null(category3_id, (src, version, pos, "offset")) FILTER (WHERE h5) AS category3_id
  FROM skcur WHERE id IS NOT NULL
  GROUP BY id HAVING bool_or(creates)
)
"""

SKU_DIMENSION_MERGE_SQL = f"""
WITH {CANAL_ROWS_SQL}, {SKU_MERGE_CTE_SQL}
SELECT * FROM skus_merged
"""


def feed_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the business tables for which one feed delivered fewer changes."""
    return cdc.feed_differences(canal_feed_changes(spark, tables_dir),
                                maxwell_feed_changes(spark, tables_dir))


FEED_RECONCILIATION_SQL = f"""
WITH {CANAL_ROWS_SQL}, {MAXWELL_ROWS_SQL},
b AS (
  SELECT DISTINCT 1 AS canal, "table", json_extract_string(r, '$.id') AS row_id, version, pos
  FROM canal WHERE {ROUTE_FILTER_SQL}
  UNION ALL
  SELECT DISTINCT 0, "table", json_extract_string(r, '$.id'), version, 0
  FROM maxwell WHERE {ROUTE_FILTER_SQL}
)
SELECT "table", row_id, count(*) FILTER (canal = 1) AS canal_changes,
       count(*) FILTER (canal = 0) AS maxwell_changes
FROM b WHERE row_id IS NOT NULL GROUP BY "table", row_id
HAVING count(*) FILTER (canal = 1) <> count(*) FILTER (canal = 0)
"""
