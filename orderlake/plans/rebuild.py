"""Rebuilding the curated table from the raw zone.

``rebuilt_orders`` is the lazy plan shared by the reports: every raw drop, one row per
order_id (the version from the latest-arriving file wins), cleaned and flagged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.operators.cleaning import clean, clean_orders as clean_chain, keep_latest_arrival, require_rows, with_content_hash
from orderlake.schemas import RAW_COLUMNS, RAW_TABLE_SCHEMA
from orderlake.session import new_work_path
from orderlake.sources.lake import overwrite_partitions, read_curated, write_partitioned
from orderlake.sources.manifest import with_arrival
from orderlake.sources.tables import OrderLake, table_path


def raw_drops(lake: OrderLake) -> DataFrame:
    """The crawled raw zone with its declared column types plus ``source_file``."""
    declared = T.StructType([*RAW_TABLE_SCHEMA.fields, T.StructField("source_file", T.StringType())])
    return lake.spark.read.schema(declared).parquet(table_path(lake.root, "order_drops"))


def latest_versions(drops: DataFrame, files: DataFrame) -> DataFrame:
    """One raw row per order_id: the version from the latest-arriving file."""
    return keep_latest_arrival(with_arrival(with_content_hash(drops), files), F.col("arrived_at")).select(*RAW_COLUMNS)


def rebuilt_orders(drops: DataFrame, files: DataFrame) -> DataFrame:
    """Lazy rows of the rebuilt curated table."""
    return clean(latest_versions(drops, files))


def curated_from_raw(spark: SparkSession, root: str) -> DataFrame:
    lake = OrderLake(spark, root)
    return rebuilt_orders(raw_drops(lake), lake.drop_files)


def rebuild_table(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Rebuild the curated table at ``target`` from every raw drop, replacing it whole."""
    lake = OrderLake(spark, root)
    drops = raw_drops(lake)
    require_rows(drops, "order_drops")
    write_partitioned(rebuilt_orders(drops, lake.drop_files), target)
    return read_curated(spark, target)


def full_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the curated orders into a fresh folder of the shared work area."""
    return rebuild_table(spark, root, new_work_path(spark, "full_rebuild") + "/orders")


def clean_orders(spark: SparkSession, root: str) -> DataFrame:
    """The cleaning chain over all raw drops as one batch (any survivor per order_id)."""
    return clean_chain(raw_drops(OrderLake(spark, root)))


def backfill_range(
    spark: SparkSession,
    root: str,
    target: str,
    first_date: str,
    last_date: str,
) -> DataFrame:
    """Reprocess the drops of ``[first_date, last_date]`` into the table at ``target``.

    Only the (region, year, month) partitions the batch produces are replaced; rows of
    other partitions stay, and the consumption log is not touched.
    """
    lake = OrderLake(spark, root)
    drops = raw_drops(lake).where(F.col("date").between(first_date, last_date))
    require_rows(drops, "order_drops")
    overwrite_partitions(rebuilt_orders(drops, lake.drop_files), target)
    return read_curated(spark, target)


def backfill_date_range(spark: SparkSession, root: str) -> DataFrame:
    """Backfill 2025-09-01..2025-10-31 onto a copy of the published table."""
    target = new_work_path(spark, "backfill") + "/orders"
    write_partitioned(OrderLake(spark, root).published_orders, target)
    return backfill_range(spark, root, target, "2025-09-01", "2025-10-31")


# DuckDB forms of the cleaning rules, used by the statements that test the plans.
def order_date_sql(col: str) -> str:
    """Timestamp of the first matching store layout, else NULL."""
    return f"""coalesce(
      CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}T[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                AND substr({col}, 1, 4) <> '0000'
           THEN try_strptime({col}, '%Y-%m-%dT%H:%M:%S') END,
      CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                AND substr({col}, 1, 4) <> '0000'
           THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S') END,
      CASE WHEN regexp_full_match({col}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}')
                AND substr({col}, 7, 4) <> '0000'
           THEN try_strptime({col}, '%d/%m/%Y %H:%M') END,
      CASE WHEN regexp_full_match({col}, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}')
                AND substr({col}, 7, 4) <> '0000'
           THEN try_strptime({col}, '%m-%d-%Y') END)"""


def price_sql(col: str) -> str:
    """The trimmed text read as a double when it is a number, NaN or Infinity, else NULL."""
    t = f"regexp_replace({col}, '^\\s+|\\s+$', '', 'g')"
    return (f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"OR regexp_full_match(lower({t}), '[+-]?(nan|inf|infinity)') THEN TRY_CAST({t} AS DOUBLE) END")


def currency_sql(col: str) -> str:
    return (f"CASE WHEN {col} IS NULL OR trim({col}, ' ') = '' THEN NULL "
            f"ELSE upper(regexp_replace({col}, '[^A-Za-z]', '', 'g')) END")


def content_sql() -> str:
    """The hash of a raw row's values that decides between differing rows of one file."""
    values = ", ".join(f"coalesce('=' || {c}, '-')" for c in RAW_COLUMNS)
    return f"substr(md5(concat_ws(chr(31), {values})), 1, 16)"


# DuckDB statement of the rebuilt curated rows over the tables ``order_drops`` and
# ``drop_files``: latest arrival wins, then the greatest file name, then a hash of the row's values.
REBUILT_ORDERS_SQL = f"""
WITH arrived AS (
  SELECT o.*, f.arrived_at
  FROM order_drops o LEFT JOIN (SELECT source_file, arrived_at FROM drop_files) f
    ON o.source_file = f.source_file
), latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY order_id
      ORDER BY arrived_at DESC NULLS LAST, source_file DESC NULLS LAST,
               {content_sql()}) AS rn
    FROM arrived) WHERE rn = 1
), cleaned AS (
  SELECT order_id, customer_id, product_id, product_name, quantity,
    {price_sql("unit_price")} AS unit_price,
    currency, order_date, store_id, payment_method, status, region, date,
    {order_date_sql("order_date")} AS order_date_parsed,
    {currency_sql("currency")} AS currency_clean
  FROM latest
)
SELECT order_id, customer_id, product_id, product_name, quantity, unit_price, currency,
  order_date, store_id, payment_method, status, region, date, order_date_parsed,
  order_date_parsed IS NULL AS date_parse_failed, currency_clean,
  currency_clean IS NULL AS currency_invalid, unit_price IS NULL AS price_missing,
  unit_price * quantity AS line_total,
  CAST(year(order_date_parsed) AS INTEGER) AS year, CAST(month(order_date_parsed) AS INTEGER) AS month
FROM cleaned
"""


def with_rebuilt(sql: str) -> str:
    """Prefix a DuckDB statement with the rebuilt rows as the view ``rebuilt``."""
    body = sql.lstrip()
    if body[:5].upper() == "WITH ":
        return f"WITH rebuilt AS ({REBUILT_ORDERS_SQL}),\n{body[5:]}"
    return f"WITH rebuilt AS ({REBUILT_ORDERS_SQL})\n{body}"

# DuckDB statement of the backfill of 2025-09-01..2025-10-31 onto the published table.
BACKFILL_DATE_RANGE_SQL = f"""
WITH order_drops AS (SELECT * FROM order_drops WHERE date BETWEEN '2025-09-01' AND '2025-10-31'),
rebuilt AS ({REBUILT_ORDERS_SQL})
SELECT * FROM rebuilt
UNION ALL
SELECT p.* FROM published_orders p
WHERE NOT EXISTS (SELECT 1 FROM rebuilt b WHERE b.region IS NOT DISTINCT FROM p.region
                  AND b.year IS NOT DISTINCT FROM p.year AND b.month IS NOT DISTINCT FROM p.month)
"""
