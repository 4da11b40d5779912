"""Audits of the raw zone: what dedup removes, where defects come from, how each raw
text is cleaned, and column profiles for a first look at a drop."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.currency import clean_currency
from orderlake.functions.dates import matched_date_format, parse_order_date
from orderlake.functions.prices import parse_price
from orderlake.operators.profiling import (
    column_profile as profile_columns,
    dedup_effect,
    defects_by,
    name_variants,
    text_catalog,
)
from orderlake.plans.rebuild import raw_drops
from orderlake.schemas import CURATED_COLUMNS, RAW_COLUMNS
from orderlake.sources.lake import register_path
from orderlake.sources.tables import OrderLake, table_path


def dedup_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows before and after dedup by order_id, and how many ids carry conflicting rows."""
    drops = raw_drops(OrderLake(spark, root))
    return dedup_effect(drops, "order_id", [c for c in RAW_COLUMNS if c != "order_id"])


def defect_rates_by_store_day(spark: SparkSession, root: str) -> DataFrame:
    """Raw defects per store and drop date, before any dedup."""
    return defects_by(raw_drops(OrderLake(spark, root)), ["store_id", "date"])


def product_name_variants(spark: SparkSession, root: str) -> DataFrame:
    """Products sent under more than one name spelling."""
    return name_variants(raw_drops(OrderLake(spark, root)))


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    """Nulls, distinct values, lengths and blanks of every raw column."""
    return profile_columns(OrderLake(spark, root).order_drops)


def normalize_currency(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct currency text with its repaired code, flag and row count."""
    texts = text_catalog(OrderLake(spark, root).order_drops, "currency")
    cleaned = clean_currency("currency")
    return texts.select("currency", cleaned.alias("currency_clean"),
                        cleaned.isNull().alias("currency_invalid"), "rows")


def parse_order_dates(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct order-date text with its timestamp, flag, matched layout and rows."""
    texts = text_catalog(OrderLake(spark, root).order_drops, "order_date")
    parsed = parse_order_date("order_date")
    return texts.select("order_date", parsed.alias("order_date_parsed"),
                        parsed.isNull().alias("date_parse_failed"),
                        matched_date_format("order_date").alias("matched_format"), "rows")


def coerce_price(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct unit-price text with its double value, flag and row count."""
    texts = text_catalog(OrderLake(spark, root).order_drops, "unit_price")
    price = parse_price("unit_price")
    return texts.select("unit_price", price.alias("price"), price.isNull().alias("price_missing"),
                        "rows")


def row_digest(columns: list[str]) -> Column:
    """SHA-256 over the texts of ``columns``, each with its length; null differs from every text."""
    texts = [F.col(c).cast("string") for c in columns]
    return F.unhex(F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256))


def resent_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders sent in two or more files, their distinct versions and publication."""
    lake = OrderLake(spark, root)
    drops = raw_drops(lake).where(F.col("order_id").isNotNull())
    others = [c for c in RAW_COLUMNS if c != "order_id"]
    # Most orders come in one file: only those in several have their versions counted.
    resent = drops.groupBy("order_id").agg(F.min("source_file").alias("first"), F.max("source_file").alias("last")).where("first <> last")
    # A digest stands for the row, so that its columns are not shuffled to be counted.
    sent = drops.select("order_id", "source_file", "status", "date", row_digest(others).alias("row"))
    versions = sent.join(resent.select("order_id"), "order_id", "left_semi").distinct()
    per_order = versions.groupBy("order_id").agg(
        F.count_distinct("source_file").alias("files"),
        F.count_distinct("row").alias("versions"),
        F.count_distinct("status").alias("statuses"),
        F.min("date").alias("first_drop_date"),
        F.max("date").alias("last_drop_date"),
    )
    published = (lake.published_orders.where(F.col("order_id").isNotNull())
                 .select("order_id").distinct().withColumn("in_published", F.lit(True)))
    return per_order.join(published, "order_id", "left").select(
        "order_id", "files", "versions", "statuses", "first_drop_date", "last_drop_date",
        F.coalesce("in_published", F.lit(False)).alias("in_published"))


def preview_table(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """A quick look: ``n`` raw rows, whichever the scan reaches first."""
    return OrderLake(spark, root).order_drops.limit(n)


def preview_curated_table(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """A quick look at the curated table by its registered name: any ``n`` of its rows."""
    curated = register_path(spark, "orderlake_curated_orders", table_path(root, "published_orders"))
    return curated.select(*CURATED_COLUMNS).limit(n)


def discover_partitions(spark: SparkSession, root: str) -> DataFrame:
    """The raw zone's region/date partitions with their file and row counts.

    The raw zone is registered as ``orderlake_raw_drops``, or refreshed if it is already,
    so that SQL over that name sees the partitions listed here.
    """
    drops = register_path(spark, "orderlake_raw_drops", table_path(root, "order_drops"))
    return drops.groupBy("region", "date").agg(
        F.count_distinct("source_file").alias("files"), F.count(F.lit(1)).alias("rows"))


# DuckDB statements of the audits, used to test the plans above.
_OTHER_RAW = ("customer_id, product_id, product_name, quantity, unit_price, currency, order_date, "
              "store_id, payment_method, status, region, date")

DEDUP_AUDIT_SQL = f"""
WITH per_key AS (
  SELECT order_id, count(*) AS n, count(DISTINCT ({_OTHER_RAW})) AS versions
  FROM order_drops GROUP BY order_id
)
SELECT sum(n)::BIGINT AS rows_before, count(*)::BIGINT AS rows_after,
  (sum(n) - count(*))::BIGINT AS duplicates_removed,
  count_if(n >= 2)::BIGINT AS repeated_keys, count_if(versions >= 2)::BIGINT AS conflicting_keys
FROM per_key
"""


def _defects_sql() -> str:
    from orderlake.plans.rebuild import currency_sql, order_date_sql, price_sql

    cur = currency_sql("currency")
    return f"""
SELECT store_id, date, count(*)::BIGINT AS rows,
  (count(*) - count(DISTINCT order_id) - max(CASE WHEN order_id IS NULL THEN 1 ELSE 0 END))::BIGINT
    AS duplicate_rows,
  count_if({order_date_sql("order_date")} IS NULL)::BIGINT AS date_unparsed,
  count_if(({cur}) IS NULL)::BIGINT AS currency_invalid,
  count_if(({cur}) IS NOT NULL AND NOT regexp_matches({cur}, '^[A-Z]{{3}}$'))::BIGINT AS currency_not_iso,
  count_if(({price_sql("unit_price")}) IS NULL)::BIGINT AS price_missing,
  count_if(quantity IS NULL)::BIGINT AS quantity_missing,
  count_if(quantity < 1)::BIGINT AS quantity_below_one,
  count_if(customer_id IS NULL)::BIGINT AS customer_missing
FROM order_drops GROUP BY store_id, date
"""


DEFECT_RATES_BY_STORE_DAY_SQL = _defects_sql()

PRODUCT_NAME_VARIANTS_SQL = """
WITH per_name AS (
  SELECT product_id, product_name, count(*) AS n FROM order_drops
  WHERE product_id IS NOT NULL GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product_id
                               ORDER BY (product_name IS NULL), n DESC, product_name) AS rk
  FROM per_name
)
SELECT product_id, count(product_name)::BIGINT AS names, sum(n)::BIGINT AS rows,
  max(CASE WHEN rk = 1 THEN product_name END) AS canonical_name,
  max(CASE WHEN rk = 1 THEN n END) / sum(CASE WHEN product_name IS NOT NULL THEN n END) AS canonical_share
FROM ranked GROUP BY product_id HAVING count(product_name) >= 2
"""

COLUMN_PROFILE_SQL = """
WITH long AS (
  UNPIVOT (SELECT {casts} FROM order_drops) ON COLUMNS(*) INTO NAME column_name VALUE value
), nulls AS (
  SELECT column_name, n FROM (SELECT {null_counts} FROM order_drops)
  UNPIVOT (n FOR column_name IN ({names}))
)
SELECT n.column_name,
  (SELECT count(*) FROM order_drops)::BIGINT - n.n::BIGINT AS non_null,
  n.n::BIGINT AS nulls,
  coalesce(count(DISTINCT l.value), 0)::BIGINT AS distinct_values,
  CAST(min(length(l.value)) AS INTEGER) AS min_length,
  CAST(max(length(l.value)) AS INTEGER) AS max_length,
  coalesce(count_if(regexp_full_match(l.value, '\\s*')), 0)::BIGINT AS empty_or_blank
FROM nulls n LEFT JOIN long l ON l.column_name = n.column_name
GROUP BY n.column_name, n.n
""".format(
    casts=", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in RAW_COLUMNS + ["source_file"]),
    null_counts=", ".join(f"count_if({c} IS NULL) AS {c}" for c in RAW_COLUMNS + ["source_file"]),
    names=", ".join(RAW_COLUMNS + ["source_file"]),
)


def _text_sql(col: str, expr_cols: str) -> str:
    return f"SELECT {col}, {expr_cols}, count(*)::BIGINT AS rows FROM order_drops GROUP BY {col}"


def _catalog_sqls() -> tuple[str, str, str]:
    from orderlake.plans.rebuild import currency_sql, order_date_sql, price_sql

    cur = currency_sql("currency")
    ts = order_date_sql("order_date")
    fmt = " ".join(
        f"WHEN {order_date_sql_one(f)} IS NOT NULL THEN '{f.replace(chr(39), chr(39) * 2)}'"
        for f in ("yyyy-MM-dd'T'HH:mm:ss", "yyyy-MM-dd HH:mm:ss", "dd/MM/yyyy HH:mm", "MM-dd-yyyy"))
    price = price_sql("unit_price")
    return (
        _text_sql("currency", f"{cur} AS currency_clean, ({cur}) IS NULL AS currency_invalid"),
        _text_sql("order_date", f"{ts} AS order_date_parsed, ({ts}) IS NULL AS date_parse_failed, "
                                f"CASE {fmt} END AS matched_format"),
        _text_sql("unit_price", f"{price} AS price, ({price}) IS NULL AS price_missing"),
    )


def order_date_sql_one(fmt: str, col: str = "order_date") -> str:
    shapes = {
        "yyyy-MM-dd'T'HH:mm:ss": ("[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}", 1, "%Y-%m-%dT%H:%M:%S"),
        "yyyy-MM-dd HH:mm:ss": ("[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", 1, "%Y-%m-%d %H:%M:%S"),
        "dd/MM/yyyy HH:mm": ("[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}", 7, "%d/%m/%Y %H:%M"),
        "MM-dd-yyyy": ("[0-9]{2}-[0-9]{2}-[0-9]{4}", 7, "%m-%d-%Y"),
    }
    rx, year_at, strp = shapes[fmt]
    return (f"(CASE WHEN regexp_full_match({col}, '{rx}') AND substr({col}, {year_at}, 4) <> '0000' "
            f"THEN try_strptime({col}, '{strp}') END)")


NORMALIZE_CURRENCY_SQL, PARSE_ORDER_DATES_SQL, COERCE_PRICE_SQL = _catalog_sqls()

RESENT_ORDERS_SQL = f"""
SELECT order_id, count(DISTINCT source_file)::BIGINT AS files,
  count(DISTINCT ({_OTHER_RAW}))::BIGINT AS versions,
  count(DISTINCT status)::BIGINT AS statuses,
  min(date) AS first_drop_date, max(date) AS last_drop_date,
  order_id IN (SELECT order_id FROM published_orders WHERE order_id IS NOT NULL) AS in_published
FROM order_drops WHERE order_id IS NOT NULL
GROUP BY order_id HAVING count(DISTINCT source_file) >= 2
"""

DISCOVER_PARTITIONS_SQL = """
SELECT region, date, count(DISTINCT source_file)::BIGINT AS files, count(*)::BIGINT AS rows
FROM order_drops GROUP BY region, date
"""
