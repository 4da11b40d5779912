"""Audits of landed files: the manifest against what was read, late and early arrivals,
the consumption log's anomalies, files still pending and re-uploads under new names.

All inputs here have one row per file (or per file and run), so every join is between
per-file aggregates, never between raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.schemas import RAW_COLUMNS
from orderlake.sources.manifest import consumed_files
from orderlake.sources.tables import OrderLake


def drop_file_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Declared against found records per manifest file."""
    lake = OrderLake(spark, root)
    found = (lake.order_drops.select("source_file")
             .unionByName(lake.order_json_lines.select("source_file"))
             .groupBy("source_file").agg(F.count(F.lit(1)).alias("found")))
    files = lake.drop_files.select("source_file", "declared_rows")
    out = files.join(found, "source_file", "left").withColumn(
        "found", F.coalesce("found", F.lit(0)).cast("bigint"))
    status = (F.when(F.col("found") == 0, "missing")
              .when(F.col("declared_rows").isNull(), "undeclared")
              .when(F.col("found") == F.col("declared_rows"), "match")
              .otherwise("mismatch"))
    return out.select("source_file", "declared_rows", "found",
                      (F.col("found") - F.col("declared_rows")).alias("difference"),
                      status.alias("status"))


def late_arriving_files(spark: SparkSession, root: str) -> DataFrame:
    """Files that arrived after 02:00 UTC the day after their drop date, or before it began."""
    files = OrderLake(spark, root).drop_files
    day_start = F.try_to_timestamp(F.col("drop_date"), F.lit("yyyy-MM-dd"))
    due = day_start + F.expr("INTERVAL 26 HOURS")

    def hours(a, b):
        return (F.unix_micros(a) - F.unix_micros(b)) / F.lit(3.6e9)

    status = (F.when(F.col("arrived_at") > due, "late")
              .when(F.col("arrived_at") < day_start, "early"))
    off = F.when(status == "late", hours(F.col("arrived_at"), due)).otherwise(
        hours(F.col("arrived_at"), day_start))
    return files.select("source_file", "region", "drop_date", "arrived_at",
                        status.alias("status"), off.alias("hours_off")).where(F.col("status").isNotNull())


def store_arrival_sla(spark: SparkSession, root: str) -> DataFrame:
    """Per store and month of the drop date: files, files that arrived after 02:00 UTC the
    next day, their share and their exact median delay in hours (null if none was late).

    Re-uploads count. Files whose drop date is no real date are left out.
    """
    day = F.try_to_timestamp(F.col("drop_date"), F.lit("yyyy-MM-dd"))
    delay = (F.unix_micros("arrived_at") - F.unix_micros(day + F.expr("INTERVAL 26 HOURS"))) / F.lit(3.6e9)
    files = OrderLake(spark, root).drop_files.where(day.isNotNull()).select(
        "store_id", F.date_format(day, "yyyy-MM").alias("month"), F.when(delay > 0, delay).alias("delay"))
    return files.groupBy("store_id", "month").agg(
        F.count(F.lit(1)).alias("files"), F.count("delay").alias("late_files"),
        (F.count("delay") / F.count(F.lit(1))).alias("late_share"), F.median("delay").alias("median_delay_hours"))


def bookmark_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Log files taken twice, taken only by failed runs, or unknown to the manifest."""
    lake = OrderLake(spark, root)
    per_file = lake.bookmark_log.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count("committed_at").alias("commits"),
        F.count_if(F.col("committed_at").isNull()).alias("failures"),
        F.min("committed_at").alias("first_commit"),
    )
    manifest = lake.drop_files.select("source_file").distinct().withColumn("in_manifest", F.lit(True))
    out = per_file.join(manifest, "source_file", "left").withColumn(
        "in_manifest", F.coalesce("in_manifest", F.lit(False)))
    return out.where((F.col("entries") >= 2) | (F.col("commits") == 0) | ~F.col("in_manifest")).select(
        "source_file", "entries", "commits", "failures", "in_manifest", "first_commit")


def pending_files(spark: SparkSession, root: str) -> DataFrame:
    """Manifest files no committed run has consumed, with their failed attempts."""
    lake = OrderLake(spark, root)
    failed = (lake.bookmark_log.where(F.col("committed_at").isNull())
              .groupBy("source_file").agg(F.count(F.lit(1)).alias("failed_attempts")))
    pending = lake.drop_files.join(consumed_files(lake.bookmark_log), "source_file", "left_anti")
    return pending.join(failed, "source_file", "left").select(
        "source_file", "region", "drop_date", "arrived_at",
        F.coalesce("failed_attempts", F.lit(0)).cast("bigint").alias("failed_attempts"),
        F.split(F.col("source_file"), "/").getItem(0).alias("zone"))


def _row_hash(cols, seed: str) -> F.Column:
    # The hash skips nulls, so where they stand is hashed as well.
    nulls = F.concat(*[F.when(F.col(c).isNull(), "0").otherwise("1") for c in cols])
    return F.xxhash64(F.lit(seed), nulls, *[F.col(c) for c in cols])


def contained_files(records: DataFrame, arrivals: DataFrame) -> DataFrame:
    """(source_file, original_file): files whose distinct records all occur in one file that
    arrived earlier, with the earliest such file.

    ``records`` holds (source_file, record) and ``arrivals`` (source_file, arrived_at). A file
    that holds all records of another also holds its rarest one, so only files that share
    that record are compared.
    """
    records = records.distinct().join(arrivals, "source_file")
    spread = records.groupBy("record").agg(F.count("*").alias("files"))
    rarest = records.join(spread, "record").groupBy("source_file", "arrived_at").agg(
        F.count("*").alias("size"), F.min(F.struct("files", "record")).alias("rarest")).where("rarest.files > 1")
    others = records.select(F.col("source_file").alias("original_file"), F.col("arrived_at").alias("before"), "record")
    earlier = (F.col("before") < F.col("arrived_at")) | ((F.col("before") == F.col("arrived_at")) & (F.col("original_file") < F.col("source_file")))
    candidates = rarest.withColumn("record", F.col("rarest.record")).join(others, "record").where(earlier).drop("record", "rarest")
    shared = candidates.join(records.select("source_file", "record"), "source_file").join(
        others.select("original_file", "record"), ["original_file", "record"])
    whole = shared.groupBy("source_file", "original_file", "before", "size").count().where(F.col("count") == F.col("size"))
    return whole.groupBy("source_file").agg(F.min(F.struct("before", "original_file")).alias("first")).select("source_file", "first.original_file")


def retry_file_detection(spark: SparkSession, root: str) -> DataFrame:
    """Files that were uploaded again: every record was already in one earlier file, however
    often it is repeated in either. ``rows`` counts all rows of the later file."""
    lake = OrderLake(spark, root)
    record = F.struct(_row_hash(RAW_COLUMNS, "a").alias("a"), _row_hash(RAW_COLUMNS, "b").alias("b"))
    found = contained_files(lake.order_drops.select("source_file", record.alias("record")), lake.drop_files.select("source_file", "arrived_at"))
    rows = lake.order_drops.groupBy("source_file").agg(F.count("*").alias("rows"))
    return found.join(rows, "source_file").select("source_file", "original_file", "rows")


# DuckDB statements of the file audits, used to test the plans above.
DROP_FILE_RECONCILIATION_SQL = """
WITH found AS (
  SELECT source_file, count(*) AS n FROM (
    SELECT source_file FROM order_drops UNION ALL SELECT source_file FROM order_json_lines)
  GROUP BY source_file
)
SELECT d.source_file, d.declared_rows, coalesce(f.n, 0)::BIGINT AS found,
  (coalesce(f.n, 0) - d.declared_rows)::BIGINT AS difference,
  CASE WHEN coalesce(f.n, 0) = 0 THEN 'missing' WHEN d.declared_rows IS NULL THEN 'undeclared'
       WHEN coalesce(f.n, 0) = d.declared_rows THEN 'match' ELSE 'mismatch' END AS status
FROM drop_files d LEFT JOIN found f ON d.source_file = f.source_file
"""

LATE_ARRIVING_FILES_SQL = """
WITH f AS (
  SELECT source_file, region, drop_date, arrived_at,
    CAST(drop_date AS DATE)::TIMESTAMP AS day_start,
    CAST(drop_date AS DATE)::TIMESTAMP + INTERVAL 26 HOUR AS due,
    CAST(timezone('UTC', arrived_at) AS TIMESTAMP) AS at_utc
  FROM drop_files
)
SELECT source_file, region, drop_date, arrived_at,
  CASE WHEN at_utc > due THEN 'late' ELSE 'early' END AS status,
  CASE WHEN at_utc > due THEN (epoch_us(at_utc) - epoch_us(due)) / 3.6e9
       ELSE (epoch_us(at_utc) - epoch_us(day_start)) / 3.6e9 END AS hours_off
FROM f WHERE at_utc > due OR at_utc < day_start
"""

STORE_ARRIVAL_SLA_SQL = """
WITH f AS (
  SELECT store_id, strftime(TRY_CAST(drop_date AS DATE), '%Y-%m') AS month,
    (epoch_us(CAST(timezone('UTC', arrived_at) AS TIMESTAMP))
     - epoch_us(TRY_CAST(drop_date AS DATE)::TIMESTAMP + INTERVAL 26 HOUR)) / 3.6e9 AS delay
  FROM drop_files WHERE TRY_CAST(drop_date AS DATE) IS NOT NULL
)
SELECT store_id, month, count(*)::BIGINT AS files, count_if(delay > 0)::BIGINT AS late_files,
  count_if(delay > 0) / count(*) AS late_share, median(delay) FILTER (delay > 0) AS median_delay_hours
FROM f GROUP BY store_id, month
"""

BOOKMARK_ANOMALIES_SQL = """
SELECT b.source_file, count(*)::BIGINT AS entries, count(committed_at)::BIGINT AS commits,
  count_if(committed_at IS NULL)::BIGINT AS failures,
  b.source_file IN (SELECT source_file FROM drop_files) AS in_manifest,
  min(committed_at) AS first_commit
FROM bookmark_log b GROUP BY b.source_file
HAVING count(*) >= 2 OR count(committed_at) = 0
    OR b.source_file NOT IN (SELECT source_file FROM drop_files)
"""

PENDING_FILES_SQL = """
SELECT d.source_file, d.region, d.drop_date, d.arrived_at,
  (SELECT count(*) FROM bookmark_log b WHERE b.source_file = d.source_file
                                        AND b.committed_at IS NULL)::BIGINT AS failed_attempts,
  split_part(d.source_file, '/', 1) AS zone
FROM drop_files d
WHERE d.source_file NOT IN (SELECT source_file FROM bookmark_log WHERE committed_at IS NOT NULL)
"""

RETRY_FILE_DETECTION_SQL = """
WITH records AS (
  SELECT DISTINCT o.source_file, d.arrived_at, to_json(struct_pack(order_id, customer_id, product_id, product_name, quantity,
    unit_price, currency, order_date, o.store_id, payment_method, status, o.region, date)) AS body
  FROM order_drops o JOIN drop_files d USING (source_file)
), sizes AS (SELECT source_file, count(*) AS n FROM records GROUP BY source_file),
pairs AS (
  SELECT l.source_file, e.source_file AS original_file, any_value(e.arrived_at) AS before, count(*) AS shared
  FROM records l JOIN records e ON l.body = e.body
    AND (e.arrived_at < l.arrived_at OR (e.arrived_at = l.arrived_at AND e.source_file < l.source_file))
  GROUP BY ALL
)
SELECT p.source_file, arg_min(p.original_file, (before, p.original_file)) AS original_file,
  (SELECT count(*) FROM order_drops o WHERE o.source_file = p.source_file)::BIGINT AS rows
FROM pairs p JOIN sizes s USING (source_file) WHERE shared = n GROUP BY p.source_file
"""
