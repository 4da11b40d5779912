"""The history of validation reports: keeping it, flattening, monthly trends, failure streaks
and table-size drift between runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.operators.merging import partitions_of, rows_in
from orderlake.plans.quality_jobs import SUITE_SQL, validate_table
from orderlake.schemas import QUALITY_REPORT_SCHEMA
from orderlake.session import new_work_path
from orderlake.sources.curated import CuratedTable
from orderlake.sources.lake import write_partitioned
from orderlake.sources.tables import OrderLake

HISTORY_SCHEMA = T.StructType([
    T.StructField("timestamp_utc", T.StringType()),
    T.StructField("check_index", T.IntegerType()),
    T.StructField("run_time", T.TimestampType()),
    T.StructField("month", T.StringType()),
    T.StructField("target_path", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("overall_success", T.BooleanType()),
    T.StructField("expectation_type", T.StringType()),
    T.StructField("column", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("success", T.BooleanType()),
    T.StructField("element_count", T.LongType()),
    T.StructField("missing_count", T.LongType()),
    T.StructField("unexpected_count", T.LongType()),
    T.StructField("unexpected_percent", T.DoubleType()),
    T.StructField("observed_value", T.LongType()),
])
HISTORY_COLUMNS = HISTORY_SCHEMA.fieldNames()


def flatten_reports(reports: DataFrame) -> DataFrame:
    """One row per check of each report, with the report's fields repeated."""
    return reports.select(
        "timestamp_utc",
        F.try_to_timestamp("timestamp_utc", F.lit("yyyyMMdd'T'HHmmss'Z'")).alias("run_time"),
        "target_path", "row_count", "overall_success",
        F.posexplode("results").alias("_pos", "r"),
    ).select(
        "timestamp_utc", "run_time", "target_path", "row_count", "overall_success",
        (F.col("_pos") + 1).cast("int").alias("check_index"),
        "r.expectation_type", "r.column", "r.severity", "r.success",
        "r.result.element_count", "r.result.missing_count", "r.result.unexpected_count",
        "r.result.unexpected_percent", "r.result.observed_value",
        F.coalesce(F.size("r.result.unexpected_values"), F.lit(0)).cast("int").alias("_n"),
    ).withColumn("sample_values", F.greatest(F.col("_n"), F.lit(0))).drop("_n")


def flatten_quality_reports(spark: SparkSession, root: str) -> DataFrame:
    """The nested quality reports as one flat row per run and check."""
    return flatten_reports(OrderLake(spark, root).quality_reports)


CHECK_KEY = ["target_path", "expectation_type", "column"]


def monthly_trend(flat: DataFrame) -> DataFrame:
    """Each check's monthly failure rate and unexpected percentages."""
    return flat.groupBy("target_path", F.date_format("run_time", "yyyy-MM").alias("month"),
                        "expectation_type", "column").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(~F.col("success")).alias("failures"),
        (F.count_if(~F.col("success")) / F.count(F.lit(1))).alias("failure_rate"),
        F.avg("unexpected_percent").alias("avg_unexpected_percent"),
        F.max("unexpected_percent").alias("max_unexpected_percent"),
    )


def quality_trend(spark: SparkSession, root: str) -> DataFrame:
    """The monthly trend of every check in the lake's reports."""
    return monthly_trend(flatten_quality_reports(spark, root))


def failure_streaks(flat: DataFrame) -> DataFrame:
    """Longest and current runs of consecutive failures per check (gaps and islands).

    Consecutive rows of one check with the same outcome share an island id: the row
    number minus the row number within that outcome. Islands are then aggregated.
    """
    w = Window.partitionBy(*CHECK_KEY).orderBy("run_time", "timestamp_utc")
    failed = F.coalesce(~F.col("success"), F.lit(False))
    rows = flat.select(*CHECK_KEY, "run_time", "timestamp_utc", failed.alias("failed")).withColumn(
        "_rn", F.row_number().over(w)).withColumn(
        "_island", F.col("_rn") - F.row_number().over(
            Window.partitionBy(*CHECK_KEY, "failed").orderBy("run_time", "timestamp_utc")))
    islands = rows.where("failed").groupBy(*CHECK_KEY, "_island").agg(
        F.count(F.lit(1)).alias("len"), F.max("_rn").alias("last_rn"),
        F.max_by("timestamp_utc", "_rn").alias("end_ts"))
    per_check = rows.groupBy(*CHECK_KEY).agg(
        F.count(F.lit(1)).alias("runs"), F.count_if("failed").alias("failures"),
        F.max("_rn").alias("_last"))
    best = islands.groupBy(*CHECK_KEY).agg(
        F.max("len").alias("longest_streak"),
        F.min_by("end_ts", F.struct(-F.col("len"), F.col("last_rn"))).alias("longest_streak_end"),
        F.max_by("len", "last_rn").alias("_last_len"),
        F.max("last_rn").alias("_last_fail_rn"),
    )
    out = per_check.alias("a").join(
            best.alias("b"),
            [F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}")) for k in CHECK_KEY], "left")
    current = F.when(F.col("b._last_fail_rn") == F.col("a._last"), F.col("b._last_len")).otherwise(F.lit(0))
    return out.select(
        *[F.col(f"a.{k}").alias(k) for k in CHECK_KEY], "a.runs", "a.failures",
        F.coalesce("b.longest_streak", F.lit(0)).cast("bigint").alias("longest_streak"),
        F.col("b.longest_streak_end").alias("longest_streak_end"),
        current.cast("bigint").alias("current_streak"))


def check_failure_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Checks that fail run after run: longest and current failure streaks."""
    return failure_streaks(flatten_quality_reports(spark, root))


def row_count_drift(spark: SparkSession, root: str) -> DataFrame:
    """Each run's row count against the previous run of the same target."""
    reports = OrderLake(spark, root).quality_reports
    w = Window.partitionBy("target_path").orderBy("timestamp_utc")
    prev = F.lag("row_count").over(w)
    out = reports.select("timestamp_utc", "target_path", "row_count", prev.alias("previous_row_count"))
    change = F.col("row_count") - F.col("previous_row_count")
    return out.select("*", change.alias("change"), F.coalesce(change < 0, F.lit(False)).alias("shrank"))


def history_table(spark: SparkSession, path: str, name: str) -> CuratedTable:
    """The report history stored at ``path``, one row per report and check, partitioned by month."""
    return CuratedTable(spark, path, name, HISTORY_SCHEMA, ["month"])


def history_rows(reports: DataFrame) -> DataFrame:
    """Nested reports as rows of the history."""
    return flatten_reports(reports).withColumn("month", F.date_format("run_time", "yyyy-MM")).select(*HISTORY_COLUMNS)


def record_reports(history: CuratedTable, reports: DataFrame, work: str) -> DataFrame:
    """Add ``reports`` to the history, each in place of an older one with the same time stamp.

    Only the months of these reports are written. Recording the same reports again changes
    nothing, also after a stop.
    """
    history.recover()
    new = history_rows(reports)
    held = rows_in(history.read(), [r.asDict() for r in partitions_of(new, history.parts).collect()], history.parts)
    kept = held.join(new.select("timestamp_utc").distinct(), "timestamp_utc", "left_anti")
    write_partitioned(new.unionByName(kept), f"{work}/staged", history.parts)
    history.replace_from(f"{work}/staged", [])
    return history.register().select(*HISTORY_COLUMNS)


def quality_report_history_write(spark: SparkSession, root: str, run_time: str = "20260702T021000Z",
                                 target: str = "lake://curated/orders/") -> DataFrame:
    """The report history after validating the published table and recording that run."""
    lake = OrderLake(spark, root)
    work = new_work_path(spark, "report_history")
    history = history_table(spark, f"{work}/history", f"quality_history_{work[-12:]}")
    write_partitioned(history_rows(lake.quality_reports), history.path, history.parts)
    run = validate_table(lake.published_orders, target, f"{work}/reports", timestamp_utc=run_time, fail_on_critical=False)
    return record_reports(history, spark.read.schema(QUALITY_REPORT_SCHEMA).json(run.report_path), f"{work}/run")


# DuckDB statements of the report-history analyses, used to test the plans above.
FLATTEN_QUALITY_REPORTS_SQL = """
SELECT q.timestamp_utc, strptime(q.timestamp_utc, '%Y%m%dT%H%M%SZ') AS run_time, q.target_path,
  q.row_count, q.overall_success, CAST(t.i AS INTEGER) AS check_index,
  q.results[t.i].expectation_type AS expectation_type, q.results[t.i]."column" AS "column",
  q.results[t.i].severity AS severity, q.results[t.i].success AS success,
  q.results[t.i].result.element_count AS element_count,
  q.results[t.i].result.missing_count AS missing_count,
  q.results[t.i].result.unexpected_count AS unexpected_count,
  q.results[t.i].result.unexpected_percent AS unexpected_percent,
  q.results[t.i].result.observed_value AS observed_value,
  CAST(coalesce(len(q.results[t.i].result.unexpected_values), 0) AS INTEGER) AS sample_values
FROM quality_reports q, range(1, coalesce(len(q.results), 0) + 1) AS t(i)
"""

QUALITY_TREND_SQL = f"""
SELECT target_path, strftime(run_time, '%Y-%m') AS month, expectation_type, "column",
  count(*)::BIGINT AS runs, count_if(NOT success)::BIGINT AS failures,
  count_if(NOT success) / count(*) AS failure_rate,
  avg(unexpected_percent) AS avg_unexpected_percent, max(unexpected_percent) AS max_unexpected_percent
FROM ({FLATTEN_QUALITY_REPORTS_SQL}) GROUP BY ALL
"""

CHECK_FAILURE_STREAKS_SQL = f"""
WITH r AS (
  SELECT target_path, expectation_type, "column", run_time, timestamp_utc,
    coalesce(NOT success, false) AS failed,
    row_number() OVER (PARTITION BY target_path, expectation_type, "column"
                       ORDER BY run_time, timestamp_utc) AS rn
  FROM ({FLATTEN_QUALITY_REPORTS_SQL})
), g AS (
  SELECT *, rn - row_number() OVER (PARTITION BY target_path, expectation_type, "column", failed
                                    ORDER BY run_time, timestamp_utc) AS island FROM r
), islands AS (
  SELECT target_path, expectation_type, "column", island, count(*) AS len, max(rn) AS last_rn,
    arg_max(timestamp_utc, rn) AS end_ts
  FROM g WHERE failed GROUP BY ALL
), best AS (
  SELECT *, row_number() OVER (PARTITION BY target_path, expectation_type, "column"
                               ORDER BY len DESC, last_rn) AS pick,
    max(last_rn) OVER (PARTITION BY target_path, expectation_type, "column") AS last_fail
  FROM islands
), per AS (
  SELECT target_path, expectation_type, "column", count(*) AS runs, count_if(failed) AS failures,
    max(rn) AS last FROM r GROUP BY ALL
)
SELECT p.target_path, p.expectation_type, p."column", p.runs::BIGINT AS runs,
  p.failures::BIGINT AS failures, coalesce(b.len, 0)::BIGINT AS longest_streak,
  b.end_ts AS longest_streak_end,
  coalesce((SELECT i.len FROM islands i WHERE i.target_path IS NOT DISTINCT FROM p.target_path
              AND i.expectation_type IS NOT DISTINCT FROM p.expectation_type
              AND i."column" IS NOT DISTINCT FROM p."column" AND i.last_rn = p.last), 0)::BIGINT
    AS current_streak
FROM per p LEFT JOIN best b
  ON b.pick = 1 AND b.target_path IS NOT DISTINCT FROM p.target_path
  AND b.expectation_type IS NOT DISTINCT FROM p.expectation_type AND b."column" IS NOT DISTINCT FROM p."column"
"""

ROW_COUNT_DRIFT_SQL = """
SELECT timestamp_utc, target_path, row_count, previous_row_count,
  row_count - previous_row_count AS change, coalesce(row_count - previous_row_count < 0, false) AS shrank
FROM (SELECT *, lag(row_count) OVER (PARTITION BY target_path ORDER BY timestamp_utc) AS previous_row_count
      FROM quality_reports)
"""

# The history after recording a validation of ``published_orders`` at 2026-07-02 02:10 UTC.
QUALITY_REPORT_HISTORY_SQL = f"""
WITH suite AS ({SUITE_SQL}),
run AS (
  SELECT '20260702T021000Z' AS timestamp_utc, TIMESTAMP '2026-07-02 02:10:00' AS run_time, 'lake://curated/orders/' AS target_path,
    max(observed_value) OVER () AS row_count, bool_and(success OR severity <> 'critical') OVER () AS overall_success, *
  FROM suite
)
SELECT timestamp_utc, CAST(check_index AS INTEGER) AS check_index, run_time, strftime(run_time, '%Y-%m') AS month, target_path,
  row_count, overall_success, expectation_type, "column", severity, success, element_count, missing_count, unexpected_count,
  unexpected_percent, observed_value
FROM (
  SELECT * EXCLUDE (sample_values) FROM ({FLATTEN_QUALITY_REPORTS_SQL}) WHERE timestamp_utc NOT IN (SELECT timestamp_utc FROM run)
  UNION ALL BY NAME
  SELECT * EXCLUDE (n) FROM run)
"""
