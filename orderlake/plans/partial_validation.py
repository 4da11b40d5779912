"""Validating an incremental run from stored check counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.plans.publish import INCREMENTAL_CANDIDATE_SQL, PublishRejected, publish_incremental, seed_table
from orderlake.plans.quality_jobs import QUALITY_CHECK_JOB_SQL, REPORT_COLUMNS
from orderlake.plans.rebuild import REBUILT_ORDERS_SQL, raw_drops
from orderlake.session import new_work_path
from orderlake.sources.check_counts import CheckCounts
from orderlake.sources.curated import BookmarkLog, CuratedTable
from orderlake.sources.tables import OrderLake


def validate_changed_partitions(spark: SparkSession, root: str) -> DataFrame:
    """The seven outcomes for the table that an incremental publish of the unconsumed files
    makes, with each check's unexpected count before it.

    The published table is counted once; the publish then reads only the partitions it touches.
    The outcomes are returned even if they reject the run.
    """
    lake = OrderLake(spark, root)
    work = new_work_path(spark, "partial_validation")
    table = CuratedTable(spark, f"{work}/orders", f"orders_{work[-12:]}")
    seed_table(spark, lake, table.path)
    counts = CheckCounts(spark, table)
    before = counts.build().outcomes()
    log = BookmarkLog(spark, f"{work}/bookmarks", lake.bookmark_log)
    try:
        after = publish_incremental(spark, raw_drops(lake), lake.drop_files, table, log, f"{work}/staging", f"{work}/reports", counts=counts).outcomes
    except PublishRejected as e:
        print(f"not published: {e}")
        after = e.outcomes
    after = before if after is None else after
    return after.join(before.select("check_index", F.col("unexpected_count").alias("unexpected_before")), "check_index").select(
        *REPORT_COLUMNS, "unexpected_before")


# DuckDB statement of the same outcomes from validating both whole tables.
VALIDATE_CHANGED_PARTITIONS_SQL = f"""
WITH before AS ({QUALITY_CHECK_JOB_SQL}),
candidate AS ({INCREMENTAL_CANDIDATE_SQL.format(rebuilt=REBUILT_ORDERS_SQL)}),
after AS ({QUALITY_CHECK_JOB_SQL.replace("published_orders", "candidate")})
SELECT a.*, b.unexpected_count AS unexpected_before
FROM after a JOIN before b ON a.expectation_type = b.expectation_type AND a."column" IS NOT DISTINCT FROM b."column"
"""
