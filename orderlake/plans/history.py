"""Order status history as versions with validity intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.history import status_versions
from orderlake.sources.tables import OrderLake


def order_status_history(spark: SparkSession, root: str) -> DataFrame:
    """Each order's status versions from the files that carried it, in arrival order."""
    lake = OrderLake(spark, root)
    drops = lake.order_drops.where(F.col("order_id").isNotNull() & F.col("status").isNotNull())
    events = drops.select("order_id", F.lower(F.trim("status")).alias("status"), "source_file").join(
        lake.drop_files.select("source_file", "arrived_at"), "source_file")
    return status_versions(events, "order_id", "status", "arrived_at", "source_file")


# DuckDB statement of the status history, used to test the plan above.
ORDER_STATUS_HISTORY_SQL = """
WITH e AS (
  SELECT DISTINCT o.order_id, lower(trim(o.status)) AS status, f.arrived_at, o.source_file
  FROM order_drops o JOIN drop_files f ON o.source_file = f.source_file
  WHERE o.order_id IS NOT NULL AND o.status IS NOT NULL
), m AS (
  SELECT *, lag(status) OVER (PARTITION BY order_id ORDER BY arrived_at, source_file, status) AS prev FROM e
), v AS (
  SELECT order_id, status, arrived_at, source_file,
    row_number() OVER (PARTITION BY order_id ORDER BY arrived_at, source_file, status) AS version
  FROM m WHERE prev IS NULL OR prev <> status
)
SELECT order_id, CAST(version AS INTEGER) AS version, status, arrived_at AS valid_from,
  lead(arrived_at) OVER (PARTITION BY order_id ORDER BY version) AS valid_to,
  lead(arrived_at) OVER (PARTITION BY order_id ORDER BY version) IS NULL AS is_current
FROM v
"""
