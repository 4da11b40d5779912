"""Jobs over the landing zone's raw lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.sources.landing import (
    ingest_lines,
    merged_schema,
    parsed_lines,
    quarantine_lines,
    schema_drift,
)
from orderlake.sources.tables import OrderLake


def _parsed(spark: SparkSession, root: str) -> DataFrame:
    return parsed_lines(OrderLake(spark, root).order_json_lines)


def ingest_json_drops(spark: SparkSession, root: str) -> DataFrame:
    """Declared-schema order rows from landed lines; region and date from the path."""
    return ingest_lines(_parsed(spark, root))


def quarantine_bad_lines(spark: SparkSession, root: str) -> DataFrame:
    """Landed lines that are not one well-formed JSON object, with a reason."""
    return quarantine_lines(_parsed(spark, root))


def infer_merged_schema(spark: SparkSession, root: str) -> DataFrame:
    """One merged type per key name seen in well-formed landed lines."""
    return merged_schema(_parsed(spark, root))


def schema_drift_by_file(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file: unknown keys, key-casing variants and lines without an order id."""
    return schema_drift(_parsed(spark, root))
