"""Profiles and audits of raw rows: dedup effects, defects per source, name variants and
per-column profiles. All are grouped aggregations with partial aggregation before the
shuffle, so a hot value (the placeholder customer, a null key) collapses map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.currency import clean_currency
from orderlake.functions.dates import parse_order_date
from orderlake.functions.prices import parse_price


def distinct_with_null(col: str) -> Column:
    """Distinct values of ``col`` with null counted as one value."""
    return F.count_distinct(col) + F.max(F.when(F.col(col).isNull(), 1).otherwise(0))


def dedup_effect(df: DataFrame, key: str, compare: Sequence[str]) -> DataFrame:
    """One row: rows_before, rows_after (distinct keys, null one key), duplicates_removed,
    repeated_keys (keys with two or more rows) and conflicting_keys (repeated keys whose
    rows differ in some column of ``compare``, null equal to null)."""
    versions = df.groupBy(key, *compare).agg(F.count(F.lit(1)).alias("_n"))
    per_key = versions.groupBy(key).agg(
        F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_versions"))
    agg = per_key.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows_before"),
        F.count(F.lit(1)).alias("rows_after"),
        F.count_if(F.col("_rows") >= 2).alias("repeated_keys"),
        F.count_if(F.col("_versions") >= 2).alias("conflicting_keys"),
    )
    return agg.select(
        "rows_before", "rows_after",
        (F.col("rows_before") - F.col("rows_after")).alias("duplicates_removed"),
        "repeated_keys", "conflicting_keys")


def defect_counts(df: DataFrame) -> list[Column]:
    """Aggregates counting the raw defects the cleaning rules flag."""
    cur = clean_currency("currency")
    return [
        F.count_if(parse_order_date("order_date").isNull()).alias("date_unparsed"),
        F.count_if(cur.isNull()).alias("currency_invalid"),
        F.count_if(cur.isNotNull() & ~cur.rlike("^[A-Z]{3}$")).alias("currency_not_iso"),
        F.count_if(parse_price("unit_price").isNull()).alias("price_missing"),
        F.count_if(F.col("quantity").isNull()).alias("quantity_missing"),
        F.count_if(F.col("quantity") < 1).alias("quantity_below_one"),
        F.count_if(F.col("customer_id").isNull()).alias("customer_missing"),
    ]


def defects_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        (F.count(F.lit(1)) - distinct_with_null("order_id")).alias("duplicate_rows"),
        *defect_counts(df),
    )


def name_variants(df: DataFrame, key: str = "product_id", name: str = "product_name") -> DataFrame:
    """Keys sent under two or more distinct names, with the most used (canonical) name."""
    per_name = df.where(F.col(key).isNotNull()).groupBy(key, name).agg(F.count(F.lit(1)).alias("_n"))
    named = F.col(name).isNotNull()
    agg = per_name.groupBy(key).agg(
        F.count(F.when(named, F.lit(1))).alias("names"),
        F.sum("_n").alias("rows"),
        F.sum(F.when(named, F.col("_n"))).alias("_named_rows"),
        F.min_by(F.when(named, F.col(name)),
                 F.when(named, F.struct((-F.col("_n")).alias("n"), F.col(name).alias("t")))).alias("canonical_name"),
        F.max(F.when(named, F.col("_n"))).alias("_top"),
    )
    return agg.where(F.col("names") >= 2).select(
        key, "names", "rows", "canonical_name",
        (F.col("_top") / F.col("_named_rows")).alias("canonical_share"))


def column_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Nulls, exact distinct values, text lengths and blanks for every column.

    The table is unpivoted to (column_name, value) and counted per distinct value first,
    so each column's distinct count is one grouped pass rather than a distinct aggregate
    per column.
    """
    columns = list(columns or df.columns)
    long = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in columns])))
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
    present = F.col("value").isNotNull()
    length = F.char_length("value")
    found = per_value.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(present, F.col("_n"))), F.lit(0)).cast("bigint").alias("non_null"),
        F.coalesce(F.sum(F.when(~present, F.col("_n"))), F.lit(0)).cast("bigint").alias("nulls"),
        F.count("value").alias("distinct_values"),
        F.min(length).cast("int").alias("min_length"),
        F.max(length).cast("int").alias("max_length"),
        F.coalesce(F.sum(F.when(F.col("value").rlike(r"^\s*$"), F.col("_n"))), F.lit(0))
        .cast("bigint").alias("empty_or_blank"),
    )
    # A table without rows still has columns.
    names = df.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, columns))).alias("column_name"))
    return names.join(found, "column_name", "left").fillna(0, ["non_null", "nulls", "distinct_values", "empty_or_blank"])


def text_catalog(df: DataFrame, col: str) -> DataFrame:
    """Distinct texts of ``col`` (null one row) with their row counts."""
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
