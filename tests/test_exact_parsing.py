"""JSON lines that are valid but hard to carry, and file contents that differ by a null."""

from __future__ import annotations

import json

from hypothesis import given
from orderlake.operators.profiling import column_profile


def test_profile_of_an_empty_table_lists_its_columns(spark):
    rows = column_profile(spark.createDataFrame([], "a string, b int")).collect()
    assert sorted((r["column_name"], r["non_null"], r["nulls"], r["distinct_values"]) for r in rows) == [("a", 0, 0, 0), ("b", 0, 0, 0)]


def test_file_content_tells_where_nulls_stand(spark, tmp_path):
    from orderlake.plans.files import retry_file_detection
    from orderlake.schemas import RAW_COLUMNS

    # Two made-up files whose only rows differ in which of two fields is null.
    def row(source, **given):
        return tuple(given.get(c) for c in RAW_COLUMNS) + (source,)

    schema = ", ".join(f"{c} {'bigint' if c == 'quantity' else 'string'}" for c in RAW_COLUMNS) + ", source_file string"
    rows = [row("f1", payment_method="card"), row("f2", status="card"), row("f3", payment_method="card")]
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/order_drops.parquet")
    spark.sql("""SELECT f AS source_file, 'EU' AS region, '2025-07-01' AS drop_date, 's' AS store_id, timestamp'2025-07-01 20:00:00' + make_interval(0,0,0,0,n) AS arrived_at,
        1L AS byte_size, 1L AS declared_rows, 1 AS upload_attempt, 'x' AS content_md5 FROM VALUES ('f1', 0), ('f2', 1), ('f3', 2) AS t(f, n)""").write.parquet(f"{tmp_path}/drop_files.parquet")
    assert [r["source_file"] for r in retry_file_detection(spark, str(tmp_path)).collect()] == ["f3"]
