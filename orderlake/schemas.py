"""Declared schemas and column lists of the order lake.

Raw records are read with a declared schema, never by inference, so that a drop missing a
field (or holding only nulls in it) cannot change the table's types.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven fields a store sends for one order line, in the order they are stored.
ORDER_FIELDS = [
    "order_id",
    "customer_id",
    "product_id",
    "product_name",
    "quantity",
    "unit_price",
    "currency",
    "order_date",
    "store_id",
    "payment_method",
    "status",
]

# Columns derived from the folder path of a raw file.
PATH_COLUMNS = ["region", "date"]

RAW_COLUMNS = ORDER_FIELDS + PATH_COLUMNS

DERIVED_COLUMNS = [
    "order_date_parsed",
    "date_parse_failed",
    "currency_clean",
    "currency_invalid",
    "price_missing",
    "line_total",
    "year",
    "month",
]

CURATED_COLUMNS = RAW_COLUMNS + DERIVED_COLUMNS

# The curated table is laid out as region=/year=/month= folders.
PARTITION_COLUMNS = ["region", "year", "month"]

_STRING_FIELDS = [f for f in ORDER_FIELDS if f != "quantity"]

RAW_ORDER_SCHEMA = T.StructType(
    [
        T.StructField(f, T.LongType() if f == "quantity" else T.StringType(), True)
        for f in ORDER_FIELDS
    ]
)

RAW_TABLE_SCHEMA = T.StructType(
    list(RAW_ORDER_SCHEMA.fields)
    + [T.StructField("region", T.StringType(), True), T.StructField("date", T.StringType(), True)]
)

CURATED_SCHEMA = T.StructType(
    [
        T.StructField(
            f,
            {
                "quantity": T.LongType(),
                "unit_price": T.DoubleType(),
                "order_date_parsed": T.TimestampType(),
                "date_parse_failed": T.BooleanType(),
                "currency_invalid": T.BooleanType(),
                "price_missing": T.BooleanType(),
                "line_total": T.DoubleType(),
                "year": T.IntegerType(),
                "month": T.IntegerType(),
            }.get(f, T.StringType()),
            True,
        )
        for f in CURATED_COLUMNS
    ]
)

LANDING_LINE_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)

UNEXPECTED_VALUE = T.StructType(
    [T.StructField("value", T.StringType(), True), T.StructField("count", T.LongType(), True)]
)

CHECK_RESULT = T.StructType(
    [
        T.StructField("element_count", T.LongType(), True),
        T.StructField("missing_count", T.LongType(), True),
        T.StructField("unexpected_count", T.LongType(), True),
        T.StructField("unexpected_percent", T.DoubleType(), True),
        T.StructField("observed_value", T.LongType(), True),
        T.StructField("unexpected_values", T.ArrayType(UNEXPECTED_VALUE), True),
    ]
)

CHECK_OUTCOME = T.StructType(
    [
        T.StructField("expectation_type", T.StringType(), True),
        T.StructField("column", T.StringType(), True),
        T.StructField("severity", T.StringType(), True),
        T.StructField("success", T.BooleanType(), True),
        T.StructField("result", CHECK_RESULT, True),
    ]
)

QUALITY_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("timestamp_utc", T.StringType(), True),
        T.StructField("target_path", T.StringType(), True),
        T.StructField("row_count", T.LongType(), True),
        T.StructField("overall_success", T.BooleanType(), True),
        T.StructField("results", T.ArrayType(CHECK_OUTCOME), True),
    ]
)
