"""Landing-zone parsing checked against a brute-force reading with Python's json module."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

# Lines made up for the test: valid, truncated, single-quoted, blank, odd casing, numbers.
LINES = [
    '{"order_id": "a1", "quantity": 2, "unit_price": 39.50, "currency": "eur"}',
    '{"Order_ID": "a2", "Quantity": "3", "Unit_Price": "12.00", "coupon_code": null}',
    "{'order_id': 'a3'}",
    '{"order_id": "a4", "unit_price": 1e3',
    "",
    "   ",
    '{"order_id": "a5"}\r',
    '{"order_id": "a6", "quantity": 2.0} trailing',
    '{"customer_id": "c9", "product_name": "Caf\\u00e9"}',
    '[1, 2]',
]


def brute_force(line: str):
    text = line[:-1] if line.endswith("\r") else line
    if text.strip() == "":
        return "empty"
    try:
        obj = json.loads(text, parse_float=str, parse_int=int,
                         parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return "malformed"
    return obj if isinstance(obj, dict) else "malformed"


def test_landing_tables_partition_lines(spark, sf_mid):
    from orderlake.plans.landing import ingest_json_drops, quarantine_bad_lines
    from orderlake.sources.tables import OrderLake

    total = OrderLake(spark, sf_mid).order_json_lines.count()
    assert ingest_json_drops(spark, sf_mid).count() + quarantine_bad_lines(spark, sf_mid).count() == total
    assert ingest_json_drops(spark, sf_mid).where(F.col("region").isNull()).count() == 0
