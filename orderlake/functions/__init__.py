"""Column expressions used by the cleaning chain and the reports.

All of them are built from ``pyspark.sql.functions`` so they run inside whole-stage codegen,
except :mod:`orderlake.functions.json_lines`, which parses landed JSON text strictly.
"""

from orderlake.functions.currency import clean_currency
from orderlake.functions.dates import ORDER_DATE_FORMATS, matched_date_format, parse_order_date
from orderlake.functions.money import is_finite, sum_cents
from orderlake.functions.prices import parse_price

__all__ = [
    "ORDER_DATE_FORMATS",
    "clean_currency",
    "is_finite",
    "matched_date_format",
    "parse_order_date",
    "parse_price",
    "sum_cents",
]
