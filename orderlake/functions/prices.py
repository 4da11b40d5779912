"""Unit-price coercion.

Prices arrive as a JSON number's text or as a string. The text, with surrounding white
space removed, is read as a decimal or scientific number with an optional sign; ``NaN`` and
``Infinity`` are read as such. Everything else (``n/a``, ``$5``, ``1,299.00``, empty) is
null, so the row is flagged rather than dropped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_REGEX = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
SPECIAL_REGEX = r"(?i)^[+-]?(nan|inf|infinity)$"


def parse_price(col: Column | str) -> Column:
    col = F.col(col) if isinstance(col, str) else col
    text = F.regexp_replace(col.cast("string"), r"^\s+|\s+$", "")
    readable = text.rlike(NUMBER_REGEX) | text.rlike(SPECIAL_REGEX)
    return F.when(readable, text.try_cast("double"))
