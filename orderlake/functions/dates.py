"""Order-date parsing.

Stores send order dates as text in one of four layouts and no time zone. A layout matches
only when the whole text has exactly its digits and separators and names a real calendar
time, so ``2026-3-14``, `` 2026-03-14 10:22:01``, ``...Z`` or fractional seconds all fail.
The exact shape is enforced with a regular expression before Spark's strict parser checks
the calendar (month 13, 30 February and year 0 are rejected).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The store date layouts, tried in this order; slashes mean day first, dashes month first.
ORDER_DATE_FORMATS: list[str] = [
    "yyyy-MM-dd'T'HH:mm:ss",
    "yyyy-MM-dd HH:mm:ss",
    "dd/MM/yyyy HH:mm",
    "MM-dd-yyyy",
]

_FIELD_REGEX = {"yyyy": "(?!0000)[0-9]{4}", "MM": "[0-9]{2}", "dd": "[0-9]{2}",
                "HH": "[0-9]{2}", "mm": "[0-9]{2}", "ss": "[0-9]{2}"}


def format_regex(pattern: str) -> str:
    """Anchored regex accepting exactly the digit layout of a datetime pattern."""
    out = []
    i = 0
    while i < len(pattern):
        if pattern[i] == "'":
            j = pattern.index("'", i + 1)
            out.append(_escape(pattern[i + 1 : j]))
            i = j + 1
            continue
        for token, rx in _FIELD_REGEX.items():
            if pattern.startswith(token, i):
                out.append(rx)
                i += len(token)
                break
        else:
            out.append(_escape(pattern[i]))
            i += 1
    return "^" + "".join(out) + "\\z"


def _escape(text: str) -> str:
    return "".join("\\" + c if not c.isalnum() and c != " " else c for c in text)


def _try_format(col: Column, pattern: str) -> Column:
    return F.when(col.rlike(format_regex(pattern)), F.try_to_timestamp(col, F.lit(pattern)))


def parse_order_date(col: Column | str, formats: Sequence[str] | None = None) -> Column:
    """First layout that parses the whole text, as a timestamp; null if none does.

    An empty ``formats`` list fails every row.
    """
    col = F.col(col) if isinstance(col, str) else col
    fmts = list(ORDER_DATE_FORMATS if formats is None else formats)
    if not fmts:
        return F.lit(None).cast("timestamp")
    if len(fmts) == 1:
        return _try_format(col, fmts[0])
    return F.coalesce(*[_try_format(col, f) for f in fmts])


def matched_date_format(col: Column | str, formats: Sequence[str] | None = None) -> Column:
    """The pattern text of the first layout that parses the value, else null."""
    col = F.col(col) if isinstance(col, str) else col
    fmts = list(ORDER_DATE_FORMATS if formats is None else formats)
    expr = F.lit(None).cast("string")
    for f in reversed(fmts):
        expr = F.when(_try_format(col, f).isNotNull(), F.lit(f)).otherwise(expr)
    return expr
