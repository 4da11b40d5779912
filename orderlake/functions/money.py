"""Money helpers.

Line totals are doubles. Reports add them up as exact cents: each value is rounded half up
to two decimals (on its shortest decimal text) before summing, so a total never depends on
the order rows were added in. NaN and infinite values are left out. A total that does not
fit the result type is null: it is never reported without one of its values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"
_WIDE_TYPE = "decimal(36,2)"


def is_finite(col: Column | str) -> Column:
    col = F.col(col) if isinstance(col, str) else col
    return col.isNotNull() & ~F.isnan(col) & (F.abs(col) != F.lit(float("inf")))


def sum_cents(col: Column | str) -> Column:
    """Aggregate: sum of the finite values in exact cents; null when there is none."""
    value = F.when(is_finite(col), F.col(col) if isinstance(col, str) else col)
    exact = value.try_cast(_WIDE_TYPE)
    fits = F.count(value) == F.count(exact)
    return F.when(fits, F.try_sum(exact).try_cast(MONEY_TYPE))
