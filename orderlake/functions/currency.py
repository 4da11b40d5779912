"""Currency codes as stores send them, reduced to their letters.

The code is what remains of the text's ASCII letters, in upper case, so padding, symbols
and letter case make no difference. A text of symbols alone leaves an empty code, which is
no missing currency. Only null and texts of nothing but spaces are.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_currency(col: Column | str) -> Column:
    sent = F.nullif(F.trim(F.col(col) if isinstance(col, str) else col), F.lit(""))
    letters = F.regexp_extract_all(sent, F.lit("([A-Za-z]+)"), F.lit(1))
    return F.upper(F.array_join(letters, ""))
