"""Order-insensitive comparison of a Spark result with a pandas frame from DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat() + " 00:00:00"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _rows(records, cols):
    out = []
    for r in records:
        row = []
        for c in cols:
            v = r[c]
            if v is pd.NaT:
                v = None
            elif not isinstance(v, (list, tuple, str)) and not hasattr(v, "tolist"):
                try:
                    if pd.isna(v) and not (isinstance(v, float) and math.isnan(v)):
                        v = None
                except (TypeError, ValueError):
                    pass
            row.append(_norm(v))
        out.append(tuple(row))
    return sorted(out, key=repr)


def spark_rows(df):
    cols = df.columns
    return cols, _rows([r.asDict(recursive=True) for r in df.collect()], cols)


def pandas_rows(pdf: pd.DataFrame, cols):
    recs = pdf[cols].astype(object).where(pdf[cols].notna(), None).to_dict("records")
    # Keep float NaN values that DuckDB produced as real NaN rather than missing.
    for i, r in enumerate(pdf[cols].to_dict("records")):
        for c in cols:
            if isinstance(r[c], float) and math.isnan(r[c]):
                recs[i][c] = None if recs[i][c] is None else recs[i][c]
    return _rows(recs, cols)


def assert_same(df, expected):
    cols, got = spark_rows(df)
    assert list(expected.columns) == cols, (list(expected.columns), cols)
    if hasattr(expected, "rows"):
        want = _rows([dict(zip(cols, r)) for r in expected.rows], cols)
    else:
        want = pandas_rows(expected, cols)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
