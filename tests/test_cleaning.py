"""Cleaning rules on small hand-made rows, including odd inputs, with ANSI on and off."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from orderlake.errors import RAW_DATA_EMPTY, OrderLakeError
from orderlake.functions import clean_currency, matched_date_format, parse_order_date, parse_price
from orderlake.operators.cleaning import clean, clean_orders, dedup_any, keep_latest, require_rows
from orderlake.schemas import RAW_COLUMNS


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def ansi(spark, request):
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", old)


def one_col(spark, name, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"{name} {dtype}")


# Texts made up for the test: one of each layout, then near misses.
DATES = [
    ("2025-12-31T23:59:59", dt.datetime(2025, 12, 31, 23, 59, 59), "yyyy-MM-dd'T'HH:mm:ss"),
    ("2024-02-29 00:00:00", dt.datetime(2024, 2, 29), "yyyy-MM-dd HH:mm:ss"),
    ("05/11/2025 17:30", dt.datetime(2025, 11, 5, 17, 30), "dd/MM/yyyy HH:mm"),
    ("05-11-2025", dt.datetime(2025, 5, 11), "MM-dd-yyyy"),
    ("2025-02-29 00:00:00", None, None),
    ("31/06/2025 08:00", None, None),
    ("5-11-2025", None, None),
    ("2025-11-05", None, None),
    ("2025-11-05T17:30:00Z", None, None),
    ("2025-11-05T17:30:00.5", None, None),
    (" 2025-11-05 17:30:00", None, None),
    ("0000-00-00 00:00:00", None, None),
    ("12025-01-01 00:00:00", None, None),
    ("soon", None, None),
    ("", None, None),
    (None, None, None),
]


def test_parse_order_date_layouts(spark, ansi):
    df = one_col(spark, "order_date", [d for d, _, _ in DATES])
    rows = df.select("order_date", parse_order_date("order_date").alias("ts"),
                     matched_date_format("order_date").alias("fmt")).collect()
    got = {r["order_date"]: (r["ts"], r["fmt"]) for r in rows}
    for text, ts, fmt in DATES:
        assert got[text] == (ts, fmt), text


def test_empty_format_list_fails_every_row(spark):
    df = one_col(spark, "order_date", ["2024-02-29 00:00:00"])
    assert df.select(parse_order_date("order_date", []).alias("t")).first()["t"] is None


CURRENCIES = [("gbp", "GBP"), ("  Inr", "INR"), ("E-U-R", "EUR"), ("£", ""), ("\t\t", ""), ("12", ""),
              ("kr\u00f3na", "KRNA"), (None, None), ("", None), (" ", None)]


def test_clean_currency(spark):
    df = one_col(spark, "currency", [c for c, _ in CURRENCIES])
    got = {r[0]: r[1] for r in df.select("currency", clean_currency("currency")).collect()}
    for text, want in CURRENCIES:
        assert got[text] == want, text


PRICES = [("9.99", 9.99), (None, None), (" 9.99 ", 9.99), ("1e3", 1000.0), ("NaN", math.nan),
          ("1,299.00", None), ("$5", None), ("", None), ("n/a", None), ("-2.5", -2.5),
          ("Infinity", math.inf), ("9.99d", None), ("0x10", None), (".5", 0.5)]


def test_parse_price(spark, ansi):
    df = one_col(spark, "unit_price", [p for p, _ in PRICES])
    got = {r[0]: r[1] for r in df.select("unit_price", parse_price("unit_price")).collect()}
    for text, want in PRICES:
        v = got[text]
        if isinstance(want, float) and math.isnan(want):
            assert math.isnan(v), text
        else:
            assert v == want, text


def test_dedup_keeps_one_row_per_key(spark):
    df = spark.createDataFrame([("o1", "usd"), ("o1", "usd"), ("o2", "eur"), (None, "a"), (None, "b")],
                               "order_id string, currency string")
    assert sorted(r[0] or "" for r in dedup_any(df).collect()) == ["", "o1", "o2"]


def test_keep_latest_tie_break_is_repeatable(spark):
    df = spark.createDataFrame([("o1", 1, "b"), ("o1", 1, "a"), ("o1", 0, "z")],
                               "order_id string, t int, v string")
    out = keep_latest(df, ["order_id"], [F.col("t").desc()], tie_break=["v"]).collect()
    assert [(r["t"], r["v"]) for r in out] == [(1, "a")]


def _raw(spark, rows):
    # Raw orders made up for the test; absent fields are null.
    schema = ", ".join(f"{c} {'bigint' if c == 'quantity' else 'string'}" for c in RAW_COLUMNS)
    full = []
    for r in rows:
        base = dict.fromkeys(RAW_COLUMNS)
        base.update(r)
        full.append(tuple(base[c] for c in RAW_COLUMNS))
    return spark.createDataFrame(full, schema)


def test_cleaning_flags_each_field_by_itself(spark, ansi):
    # Each order lacks one readable field; the others must come through.
    whole = {"order_date": "05/11/2025 17:30", "currency": "inr", "unit_price": "250", "quantity": 4, "region": "IN"}
    rows = [{**whole, "order_id": "whole"}, {**whole, "order_id": "undated", "order_date": "soon"},
            {**whole, "order_id": "no currency", "currency": "  "}, {**whole, "order_id": "unpriced", "unit_price": "n/a"}]
    flags = ("date_parse_failed", "currency_invalid", "price_missing")
    got = {r["order_id"]: r for r in clean(_raw(spark, rows)).collect()}
    assert {k: tuple(r[f] for f in flags) for k, r in got.items()} == {
        "whole": (False, False, False), "undated": (True, False, False), "no currency": (False, True, False), "unpriced": (False, False, True)}
    assert [(got[k]["year"], got[k]["month"], got[k]["line_total"]) for k in ("whole", "undated", "unpriced")] == [
        (2025, 11, 1000.0), (None, None, 1000.0), (2025, 11, None)]


def test_clean_orders_keeps_one_row_per_id(spark):
    rows = [{"order_id": "a", "quantity": 1}, {"order_id": "a", "quantity": 1}, {"order_id": None}, {"order_id": None}, {"order_id": "A"}]
    assert sorted(str(r["order_id"]) for r in clean_orders(_raw(spark, rows)).collect()) == ["A", "None", "a"]


def test_totals_never_lose_a_value(spark):
    from orderlake.functions.money import sum_cents

    rows = [("fits", 1.0), ("fits", 2.005), ("fits", math.nan), ("too large", 1.0), ("too large", 1e17),
            ("far too large", 1e300), ("far too large", 1.0), ("none", None)]
    got = dict(spark.createDataFrame(rows, "k string, v double").groupBy("k").agg(sum_cents("v")).collect())
    assert {k: v and float(v) for k, v in got.items()} == {"fits": 3.01, "too large": None, "far too large": None, "none": None}


def test_line_total_null_quantity_not_flagged(spark):
    row = {"order_id": "o1", "unit_price": "10.0", "quantity": None}
    out = clean(_raw(spark, [row])).first()
    assert out["line_total"] is None and out["price_missing"] is False


def test_clean_orders_laws(spark, sf_small):
    from orderlake.plans.audits import dedup_audit
    from orderlake.plans.rebuild import clean_orders as job

    once = job(spark, sf_small)
    assert once.count() == dedup_audit(spark, sf_small).first()["rows_after"]
    raw_again = once.withColumn("unit_price", F.col("unit_price").cast("string"))
    twice = clean_orders(raw_again)
    assert twice.count() == once.count()
    assert twice.select("order_id", "order_date_parsed", "currency_clean").exceptAll(
        once.select("order_id", "order_date_parsed", "currency_clean")).count() == 0


def test_require_rows(spark):
    empty = spark.createDataFrame([], "order_id string")
    with pytest.raises(OrderLakeError) as e:
        require_rows(empty, "raw.orders")
    assert e.value.code == RAW_DATA_EMPTY and "raw.orders" in str(e.value)
    require_rows(spark.createDataFrame([("o1",)], "order_id string"), "raw.orders")
