"""Property tests: the column functions against small Python statements of the same rules,
on generated texts (one Spark job per generated batch)."""

from __future__ import annotations

import datetime as dt
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from orderlake.functions import clean_currency, parse_order_date, parse_price

SHAPES = [
    (r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}", "%Y-%m-%dT%H:%M:%S"),
    (r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", "%Y-%m-%d %H:%M:%S"),
    (r"[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}", "%d/%m/%Y %H:%M"),
    (r"[0-9]{2}-[0-9]{2}-[0-9]{4}", "%m-%d-%Y"),
]


def date_rule(text):
    if text is None:
        return None
    for rx, fmt in SHAPES:
        if re.fullmatch(rx, text):
            try:
                return dt.datetime.strptime(text, fmt)
            except ValueError:
                continue
    return None


def price_rule(text):
    if text is None:
        return None
    t = re.sub(r"^[ \t\n\x0b\f\r]+|[ \t\n\x0b\f\r]+$", "", text)
    if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t) or \
            re.fullmatch(r"[+-]?(nan|inf|infinity)", t.lower()):
        return float(t)
    return None


def currency_rule(text):
    if text is None or text.strip(" ") == "":
        return None
    return re.sub(r"[^A-Za-z]", "", text).upper()


def date_texts():
    digits = st.integers(0, 99).map(lambda n: f"{n:02d}")
    years = st.integers(0, 2999).map(lambda n: f"{n:04d}")
    shaped = st.one_of(
        st.builds(lambda y, m, d, h, mi, s, sep: f"{y}-{m}-{d}{sep}{h}:{mi}:{s}",
                  years, digits, digits, digits, digits, digits, st.sampled_from(["T", " ", "t"])),
        st.builds(lambda d, m, y, h, mi: f"{d}/{m}/{y} {h}:{mi}", digits, digits, years, digits, digits),
        st.builds(lambda m, d, y: f"{m}-{d}-{y}", digits, digits, years),
    )
    noisy = st.builds(lambda s, pre, post: pre + s + post, shaped,
                      st.sampled_from(["", "", " ", "x"]), st.sampled_from(["", "", "Z", ".5", " "]))
    return st.one_of(noisy, st.text(max_size=12), st.none())


def price_texts():
    num = st.one_of(st.floats(allow_nan=False, allow_infinity=False, width=32).map(repr),
                    st.integers(-10**6, 10**6).map(str),
                    st.sampled_from(["NaN", "Infinity", "-Infinity", "inf", "1e3", ".5", "5.", "+2",
                                     "1,299.00", "$5", "n/a", "", "9.99d", "0x10", "1_000"]))
    return st.one_of(st.builds(lambda n, a, b: a + n + b, num, st.sampled_from(["", " ", "\t"]),
                               st.sampled_from(["", " ", "\n"])),
                     st.text(max_size=8), st.none())


def currency_texts():
    return st.one_of(st.text(alphabet=st.sampled_from(list("usdEURgbp $.\t-") + ["é", "ß"]), max_size=6),
                     st.text(max_size=6), st.none())


SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(date_texts(), min_size=1, max_size=60))
def test_dates_follow_the_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for text, got in df.select("t", parse_order_date("t").alias("p")).collect():
        assert got == date_rule(text), text


@SETTINGS
@given(st.lists(price_texts(), min_size=1, max_size=60))
def test_prices_follow_the_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for text, got in df.select("t", parse_price("t").alias("p")).collect():
        want = price_rule(text)
        if want is not None and math.isnan(want):
            assert got is not None and math.isnan(got), text
        else:
            assert got == want, text


@SETTINGS
@given(st.lists(currency_texts(), min_size=1, max_size=60))
def test_currencies_follow_the_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for text, got in df.select("t", clean_currency("t").alias("c")).collect():
        assert got == currency_rule(text), text
