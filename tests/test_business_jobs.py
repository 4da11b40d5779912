"""Product pairs, store volumes, the star schema, erasure and re-uploads on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import os

from orderlake.plans.baskets import pair_products
from orderlake.plans.files import contained_files
from orderlake.plans.monitoring import daily_volumes
from orderlake.plans.serving import facts_with_ids, load_star_schema


def test_pairs_of_products_with_a_large_account_in_parts(spark):
    rows = [("big", f"p{i}") for i in range(7)] + [("x", "p1"), ("x", "p2"), ("x", "p2"), ("y", "p2"), (None, "p1"), ("y", None)]
    got = {(r["product_a"], r["product_b"]): r for r in pair_products(spark.createDataFrame(rows, "customer_id string, product_id string"), 2).collect()}
    assert set(got) == set(itertools.combinations([f"p{i}" for i in range(7)], 2))
    assert tuple(got["p1", "p2"])[2:] == (2, 2, 3, 2 * 3 / (2 * 3))
    assert tuple(got["p3", "p4"])[2:] == (1, 1, 1, 3.0)


def test_store_days_without_orders_appear(spark):
    rows = [("s", "2026-01-01", None), ("s", "2026-01-02", "a"), ("s", "2026-01-02", "a"), ("s", "2026-01-02", "b"), ("s", "2026-01-05", "c"),
            ("s", "2026-02-30", "d"), ("s", "junk", "e"), (None, "2026-01-01", "f"), ("t", "2026-01-09", "g")]
    got = daily_volumes(spark.createDataFrame(rows, "store_id string, date string, order_id string"), usual_days=3).orderBy("store_id", "day").collect()
    assert [(r["store_id"], r["day"].day, *tuple(r)[2:]) for r in got] == [
        ("s", 1, 0, None, None, 1), ("s", 2, 2, 0.0, None, 0), ("s", 3, 0, 1.0, 0.0, 1), ("s", 4, 0, 0.0, None, 2), ("s", 5, 1, 0.0, None, 0), ("t", 9, 1, None, None, 0)]


FACTS = ("order_id string, customer_id string, product_id string, product_name string, store_id string, order_date_parsed timestamp, region string, "
         "currency_clean string, payment_method string, status string, quantity bigint, unit_price double, line_total double")


def sale(order, customer, product, name, store="s1", when=dt.datetime(2026, 3, 4, 23)):
    return (order, customer, product, name, store, when, "US", "USD", "card", "done", 1, 2.0, 2.0)


def test_star_schema_gives_back_ids_and_keeps_keys(spark, tmp_path):
    first = [sale("a", "c1", "p1", "Pen"), sale("a", "c1", "p1", "Pen"), sale("b", "C1", "p1", "Cap"), sale("c", None, "p1", "Cap", when=None), sale("d", "c2", None, None, None)]
    target = str(tmp_path / "star")
    load_star_schema(spark.createDataFrame(first, FACTS), target)
    facts = facts_with_ids(spark, target).collect()
    ids = lambda rows: sorted(((r["order_id"], r["customer_id"], r["product_id"], r["store_id"]) for r in rows), key=repr)
    assert ids(facts) == sorted(((r[0], r[1], r[2], r[4]) for r in first), key=repr)
    assert {r["order_id"]: r["date_key"] for r in facts} == {"a": 20260304, "b": 20260304, "c": 0, "d": 20260304}
    keys = {r["customer_id"]: r["customer_key"] for r in facts}
    assert keys[None] == 0 and len(set(keys.values())) == 4
    assert {r["product_id"]: r["product_name"] for r in spark.read.parquet(f"{target}/product").collect()} == {"p1": "Cap", None: None}
    load_star_schema(spark.createDataFrame([sale("e", "c0", "p2", "Mug"), *first[1:]], FACTS), target)
    later = {r["customer_id"]: r["customer_key"] for r in facts_with_ids(spark, target).collect()}
    assert {c: k for c, k in later.items() if c != "c0"} == keys and later["c0"] not in keys.values()
    assert sorted(r["date_key"] for r in spark.read.parquet(f"{target}/day").collect()) == [0, 20260304]


def files_of(table):
    return {os.path.join(folder, name): os.stat(os.path.join(folder, name)).st_mtime_ns for folder, _, names in os.walk(table.path) for name in names if name.endswith(".parquet")}


def test_uploads_contained_in_one_earlier_file_are_found(spark):
    day = lambda n: dt.datetime(2026, 1, n)
    arrivals = [("old", day(1)), ("older-part", day(1)), ("retry", day(2)), ("same-time", day(2)), ("mixed", day(3)), ("new", day(3))]
    records = {"old": [1, 2, 3, 3, 9], "older-part": [1], "retry": [3, 2, 1, 1], "same-time": [1, 2, 3], "mixed": [9, 1, 7], "new": [20, 21], "unlisted": [1]}
    rows = [(f, r) for f, held in records.items() for r in held]
    got = contained_files(spark.createDataFrame(rows, "source_file string, record int"), spark.createDataFrame(arrivals, "source_file string, arrived_at timestamp"))
    assert sorted(map(tuple, got.collect())) == [("older-part", "old"), ("retry", "old"), ("same-time", "old")]
