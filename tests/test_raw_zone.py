"""The daily job on JSON Lines files, by database and table name. All files are made up for the tests."""

from __future__ import annotations

import datetime as dt

from orderlake.plans.raw_zone import publish_raw_table, register_line_zone
from orderlake.sources.lake import scan_json_tree


def order(order_id, month, **more):
    fields = {"order_id": order_id, "quantity": 1, "unit_price": "2.50", "currency": "usd", "order_date": f"2026-{month:02d}-03 10:00:00"} | more
    return "{" + ", ".join(f'"{k}": {v if isinstance(v, int) else chr(34) + v + chr(34)}' for k, v in fields.items() if v is not None) + "}"


def write(folder, name, lines):
    path = folder / "raw" / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())


FIRST, SECOND = "raw/region=US/date=2026-05-02/a b+c.jsonl", "raw/region=EU/date=2026-05-03/orders.jsonl"


def test_lines_are_numbered_across_blocks_of_a_file(spark, tmp_path):
    from orderlake.plans.raw_zone import numbered_lines

    write(tmp_path, "region=US/date=2026-05-02/long.jsonl", [f"line {i}" for i in range(1, 2001)])
    name = f"long_{abs(hash(str(tmp_path))) % 10**8}"
    key = "spark.sql.files.maxPartitionBytes"
    old = spark.conf.get(key)
    spark.conf.set(key, "2000")
    try:
        zone = register_line_zone(spark, name, str(tmp_path / "raw"))
        assert zone.rdd.getNumPartitions() > 3
        lines = numbered_lines(zone, str(tmp_path / "raw"), str(tmp_path / "work")).collect()
    finally:
        spark.conf.set(key, old)
    assert len(lines) == 2000 and all(r["line"] == f"line {r['line_no']}" for r in lines)


def test_json_tree_names_files_as_the_manifest_does(spark, tmp_path):
    write(tmp_path, FIRST[4:], [order("o1", 1)])
    row = scan_json_tree(spark, str(tmp_path / "raw")).first()
    assert (row["source_file"], row["region"], row["date"]) == (FIRST, "US", "2026-05-02")


def test_command_line_takes_database_table_and_target(spark, tmp_path, capsys):
    from orderlake.__main__ import main

    write(tmp_path, "region=US/date=2026-05-02/a.jsonl", [order("o1", 1), order("o2", 2)])
    name = f"cli_{abs(hash(str(tmp_path))) % 10**8}"
    register_line_zone(spark, f"default.{name}", str(tmp_path / "raw"))
    asked = ["publish_raw_table", "--database", "default", "--table", name, "--target", str(tmp_path / "orders"), "--name", f"curated_{name}"]
    assert main(asked, spark) == 0
    assert spark.table(f"curated_{name}").count() == 2
    write(tmp_path, "region=US/date=2026-05-03/b.jsonl", [order("o3", 1, quantity=0)])
    assert main(asked, spark) == 1
    assert "quantity" in capsys.readouterr().err
