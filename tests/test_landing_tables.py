"""The landing-zone queries on the stored lines, against a plain-Python reading of them."""

from __future__ import annotations

import json
import os
import re

import pyarrow.parquet as pq
import pytest

from orderlake.plans import landing
from orderlake.schemas import ORDER_FIELDS
from orderlake.sources.tables import table_path


class Num(str):
    pass


class Int(Num):
    pass


def read(line):
    text = line[:-1] if line.endswith("\r") else line
    if text.strip() == "":
        return "empty"
    try:
        obj = json.loads(text, object_pairs_hook=list, parse_float=Num, parse_int=Int,
                         parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return "malformed"
    if not isinstance(obj, list) or (obj and not isinstance(obj[0], tuple)):
        return "malformed"
    return obj


def kind(v):
    if v is None:
        return "null"
    if isinstance(v, Int):
        return "integer"
    if isinstance(v, Num):
        return "decimal"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, str):
        return "string"
    return "other"


def lookup(pairs, field):
    for k, v in pairs:
        if k == field:
            return v, True
    for k, v in pairs:
        if k.lower() == field:
            return v, True
    return None, False


def expected(root):
    t = pq.read_table(table_path(root, "order_json_lines")).to_pylist()
    rows, bad, fields, drift = {}, {}, {}, {}
    for r in t:
        got = read(r["line"])
        f = drift.setdefault(r["source_file"], [0, 0, set(), set(), 0])
        f[0] += 1
        if isinstance(got, str):
            bad[(r["source_file"], r["line_no"])] = got
            continue
        f[1] += 1
        rec = {}
        for name in ORDER_FIELDS:
            v, _ = lookup(got, name)
            if name == "quantity":
                rec[name] = int(v) if isinstance(v, Int) and -2**63 <= int(v) < 2**63 else None
            elif name == "unit_price":
                rec[name] = str.__str__(v) if isinstance(v, str) else None
            elif v is None:
                rec[name] = None
            elif isinstance(v, bool):
                rec[name] = "true" if v else "false"
            elif isinstance(v, str):
                rec[name] = str.__str__(v)
            else:
                rec[name] = "?"
        rec["region"] = re.search(r"(?:^|/)region=([^/]*)", r["source_file"]).group(1)
        rec["date"] = re.search(r"(?:^|/)date=([^/]*)", r["source_file"]).group(1)
        rows[(r["source_file"], r["line_no"])] = rec
        seen = set()
        for k, v in got:
            e = fields.setdefault(k, [set(), set(), 0])
            e[0].add(kind(v))
            e[1].add(r["source_file"])
            if k not in seen:
                e[2] += 1
                seen.add(k)
            if k.lower() not in ORDER_FIELDS:
                f[2].add(k)
            elif k not in ORDER_FIELDS:
                f[3].add(k)
        oid = [v for k, v in got if k.lower() == "order_id" and v is not None]
        if not oid:
            f[4] += 1
    return rows, bad, fields, drift


def merged(kinds):
    k = kinds - {"null"}
    if not k:
        return "null"
    if k == {"integer"}:
        return "bigint"
    if k <= {"integer", "decimal"}:
        return "double"
    if k == {"boolean"}:
        return "boolean"
    return "string"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_landing_queries_match_plain_python(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    rows, bad, fields, drift = expected(root)
    got = {(r["source_file"], r["line_no"]): r.asDict() for r in landing.ingest_json_drops(spark, root).collect()}
    assert set(got) == set(rows)
    for key, rec in rows.items():
        for name, v in rec.items():
            assert got[key][name] == v, (key, name)
    q = {(r["source_file"], r["line_no"]): r["reason"] for r in landing.quarantine_bad_lines(spark, root).collect()}
    assert q == bad
    schema = {r["field"]: (r["json_type"], r["files"], r["lines"])
              for r in landing.infer_merged_schema(spark, root).collect()}
    assert schema == {k: (merged(v[0]), len(v[1]), v[2]) for k, v in fields.items()}
    d = {r["source_file"]: (r["lines"], r["parsed_lines"], list(r["unknown_fields"]),
                            list(r["case_variants"]), r["no_order_id"])
         for r in landing.schema_drift_by_file(spark, root).collect()}
    assert d == {k: (v[0], v[1], sorted(v[2]), sorted(v[3]), v[4]) for k, v in drift.items()}
