"""Run one job from the command line, e.g. with spark-submit:

    spark-submit --conf spark.checkpoint.dir=<shared folder> --py-files orderlake.zip \\
        orderlake/__main__.py revenue_by_region_month_currency --root <lake folder> --output <folder>

The daily job on a raw zone takes a catalog table and a target folder instead of a lake:

    python -m orderlake publish_raw_table --database raw --table orders --target <curated folder>

``--output`` saves the result as Parquet (or CSV with a header when it ends in ``.csv``);
otherwise the first rows are shown. ``--list`` prints the available jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from orderlake.plans import (
    audits,
    baskets,
    erasure,
    estimates,
    files,
    history,
    landing,
    live_rebuild,
    monitoring,
    partial_validation,
    publish,
    quality_jobs,
    rebuild,
    repair,
    report_history,
    reports,
    restatements,
    serving,
    sharing,
)
from orderlake.plans.raw_zone import publish_raw_table
from orderlake.session import RECOMMENDED_CONF, new_work_path
from orderlake.sources.curated import CuratedTable

_MODULES = [audits, baskets, erasure, estimates, files, history, landing, live_rebuild, monitoring,
            partial_validation, publish, quality_jobs, rebuild, repair, report_history, reports, restatements, serving, sharing]


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public ``(spark, root)`` function of the plans, by name."""
    found = {}
    for mod in _MODULES:
        for name, fn in vars(mod).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != mod.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"] and all(
                    p.default is not inspect.Parameter.empty
                    for p in list(inspect.signature(fn).parameters.values())[2:]):
                found[name] = fn
    return found


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="orderlake", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("--root", help="folder holding the lake tables")
    parser.add_argument("--database", help="database of the raw table")
    parser.add_argument("--table", help="raw table of landed lines, registered with register_line_zone")
    parser.add_argument("--target", help="folder of the curated table to publish to")
    parser.add_argument("--name", default="curated_orders", help="name to query the curated table by")
    parser.add_argument("--output", help="save the result here instead of showing it")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list or not args.job:
        print("\n".join(sorted([*available, "publish_raw_table"])))
        return 0
    raw_zone = args.job == "publish_raw_table"
    if raw_zone and not (args.database and args.table and args.target):
        parser.error("publish_raw_table needs --database, --table and --target")
    if not raw_zone and (args.job not in available or not args.root):
        parser.error(f"unknown job {args.job!r} or missing --root")
    if spark is None:
        builder = SparkSession.builder.appName(f"orderlake-{args.job}")
        spark = builder.getOrCreate()
        for key, value in RECOMMENDED_CONF.items():
            if key.startswith("spark.sql.") and spark.conf.get(key, None) in (None, ""):
                spark.conf.set(key, value)
    rejected = None
    if raw_zone:
        run = publish_raw_table(spark, args.database, args.table, CuratedTable(spark, args.target, args.name), new_work_path(spark, "raw_zone"))
        result, rejected = run.receipts, run.rejected
    else:
        result = available[args.job](spark, args.root)
    if args.output:
        if args.output.endswith(".csv"):
            result.write.mode("errorifexists").option("header", "true").csv(args.output)
        else:
            result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    if rejected:
        print(rejected, file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
