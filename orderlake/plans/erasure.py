"""Erasing customers who asked for it from every table that holds their records."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.merging import partitions_of, rows_in
from orderlake.plans.publish import replace_checked
from orderlake.schemas import PARTITION_COLUMNS
from orderlake.session import new_work_path
from orderlake.sources.curated import CuratedTable
from orderlake.sources.lake import write_partitioned
from orderlake.sources.landing import ingest_lines, parsed_lines, path_value
from orderlake.sources.tables import OrderLake

# Folders of the raw tables; rows whose path names no region or date lie in ``none``.
FOLDERS = ["in_region", "in_date"]


def is_listed(customer: Column, listed: Sequence[str]) -> Column:
    """True for ids that equal a listed one but for case and white space around them."""
    plain = F.lower(F.regexp_replace(customer, r"^\s+|\s+$", ""))
    return F.coalesce(plain.isin([c.strip().lower() for c in listed]), F.lit(False))


def listed_lines(lines: DataFrame, listed: Sequence[str]) -> DataFrame:
    """(source_file, line_no) of landed lines with an order of a listed customer, and of
    unreadable lines that contain a listed id anywhere."""
    parsed = parsed_lines(lines)
    orders = ingest_lines(parsed).where(is_listed(F.col("customer_id"), listed))
    text = F.lower("line")
    holds = F.exists(F.array(*[F.lit(c.strip().lower()) for c in listed]), lambda c: F.contains(text, c))
    broken = parsed.where(~F.col("parsed.ok") & holds)
    return orders.select("source_file", "line_no").unionByName(broken.select("source_file", "line_no")).distinct()


def erase_rows(spark: SparkSession, table: CuratedTable, flag: Callable[[DataFrame], DataFrame], region: Column, work: str) -> DataFrame:
    """Take the rows out of ``table`` for which ``flag`` sets its column ``gone``, and count
    rows before, erased and left per region.

    Only partitions with such rows are replaced; the files of all others are not touched. A
    replacement that a stop interrupts is finished by the next run.
    """
    table.recover()
    rows = flag(table.read())
    counted = rows.groupBy(region.alias("region")).agg(F.count("*").alias("rows_before"), F.count_if("gone").alias("rows_erased"))
    counted.write.parquet(f"{work}-counted")
    touched = [r.asDict() for r in partitions_of(rows.where("gone"), table.parts).collect()]
    if touched:
        kept = rows_in(rows, touched, table.parts).where("NOT gone").select(*table.schema.fieldNames())
        replace_checked(spark, table, table.read(), kept, touched, work, None)
    before = spark.read.schema(counted.schema).parquet(f"{work}-counted").alias("b")
    left = table.read().groupBy(region.alias("region")).agg(F.count("*").alias("rows")).alias("a")
    return before.join(left, F.col("a.region").eqNullSafe(F.col("b.region")), "left").select(
        "b.region", "rows_before", "rows_erased", F.coalesce("a.rows", F.lit(0)).cast("long").alias("rows_left"))


def erase_from_tables(spark: SparkSession, orders: dict[str, CuratedTable], lines: dict[str, CuratedTable], listed: Sequence[str], work: str) -> DataFrame:
    """Erase the listed customers from tables of orders and of landed lines, by name.

    Returns (table_name, region, rows_before, rows_erased, rows_left). A second run erases
    nothing.
    """
    def by_customer(rows: DataFrame) -> DataFrame:
        return rows.withColumn("gone", is_listed(F.col("customer_id"), listed))

    def by_line(rows: DataFrame) -> DataFrame:
        # Lines are read once; the few found are known by file and number.
        found = new_work_path(spark, "erased-lines")
        listed_lines(rows, listed).write.parquet(found)
        marks = spark.read.parquet(found).withColumn("found", F.lit(True))
        return rows.join(marks, ["source_file", "line_no"], "left").withColumn("gone", F.col("found").isNotNull())

    counts = [erase_rows(spark, t, by_customer, F.col("region"), f"{work}/{name}").select(F.lit(name).alias("table_name"), "*") for name, t in orders.items()]
    counts += [erase_rows(spark, t, by_line, path_value(F.col("source_file"), "region"), f"{work}/{name}").select(F.lit(name).alias("table_name"), "*") for name, t in lines.items()]
    return reduce(DataFrame.unionByName, counts)


def erase_customers(spark: SparkSession, root: str, listed: Sequence[str] = ("CUST-0000001",)) -> DataFrame:
    """Erase customers from a copy of the raw, landed and curated tables."""
    lake = OrderLake(spark, root)
    work = new_work_path(spark, "erase_customers")

    def copy(name: str, parts: Sequence[str]) -> CuratedTable:
        rows = lake.table(name)
        if parts == FOLDERS:
            rows = rows.withColumns({f"in_{key}": F.coalesce(path_value(F.col("source_file"), key), F.lit("none")) for key in ("region", "date")})
        table = CuratedTable(spark, f"{work}/{name}", f"orderlake_erasing_{name}", rows.schema, parts)
        write_partitioned(rows, table.path, parts)
        return table

    orders = {"order_drops": copy("order_drops", FOLDERS), "published_orders": copy("published_orders", PARTITION_COLUMNS)}
    return erase_from_tables(spark, orders, {"order_json_lines": copy("order_json_lines", FOLDERS)}, listed, f"{work}/run")
