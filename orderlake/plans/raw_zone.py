"""The daily job on a raw zone of JSON Lines files, read as a catalog table.

Stores drop ``region=<R>/date=<D>/<name>.jsonl`` files. They are registered as a table of
plain lines, so that a broken line is seen as such, and merged into the curated table. Every
line is accounted for in a receipt of its file: set aside, superseded, or published.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.operators.cleaning import clean, keep_latest
from orderlake.plans.publish import PublishRejected, merge_batch
from orderlake.schemas import CURATED_COLUMNS, CURATED_SCHEMA, RAW_COLUMNS
from orderlake.sources.curated import BookmarkLog, CuratedTable
from orderlake.sources.key_index import OrderKeyIndex
from orderlake.sources.lake import name_in_zone, table_location
from orderlake.sources.landing import ingest_lines, parsed_lines, quarantine_lines

NO_ORDER_ID = "no order id"

RECEIPT_COUNTS = ["lines", "quarantined", "no_order_id", "superseded", "replaced", "inserted"]


def register_line_zone(spark: SparkSession, name: str, root: str) -> DataFrame:
    """Register the files under ``root`` as a table of (line, region, date), with every
    partition folder present now."""
    if not spark.catalog.tableExists(name):
        spark.sql(f"CREATE TABLE {name} (line string, region string, date string) USING text OPTIONS (lineSep '\\n') "
                  f"PARTITIONED BY (region, date) LOCATION '{root}'")
    spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def numbered_lines(zone: DataFrame, root: str, work: str) -> DataFrame:
    """(source_file, line_no, line, landed_at) of every line of a registered zone at ``root``.

    A large file is read in several blocks at once. Lines are counted within each block,
    and a block's lines follow those of the blocks before it.
    """
    blocks = zone.select(name_in_zone(root).alias("source_file"), F.col("_metadata.file_block_start").alias("block"),
                         F.col("_metadata.file_modification_time").alias("landed_at"), "line").withColumn("row", F.monotonically_increasing_id())
    blocks.write.parquet(f"{work}/lines")
    blocks = zone.sparkSession.read.schema(blocks.schema).parquet(f"{work}/lines")
    sizes = blocks.groupBy("source_file", "block").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("source_file").orderBy("block")) - F.col("n")
    sizes = sizes.select("source_file", "block", "first", before.alias("before"))
    return blocks.join(sizes, ["source_file", "block"]).select(
        "source_file", (F.col("row") - F.col("first") + F.col("before") + 1).alias("line_no"), "line", "landed_at")


@dataclass
class RawZoneRun:
    """Receipts of the consumed files, and the checks that rejected the merge, if any."""

    receipts: DataFrame
    rejected: PublishRejected | None


def publish_raw_table(
    spark: SparkSession,
    database: str,
    source_table: str,
    target: CuratedTable,
    work: str,
    arrivals: DataFrame | None = None,
    index: OrderKeyIndex | None = None,
) -> RawZoneRun:
    """Merge the files of ``database.source_table`` not consumed yet into ``target``.

    Lines that are no JSON object, and orders without an id, go to the table beside the
    target whose name ends in ``_set_aside``, with file and line number. Of each order the
    version that arrived last replaces the one in the target. ``arrivals`` (source_file,
    arrived_at) tells when files arrived; by default it is the time they were written.

    The merged table is validated and a report written. Only if every critical check passes
    is it published, made queryable by the target's name, and are the files recorded as
    consumed.
    """
    started = dt.datetime.now(dt.timezone.utc)
    name = f"{database}.{source_table}"
    bookmarks = BookmarkLog(spark, f"{target.path}_consumed")
    target.recover()
    spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)
    lines = numbered_lines(spark.table(name), table_location(spark, name), work).join(bookmarks.consumed(), "source_file", "left_anti")
    parsed = parsed_lines(lines)
    parsed.write.parquet(f"{work}/parsed")
    parsed = spark.read.schema(parsed.schema).parquet(f"{work}/parsed")

    orders = ingest_lines(parsed)
    nameless = orders.where(F.col("order_id").isNull()).select("source_file", "line_no")
    aside = quarantine_lines(parsed).unionByName(
        parsed.join(nameless, ["source_file", "line_no"], "left_semi").select("source_file", "line_no", "line", F.lit(NO_ORDER_ID).alias("reason")))
    aside.withColumn("set_aside_at", F.lit(started.replace(tzinfo=None))).write.mode("append").parquet(f"{target.path}_set_aside")

    landed = parsed.groupBy("source_file").agg(F.max("landed_at").alias("arrived_at")) if arrivals is None else arrivals.select("source_file", "arrived_at")
    latest = keep_latest(
        orders.where(F.col("order_id").isNotNull()).join(landed, "source_file", "left"), ["order_id"],
        [F.desc_nulls_last("arrived_at"), F.desc("source_file"), F.desc("line_no")])
    held = target.read().select(F.col("order_id").alias("held")).where(F.col("held").isNotNull()).distinct()
    batch = clean(latest.select(*RAW_COLUMNS, "source_file"), keep=["source_file"])
    batch.join(held, F.col("order_id") == F.col("held"), "left").write.parquet(f"{work}/batch")
    batch = spark.read.schema(f"{CURATED_SCHEMA.toDDL()}, source_file string, held string").parquet(f"{work}/batch")

    counts = parsed.groupBy("source_file").agg(F.count("*").alias("lines"), F.count_if(~F.col("parsed.ok")).alias("quarantined"))
    counts = counts.join(nameless.groupBy("source_file").agg(F.count("*").alias("no_order_id")), "source_file", "left")
    counts = counts.join(batch.groupBy("source_file").agg(
        F.count("held").alias("replaced"), F.count_if(F.col("held").isNull()).alias("inserted")), "source_file", "left").fillna(0)
    rest = F.col("lines") - F.col("quarantined") - F.col("no_order_id") - F.col("replaced") - F.col("inserted")
    counts = counts.withColumn("superseded", rest).select("source_file", *RECEIPT_COUNTS)
    counts.write.parquet(f"{work}/receipts")
    receipts = spark.read.schema(counts.schema).parquet(f"{work}/receipts")
    if not batch.isEmpty():
        try:
            merge_batch(spark, target, batch.select(*CURATED_COLUMNS), f"{work}/staging", f"{target.path}_reports", index)
        except PublishRejected as e:
            return RawZoneRun(receipts, e)
    target.register()
    bookmarks.commit(receipts.select("source_file"), bookmarks.next_batch_id(), started)
    return RawZoneRun(receipts, None)


# DuckDB statement of the receipts over ``landed_orders`` (the orders read from the lines,
# with file and line number) and ``repaired``, the target before the run.
LANDING_RECEIPTS_SQL = """
WITH ranked AS (
  SELECT o.source_file, o.order_id, row_number() OVER (
    PARTITION BY o.order_id ORDER BY d.arrived_at DESC NULLS LAST, o.source_file DESC, o.line_no DESC) AS place
  FROM landed_orders o LEFT JOIN drop_files d USING (source_file)
)
SELECT l.source_file, l.lines, l.lines - count(r.source_file) AS quarantined,
  count_if(r.source_file IS NOT NULL AND r.order_id IS NULL) AS no_order_id,
  count_if(r.order_id IS NOT NULL AND r.place > 1) AS superseded,
  count_if(r.order_id IS NOT NULL AND r.place = 1 AND r.order_id IN (SELECT order_id FROM repaired)) AS replaced,
  count_if(r.order_id IS NOT NULL AND r.place = 1 AND r.order_id NOT IN (SELECT order_id FROM repaired)) AS inserted
FROM (SELECT source_file, count(*) AS lines FROM order_json_lines GROUP BY source_file) l
LEFT JOIN ranked r USING (source_file)
GROUP BY l.source_file, l.lines
"""
