"""Curated-zone I/O: partitioned Parquet, partition replacement, catalog registration,
raw JSON trees and CSV exports.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from orderlake.errors import PROCESSED_DATA_EMPTY, OrderLakeError
from orderlake.schemas import CURATED_COLUMNS, CURATED_SCHEMA, PARTITION_COLUMNS, RAW_ORDER_SCHEMA


def _clustered(df: DataFrame, parts: Sequence[str]) -> DataFrame:
    # Rows of one output partition go to few tasks, so each folder gets few files; the
    # rebalance hint lets adaptive execution split a partition that holds a large share.
    return df.hint("rebalance", *parts)


def write_partitioned(
    df: DataFrame, path: str, parts: Sequence[str] = PARTITION_COLUMNS
) -> None:
    """Replace the whole table at ``path`` with ``df``, one folder per partition value.

    Rows with a null partition value go to the ``__HIVE_DEFAULT_PARTITION__`` folder.
    """
    (
        _clustered(df, parts)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*parts)
        .parquet(path)
    )


def overwrite_partitions(
    df: DataFrame, path: str, parts: Sequence[str] = PARTITION_COLUMNS, clustered: bool = False
) -> None:
    """Replace only the partitions present in ``df``; all other folders are kept.

    Rows read from a table with the same partitions are ``clustered``: they need no shuffle.
    """
    (
        (df if clustered else _clustered(df, parts))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*parts)
        .parquet(path)
    )


def read_curated(
    spark: SparkSession, path: str, schema: T.StructType = CURATED_SCHEMA
) -> DataFrame:
    """Read a curated table with its declared schema (partition columns included)."""
    try:
        df = spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
            raise OrderLakeError(PROCESSED_DATA_EMPTY, f"the curated table at {path} holds no files") from e
        raise
    order = [c for c in CURATED_COLUMNS if c in schema.fieldNames()]
    return df.select(*order, *[c for c in schema.fieldNames() if c not in order])


def has_files(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds at least one data file (hidden and marker files ignored)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return False
    it = fs.listFiles(hadoop_path, True)
    while it.hasNext():
        name = it.next().getPath().getName()
        if not name.startswith((".", "_")):
            return True
    return False


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def written_partitions(spark: SparkSession, path: str, parts: Sequence[str] = PARTITION_COLUMNS) -> set[tuple]:
    """The partitions of the table at ``path``, as texts (null for a null value), from its folder names."""
    fs, root = _file_system(spark, path + "/*" * len(parts))
    found = set()
    for status in fs.globStatus(root) or []:
        names = str(status.getPath().toString()).split("/")[-len(parts):]
        if all("=" in name for name in names):
            values = [unquote(name.split("=", 1)[1]) for name in names]
            found.add(tuple(None if v == "__HIVE_DEFAULT_PARTITION__" else v for v in values))
    return found


def save_text(spark: SparkSession, path: str, text: str) -> None:
    """Create one small file, which appears whole or not at all."""
    fs, at = _file_system(spark, path)
    begun = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path + ".part")
    out = fs.create(begun, True)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()
    if not fs.rename(begun, at):
        raise FileExistsError(path)


def saved_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files in ``folder``, in order; none if it does not exist."""
    fs, root = _file_system(spark, folder)
    return sorted(s.getPath().getName() for s in fs.listStatus(root)) if fs.exists(root) else []


def saved_text(spark: SparkSession, path: str) -> str:
    fs, at = _file_system(spark, path)
    stream = fs.open(at)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def name_in_zone(root: str) -> Column:
    """The file a row was read from, named from the zone's own folder on (``raw/region=...``),
    as manifests and consumption logs name it."""
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    zone = root.rstrip("/").split("/")[-1]
    return F.concat(F.lit(zone), F.regexp_extract(path, rf"/\Q{zone}\E(/[^/=]+=.*)$", 1))


def scan_curated(spark: SparkSession, path: str) -> DataFrame:
    """Read the curated table, failing with PROCESSED_DATA_EMPTY when it holds no files."""
    if not has_files(spark, path):
        raise OrderLakeError(
            PROCESSED_DATA_EMPTY,
            f"the curated table at {path} holds no files",
        )
    return read_curated(spark, path)


def scan_json_tree(spark: SparkSession, root: str) -> DataFrame:
    """Read a raw zone of ``region=<R>/date=<D>/*.jsonl`` files with the declared schema.

    Absent keys become null, ``region`` and ``date`` come from the folder names as text,
    and ``source_file`` names the file as the manifest does. Malformed lines keep their text in
    ``_corrupt_record`` instead of turning into an all-null order.
    """
    schema = T.StructType(
        list(RAW_ORDER_SCHEMA.fields)
        + [
            T.StructField("region", T.StringType(), True),
            T.StructField("date", T.StringType(), True),
            T.StructField("_corrupt_record", T.StringType(), True),
        ]
    )
    return (
        spark.read.schema(schema)
        .option("basePath", root)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "_corrupt_record")
        .option("allowSingleQuotes", "false")
        .json(root)
        .withColumn("source_file", name_in_zone(root))
    )


def register_path(spark: SparkSession, name: str, path: str, source: str = "parquet") -> DataFrame:
    """Make the data at ``path`` queryable as ``name``, re-pointing an older registration."""
    if spark.catalog.tableExists(name) and _normalize(table_location(spark, name)) != _normalize(path):
        drop_registration(spark, name)
    if not spark.catalog.tableExists(name):
        spark.catalog.createTable(name, path=path, source=source)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def register_raw_zone(spark: SparkSession, name: str, root: str) -> DataFrame:
    """Register a raw zone of ``region=<R>/date=<D>/*.jsonl`` files as a partitioned table
    with the declared order schema, and pick up every partition folder present now.

    Calling it again after new folders land makes them visible to queries by name.
    """
    if spark.catalog.tableExists(name) and _normalize(table_location(spark, name)) != _normalize(root):
        drop_registration(spark, name)
    if not spark.catalog.tableExists(name):
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in RAW_ORDER_SCHEMA.fields)
        spark.sql(
            f"CREATE TABLE {name} ({cols}, region string, date string) USING json "
            f"OPTIONS (allowSingleQuotes 'false') PARTITIONED BY (region, date) LOCATION '{root}'")
    spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def infer_json_schema(spark: SparkSession, root: str) -> DataFrame:
    """The schema Spark infers and merges across a JSON tree's files, as rows of
    (column, type); path partitions are typed as text, never as dates or numbers."""
    old = spark.conf.get("spark.sql.sources.partitionColumnTypeInference.enabled")
    spark.conf.set("spark.sql.sources.partitionColumnTypeInference.enabled", "false")
    try:
        schema = spark.read.option("allowSingleQuotes", "false").json(root).schema
    finally:
        spark.conf.set("spark.sql.sources.partitionColumnTypeInference.enabled", old)
    return spark.createDataFrame([(f.name, f.dataType.simpleString()) for f in schema.fields],
                                 "column string, type string")


def partition_values(df: DataFrame, parts: Sequence[str] = PARTITION_COLUMNS) -> DataFrame:
    return df.select(*parts).distinct()


def register_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: T.StructType = CURATED_SCHEMA,
    parts: Sequence[str] = PARTITION_COLUMNS,
) -> DataFrame:
    """Make the folder at ``path`` queryable as ``name`` and pick up its partitions.

    An existing registration pointing at ``path`` is kept and only its partition list is
    refreshed, so running this after every publish is cheap; one pointing elsewhere is
    re-pointed (dropping an external table's entry leaves its files alone).
    """
    if spark.catalog.tableExists(name) and _normalize(table_location(spark, name)) != _normalize(path):
        drop_registration(spark, name)
    if not spark.catalog.tableExists(name):
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        spark.sql(
            f"CREATE TABLE {name} ({cols}) USING parquet "
            f"PARTITIONED BY ({', '.join(parts)}) LOCATION '{path}'"
        )
    spark.catalog.recoverPartitions(name)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def drop_registration(spark: SparkSession, name: str) -> None:
    """Forget an external table's registration; its files stay. A managed table (whose
    files the catalog owns) is refused rather than dropped."""
    table_type = spark.catalog.getTable(name).tableType
    if table_type != "EXTERNAL":
        raise ValueError(f"{name} is a {table_type} table; refusing to drop it")
    spark.sql(f"DROP TABLE {name}")


def table_location(spark: SparkSession, name: str) -> str | None:
    for row in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect():
        if row["col_name"] == "Location":
            return row["data_type"]
    return None


def _normalize(path: str | None) -> str:
    p = (path or "").rstrip("/")
    return p[len("file:"):].lstrip("/") if p.startswith("file:") else p.lstrip("/")


def export_csv(df: DataFrame, path: str) -> None:
    """Save a result as CSV files with one header row each; nulls are empty fields."""
    (
        df.write.mode("errorifexists")
        .option("header", "true")
        .option("nullValue", "")
        .option("emptyValue", '""')
        .csv(path)
    )
