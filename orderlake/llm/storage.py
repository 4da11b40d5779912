"""Reading the corpus tables and keeping intermediate results in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.session import new_work_path
from orderlake.sources.tables import table_path


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def keep(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder under the shared folder and read back.

    Cuts the lineage: what follows depends on files every executor reaches, so a lost
    executor costs only its running tasks.
    """
    spark = df.sparkSession
    path = new_work_path(spark, f"llm-{name}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
