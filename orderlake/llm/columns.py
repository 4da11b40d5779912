"""Adding columns that are computed from a text column in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def with_text_columns(df: DataFrame, text_column: str, fields: list[T.StructField],
                      compute: Callable[[pa.Array], list[pa.Array]]) -> DataFrame:
    """``df`` with the columns ``compute`` makes from each batch of texts.

    Columns of ``df`` that have the name of a new one are replaced.
    """
    names = [f.name for f in fields]
    df = df.drop(*names)
    at = df.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([*batch.columns, *compute(batch.column(at))], [*batch.schema.names, *names])

    return df.mapInArrow(run, T.StructType([*df.schema.fields, *fields]))


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``df`` has it."""
    while name.lower() in (c.lower() for c in df.columns):
        name += "_"
    return name


def fold_of(id_column: str, folds: int) -> Column:
    """crc32 of the id's text modulo ``folds``: a fixed split of documents."""
    return F.crc32(F.col(id_column).cast("string")) % folds
