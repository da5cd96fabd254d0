"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadforge.session import run_folder
from leadforge.sources.tables import read_table

# Rows handed to Python at once: long texts stay within a task's memory.
ROWS_AT_ONCE = 256


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared checkpoint folder and read it back.

    The written table survives lost executors, is computed once however often it is
    read, and has a known size, so the planner can choose joins by it.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_rows(
    df: DataFrame, schema: str | StructType, start: Callable[[], Callable[..., Iterator[tuple]]]
) -> DataFrame:
    """Apply a Python function to each row, in Arrow batches, without a shuffle.

    ``start()`` runs once per task and returns ``f(*columns) -> iterable of output tuples``.
    """
    target = df.sparkSession.createDataFrame([], schema).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow, each = to_arrow_schema(target), start()
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                piece = batch.slice(at, ROWS_AT_ONCE)
                rows = [out for row in zip(*(c.to_pylist() for c in piece.columns), strict=True) for out in each(*row)]
                columns = list(zip(*rows, strict=True)) or [()] * len(arrow)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, type=f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow
                )

    return df.mapInArrow(run, target)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of a folder of Parquet tables."""
    return read_table(spark, folder, "documents")


def share_of(column: str, parts: int) -> F.Column:
    """Which of ``parts`` folds a row belongs to, by the CRC-32 of its id as text."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % parts
