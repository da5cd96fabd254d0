"""Shared pieces of the streaming jobs."""

from __future__ import annotations

import os
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def stream_glob(folder: str, name: str) -> str:
    """Stream source path for ``folder/name.parquet``; a glob, since a file stream needs a folder or pattern."""
    return os.path.join(folder, f"{name}.parque[t]")


def table_schema(spark: SparkSession, folder: str, name: str):
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet")).schema


def read_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(table_schema(spark, folder, name))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(stream_glob(folder, name))


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def announce(spark: SparkSession, path: str, text: str, after: int) -> int:
    """Write a small file whose time is later than ``after``, and return its time in milliseconds.

    File streams take files in the order of their times, which some stores keep in whole seconds.
    """
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    while True:
        out = files.create(p, True)
        out.write(bytearray(text.encode()))
        out.close()
        written = files.getFileStatus(p).getModificationTime()
        if written > after:
            return written
        time.sleep(0.005)


def write_batch(df: DataFrame, path: str, batch_id: int, partition_cols: tuple[str, ...] = ()) -> None:
    """Write one micro-batch's rows under ``batch_id``, replacing only what that batch wrote before.

    ``partition_cols`` come first in the folder tree, so that readers can open some of their values alone.
    """
    out = df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    if partition_cols:
        # One task per partition value writes its files, instead of every task writing one per value.
        out = out.repartition(*partition_cols)
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols, "batch_id")
        .parquet(path)
    )


def run_available(
    stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str
) -> None:
    """Process everything available now through ``handle`` and stop; a rerun resumes from the checkpoint."""
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def unseen_rows(
    spark: SparkSession,
    batch: DataFrame,
    key: str,
    time_col: str,
    sink: str,
    batch_id: int,
) -> DataFrame:
    """Rows of a batch whose key no earlier batch has emitted, one per key.

    Copies of a row share ``time_col``, so only the sink folders of the batch's own
    days are listed and read: the state kept for duplicates is bounded by arrival time, and no
    row is ever dropped for arriving late.
    """
    day = F.to_date(F.col(time_col)).alias("day")
    rows = batch.dropDuplicates([key]).withColumn("day", day)
    days = [r.day or "__HIVE_DEFAULT_PARTITION__" for r in batch.select(day).distinct().collect()]
    folders = [path for path in (os.path.join(sink, f"day={d}") for d in days) if exists(spark, path)]
    if not folders:
        return rows
    seen = spark.read.option("basePath", sink).parquet(*folders).filter(F.col("batch_id") != batch_id).select(key)
    return rows.join(seen, key, "left_anti")
