"""Incremental enrichment: each micro-batch of leads is answered from a store of probes and model requests.

The store is written once when a run starts, in buckets by a hash of the domain, and so are the
results. A micro-batch opens the buckets of its own domains alone, so its cost follows the
batch and not the size of the crawl or of what earlier batches have answered.
"""

from __future__ import annotations

import json
import os
import time
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from leadforge.config import RESULT_COLUMNS, STANDARD
from leadforge.operators.leads import conform_schema
from leadforge.operators.probes import resolve_probes
from leadforge.operators.replies import resolve_replies
from leadforge.plans.enrich import result_rows, work_domains
from leadforge.session import configure, run_folder
from leadforge.streaming.common import announce, exists, read_stream, run_available, write_batch

DOMAINS_A_BUCKET = 50_000
FEWEST_BUCKETS = 4
# Named types, since a run that has found no answer yet has no file to read them from.
RESULTS = StructType(
    [StructField(c, LongType() if c in ("confidence", "batch_id") else StringType()) for c in ("domain", *RESULT_COLUMNS, "outcome", "batch_id")]
)


class BucketedTable:
    """A table of domains in folders by the hash of the domain."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, buckets: int):
        self.spark, self.path, self.schema, self.buckets = spark, path, schema, buckets

    def bucket(self) -> Column:
        return F.pmod(F.hash("domain"), F.lit(self.buckets))

    def replace(self, rows: DataFrame) -> BucketedTable:
        rows.withColumn("bucket", self.bucket()).repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(self.path)
        return self

    def replace_buckets(self, rows: DataFrame) -> None:
        """Replace the buckets that ``rows`` fall into; the others stay."""
        (
            rows.withColumn("bucket", self.bucket()).repartition("bucket").write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(self.path)
        )

    def buckets_of(self, domains: DataFrame) -> list[int]:
        return sorted(r[0] for r in domains.select(self.bucket()).distinct().collect())

    def append(self, rows: DataFrame, batch_id: int) -> None:
        write_batch(rows.withColumn("bucket", self.bucket()), self.path, batch_id, ("bucket",))

    def read(self, buckets: list[int]) -> DataFrame:
        """The rows in some of the buckets; the others' folders are neither listed nor opened."""
        folders = [f for f in (os.path.join(self.path, f"bucket={b}") for b in buckets) if exists(self.spark, f)]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).option("basePath", self.path).parquet(*folders)

    def read_all(self) -> DataFrame:
        return self.read(list(range(self.buckets)))


def kept_buckets(spark: SparkSession, root: str, rows: DataFrame) -> int:
    """How many buckets the tables under ``root`` have: by the number of ``rows`` at first, then as many as they began with."""
    marks = os.path.join(root, "buckets")
    if not exists(spark, marks):
        buckets = max(FEWEST_BUCKETS, ceil(rows.count() / DOMAINS_A_BUCKET))
        spark.range(buckets, buckets + 1).write.parquet(marks)
    return spark.read.parquet(marks).first()[0]


class IncrementalEnrichment:
    """The stored probes, model requests and results of an incremental run under ``root``."""

    def __init__(self, spark: SparkSession, attempts: DataFrame, replies: DataFrame, root: str):
        probes = resolve_probes(attempts).select("domain", "website_status", "website_reason", F.lit(None).cast("string").alias("size_3000"))
        requests = resolve_replies(replies.where(F.col("prompt_profile") == STANDARD.name)).where("is_latest")
        buckets = kept_buckets(spark, root, requests)
        self.probes = BucketedTable(spark, os.path.join(root, "probes"), probes.schema, buckets).replace(probes)
        self.requests = BucketedTable(spark, os.path.join(root, "requests"), requests.schema, buckets).replace(requests)
        self.results = BucketedTable(spark, os.path.join(root, "sink"), RESULTS, buckets)

    def work(self, domains: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """The requests of a batch's domains, ``done`` where an earlier batch has a good answer, and the probes.

        All are joined by shuffles: broadcasts pass through the driver, and a run has many batches.
        """
        buckets = self.results.buckets_of(domains)
        done = self.results.read(buckets).where((F.col("batch_id") < batch_id) & (F.col("outcome") == "ok"))
        requests = self.requests.read(buckets).join(domains.hint("merge"), "domain", "left_semi")
        marked = requests.join(done.select("domain", F.lit(True).alias("done")).distinct().hint("merge"), "domain", "left")
        return marked.withColumn("done", F.coalesce("done", F.lit(False))), self.probes.read(buckets).hint("merge")

    def enrich(self, leads: DataFrame, batch_id: int) -> tuple[int, int]:
        """Answer a batch's domains and store the results; returns how many were answered, and how many skipped as done."""
        domains = work_domains(conform_schema(leads)).cache()
        requests, probes = self.work(domains, batch_id)
        counts = requests.agg(F.count_if(~F.col("done")), F.count_if("done")).first()
        if counts[0]:
            self.results.append(result_rows(requests.where("not done").drop("done"), probes, STANDARD).drop("profile"), batch_id)
        domains.unpersist()
        return counts[0], counts[1]

    def latest_results(self) -> DataFrame:
        """One row per domain, from its latest batch."""
        latest = self.results.read_all().groupBy("domain").agg(F.max(F.struct("batch_id", *RESULT_COLUMNS, "outcome")).alias("r"))
        return latest.select("domain", *[F.col("r")[c].alias(c) for c in (*RESULT_COLUMNS, "outcome")])


def enrich_leads_incremental(
    spark: SparkSession,
    folder: str,
    attempts: DataFrame,
    replies: DataFrame,
    out_dir: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Resumable enrichment: each micro-batch's pending domains, minus those already finished 'ok'.

    Results are appended under the batch id; the returned table holds one row per domain, from
    its latest batch.
    """
    configure(spark)
    root = run_folder(spark, "enrich_leads_incremental", out_dir)
    run = IncrementalEnrichment(spark, attempts, replies, root)
    run_available(read_stream(spark, folder, "leads", max_files), run.enrich, os.path.join(root, "checkpoint"))
    return run.latest_results()


def deliver_weeks(leads: DataFrame, root: str) -> str:
    """Lay leads out by their week of arrival and announce each new week in a file of its own, in order.

    Returns the folder of the announcements, for a stream that takes one at a time.
    """
    spark, announced = leads.sparkSession, os.path.join(root, "announced")
    week = F.to_date(F.date_trunc("week", "ingested_at"))
    leads.withColumn("week_start", week).write.mode("overwrite").partitionBy("week_start").parquet(os.path.join(root, "leads"))
    weeks = spark.read.parquet(os.path.join(root, "leads")).select("week_start").distinct()
    if exists(spark, announced):
        weeks = weeks.join(spark.read.schema("week_start date").json(announced), "week_start", "left_anti")
    last = 0
    for (start,) in sorted(weeks.collect()):  # one row a week
        last = announce(spark, os.path.join(announced, f"{start}.json"), json.dumps({"week_start": str(start)}), last)
    return announced


def stream_enrich_latency(
    spark: SparkSession, leads: DataFrame, attempts: DataFrame, replies: DataFrame, out_dir: str | None = None
) -> DataFrame:
    """Enrich leads in one micro-batch for each week of arrival and log what each batch did.

    Returns ``week_start, enriched, skipped, seconds``. A batch that is replayed replaces its own
    row of the log, and a restarted run goes on after the last finished week.
    """
    configure(spark)
    root = run_folder(spark, "stream_enrich_latency", out_dir)
    log = os.path.join(root, "log")
    run = IncrementalEnrichment(spark, attempts, replies, root)
    announced = deliver_weeks(leads, root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        began = time.monotonic()
        for row in batch.collect():
            arrived = spark.read.parquet(os.path.join(root, "leads")).where(F.col("week_start") == row.week_start)
            counts = run.enrich(arrived, batch_id)
            done = [(row.week_start, *counts, time.monotonic() - began)]
            write_batch(spark.createDataFrame(done, "week_start date, enriched long, skipped long, seconds double"), log, batch_id)

    stream = spark.readStream.schema("week_start date").option("maxFilesPerTrigger", 1).json(announced)
    run_available(stream, handle, os.path.join(root, "checkpoint"))
    return spark.read.schema("week_start date, enriched long, skipped long, seconds double").parquet(log)
