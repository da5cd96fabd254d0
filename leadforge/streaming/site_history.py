"""The state of every site over time, kept from the stream of crawl attempts.

Attempts are stored in folders by a hash of the domain, pages as their visible text. A batch
works out the versions of its own folders again, so attempts that arrive late take their place
in the history as if they had come in time, and a lookup opens only the folders of its domains.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadforge.functions.text import html_to_text
from leadforge.operators.probes import crawl_summaries
from leadforge.session import configure, run_folder
from leadforge.streaming.common import read_stream, run_available, table_schema
from leadforge.streaming.enrichment import BucketedTable, kept_buckets

ATTEMPT_COLUMNS = ("attempt_id", "crawl_id", "domain", "rank", "status_code", "content_type", "error_kind", "error_message", "fetched_at")
HISTORY = (
    "domain string, version long, website_status string, website_reason string, site_text string, crawls long, valid_from timestamp, valid_to timestamp"
)


def site_versions(attempts: DataFrame) -> DataFrame:
    """Runs of successive crawls of a domain with the same status, reason and text, as numbered versions.

    ``attempts`` holds ``site_text`` in place of the page. Crawls are compared by a digest of the text, so
    the rows that are ordered per domain stay narrow; the text is fetched for each version alone.
    """
    texts = attempts.where("status_code IS NOT NULL AND site_text IS NOT NULL").select(F.col("attempt_id").alias("page_id"), "site_text")
    # Crawls without a response get a key of their own, so that they spread over all tasks.
    crawls = crawl_summaries(attempts).withColumn(
        "page_id", F.when(F.col("website_status") == "reachable", F.col("decided_attempt_id")).otherwise(-F.col("crawl_id"))
    ).join(texts.select("page_id", F.sha2("site_text", 256).alias("digest")), "page_id", "left")
    in_order = Window.partitionBy("domain").orderBy("started_at", "crawl_id")
    state = F.struct("website_status", "website_reason", F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("digest"))
    same = state.eqNullSafe(F.lag(state).over(in_order))
    numbered = crawls.withColumn("starts", F.when(same, 0).otherwise(1)).withColumn("version", F.sum("starts").over(in_order))
    first = F.min(F.struct("started_at", "crawl_id", "website_status", "website_reason", "page_id")).alias("first")
    versions = (
        numbered.groupBy("domain", "version").agg(first, F.count("*").alias("crawls"))
        .withColumn("valid_to", F.lead("first.started_at").over(Window.partitionBy("domain").orderBy("version")))
        .select("domain", "version", "crawls", "first.*", "valid_to")
    )
    return versions.join(texts, "page_id", "left").select(
        "domain", "version", "website_status", "website_reason", F.coalesce("site_text", F.lit("")).alias("site_text"),
        "crawls", F.col("started_at").alias("valid_from"), "valid_to",
    )


class SiteHistory:
    """The stored attempts and the history of all sites under ``root``."""

    def __init__(self, spark: SparkSession, root: str, stored: StructType, buckets: int):
        self.attempts = BucketedTable(spark, os.path.join(root, "attempts"), stored, buckets)
        self.history = BucketedTable(spark, os.path.join(root, "history"), StructType.fromDDL(HISTORY), buckets)

    def add(self, attempts: DataFrame, batch_id: int) -> None:
        """Store a batch of attempts and renew the history of its folders; a repeated batch replaces itself."""
        self.attempts.append(stored_attempts(attempts), batch_id)
        buckets = self.history.buckets_of(attempts)
        if buckets:
            self.history.replace_buckets(site_versions(self.attempts.read(buckets)))

    def lookup(self, domains: DataFrame) -> DataFrame:
        """The history of some domains; only their folders are opened."""
        return self.history.read(self.history.buckets_of(domains)).join(domains.select("domain").distinct(), "domain", "left_semi")


def stored_attempts(attempts: DataFrame) -> DataFrame:
    return attempts.select(*ATTEMPT_COLUMNS, html_to_text(F.col("html")).alias("site_text"))


def open_history(spark: SparkSession, folder: str, root: str) -> SiteHistory:
    """The history under ``root``, new or begun by an earlier run, for the attempts of ``folder``."""
    attempts = spark.read.schema(table_schema(spark, folder, "fetch_attempts")).parquet(os.path.join(folder, "fetch_attempts.parquet"))
    stored = StructType(list(stored_attempts(attempts).schema.fields)).add("batch_id", "long")
    return SiteHistory(spark, root, stored, kept_buckets(spark, root, attempts))


def stream_site_history(spark: SparkSession, folder: str, out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Bring the history up to date with all attempts that have arrived, and return it whole.

    With the same ``out_dir``, a later run goes on after the last finished batch. Larger batches
    (``max_files``) renew each folder less often.
    """
    configure(spark)
    root = run_folder(spark, "stream_site_history", out_dir)
    history = open_history(spark, folder, root)
    run_available(read_stream(spark, folder, "fetch_attempts", max_files), history.add, os.path.join(root, "checkpoint"))
    return history.history.read_all().select(*StructType.fromDDL(HISTORY).names)
