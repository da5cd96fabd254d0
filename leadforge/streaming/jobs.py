"""The streaming jobs over leads, model replies and crawl attempts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadforge.functions.replies import error_class
from leadforge.functions.values import has_domain, is_pending
from leadforge.operators.probes import error_reason, response_status
from leadforge.session import configure, run_folder
from leadforge.streaming.common import read_stream, run_available, unseen_rows, write_batch

DAY_US = 86400 * 1_000_000


def _folders(spark: SparkSession, job: str, out_dir: str | None):
    root = run_folder(spark, job, out_dir)
    return root, os.path.join(root, "checkpoint"), os.path.join(root, "sink")


def stream_dedupe_leads(spark: SparkSession, folder: str, out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Load leads as a stream, emitting each lead_id once; returns the emitted rows."""
    configure(spark)
    root, ckpt, seen = _folders(spark, "stream_dedupe_leads", out_dir)
    sink = os.path.join(root, "leads")
    cols = ["lead_id", "domain", "category", "ingested_at"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = unseen_rows(spark, batch.select(*cols), "lead_id", "ingested_at", seen, batch_id).cache()
        write_batch(rows.select("lead_id", "day"), seen, batch_id, ("day",))
        write_batch(rows.select(*cols), sink, batch_id)
        rows.unpersist()

    run_available(read_stream(spark, folder, "leads", max_files), handle, ckpt)
    return spark.read.parquet(sink).select(*cols)


def stream_signups_per_day(spark: SparkSession, folder: str, out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Daily sign-up counts by event time; late leads update their own sign-up day."""
    configure(spark)
    root, ckpt, seen = _folders(spark, "stream_signups_per_day", out_dir)
    partials = os.path.join(root, "partials")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = unseen_rows(
            spark, batch.select("lead_id", "domain", "category", "signed_up_at", "ingested_at"),
            "lead_id", "ingested_at", seen, batch_id,
        )
        rows.cache()
        write_batch(rows.select("lead_id", "day"), seen, batch_id, ("day",))
        lag = F.unix_micros(F.col("ingested_at")) - F.unix_micros(F.col("signed_up_at"))
        part = rows.groupBy(F.window("signed_up_at", "1 day").start.alias("window_start")).agg(
            F.count(F.lit(1)).alias("leads"),
            F.count_if(is_pending(F.col("category"))).alias("pending"),
            F.count_if(has_domain(F.col("domain"))).alias("with_domain"),
            F.count_if(lag > DAY_US).alias("late"),
        )
        write_batch(part, partials, batch_id)
        rows.unpersist()

    run_available(read_stream(spark, folder, "leads", max_files), handle, ckpt)
    return spark.read.parquet(partials).groupBy("window_start").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("leads", "pending", "with_domain", "late")]
    )


def stream_reply_windows(spark: SparkSession, folder: str, out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Ten-minute windows of model traffic, each reply counted once."""
    configure(spark)
    root, ckpt, seen = _folders(spark, "stream_reply_windows", out_dir)
    partials = os.path.join(root, "partials")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = unseen_rows(
            spark, batch.select("reply_id", "error", "latency_s", "requested_at"),
            "reply_id", "requested_at", seen, batch_id,
        )
        rows.cache()
        write_batch(rows.select("reply_id", "day"), seen, batch_id, ("day",))
        quota = F.col("error").isNotNull() & (error_class(F.col("error")) == "quota")
        part = rows.groupBy(F.window("requested_at", "10 minutes").start.alias("window_start")).agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_if(F.col("error").isNotNull()).alias("errors"),
            F.count_if(quota).alias("quota_errors"),
            F.sum("latency_s").alias("latency_sum"),
            F.count("latency_s").alias("latency_n"),
        )
        write_batch(part, partials, batch_id)
        rows.unpersist()

    run_available(read_stream(spark, folder, "model_replies", max_files), handle, ckpt)
    g = spark.read.parquet(partials).groupBy("window_start").agg(
        F.sum("attempts").cast("bigint").alias("attempts"),
        F.sum("errors").cast("bigint").alias("errors"),
        F.sum("quota_errors").cast("bigint").alias("quota_errors"),
        F.sum("latency_sum").alias("latency_sum"),
        F.sum("latency_n").alias("latency_n"),
    )
    return g.select(
        "window_start", "attempts", "errors", "quota_errors",
        F.try_divide(F.col("latency_sum"), F.col("latency_n")).alias("avg_latency_s"),
    )


def stream_crawl_outcomes_hourly(spark: SparkSession, folder: str, out_dir: str | None = None, max_files: int | None = None) -> DataFrame:
    """Hourly crawl reachability; attempts stored late still join their crawl.

    Each batch stores per-crawl partial summaries (earliest time, first response, last
    attempt); min and max merge across batches, so the final status of a crawl does not
    depend on when its attempts arrived.
    """
    configure(spark)
    root, ckpt, partials = _folders(spark, "stream_crawl_outcomes_hourly", out_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        part = batch.groupBy("crawl_id").agg(
            F.min("fetched_at").alias("started_at"),
            F.min(F.when(F.col("status_code").isNotNull(), F.struct("rank", "attempt_id", "status_code", "content_type"))).alias("fr"),
            F.max(F.struct("rank", "attempt_id", "error_kind", "error_message")).alias("la"),
        )
        write_batch(part, partials, batch_id)

    run_available(read_stream(spark, folder, "fetch_attempts", max_files), handle, ckpt)
    crawls = spark.read.parquet(partials).groupBy("crawl_id").agg(
        F.min("started_at").alias("started_at"), F.min("fr").alias("fr"), F.max("la").alias("la")
    )
    fr, la = F.col("fr"), F.col("la")
    status = F.when(fr.isNotNull(), response_status(fr.status_code, fr.content_type)).otherwise(F.lit("unreachable"))
    reason = F.when(fr.isNotNull(), fr.status_code.cast("string")).otherwise(error_reason(la.error_kind, la.error_message))
    c = crawls.select(F.date_trunc("hour", "started_at").alias("window_start"), status.alias("s"), reason.alias("r"))
    return c.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("crawls"),
        F.count_if(F.col("s") == "reachable").alias("reachable"),
        F.count_if(F.col("s") == "unreachable").alias("unreachable"),
        F.count_if((F.col("s") == "unreachable") & (F.col("r") == "Timeout")).alias("timeouts"),
    )
