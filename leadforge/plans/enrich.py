"""The batch enrichment job.

    leads -> conform -> pending domains -> fetch step -> [attempts]
          -> probes and snippets -> [probes]
          -> latest model request per domain -> [replies]
          -> fields, failure rows, size fallback -> [results]
          -> left join to the leads -> [leads]

Bracketed tables are written to the run folder. Each later step reads the written
table, so no stage is recomputed and the lineage stays short. The work set is the
distinct pending domains, so a domain repeated on many leads is probed and answered
once; the crawl and reply tables are semi-joined to it before any heavy work.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from leadforge.config import RESULT_COLUMNS, STANDARD, Profile
from leadforge.functions.values import has_domain, is_pending, size_from_text
from leadforge.operators.joins import join_answers
from leadforge.operators.leads import conform_schema, pending_with_domain
from leadforge.operators.probes import (
    attempts_until_decision,
    probe_texts,
    snippets,
    with_probe_defaults,
)
from leadforge.operators.replies import domain_results, resolve_replies
from leadforge.session import configure, run_folder


def work_domains(leads: DataFrame) -> DataFrame:
    """Distinct pending domains of a conformed lead table."""
    return pending_with_domain(leads).select("domain").distinct()


def domain_probes(work: DataFrame, attempts: DataFrame) -> DataFrame:
    """Probe, snippets and keyword sizes for each work domain; no-crawl domains get the default probe."""
    crawl = attempts.join(work, "domain", "left_semi")
    texts = snippets(probe_texts(crawl))
    probes = work.join(texts, "domain", "left")
    probes = with_probe_defaults(probes).select(
        "domain", "crawl_id", "website_status", "website_reason", "decided_rank", "decided_attempt_id",
        F.coalesce(F.col("snippet_4000"), F.lit("")).alias("snippet_4000"),
        F.coalesce(F.col("snippet_3000"), F.lit("")).alias("snippet_3000"),
        F.coalesce(F.col("text_length"), F.lit(0).cast("bigint")).alias("text_length"),
    )
    return probes.withColumn("size_3000", size_from_text(F.col("snippet_3000")))


def domain_requests(work: DataFrame, replies: DataFrame, profile: Profile, calls: bool = False) -> DataFrame:
    """Resolved model requests of the work domains under one prompt profile."""
    mine = replies.filter(F.col("prompt_profile") == profile.name).join(work, "domain", "left_semi")
    return resolve_replies(mine, calls)


def result_rows(requests: DataFrame, probes: DataFrame, profile: Profile) -> DataFrame:
    """One result per domain with a latest request: the eight result columns and the outcome."""
    fields = domain_results(requests, profile, sizes=probes.select("domain", "size_3000"))
    probe = probes.select("domain", "website_status", "website_reason")
    joined = fields.join(probe, "domain", "left")
    return with_probe_defaults(joined).select(
        "domain", *RESULT_COLUMNS, "outcome", F.lit(profile.name).alias("profile")
    )


def merge_results(leads: DataFrame, results: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Overwrite the eight result columns on pending rows whose domain has a result.

    A new null wins over the stored value. ``observation`` gets total_rows, processed_rows and
    failed_rows when the merged leads are written.
    """
    new = [F.col(c).alias(f"__new_{c}") for c in (*RESULT_COLUMNS, "outcome")]
    joined = join_answers(leads, results.select("domain", *new, F.lit(True).alias("__hit")))
    apply = is_pending(F.col("category")) & has_domain(F.col("domain")) & F.col("__hit").isNotNull()
    if observation:
        joined = joined.observe(
            observation,
            F.count(F.lit(1)).alias("total_rows"),
            F.count_if(apply).alias("processed_rows"),
            F.count_if(apply & (F.col("__new_outcome") == "failed")).alias("failed_rows"),
        )
    cols = []
    for name in leads.columns:
        if name in RESULT_COLUMNS:
            cols.append(F.when(apply, F.col(f"__new_{name}")).otherwise(F.col(name)).alias(name))
        else:
            cols.append(F.col(name))
    return joined.select(*cols)


def call_counts() -> list[Column]:
    """Attempts of the latest requests and their seconds, as aggregates over resolved requests with ``calls``."""
    calls = F.when(F.col("is_latest"), F.col("calls"))
    timed = F.filter(calls["latency_s"], lambda s: s.isNotNull())
    return [
        F.sum(F.size(calls)).alias("model_calls"),
        F.sum(F.size(timed)).alias("timed_calls"),
        F.sum(F.aggregate(timed, F.lit(0.0), lambda total, s: total + s)).alias("latency_s"),
        F.max(F.array_max(timed)).alias("max_latency_s"),
    ]


def enrich_leads(
    spark: SparkSession,
    leads: DataFrame,
    attempts: DataFrame,
    replies: DataFrame,
    profile: Profile = STANDARD,
    out_dir: str | None = None,
) -> DataFrame:
    """Run the batch job and return the enriched lead table as written.

    Writes the attempts, probes, replies, results and leads tables under ``out_dir``
    (a new folder under the checkpoint root when not given), replacing earlier output, and
    a metrics table of one row, which is counted while the others are written.
    """
    configure(spark)
    folder = run_folder(spark, f"enrich_{profile.name}", out_dir)
    conformed, began = conform_schema(leads), time.monotonic()
    asked, answered, merged = (Observation(name) for name in ("asked", "answered", "merged"))

    def write(df: DataFrame, name: str) -> DataFrame:
        path = os.path.join(folder, name)
        df.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    work = write(work_domains(conformed), "work")
    probes = write(domain_probes(work, attempts), "probes")
    write(attempts_until_decision(probes, attempts), "attempts")
    requests = write(domain_requests(work, replies, profile, calls=True).observe(asked, *call_counts()).drop("calls"), "replies")
    reachable = F.count_if(F.col("website_status") == "reachable").alias("reachable_domains")
    rows = result_rows(requests, probes, profile).observe(answered, F.count(F.lit(1)).alias("domains"), reachable)
    results = write(rows, "results")
    out = write(merge_results(conformed, results, merged), "leads")
    calls = asked.get
    counts = {**answered.get, **merged.get, "model_calls": calls["model_calls"] or 0}
    seconds = {
        "avg_latency_s": calls["latency_s"] / calls["timed_calls"] if calls["timed_calls"] else None,
        "max_latency_s": calls["max_latency_s"],
        "elapsed_s": time.monotonic() - began,
    }
    columns = [*(f"{c} long" for c in counts), *(f"{c} double" for c in seconds)]
    write(spark.createDataFrame([(*counts.values(), *seconds.values())], ", ".join(columns)), "metrics")
    return out


def run_metrics(leads: DataFrame, attempts: DataFrame, replies: DataFrame, profile: Profile = STANDARD, out_dir: str | None = None) -> DataFrame:
    """Run the enrichment and return its one-row summary, as counted while the run wrote its tables."""
    spark = leads.sparkSession
    folder = run_folder(spark, f"enrich_{profile.name}", out_dir)
    enrich_leads(spark, leads, attempts, replies, profile, folder)
    pct = F.bround(F.try_divide(F.col("processed_rows") * 100.0, F.col("total_rows")), 2)
    return spark.read.parquet(os.path.join(folder, "metrics")).select(
        "total_rows", "processed_rows", "failed_rows", pct.cast("double").alias("processed_pct"),
        "domains", "reachable_domains", "model_calls", "avg_latency_s", "max_latency_s",
    )


def pending_lead_site_sizes(leads: DataFrame, attempts: DataFrame) -> DataFrame:
    """Per pending lead row with a domain: its probe and the keyword size of its site text."""
    rows = pending_with_domain(leads).select("lead_id", "domain")
    probes = domain_probes(rows.select("domain").distinct(), attempts)
    return join_answers(rows, probes.select("domain", "website_status", "website_reason", "size_3000")).select(
        "lead_id", "domain", "website_status", "website_reason",
        F.col("size_3000").alias("company_size"),
    )
