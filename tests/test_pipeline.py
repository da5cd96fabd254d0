"""Laws of the batch enrichment job over the odd tables (nulls, copies, repeated keys)."""

import os

import pytest
from pyspark.sql import functions as F

from leadforge.config import BULK, RESULT_COLUMNS, STANDARD
from leadforge.functions.values import coerce_confidence, has_domain, is_pending
from leadforge.operators.probes import fetch_sites
from leadforge.plans.enrich import enrich_leads, run_metrics
from leadforge.sources.tables import Tables

KEY = ["lead_id", "source_file", "country", "domain", "signed_up_at", "ingested_at"]


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def tables(spark, odd):
    return Tables(spark, odd)


@pytest.mark.parametrize("profile", [STANDARD, BULK], ids=lambda p: p.name)
def test_enrich_laws(spark, tables, scratch, profile):
    leads = tables.leads
    out = enrich_leads(spark, leads, tables.fetch_attempts, tables.model_replies, profile, os.path.join(scratch, "a"))
    assert out.count() == leads.count()
    assert out.columns == leads.columns

    pending = is_pending(F.col("category")) & has_domain(F.col("domain"))
    before = leads.filter(~pending).withColumn("confidence", coerce_confidence(F.col("confidence")))
    after = out.join(leads.filter(~pending).select("lead_id").distinct(), "lead_id", "left_semi")
    assert rows_of(before) == rows_of(after.filter(F.col("lead_id").isin([r.lead_id for r in before.select("lead_id").collect()])))

    answered = spark.read.parquet(os.path.join(scratch, "a", "results")).select("domain")
    processed = out.join(leads.filter(pending).select("lead_id").distinct(), "lead_id", "left_semi").join(
        answered, "domain", "left_semi"
    )
    per_domain = processed.groupBy("domain").agg(
        F.countDistinct(F.struct(*RESULT_COLUMNS)).alias("n")
    )
    assert per_domain.filter("n > 1").count() == 0

    work = spark.read.parquet(os.path.join(scratch, "a", "work"))
    written = spark.read.parquet(os.path.join(scratch, "a", "attempts"))
    assert rows_of(written) == rows_of(fetch_sites(work, tables.fetch_attempts))

    again = enrich_leads(spark, out, tables.fetch_attempts, tables.model_replies, profile, os.path.join(scratch, "b"))
    changed = again.exceptAll(out)
    changed_ids = {r.lead_id for r in changed.select("lead_id").collect()}
    still_pending = {r.lead_id for r in out.filter(pending).select("lead_id").collect()}
    assert changed_ids <= still_pending


def test_partitioning_does_not_change_results(spark, tables, scratch):
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        one = rows_of(enrich_leads(spark, tables.leads, tables.fetch_attempts, tables.model_replies, STANDARD, os.path.join(scratch, "p1")))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    eight = rows_of(enrich_leads(spark, tables.leads.repartition(5), tables.fetch_attempts, tables.model_replies, STANDARD, os.path.join(scratch, "p8")))
    assert one == eight


def test_run_metrics_counts(spark, tables, scratch):
    m = run_metrics(tables.leads, tables.fetch_attempts, tables.model_replies).first()
    assert m.total_rows == tables.leads.count()
    assert 0 <= m.failed_rows <= m.processed_rows <= m.total_rows
    assert m.processed_pct == round(100.0 * m.processed_rows / m.total_rows, 2)
    assert m.reachable_domains <= m.domains


@pytest.mark.parametrize("kept", ["false", "category = 'Healthcare'", "domain = 'nowhere.test'"])
def test_runs_without_work_have_metrics(tables, kept):
    leads = tables.leads.where(kept)
    m = run_metrics(leads, tables.fetch_attempts, tables.model_replies).first()
    assert (m.total_rows, m.processed_rows, m.domains, m.model_calls, m.avg_latency_s) == (leads.count(), 0, 0, 0, None)
    assert m.processed_pct == (0.0 if leads.count() else None)


def test_run_metrics_without_copies(spark, tables):
    """Calls and seconds are those of the distinct replies to the latest requests."""
    m = run_metrics(tables.leads, tables.fetch_attempts, tables.model_replies).first()
    work = tables.leads.where(is_pending(F.col("category")) & has_domain(F.col("domain"))).select("domain").distinct()
    mine = tables.model_replies.where("prompt_profile = 'standard'").join(work, "domain", "left_semi")
    first = mine.groupBy("domain", "request_id").agg(F.min("requested_at").alias("at"))
    latest = first.groupBy("domain").agg(F.max(F.struct("at", "request_id")).request_id.alias("request_id"))
    calls = mine.join(latest, "request_id", "left_semi").dropDuplicates(["reply_id"]).agg(F.count("*"), F.avg("latency_s"), F.max("latency_s")).first()
    assert (m.model_calls, m.max_latency_s) == (calls[0], calls[2]) and m.avg_latency_s == pytest.approx(calls[1])
