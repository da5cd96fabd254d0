"""Streaming jobs: split inputs, several micro-batches, a stop and a restart; the final results
must equal the batch answers."""

import os

from pyspark.sql import functions as F

from leadforge.operators.leads import dedupe_leads, pending_with_domain
from leadforge.plans.enrich import enrich_leads
from leadforge.sources.tables import Tables
from leadforge.streaming import enrichment
from leadforge.streaming import jobs as S
from leadforge.streaming.common import unseen_rows, write_batch
from tests.compare import rows


def test_stream_dedupe_survives_restart(spark, odd, staged, scratch):
    src, release = staged
    out = os.path.join(scratch, "dedupe")
    S.stream_dedupe_leads(spark, src, out, max_files=1)
    release()
    got = S.stream_dedupe_leads(spark, src, out, max_files=1)
    want = dedupe_leads(spark.read.parquet(os.path.join(odd, "leads.parquet"))).select(
        "lead_id", "domain", "category", "ingested_at"
    )
    assert rows(tuple(r) for r in got.collect()) == rows(tuple(r) for r in want.collect())


def test_stream_counts_match_batch(spark, odd, staged, scratch):
    src, release = staged
    runs = {
        "signups": lambda: S.stream_signups_per_day(spark, src, os.path.join(scratch, "s"), max_files=1),
        "replies": lambda: S.stream_reply_windows(spark, src, os.path.join(scratch, "r"), max_files=1),
        "crawls": lambda: S.stream_crawl_outcomes_hourly(spark, src, os.path.join(scratch, "c"), max_files=1),
    }
    for run in runs.values():
        run()
    release()
    got = {k: run() for k, run in runs.items()}

    leads = spark.read.parquet(os.path.join(odd, "leads.parquet")).dropDuplicates(["lead_id"])
    signups = {r.window_start: r.leads for r in got["signups"].collect()}
    want = {r.d: r.n for r in leads.groupBy(F.date_trunc("day", "signed_up_at").alias("d")).agg(F.count("*").alias("n")).collect()}
    assert signups == want

    replies = spark.read.parquet(os.path.join(odd, "model_replies.parquet")).dropDuplicates(["reply_id"])
    assert got["replies"].agg(F.sum("attempts")).first()[0] == replies.count()

    attempts = spark.read.parquet(os.path.join(odd, "fetch_attempts.parquet"))
    assert got["crawls"].agg(F.sum("crawls")).first()[0] == attempts.select("crawl_id").distinct().count()


def test_incremental_matches_batch(spark, odd, staged, scratch):
    src, release = staged
    t = Tables(spark, odd)
    out = os.path.join(scratch, "inc")
    enrichment.enrich_leads_incremental(spark, src, t.fetch_attempts, t.model_replies, out, max_files=1)
    release()
    got = enrichment.enrich_leads_incremental(spark, src, t.fetch_attempts, t.model_replies, out, max_files=1)
    enrich_leads(spark, t.leads, t.fetch_attempts, t.model_replies, out_dir=os.path.join(scratch, "batch"))
    want = spark.read.parquet(os.path.join(scratch, "batch", "results")).drop("profile")
    assert got.count() == got.select("domain").distinct().count()
    assert rows(tuple(r) for r in got.collect()) == rows(tuple(r) for r in want.select(*got.columns).collect())


def test_a_batch_opens_only_its_own_days(spark, tmp_path):
    sink = str(tmp_path / "seen")
    rows = spark.sql("select id as lead_id, timestamp'2026-03-01' + make_interval(0, 0, 0, cast(id % 20 as int)) as ingested_at from range(40)")
    for batch_id in range(4):
        part = rows.where(F.col("lead_id") % 4 == batch_id)
        write_batch(part.select("lead_id", F.to_date("ingested_at").alias("day")), sink, batch_id, ("day",))
    batch = rows.where("lead_id in (3, 23)").unionByName(rows.where("lead_id = 3").withColumn("lead_id", F.lit(99).cast("long")))
    fresh = unseen_rows(spark, batch, "lead_id", "ingested_at", sink, 4)
    assert [r.lead_id for r in fresh.collect()] == [99]
    assert {f.split("day=")[1][:10] for f in fresh.inputFiles() if "day=" in f} == {"2026-03-04"}
    replayed = unseen_rows(spark, batch, "lead_id", "ingested_at", sink, 3)
    assert sorted(r.lead_id for r in replayed.collect()) == [3, 23, 99]


def test_a_batch_opens_only_its_own_buckets(spark, odd, tmp_path):
    t = Tables(spark, odd)
    run = enrichment.IncrementalEnrichment(spark, t.fetch_attempts, t.model_replies, str(tmp_path))
    run.enrich(t.leads, 0)
    domain = run.latest_results().where("outcome = 'ok'").first().domain
    one = spark.createDataFrame([(domain,)], "domain string")
    own = one.select(run.results.bucket()).first()[0]
    requests, probes = run.work(one, 1)
    assert [r.done for r in requests.collect()] == [True]  # finished by the earlier batch
    for table in (requests, probes):
        files = table.inputFiles()
        assert files and all(f"/bucket={own}/" in f for f in files)
    assert [r.done for r in run.work(one, 0)[0].collect()] == [False]  # a replay of the first batch answers it again


def test_weekly_log_after_restart(spark, odd, tmp_path):
    t = Tables(spark, odd)
    leads = t.leads.withColumn("week", F.to_date(F.date_trunc("week", "ingested_at")))
    weeks = sorted(r.week for r in leads.select("week").distinct().collect())
    half = leads.where(F.col("week") < weeks[len(weeks) // 2]).drop("week")
    enrichment.stream_enrich_latency(spark, half, t.fetch_attempts, t.model_replies, str(tmp_path))
    log = enrichment.stream_enrich_latency(spark, t.leads, t.fetch_attempts, t.model_replies, str(tmp_path)).collect()
    found = {r.week_start: (r.enriched, r.skipped) for r in log}

    asked = {r.domain for r in t.model_replies.where("prompt_profile = 'standard'").collect()}
    results = enrichment.IncrementalEnrichment(spark, t.fetch_attempts, t.model_replies, str(tmp_path)).latest_results()
    good, done, wanted = {r.domain for r in results.where("outcome = 'ok'").collect()}, set(), {}
    pending = pending_with_domain(leads).select("week", "domain").distinct().collect()
    for week in weeks:
        mine = {r.domain for r in pending if r.week == week} & asked
        wanted[week] = (len(mine - done), len(mine & done))
        done |= mine & good
    assert found == wanted and len(log) == len(weeks) and all(r.seconds > 0 for r in log)


def test_batches_join_without_broadcasts(spark, scratch, capsys):
    """The crawl and the replies are made up for the test."""
    names = [f"site{i}.test" for i in range(20)]
    attempts = spark.createDataFrame(
        [(i, i, d, 1, 200, "text/html", None, None) for i, d in enumerate(names)],
        "crawl_id long, attempt_id long, domain string, rank int, status_code int, content_type string, error_kind string, error_message string",
    ).withColumn("fetched_at", F.current_timestamp())
    replies = spark.createDataFrame(
        [(i, i, d, 1, "standard", "{}", None, 1.0) for i, d in enumerate(names)],
        "reply_id long, request_id long, domain string, attempt int, prompt_profile string, reply string, error string, latency_s double",
    ).withColumn("requested_at", F.current_timestamp())
    run = enrichment.IncrementalEnrichment(spark, attempts, replies, scratch)
    requests, probes = run.work(replies.select("domain").distinct(), 0)
    joined = requests.join(probes, "domain", "left")
    assert joined.where("not done and website_status = 'reachable'").count() == 20
    joined.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
