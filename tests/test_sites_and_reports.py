"""Snippets, grades, prompts, failure rows, coverage reports and estimates, on rows written for the test."""

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from leadforge.config import BULK, EVIDENCE, STANDARD
from leadforge.operators import probes, replies, reports
from leadforge.plans.enrich import pending_lead_site_sizes

T0 = dt.datetime(2026, 5, 1)
LONG = "x" * 2990 + " startup " + "y" * 500 + " freelancer"


@pytest.fixture(scope="module")
def attempts(spark):
    rows = [
        ("long.test", 200, f"<p>{LONG}</p>", None), ("short.test", 200, "<p>An Agency</p>", None), ("some.test", 200, "<p>" + "é" * 200 + "</p>", None),
        ("much.test", 200, "<p>" + "z" * 1500 + "</p>", None), ("gone.test", 404, "<p>freelancer</p>", None), ("slow.test", None, None, "timeout"),
        ("blank.test", 200, None, None),
    ]
    full = [(i, i, d, 1, f"https://{d}", status, status and "text/html", html, error, None, T0) for i, (d, status, html, error) in enumerate(rows, 1)]
    return spark.createDataFrame(full, (
        "attempt_id long, crawl_id long, domain string, rank int, url string, status_code int, content_type string, html string, "
        "error_kind string, error_message string, fetched_at timestamp"
    ))


@pytest.fixture(scope="module")
def leads(spark):
    rows = [
        (1, " Norway", "long.test", None), (2, "norway", "short.test", "Unknown"), (2, "norway", "short.test", "Unknown"), (3, "norway", "new.test", ""),
        (4, "norway", None, None), (5, "norway", "much.test", "Healthcare"), (6, None, "gone.test", None), (7, "123", "", None),
    ]
    return spark.createDataFrame(rows, "lead_id long, country string, domain string, category string")


@pytest.fixture(scope="module")
def model_replies(spark):
    good = {"domain": " LONG.test", "category": "Healthcare", "other_industry_category": "N/A", "company_size": "solo",
            "email_provider": "No", "website": "much_info", "confidence": 90}
    rows = [
        ("long.test", "standard", json.dumps(good), None), ("short.test", "standard", None, "500 internal"), ("short.test", "bulk", "{not json}", None),
        ("new.test", "standard", '{"domain": null, "category": "Other", "confidence": 1}', None), ("gone.test", "bulk", "{not json}", None),
    ]
    full = [(i, i, d, 1, p, reply, error, float(i), T0) for i, (d, p, reply, error) in enumerate(rows, 1)]
    return spark.createDataFrame(full, (
        "reply_id long, request_id long, domain string, attempt int, prompt_profile string, reply string, error string, latency_s double, requested_at timestamp"
    ))


def test_snippets_are_cut_by_profile(attempts):
    found = {r.domain: r for r in probes.site_snippets(attempts).collect()}
    assert found["long.test"][1:] == (LONG[:4000], LONG[:3000], len(LONG))
    assert found["some.test"].text_length == 200
    assert all(found[d][1:] == ("", "", 0) for d in ("gone.test", "slow.test", "blank.test"))


def test_sizes_come_from_words_before_the_cut(attempts):
    found = {r.domain: (r.size_3000, r.size_4000) for r in probes.size_from_site_text(probes.site_snippets(attempts)).collect()}
    assert found["long.test"] == ("1 to 5", "solo") and found["short.test"] == ("1 to 5", "1 to 5")
    assert {found[d] for d in ("gone.test", "slow.test", "much.test")} == {("5 to 20", "5 to 20")}


def test_grades_change_at_their_thresholds(attempts):
    snips = probes.snippets(probes.probe_texts(attempts))
    found = {r.domain: r.website_grade for r in probes.grade_websites(snips).collect()}
    assert found == {
        "long.test": "much_info", "short.test": "no_info", "some.test": "little_info", "much.test": "much_info",
        "gone.test": "unreachable", "slow.test": "unreachable", "blank.test": "no_info",
    }
    assert {r.website_grade for r in probes.grade_websites(snips, 0, 1).where("domain = 'short.test'").collect()} == {"much_info"}


def test_prompts_hold_the_site_and_the_profile_rules(attempts):
    snips = probes.snippets(probes.probe_texts(attempts))
    prompts = {p.name: {r.domain: r.prompt for r in replies.render_prompts(snips, p).collect()} for p in (STANDARD, BULK, EVIDENCE)}
    assert prompts["standard"]["long.test"].endswith(f"Website status: reachable\nWebsite text:\n{LONG[:4000]}")
    assert prompts["bulk"]["long.test"].endswith(f"Website text:\n{LONG[:3000]}")
    assert prompts["standard"]["gone.test"].endswith("Domain: gone.test\nWebsite status: unreachable\nWebsite text:\n")
    assert "'no_info' (it loads, but" in prompts["bulk"]["gone.test"]
    assert prompts["evidence"]["gone.test"] != prompts["standard"]["gone.test"] == prompts["bulk"]["gone.test"]


def test_failed_requests_get_the_failure_row_of_their_profile(attempts, model_replies):
    rows = replies.failure_defaults(replies.resolve_replies(model_replies), probes.resolve_probes(attempts)).collect()
    assert {(r.domain, r.prompt_profile): (r.company_size, r.website_status, r.website_reason) for r in rows} == {
        ("short.test", "standard"): ("Unknown", "reachable", "200"), ("short.test", "bulk"): ("1 to 5", "reachable", "200"),
        ("gone.test", "bulk"): ("1 to 5", "unreachable", "404"),
    }
    assert {(r.category, r.email_provider, r.confidence, r.other_industry_category, r.website) for r in rows} == {("Unknown", "Unknown", 0, "N/A", "Unknown")}


def test_replies_are_checked_for_keys_and_domain(model_replies):
    found = replies.reply_contract(replies.parse_replies(replies.resolve_replies(model_replies))).collect()
    assert {r.request_id: (r.missing_keys, r.domain_ok) for r in found} == {
        1: ([], True), 4: (["company_size", "email_provider", "other_industry_category", "website"], False),
    }


def test_each_pending_lead_gets_its_site_and_size(leads, attempts):
    found = sorted(tuple(r) for r in pending_lead_site_sizes(leads, attempts).collect())
    assert found == [
        (1, "long.test", "reachable", "200", "1 to 5"), (2, "short.test", "reachable", "200", "1 to 5"), (2, "short.test", "reachable", "200", "1 to 5"),
        (3, "new.test", "unreachable", "Connection Error", "5 to 20"), (6, "gone.test", "unreachable", "404", "5 to 20"),
    ]


def test_backlog_and_coverage(leads, attempts, model_replies):
    backlog = {r.domain: r[1:] for r in reports.enrichment_backlog(leads, attempts, model_replies).collect()}
    assert backlog == {"short.test": (True, True, True, 2), "new.test": (False, True, False, 1), "gone.test": (True, True, True, 1)}
    coverage = {r.country_key: r[1:] for r in reports.enrichment_coverage_by_country(leads, attempts, model_replies).collect()}
    assert coverage == {"norway": (4, 3, 2, 2, 3), None: (2, 1, 1, 0, 0)}


def test_distinct_domains_are_estimated_within_a_tenth(spark):
    rows = spark.range(30000).select(
        F.col("id").alias("lead_id"), F.when(F.col("id") % 3 == 0, " Chile ").otherwise("chile").alias("country"),
        F.concat(F.when(F.col("id") % 2 == 0, F.lit("WWW.")).otherwise(F.lit("")), F.lit("d"), (F.col("id") % 7000).cast("string"), F.lit(".test")).alias("domain"),
    ).unionByName(spark.createDataFrame([(30000, None, ""), (30001, None, None)], "lead_id long, country string, domain string"))
    found = {r.country_key: (r.leads, r.distinct_domains_est) for r in reports.approx_distinct_domains_by_country(rows).collect()}
    assert found["chile"][0] == 30000 and abs(found["chile"][1] - 7000) <= 700 and found[None] == (2, 0)


def near_rank(values, found, share):
    """Whether ``found`` is a value whose rank is within a hundredth of the wanted one."""
    ordered, slack = sorted(values), max(1, len(values) // 100)
    at = math.ceil(share * len(ordered)) - 1
    return found in ordered[max(0, at - slack) : at + slack + 1]


def test_quantiles_are_stored_values_near_their_rank(spark):
    rows = spark.range(20000).select(
        F.col("id").alias("reply_id"), F.lit("bulk").alias("prompt_profile"), (F.pmod(F.hash("id"), F.lit(5000)) / 8).alias("latency_s")
    )
    values = [r.latency_s for r in rows.collect()]
    copies = rows.unionByName(rows.where("latency_s > 500")).unionByName(rows.selectExpr("-reply_id - 1 reply_id", "prompt_profile", "CAST(null AS double) latency_s"))
    r = reports.approx_latency_quantiles(copies).first()
    assert (r.n, r.max_latency_s) == (20000, max(values))
    assert all(near_rank(values, found, share) for found, share in ((r.p50, 0.5), (r.p90, 0.9), (r.p99, 0.99)))


def test_page_lengths(spark):
    pages = spark.range(1, 2001).select(
        F.when(F.col("id") % 2 == 0, "TEXT/HTML; charset=utf-8").alias("content_type"),
        F.concat(F.lit("<b>"), F.repeat(F.lit("é"), F.col("id").cast("int") * 3)).alias("html"),
    )
    found = {r.content_class: r for r in reports.approx_page_length_quantiles(pages).collect()}
    for name, ids in (("html", range(2, 2001, 2)), ("other", range(1, 2001, 2))):
        r, lengths = found[name], [3 * i for i in ids]
        assert (r.pages, r.over_4000, r.over_3000) == (1000, sum(n > 4000 for n in lengths), sum(n > 3000 for n in lengths))
        assert near_rank(lengths, r.text_p50, 0.5) and near_rank(lengths, r.text_p90, 0.9) and near_rank([n + 3 for n in lengths], r.html_p90, 0.9)
