"""Answers shared within a company, company segments and published answers on rows built here."""

from datetime import datetime

import pytest
from leadforge.config import RESULT_COLUMNS
from leadforge.operators import companies
from leadforge.operators.companies import company_segments, reuse_known_answers
from leadforge.operators.results import latest_valid_answers, run_history, with_broken_rules

LEADS = "lead_id bigint, domain string, ingested_at timestamp, " + ", ".join(f"{c} string" for c in RESULT_COLUMNS)


def lead(lead_id, domain, day, category=None, size=None):
    return (lead_id, domain, datetime(2026, 5, day), category, size, "No", "85.7", None, "much_info", "reachable", "200")


def made_up_leads(spark):
    rows = [
        lead(1, "Acme.example", 1, "Healthcare", "solo"), lead(2, " www.acme.example", 2, "Manufacturing and Industrial", "tiny"),
        lead(3, "ACME.example ", 3), lead(3, "ACME.example ", 3), lead(4, "b.example", 1, "Unknown"),
        lead(5, None, 1), lead(6, "localhost", 1, "Healthcare"), lead(7, "localhost", 1), lead(8, "mail.test", 1, "Healthcare", "solo"),
    ]
    return spark.createDataFrame(rows, LEADS)


def test_pending_leads_take_the_newest_answer_of_their_company(spark):
    out = reuse_known_answers(made_up_leads(spark))
    got = {r.lead_id: (r.category, r.confidence, r.answered_by) for r in out.collect()}
    assert len(got) == out.count() == 8
    assert got[3] == ("Manufacturing and Industrial", 85, 2)
    assert {k for k, v in got.items() if v[2] is not None} == {3}
    assert got[4] == ("Unknown", 85, None) and got[7][0] is None


def test_segments_add_up(spark):
    providers = spark.createDataFrame([("Mail.test",)], "provider_domain string")
    got = {(r.category, r.company_size): (r.companies, r.leads) for r in company_segments(made_up_leads(spark), providers).collect()}
    assert got == {
        ("Manufacturing and Industrial", "Unknown"): (1, 3), ("Manufacturing and Industrial", None): (1, 3),
        ("Unknown", "Unknown"): (1, 1), ("Unknown", None): (1, 1), (None, None): (2, 4),
    }
    nothing = company_segments(made_up_leads(spark).limit(0), providers).collect()
    assert [tuple(r) for r in nothing] == [(None, None, 0, 0)]


def test_an_invalid_result_never_replaces_a_valid_one(spark):
    def result(result_id, batch_id, domain, category="Healthcare", confidence=80, outcome="ok"):
        return (result_id, batch_id, domain, category, "solo", "No", confidence, "N/A", "much_info", "reachable", "200",
                outcome, datetime(2026, 5, batch_id, 0, 0, result_id))

    types = ", ".join(f"{c} {'bigint' if c == 'confidence' else 'string'}" for c in RESULT_COLUMNS)
    results = spark.createDataFrame(
        [result(1, 1, "a.test"), result(2, 2, "a.test", "Health", 140), result(3, 2, "b.test", outcome="failed"), result(4, 3, "c.test")],
        f"result_id bigint, batch_id bigint, domain string, {types}, outcome string, written_at timestamp",
    )
    checked = with_broken_rules(results)
    assert {r.result_id: r.broken_rules for r in checked.collect()} == {1: [], 2: ["category", "confidence"], 3: ["outcome"], 4: []}
    assert {r.domain: (r.result_id, r.rejected) for r in latest_valid_answers(checked).collect()} == {
        "a.test": (1, 1), "b.test": (None, 1), "c.test": (4, 0),
    }
    runs = {r.batch_id: (r.results, r.ok, r.elapsed_s, r.new_domains, r.done_domains, round(r.done_pct)) for r in run_history(results).collect()}
    assert runs == {1: (1, 1, 0.0, 1, 1, 33), 2: (2, 1, 1.0, 0, 1, 33), 3: (1, 1, 0.0, 1, 2, 67)}
