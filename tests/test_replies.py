"""Reply handling: fences, spans, attempt classes, strict parsing and field projection.

The replies below are made up for the test.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from leadforge.config import BULK, STANDARD
from leadforge.functions import replies as R
from leadforge.operators.replies import domain_results, parse_replies, project_fields, resolve_replies

SCHEMA = (
    "reply_id bigint, request_id bigint, domain string, attempt int, prompt_profile string, "
    "reply string, error string, latency_s double, requested_at timestamp"
)
T0 = dt.datetime(2026, 5, 1, 12, 0, 0)
FULL = {
    "domain": "a.example", "category": "Healthcare", "other_industry_category": "N/A",
    "company_size": "5 to 20", "email_provider": "No", "website": "much_info", "confidence": 85,
}


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def one(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr(F.col("v")).alias("o")).first().o


@pytest.mark.parametrize("reply,stripped", [
    ("  {\"a\": 1}  ", "{\"a\": 1}"),
    ("```json\n{\"a\": 1}\n```\nthanks", "json\n{\"a\": 1}"),
    ("```json\n{\"a\": 1}", "json\n{\"a\": 1}"),
    ("```\n```{\"b\":2}```", ""),
    ("Sure: ```{\"a\": 1}```", "Sure: ```{\"a\": 1}```"),
    ("", ""),
])
def test_strip_fences(spark, reply, stripped):
    assert one(spark, R.strip_fences, reply) == stripped


@pytest.mark.parametrize("text,span", [
    ('Here it is: {"a": 1} hope it helps', '{"a": 1}'),
    ('{"a": 1}\n{"a": 2}', '{"a": 1}\n{"a": 2}'),
    ("no braces here", None),
    ("} then {", None),
    ("{ open only", None),
])
def test_extract_json(spark, text, span):
    assert one(spark, R.extract_json, text) == span


@pytest.mark.parametrize("text,valid", [
    ('{"a": 1}', True),
    ('  {"a": {"b": [1, 2]}}  ', True),
    ('{"a": 1} {"a": 2}', False),
    ('{"a": 1},{"b": 2}', False),
    ("{'a': 1}", False),
    ('{"a": 1,}', False),
    ('{"a": NaN}', False),
    ('{"a": 1, "a": 2}', True),
    ("{}", True),
    ('{"a": 1 // note\n}', False),
    ('{"a": 1}] [{"b": 2}', False),
    ('{"a": 1}, "w": {"x": 2}', False),
    ('{"a": "line\nbreak"}', False),
    ('{"a": 01}', False),
])
def test_strict_json(spark, text, valid):
    assert one(spark, R.strict_json_object, text) is valid


@pytest.mark.parametrize("conf,expected", [
    (85, 85), (85.7, 85), (-3.9, -3), ("85", 85), (" 85 ", 85), ("+7", 7), (True, 1), (False, 0),
    (140, 140), (1e2, 100), ("85.7", None), ("high", None), (None, None), ([1], None), ({"v": 1}, None),
])
def test_reply_confidence(spark, conf, expected):
    text = json.dumps({"confidence": conf})
    got = one(spark, lambda c: R.variant_confidence(F.try_variant_get(F.parse_json(c), "$.confidence", "variant")), text)
    assert got == expected


def test_attempt_classes_and_decision(spark):
    rows = [
        # request 1: quota, disabled, then success on the third attempt
        (1, 1, "a.example", 1, "standard", None, "429 quota exceeded", None, T0),
        (2, 1, "a.example", 2, "standard", None, "403 SERVICE_DISABLED", None, T0),
        (3, 1, "a.example", 3, "standard", json.dumps(FULL), None, 1.0, T0),
        # request 2: three blank replies exhaust it
        (4, 2, "b.example", 1, "standard", "", None, 0.5, T0),
        (5, 2, "b.example", 2, "standard", "   ", None, 0.5, T0),
        (6, 2, "b.example", 3, "standard", None, None, 0.5, T0),
        # request 3: prose without braces is fatal at once; the later success is ignored
        (7, 3, "c.example", 1, "standard", "I cannot help with that.", None, 0.5, T0),
        (8, 3, "c.example", 2, "standard", json.dumps(FULL), None, 0.5, T0),
        # request 4: brace-less prose mentioning quota is retried
        (9, 4, "d.example", 1, "standard", "Your quota is used up", None, 0.5, T0),
        (10, 4, "d.example", 2, "standard", json.dumps(FULL), None, 0.5, T0),
        (10, 4, "d.example", 2, "standard", json.dumps(FULL), None, 0.5, T0),
        # request 5 is older than request 6 for the same domain and profile
        (11, 5, "e.example", 1, "bulk", json.dumps(FULL), None, 0.5, T0),
        (12, 6, "e.example", 1, "bulk", "{'category': 'Healthcare'}", None, 0.5, T0 + dt.timedelta(days=1)),
    ]
    res = {r.request_id: r for r in resolve_replies(frame(spark, rows)).collect()}
    assert (res[1].outcome, res[1].decided_attempt) == ("success", 3)
    assert (res[2].outcome, res[2].decided_attempt) == ("exhausted", None)
    assert (res[3].outcome, res[3].decided_attempt, res[3].json_text) == ("fatal", 1, None)
    assert (res[4].outcome, res[4].decided_attempt) == ("success", 2)
    assert not res[5].is_latest and res[6].is_latest

    results = {r.domain: r for r in domain_results(resolve_replies(frame(spark, rows)), BULK, sizes=spark.createDataFrame([("e.example", "solo")], "domain string, size_3000 string")).collect()}
    # The latest bulk request holds single-quoted JSON: a failure with size '1 to 5'.
    assert results["e.example"].failed and results["e.example"].company_size == "1 to 5"
    assert results["e.example"].outcome == "invalid_json"


def test_fields_defaults_nulls_and_profiles(spark):
    partial = {"category": "Other", "company_size": None}
    rows = [
        (1, 1, "a.example", 1, "standard", json.dumps(partial), None, 1.0, T0),
        (2, 2, "b.example", 1, "standard", '{"a": 1} {"a": 2}', None, 1.0, T0),
        (3, 3, "c.example", 1, "standard", json.dumps({**FULL, "confidence": "high"}), None, 1.0, T0),
        (4, 4, "d.example", 1, "bulk", json.dumps({**FULL, "company_size": "Unknown"}), None, 1.0, T0),
        (5, 5, "e.example", 1, "bulk", json.dumps({**FULL, "company_size": None}), None, 1.0, T0),
    ]
    resolved = resolve_replies(frame(spark, rows))
    fields = {r.request_id: r for r in project_fields(parse_replies(resolved)).collect()}
    a = fields[1]
    assert (a.category, a.company_size, a.email_provider, a.website, a.other_industry_category, a.confidence) == (
        "Other", None, "Unknown", "Unknown", "N/A", 0)
    assert fields[2].status == "ok" and fields[2].failed_bulk and fields[2].category == "Unknown"
    assert fields[3].status == "failed"

    std = {r.domain: r for r in domain_results(resolved, STANDARD).collect()}
    assert std["b.example"].outcome == "invalid_json" and not std["b.example"].failed
    assert std["c.example"].failed and std["c.example"].company_size == "Unknown" and std["c.example"].confidence == 0

    sizes = spark.createDataFrame([("d.example", "solo"), ("e.example", "solo")], "domain string, size_3000 string")
    bulk = {r.domain: r for r in domain_results(resolved, BULK, sizes).collect()}
    assert bulk["d.example"].company_size == "solo"
    assert bulk["e.example"].company_size is None
