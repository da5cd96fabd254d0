"""Lead selection, confidence coercion, schema conformance and provider flags on rows built here."""

import pytest
from pyspark.sql import functions as F

from leadforge.functions.values import coerce_confidence, country_key, domain_key, is_pending
from leadforge.operators.leads import candidate_urls, conform_schema, pending_domains


@pytest.mark.parametrize("category,pending", [
    (None, True), ("", True), ("Unknown", True), ("  nan  ", True), ("\tNaN\t", True), (" Unknown　", True),
    ("unknown", False), ("UNKNOWN", False), ("N/A", False), ("Healthcare", False), (" Other ", False),
])
def test_pending(spark, category, pending):
    df = spark.createDataFrame([(category,)], "c string")
    assert df.select(is_pending(F.col("c")).alias("p")).first().p is pending


@pytest.mark.parametrize("text,value", [
    ("95", 95), ("85.7", 85), ("-3.9", -3), ("1e2", 100), ("+7", 7), (".5", 0), (" 70 ", 70),
    ("abc", 0), ("high", 0), ("NaN", 0), ("inf", 0), ("Infinity", 0), ("", 0), (None, 0), ("1e400", 0), ("12abc", 0),
])
def test_coerce_confidence(spark, text, value):
    df = spark.createDataFrame([(text,)], "c string")
    assert df.select(coerce_confidence(F.col("c")).alias("v")).first().v == value


def test_domain_and_country_keys(spark):
    df = spark.createDataFrame([(" WWW.Acme.Example ", " India "), ("www.www.x.test", "12345"), ("", "N/A")], "d string, c string")
    rows = df.select(domain_key(F.col("d")).alias("d"), country_key(F.col("c")).alias("c")).collect()
    assert [(r.d, r.c) for r in rows] == [("acme.example", "india"), ("www.x.test", None), ("", None)]


def test_conform_adds_missing_columns(spark):
    df = spark.createDataFrame([("x.example", "Healthcare", "85.7")], "domain string, category string, confidence string")
    out = conform_schema(df)
    assert out.columns[:3] == ["domain", "category", "confidence"]
    row = out.first()
    assert row.confidence == 85 and row.company_size == "" and row.website_reason == ""
    assert dict(out.dtypes)["confidence"] == "bigint"


def test_conform_needs_a_domain_column(spark):
    with pytest.raises(ValueError):
        conform_schema(spark.createDataFrame([("x",)], "country string"))


def test_pending_domains_and_urls(spark):
    rows = [(1, "A.example", None), (1, "A.example", None), (2, "a.example", "Unknown"), (3, " ", ""),
            (4, "www.b.test", "nan"), (5, None, None), (6, "", None), (7, "c.example", "Healthcare")]
    leads = spark.createDataFrame(rows, "lead_id bigint, domain string, category string")
    got = {r.domain: (r.pending_rows, r.distinct_leads) for r in pending_domains(leads).collect()}
    assert got == {"A.example": (2, 1), "a.example": (1, 1), " ": (1, 1), "www.b.test": (1, 1)}
    urls = {(r.domain, r["rank"]): r.url for r in candidate_urls(pending_domains(leads).select("domain")).collect()}
    assert urls[("www.b.test", 3)] == "https://www.www.b.test"
    assert urls[("A.example", 2)] == "http://A.example"
    assert len(urls) == 16
