"""Quality of the text models on a held-out fifth of the labelled domains."""

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from leadforge.operators.learn import (
    evaluate_category,
    evaluate_size,
    fit_text_model,
    labelled_texts,
    learn_email_provider_domains,
)
from leadforge.sources.tables import Tables


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return Tables(spark, sf001)


def test_category_beats_majority(spark, tables):
    labelled = labelled_texts(tables.batch_results, tables.fetch_attempts, "category").cache()
    model = fit_text_model(labelled, "category")
    m = evaluate_category(model, labelled).first()
    assert m.n > 0
    assert m.accuracy >= m.majority_share + 0.1


def test_size_beats_median(spark, tables):
    labelled = labelled_texts(tables.batch_results, tables.fetch_attempts, "size").cache()
    model = fit_text_model(labelled, "size")
    m = evaluate_size(model, labelled).first()
    assert m.n > 0
    assert m.mae < m.median_mae


def test_mail_services_are_scored_after_an_observed_query(spark):
    """The leads, services and pages are made up for the test."""
    spark.range(3).observe(Observation("rows"), F.count("*").alias("n")).collect()
    names = [f"mail{i}.test" for i in range(6)] + [f"shop{i}.test" for i in range(6)]
    leads = spark.createDataFrame(
        [(10 * i + k, d, "NL", "Yes" if d < "n" else "No", "Retail") for i, d in enumerate(names) for k in range(1 + 4 * (d < "n"))],
        "lead_id long, domain string, country string, email_provider string, category string",
    )
    providers = spark.createDataFrame([(d,) for d in names[:5]], "provider_domain string")
    attempts = spark.createDataFrame(
        [(i, i, d, 1, 200, "text/html", "<p>Open your inbox</p>" if d < "n" else "<p>Shoes</p>", None, None) for i, d in enumerate(names)],
        "crawl_id long, attempt_id long, domain string, rank int, status_code int, content_type string, html string, error_kind string, error_message string",
    ).withColumn("fetched_at", F.current_timestamp())
    found = {r.domain_key: r for r in learn_email_provider_domains(leads, providers, attempts).collect()}
    assert found.keys() == set(names) and [d for d, r in found.items() if r.flagged] == ["mail5.test"]
