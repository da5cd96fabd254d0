"""Agreement of profiles and calibrated confidences on a few written-out results."""

from leadforge.operators.agreement import calibrate_confidence, compare_profiles

COLUMNS = (
    "result_id long, batch_id long, domain string, profile string, outcome string, category string, company_size string, "
    "email_provider string, confidence long, other_industry_category string, website string, written_at timestamp"
)


def results(spark, rows):
    """``(batch, domain, profile, category, confidence)`` as rows of the results table."""
    full = [(i, b, d, p, "ok", c, "solo", "No", n, None, "much_info", None) for i, (b, d, p, c, n) in enumerate(rows)]
    return spark.createDataFrame(full, COLUMNS)


def test_profiles_agree_beyond_chance(spark):
    given = [(1, f"{d}.test", p, c, 50) for p, cs in (("bulk", "XXYY"), ("standard", "XXYX")) for d, c in zip("abcd", cs, strict=True)]
    found = {(r.profile_a, r.profile_b, r.field): r[3:] for r in compare_profiles(results(spark, [*given, (1, "z.test", "evidence", None, 1)])).collect()}
    assert len(found) == 15
    assert found["bulk", "standard", "category"] == (4, 3, 0.5)
    assert found["bulk", "standard", "company_size"] == (4, 4, None)
    assert found["bulk", "evidence", "category"] == (0, 0, None)


def test_confidence_is_confirmed_by_other_runs(spark):
    rows = [(1, "a.test", "bulk", "X", 10), (2, "a.test", "bulk", "X", 20), (1, "b.test", "bulk", None, 20), (2, "b.test", "bulk", None, 30),
            (1, "c.test", "bulk", "X", 30), (2, "c.test", "bulk", "", 140), (1, "d.test", "bulk", "X", 5), (1, "d.test", "bulk", "X", 5)]
    found = {r.confidence: r[1:] for r in calibrate_confidence(results(spark, rows)).collect()}
    # Agreement falls all the way, so the best rising fit is the mean of the six checked results.
    assert {k: (n, a, round(c, 9)) for k, (n, a, c) in found.items()} == {
        10: (1, 1.0, 0.666666667), 20: (2, 1.0, 0.666666667), 30: (2, 0.5, 0.666666667), 140: (1, 0.0, 0.666666667)
    }


def test_agreement_of_nothing(spark):
    assert compare_profiles(results(spark, [])).count() == calibrate_confidence(results(spark, [])).count() == 0
