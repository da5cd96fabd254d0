"""How far stored answers agree: between prompt profiles, and between runs for each stated confidence."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadforge.operators.joins import join_answers
from leadforge.session import materialize

COMPARED_FIELDS = ("category", "company_size", "email_provider", "other_industry_category", "website")


def compare_profiles(results: DataFrame) -> DataFrame:
    """Per pair of prompt profiles and answer field: domains that both answered, equal answers, and Cohen's kappa.

    Each domain counts with its latest 'ok' result of a profile. A missing value is an answer too.
    Kappa is null where no domain is shared, or where both profiles always give the same one value.
    """
    latest = (
        results.where("outcome = 'ok'").groupBy("domain", "profile")
        .agg(F.max(F.struct("batch_id", "written_at", "result_id", *COMPARED_FIELDS)).alias("r"))
    )
    # One entry for each profile at most, so neither list grows with the data.
    answered = latest.groupBy("domain").agg(F.collect_list(F.struct("profile", "r")).alias("a")).withColumn("b", F.col("a"))
    values = F.array(*(F.struct(F.lit(f).alias("field"), F.col("a.r")[f].alias("va"), F.col("b.r")[f].alias("vb")) for f in COMPARED_FIELDS))
    given = (
        answered.withColumn("a", F.explode("a")).withColumn("b", F.explode("b")).where("a.profile < b.profile")
        .select(F.col("a.profile").alias("profile_a"), F.col("b.profile").alias("profile_b"), F.inline(values))
        .groupBy("profile_a", "profile_b", "field", "va", "vb").agg(F.count("*").alias("n"))
    )
    # How often each side gives a value; whole numbers, so that full agreement is exactly 1.
    sides = F.array(
        F.struct(F.col("va").alias("value"), F.col("n").alias("na"), F.lit(0).cast("long").alias("nb"), F.expr("if(va <=> vb, n, 0L)").alias("same")),
        F.struct(F.col("vb").alias("value"), F.lit(0).cast("long").alias("na"), F.col("n").alias("nb"), F.lit(0).cast("long").alias("same")),
    )
    pair = ["profile_a", "profile_b", "field"]
    totals = (
        given.select(*pair, F.inline(sides)).groupBy(*pair, "value").agg(*(F.sum(c).cast("decimal(18,0)").alias(c) for c in ("na", "nb", "same")))
        .groupBy(*pair).agg(F.sum("na").alias("n"), F.sum("same").alias("same"), F.sum(F.col("na") * F.col("nb")).cast("double").alias("by_chance"))
    )
    n, same = F.col("n").cast("double"), F.col("same").cast("double")
    kappa = (same * n - F.col("by_chance")) / F.nullif(n * n - F.col("by_chance"), F.lit(0.0))
    profiles = results.agg(F.collect_set("profile").alias("profile_a")).withColumn("profile_b", F.col("profile_a"))
    pairs = (
        profiles.withColumn("profile_a", F.explode("profile_a")).withColumn("profile_b", F.explode("profile_b")).where("profile_a < profile_b")
        .withColumn("field", F.explode(F.array(*map(F.lit, COMPARED_FIELDS))))
    )
    whole = [F.coalesce(F.col(c).cast("long"), F.lit(0)).alias(name) for c, name in (("n", "domains"), ("same", "agreed"))]
    return pairs.join(totals, pair, "left").select(*pair, *whole, kappa.alias("kappa"))


def _named(category: Column) -> Column:
    """A category as a map key: a missing one is a value of its own."""
    return F.coalesce(F.concat(F.lit("="), category), F.lit(""))


def confirmations(results: DataFrame) -> DataFrame:
    """``confidence, results, agreement``: how often the 'ok' results of other runs give the same category.

    A result counts if its domain has an 'ok' result in another run. Results are counted per run
    and category before they meet the domain's totals, so a domain with very many stays small.
    """
    same = (
        results.where("outcome = 'ok'").select("domain", "batch_id", _named(F.col("category")).alias("category"), "confidence")
        .groupBy("domain", "batch_id", "category", "confidence").agg(F.count("*").alias("n"))
        .groupBy("domain", "batch_id", "category").agg(F.sum("n").alias("n"), F.collect_list(F.struct("confidence", F.col("n").alias("stated"))).alias("by_confidence"))
    )
    same = materialize(same)
    totals = (
        same.groupBy("domain", "category").agg(F.sum("n").alias("n"))
        .groupBy("domain").agg(F.sum("n").alias("all_results"), F.map_from_entries(F.collect_list(F.struct("category", "n"))).alias("per_category"))
    )
    runs = same.groupBy("domain", "batch_id").agg(F.sum("n").alias("in_run"), F.collect_list(F.struct("category", "n", "by_confidence")).alias("answers"))
    others = F.col("all_results") - F.col("in_run")
    agreement = (F.col("per_category")[F.col("category")] - F.col("n")) / others
    return (
        join_answers(runs, totals).where(others > 0).select("*", F.inline("answers")).select(agreement.alias("agreement"), F.inline("by_confidence"))
        .groupBy("confidence").agg(F.sum("stated").alias("results"), (F.sum(F.col("agreement") * F.col("stated")) / F.sum("stated")).alias("agreement"))
    )


def calibrate_confidence(results: DataFrame) -> DataFrame:
    """For each stated confidence, how often other runs confirm such answers, and the best rising fit to that.

    The fit is isotonic: least squares over all checked results among values that never fall as
    confidence rises. There is one row for each confidence, so the fit's input stays small.
    """
    stated = materialize(confirmations(results))
    if stated.isEmpty():
        return stated.withColumn("calibrated", F.col("agreement"))
    points = VectorAssembler(inputCols=["confidence"], outputCol="at").transform(stated)
    fit = IsotonicRegression(featuresCol="at", labelCol="agreement", weightCol="results", predictionCol="fitted").fit(points)
    return fit.transform(points).select("confidence", "results", "agreement", F.least(F.col("fitted"), F.lit(1.0)).alias("calibrated"))


# Reference SQL (DuckDB, tables as views under their names) stating what the operators return.

COMPARE_PROFILES_SQL = f"""
WITH latest AS (
  SELECT * FROM batch_results WHERE outcome = 'ok'
  QUALIFY row_number() OVER (PARTITION BY domain, profile ORDER BY batch_id DESC, written_at DESC, result_id DESC) = 1
),
answers AS (
  {" UNION ALL ".join(f"SELECT domain, profile, '{f}' AS field, coalesce('=' || {f}, '') AS value FROM latest" for f in COMPARED_FIELDS)}
),
both_given AS (
  SELECT a.profile AS pa, b.profile AS pb, a.field, a.value AS va, b.value AS vb
  FROM answers a JOIN answers b ON a.domain = b.domain AND a.field = b.field AND a.profile < b.profile
),
counts AS (SELECT pa, pb, field, count(*) AS n, count(*) FILTER (WHERE va = vb) AS same FROM both_given GROUP BY ALL),
left_side AS (SELECT pa, pb, field, va AS value, count(*) AS n FROM both_given GROUP BY ALL),
right_side AS (SELECT pa, pb, field, vb AS value, count(*) AS n FROM both_given GROUP BY ALL),
chance AS (SELECT pa, pb, field, sum(l.n * r.n) AS products FROM left_side l JOIN right_side r USING (pa, pb, field, value) GROUP BY ALL),
profiles AS (SELECT DISTINCT profile FROM batch_results),
fields AS (SELECT unnest([{", ".join(f"'{f}'" for f in COMPARED_FIELDS)}]) AS field)
SELECT a.profile AS profile_a, b.profile AS profile_b, f.field, coalesce(n, 0) AS domains, coalesce(same, 0) AS agreed,
       (same * n - coalesce(products, 0)) / nullif(CAST(n * n - coalesce(products, 0) AS DOUBLE), 0) AS kappa
FROM profiles a JOIN profiles b ON a.profile < b.profile CROSS JOIN fields f
LEFT JOIN counts c ON c.pa = a.profile AND c.pb = b.profile AND c.field = f.field
LEFT JOIN chance e ON e.pa = a.profile AND e.pb = b.profile AND e.field = f.field
"""

# The fit in closed form: the greatest, over all starts up to a confidence, of the least mean from there to any end after it.
CALIBRATE_CONFIDENCE_SQL = """
WITH ok AS (SELECT result_id, domain, batch_id, confidence, category FROM batch_results WHERE outcome = 'ok'),
checked AS (
  SELECT a.result_id, a.confidence, avg(CASE WHEN a.category IS NOT DISTINCT FROM b.category THEN 1.0 ELSE 0.0 END) AS agreement
  FROM ok a JOIN ok b ON a.domain = b.domain AND a.batch_id <> b.batch_id GROUP BY ALL
),
stated AS (SELECT confidence, count(*) AS results, avg(agreement) AS agreement FROM checked GROUP BY confidence),
spans AS (
  SELECT s.confidence AS first, e.confidence AS last, sum(m.results * m.agreement) / sum(m.results) AS mean
  FROM stated s JOIN stated e ON e.confidence >= s.confidence JOIN stated m ON m.confidence BETWEEN s.confidence AND e.confidence
  GROUP BY ALL
),
least AS (
  SELECT c.confidence, first, min(mean) AS mean FROM stated c JOIN spans ON c.confidence BETWEEN first AND last GROUP BY ALL
)
SELECT confidence, results, agreement, max(mean) AS calibrated FROM stated JOIN least USING (confidence) GROUP BY ALL
"""
