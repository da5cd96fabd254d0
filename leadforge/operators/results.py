"""Operators over the append-only results table: the current answer per domain, rule checks,
disagreements across batches and the upsert into the lead table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadforge.config import RESULT_COLUMNS
from leadforge.functions import sql_text as _q
from leadforge.functions.text import strip_ws
from leadforge.functions.values import (
    category_ok,
    coerce_confidence,
    confidence_band,
    is_pending,
    size_rank,
    website_label_ok,
)
from leadforge.operators.joins import join_answers


def latest_result_per_domain(results: DataFrame) -> DataFrame:
    """Per exact domain, the row of its latest batch (then written_at, then result_id), and its row count."""
    others = [c for c in results.columns if c not in ("domain", "batch_id", "written_at", "result_id")]
    packed = F.struct("batch_id", "written_at", "result_id", *others)
    latest = results.groupBy("domain").agg(F.max(packed).alias("r"), F.count(F.lit(1)).alias("results"))
    names = ["result_id", "batch_id", *RESULT_COLUMNS, "outcome", "profile", "written_at"]
    present = [n for n in names if n in ["batch_id", "written_at", "result_id", *others]]
    return latest.select("domain", *[F.col("r")[n].alias(n) for n in present], "results")


def check_category(results: DataFrame) -> DataFrame:
    return results.select("result_id", "category", category_ok(F.col("category")).alias("category_ok"))


def _other_industry_ok() -> Column:
    other = F.col("other_industry_category")
    given = other.isNotNull() & (other != "N/A") & (strip_ws(other) != "")
    ok = F.when(F.col("category") == "Other", given).otherwise(F.coalesce(other == "N/A", F.lit(False)))
    return F.coalesce(ok, F.lit(False))


def check_other_industry(results: DataFrame) -> DataFrame:
    return results.select("result_id", "category", "other_industry_category", _other_industry_ok().alias("other_ok"))


def check_size(results: DataFrame) -> DataFrame:
    return results.select("result_id", "company_size", size_rank(F.col("company_size")).alias("size_rank"))


def band_confidence(results: DataFrame) -> DataFrame:
    return results.select("result_id", "confidence", confidence_band(F.col("confidence")).alias("confidence_band"))


def _website_consistent() -> Column:
    agree = (F.col("website_status") == "unreachable") == (F.col("website") == "unreachable")
    return F.coalesce(website_label_ok(F.col("website")) & agree, F.lit(False))


def check_website_label(results: DataFrame) -> DataFrame:
    return results.filter(F.col("outcome") == "ok").select(
        "result_id", "website", "website_status", website_label_ok(F.col("website")).alias("label_ok"),
        _website_consistent().alias("consistent"),
    )


def with_broken_rules(results: DataFrame) -> DataFrame:
    """Every result with ``broken_rules``, the names of all rules that it breaks; empty for a valid one."""
    rules = {
        "outcome": F.col("outcome") == "ok",
        "category": category_ok(F.col("category")),
        "other_industry_category": _other_industry_ok(),
        "company_size": size_rank(F.col("company_size")).isNotNull(),
        "email_provider": F.col("email_provider").isin("Yes", "No"),
        "confidence": F.col("confidence").between(0, 100),
        "website": _website_consistent(),
    }
    broken = [F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)) for name, ok in rules.items()]
    return results.withColumn("broken_rules", F.array_compact(F.array(*broken)))


def latest_valid_answers(checked: DataFrame) -> DataFrame:
    """Per domain, its latest result that breaks no rule, and how many were rejected.

    ``checked`` comes from ``with_broken_rules``. The answer is null where a domain has no valid result.
    """
    valid = F.size("broken_rules") == 0
    answer = F.max(F.when(valid, F.struct("batch_id", "written_at", "result_id", *RESULT_COLUMNS)))
    return (
        checked.groupBy("domain").agg(answer.alias("r"), F.count_if(~valid).alias("rejected"))
        .select("domain", *(F.col("r")[c].alias(c) for c in ("result_id", "batch_id", *RESULT_COLUMNS)), "rejected")
    )


def run_history(results: DataFrame) -> DataFrame:
    """Per run: its results by outcome, its duration, and how many domains were answered by then."""
    runs = results.groupBy("batch_id").agg(
        F.count("*").alias("results"),
        *(F.count_if(F.col("outcome") == o).alias(o) for o in ("ok", "invalid_json", "failed")),
        F.min("written_at").alias("started_at"),
        F.max("written_at").alias("ended_at"),
    )
    # Domains without an answer have no first run; their row stays, so that all domains add up.
    first_runs = (
        results.groupBy("domain").agg(F.min(F.when(F.col("outcome") == "ok", F.col("batch_id"))).alias("batch_id"))
        .groupBy("batch_id").agg(F.count("*").alias("domains"))
    )
    new = F.when(F.col("batch_id").isNotNull(), F.coalesce("domains", F.lit(0)))
    so_far = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)  # one row per run
    everything = Window.partitionBy()
    return (
        runs.join(first_runs, "batch_id", "full")
        .select(
            "batch_id", "results", "ok", "invalid_json", "failed", "started_at", "ended_at",
            ((F.unix_micros("ended_at") - F.unix_micros("started_at")) / 1e6).alias("elapsed_s"),
            new.alias("new_domains"),
            F.sum(new).over(so_far).alias("done_domains"),
            F.sum("domains").over(everything).alias("all_domains"),
        )
        .where("batch_id IS NOT NULL")
        .withColumn("done_pct", 100 * F.col("done_domains") / F.col("all_domains"))
        .drop("all_domains")
    )


def merge_results_into_leads(leads: DataFrame, results: DataFrame) -> DataFrame:
    """Apply each domain's latest stored result to the lead rows that are still pending."""
    latest = latest_result_per_domain(results).select(
        "domain", *[F.col(c).alias(f"__r_{c}") for c in RESULT_COLUMNS], F.lit(True).alias("__hit")
    )
    joined = join_answers(leads, latest)
    merged = is_pending(F.col("category")) & F.col("__hit").isNotNull()
    cols = []
    for c in RESULT_COLUMNS:
        old = coerce_confidence(F.col(c)) if c == "confidence" else F.col(c)
        cols.append(F.when(merged, F.col(f"__r_{c}")).otherwise(old).alias(c))
    return joined.select("lead_id", "domain", *cols, F.coalesce(merged, F.lit(False)).alias("merged"))


def retry_failed_domains(leads: DataFrame, results: DataFrame) -> DataFrame:
    """Domains whose latest result failed and that still have pending lead rows."""
    per_domain = results.groupBy("domain").agg(
        F.max(F.struct("batch_id", "written_at", "result_id", "outcome")).alias("r"),
        F.count_if(F.col("outcome") != "ok").alias("failures"),
    )
    failed = per_domain.filter(F.col("r.outcome").isin("failed", "invalid_json"))
    pending = (
        leads.filter(is_pending(F.col("category")) & F.col("domain").isNotNull())
        .groupBy("domain")
        .agg(F.count(F.lit(1)).alias("pending_rows"))
    )
    return failed.join(pending, "domain").select(
        "domain",
        F.col("r.batch_id").alias("last_batch_id"),
        F.col("r.outcome").alias("last_outcome"),
        "pending_rows",
        "failures",
    )


def result_disagreements(results: DataFrame) -> DataFrame:
    """Domains whose 'ok' results disagree on category or size across batches."""
    ok = results.filter(F.col("outcome") == "ok")
    # Null must count as a value, so distinct counts run over a struct, which is never null.
    g = ok.groupBy("domain").agg(
        F.count(F.lit(1)).alias("ok_results"),
        F.countDistinct(F.struct("category")).alias("categories"),
        F.countDistinct(F.struct("company_size")).alias("sizes"),
        F.min(F.struct("batch_id", "result_id", "category")).category.alias("first_category"),
        F.max(F.struct("batch_id", "result_id", "category")).category.alias("last_category"),
    )
    return g.filter((F.col("ok_results") >= 2) & ((F.col("categories") > 1) | (F.col("sizes") > 1)))


def confidence_by_category(results: DataFrame) -> DataFrame:
    """Confidence profile per category over the current 'ok' answers."""
    cur = latest_result_per_domain(results).filter(F.col("outcome") == "ok")
    c = F.col("confidence")
    return cur.groupBy("category").agg(
        F.count(F.lit(1)).alias("domains"),
        F.avg(c.cast("double")).alias("avg_confidence"),
        F.min(c).alias("min_confidence"),
        F.max(c).alias("max_confidence"),
        F.count_if((c < 0) | (c > 100)).alias("out_of_range"),
    )


# Reference SQL (DuckDB, tables as views under their names) stating what the operators return.

_LATEST_SQL = """
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY domain ORDER BY batch_id DESC, written_at DESC, result_id DESC) AS rn,
           count(*) OVER (PARTITION BY domain) AS results
    FROM batch_results
  ) WHERE rn = 1
)
"""

LATEST_RESULT_PER_DOMAIN_SQL = f"""
WITH {_LATEST_SQL}
SELECT domain, result_id, batch_id, category, company_size, email_provider, confidence,
       other_industry_category, website, website_status, website_reason, outcome, profile,
       written_at, results
FROM latest
"""

CHECK_CATEGORY_SQL = """
SELECT result_id, category, coalesce(category IN ('Technology and Software Development',
  'Professional Services', 'Marketing and Advertising', 'E-commerce and Retail', 'Financial Service',
  'Education and e-learning', 'Real Estate and Property Management', 'Healthcare',
  'Logistics and Transportation', 'Manufacturing and Industrial', 'Other'), false) AS category_ok
FROM batch_results
"""

CHECK_OTHER_INDUSTRY_SQL = f"""
SELECT result_id, category, other_industry_category,
  coalesce(CASE WHEN category = 'Other'
       THEN other_industry_category IS NOT NULL AND other_industry_category <> 'N/A'
            AND {_q.strip('other_industry_category')} <> ''
       ELSE other_industry_category = 'N/A' END, false) AS other_ok
FROM batch_results
"""

CHECK_SIZE_SQL = """
SELECT result_id, company_size,
  CAST(CASE company_size WHEN 'solo' THEN 1 WHEN '1 to 5' THEN 2 WHEN '5 to 20' THEN 3
       WHEN '20 to 50' THEN 4 WHEN '50 to 100' THEN 5 WHEN '100 to 200' THEN 6
       WHEN '200 to 500' THEN 7 WHEN '500+' THEN 8 END AS INTEGER) AS size_rank
FROM batch_results
"""

BAND_CONFIDENCE_SQL = """
SELECT result_id, confidence,
  CASE WHEN confidence BETWEEN 90 AND 100 THEN 'Very confident'
       WHEN confidence BETWEEN 70 AND 89 THEN 'Moderate confidence'
       WHEN confidence BETWEEN 40 AND 69 THEN 'Low confidence'
       WHEN confidence BETWEEN 0 AND 39 THEN 'Very low confidence' END AS confidence_band
FROM batch_results
"""

CHECK_WEBSITE_LABEL_SQL = """
SELECT result_id, website, website_status,
  coalesce(website IN ('unreachable', 'no_info', 'little_info', 'much_info'), false) AS label_ok,
  coalesce(website IN ('unreachable', 'no_info', 'little_info', 'much_info')
           AND ((website_status = 'unreachable') = (website = 'unreachable')), false) AS consistent
FROM batch_results WHERE outcome = 'ok'
"""

MERGE_RESULTS_INTO_LEADS_SQL = f"""
WITH {_LATEST_SQL}
SELECT l.lead_id, l.domain,
  CASE WHEN m THEN r.category ELSE l.category END AS category,
  CASE WHEN m THEN r.company_size ELSE l.company_size END AS company_size,
  CASE WHEN m THEN r.email_provider ELSE l.email_provider END AS email_provider,
  CASE WHEN m THEN r.confidence ELSE {_q.confidence('l.confidence')} END AS confidence,
  CASE WHEN m THEN r.other_industry_category ELSE l.other_industry_category END AS other_industry_category,
  CASE WHEN m THEN r.website ELSE l.website END AS website,
  CASE WHEN m THEN r.website_status ELSE l.website_status END AS website_status,
  CASE WHEN m THEN r.website_reason ELSE l.website_reason END AS website_reason,
  m AS merged
FROM (SELECT *, {_q.pending('category')} AS p FROM leads) l
LEFT JOIN latest r ON r.domain = l.domain,
LATERAL (SELECT coalesce(l.p AND r.domain IS NOT NULL, false) AS m)
"""

RETRY_FAILED_DOMAINS_SQL = f"""
WITH {_LATEST_SQL},
fails AS (SELECT domain, count(*) FILTER (WHERE outcome <> 'ok') AS failures FROM batch_results GROUP BY domain),
pend AS (SELECT domain, count(*) AS pending_rows FROM leads WHERE {_q.pending()} GROUP BY domain)
SELECT latest.domain, batch_id AS last_batch_id, outcome AS last_outcome, pending_rows, failures
FROM latest JOIN pend USING (domain) JOIN fails USING (domain)
WHERE outcome IN ('failed', 'invalid_json')
"""

RESULT_DISAGREEMENTS_SQL = """
WITH ok AS (SELECT * FROM batch_results WHERE outcome = 'ok'),
g AS (
  SELECT domain, count(*) AS ok_results,
         count(DISTINCT coalesce(category, chr(0) || 'null')) AS categories,
         count(DISTINCT coalesce(company_size, chr(0) || 'null')) AS sizes,
         arg_min(category, (batch_id, result_id)) AS first_category,
         arg_max(category, (batch_id, result_id)) AS last_category
  FROM ok GROUP BY domain
)
SELECT * FROM g WHERE ok_results >= 2 AND (categories > 1 OR sizes > 1)
"""

CONFIDENCE_BY_CATEGORY_SQL = f"""
WITH {_LATEST_SQL}
SELECT category, count(*) AS domains, avg(confidence) AS avg_confidence,
       min(confidence) AS min_confidence, max(confidence) AS max_confidence,
       count(*) FILTER (WHERE confidence < 0 OR confidence > 100) AS out_of_range
FROM latest WHERE outcome = 'ok' GROUP BY category
"""

LATEST_VALID_ANSWERS_SQL = f"""
WITH checked AS (
  SELECT b.*, coalesce(b.outcome = 'ok' AND category_ok AND other_ok AND size_rank IS NOT NULL
                       AND email_provider IN ('Yes', 'No') AND confidence BETWEEN 0 AND 100 AND consistent, false) AS valid
  FROM batch_results b
  JOIN (SELECT result_id, category_ok FROM ({CHECK_CATEGORY_SQL})) USING (result_id)
  JOIN (SELECT result_id, other_ok FROM ({CHECK_OTHER_INDUSTRY_SQL})) USING (result_id)
  JOIN (SELECT result_id, size_rank FROM ({CHECK_SIZE_SQL})) USING (result_id)
  LEFT JOIN (SELECT result_id, consistent FROM ({CHECK_WEBSITE_LABEL_SQL})) USING (result_id)
),
latest AS (
  SELECT * FROM checked WHERE valid
  QUALIFY row_number() OVER (PARTITION BY domain ORDER BY batch_id DESC, written_at DESC, result_id DESC) = 1
)
SELECT d.domain, result_id, batch_id, {", ".join(RESULT_COLUMNS)}, rejected
FROM (SELECT domain, count(*) FILTER (WHERE NOT valid) AS rejected FROM checked GROUP BY domain) d
LEFT JOIN latest USING (domain)
"""

RUN_HISTORY_SQL = """
WITH runs AS (
  SELECT batch_id, count(*) AS results, count(*) FILTER (WHERE outcome = 'ok') AS ok,
         count(*) FILTER (WHERE outcome = 'invalid_json') AS invalid_json,
         count(*) FILTER (WHERE outcome = 'failed') AS failed,
         min(written_at) AS started_at, max(written_at) AS ended_at
  FROM batch_results GROUP BY batch_id
),
firsts AS (SELECT domain, min(batch_id) AS first_run FROM batch_results WHERE outcome = 'ok' GROUP BY domain)
SELECT *, (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS elapsed_s,
       (SELECT count(*) FROM firsts WHERE first_run = batch_id) AS new_domains,
       (SELECT count(*) FROM firsts WHERE first_run <= batch_id) AS done_domains,
       100.0 * (SELECT count(*) FROM firsts WHERE first_run <= batch_id)
             / (SELECT count(DISTINCT domain) FROM batch_results) AS done_pct
FROM runs
"""
