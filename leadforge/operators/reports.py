"""Aggregate reports over leads, crawls, replies and raw files: counts per key, backlogs,
coverage, lateness and approximate distributions.

All are single-pass aggregations with map-side partial aggregation; the per-domain
steps aggregate before they join, so a hot domain never reaches a join as many rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadforge.functions import sql_text as _q
from leadforge.functions.text import html_to_text, strip_ws
from leadforge.functions.values import country_key, domain_key, has_domain, is_pending
from leadforge.operators.leads import distinct_leads, flag_email_providers, pending_domains
from leadforge.operators.probes import crawl_summaries, latest_crawls, resolve_probes
from leadforge.operators.replies import classify_attempts, request_results, resolve_replies

# Relative error of the HyperLogLog++ sketches; 1% keeps estimates well inside a 10% band.
DISTINCT_RSD = 0.01
# Accuracy of percentile_approx: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000
STALE_AFTER_DAYS = 60


def leads_by_country(leads: DataFrame) -> DataFrame:
    rows = distinct_leads(leads).select(
        country_key(F.col("country")).alias("country_key"), is_pending(F.col("category")).alias("p")
    )
    return rows.groupBy("country_key").agg(
        F.count(F.lit(1)).alias("leads"),
        F.count_if(F.col("p")).alias("pending"),
        F.count_if(~F.col("p")).alias("classified"),
    )


def late_leads_by_day(leads: DataFrame) -> DataFrame:
    lag_s = F.unix_micros(F.col("ingested_at")) - F.unix_micros(F.col("signed_up_at"))
    rows = distinct_leads(leads).select(F.to_date("signed_up_at").alias("signup_date"), lag_s.alias("lag"))
    return rows.groupBy("signup_date").agg(
        F.count(F.lit(1)).alias("leads"),
        F.count_if(F.col("lag") > 24 * 3600 * 1_000_000).alias("late_leads"),
        (F.max("lag") / 3.6e9).alias("max_lag_hours"),
    )


def domain_answer_conflicts(leads: DataFrame) -> DataFrame:
    rows = distinct_leads(leads).filter(~is_pending(F.col("category")) & has_domain(F.col("domain")))
    g = rows.groupBy(F.lower(strip_ws(F.col("domain"))).alias("domain_key")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct(F.struct("category")).alias("categories"),
        F.countDistinct(F.struct("company_size")).alias("sizes"),
    )
    return g.filter((F.col("categories") > 1) | (F.col("sizes") > 1))


def top_domains_by_leads(leads: DataFrame, k: int = 20) -> DataFrame:
    """The k domain keys with most leads; the limit is the report itself."""
    rows = distinct_leads(leads).filter(F.col("domain").isNotNull() & (strip_ws(F.col("domain")) != "")).select(
        domain_key(F.col("domain")).alias("domain_key"), "category"
    )
    counts = rows.groupBy("domain_key").agg(
        F.count(F.lit(1)).alias("leads"), F.count_if(is_pending(F.col("category"))).alias("pending")
    )
    order = [F.col("leads").desc(), F.col("domain_key").asc()]
    # limit(k) keeps a top-k per partition before one small merge, so the window sees at most k rows.
    top = counts.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(F.col("rank").cast("int"), "domain_key", "leads", "pending")


def unreachable_reasons(attempts: DataFrame, leads: DataFrame) -> DataFrame:
    down = resolve_probes(attempts).filter(F.col("website_status") == "unreachable")
    pend = (
        leads.filter(is_pending(F.col("category")) & F.col("domain").isNotNull())
        .groupBy("domain")
        .agg(F.count(F.lit(1)).alias("pending_rows"))
    )
    j = down.join(pend, "domain", "left")
    return j.groupBy("website_reason").agg(
        F.count(F.lit(1)).alias("domains"),
        F.coalesce(F.sum("pending_rows"), F.lit(0)).cast("bigint").alias("pending_rows"),
    )


def reply_outcome_counts(replies: DataFrame) -> DataFrame:
    res = resolve_replies(replies).select("request_id", "prompt_profile", "outcome", "domain")
    per_req = replies.groupBy("request_id").agg(F.countDistinct("reply_id").alias("n"))
    j = res.join(per_req, "request_id")
    return j.groupBy("prompt_profile", "outcome").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("n").cast("bigint").alias("attempts"),
        F.countDistinct("domain").alias("domains"),
    )


def model_latency_stats(replies: DataFrame) -> DataFrame:
    rows = replies.dropDuplicates(["reply_id"])
    return rows.groupBy("prompt_profile").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(F.col("error").isNotNull()).alias("error_calls"),
        F.count("latency_s").alias("timed_calls"),
        F.avg("latency_s").alias("avg_latency_s"),
        F.max("latency_s").alias("max_latency_s"),
        F.sum("latency_s").alias("total_latency_s"),
    )


def model_errors_by_hour(replies: DataFrame) -> DataFrame:
    rows = classify_attempts(replies.dropDuplicates(["reply_id"]))
    return rows.groupBy(
        F.date_trunc("hour", F.col("requested_at")).alias("window_start"), "attempt_class"
    ).agg(F.count(F.lit(1)).alias("attempts"))


def enrichment_backlog(leads: DataFrame, attempts: DataFrame, replies: DataFrame) -> DataFrame:
    pend = pending_domains(leads).select("domain", "pending_rows")
    crawled = attempts.select("domain").distinct().select("domain", F.lit(True).alias("has_crawl"))
    rr = request_results(resolve_replies(replies)).filter(F.col("is_latest"))
    req = rr.groupBy("domain").agg(F.lit(True).alias("has_request"), F.bool_and("failed").alias("all_failed"))
    j = pend.join(crawled, "domain", "left").join(req, "domain", "left")
    out = j.select(
        "domain",
        F.coalesce(F.col("has_crawl"), F.lit(False)).alias("has_crawl"),
        F.coalesce(F.col("has_request"), F.lit(False)).alias("has_request"),
        F.coalesce(F.col("all_failed"), F.lit(False)).alias("all_failed"),
        "pending_rows",
    )
    return out.filter(~F.col("has_crawl") | ~F.col("has_request") | F.col("all_failed"))


def enrichment_coverage_by_country(leads: DataFrame, attempts: DataFrame, replies: DataFrame) -> DataFrame:
    """Pending leads per country, and how many of them the stored crawl and replies cover.

    Leads are counted per country and domain before they meet the crawl, so that no join gets a domain's leads.
    """
    pending = is_pending(F.col("category"))
    rows = distinct_leads(leads).groupBy(country_key(F.col("country")).alias("country_key"), "domain").agg(
        F.count_if(pending).alias("p"), F.count_if(pending & has_domain(F.col("domain"))).alias("w")
    )
    probes = resolve_probes(attempts).select(
        "domain", F.lit(True).alias("crawled"), (F.col("website_status") == "reachable").alias("reachable")
    )
    answerable = (
        replies.filter(F.col("prompt_profile") == "standard").select("domain").distinct()
        .select("domain", F.lit(True).alias("answerable"))
    )
    j = rows.join(probes, "domain", "left").join(answerable, "domain", "left")
    covered = [F.sum(F.when(F.col(c), F.col("w")).otherwise(0)).alias(c) for c in ("crawled", "reachable", "answerable")]
    return j.groupBy("country_key").agg(F.sum("p").alias("pending"), F.sum("w").alias("with_domain"), *covered)


def stale_crawls(leads: DataFrame, attempts: DataFrame, max_age_days: int = STALE_AFTER_DAYS) -> DataFrame:
    ref = attempts.agg(F.max("fetched_at").alias("ref"))
    latest = latest_crawls(crawl_summaries(attempts)).select("domain", "started_at", "website_status")
    pend = pending_domains(leads).select("domain")
    one = F.lit(0).alias("k")
    j = pend.join(latest, "domain").select("*", one).join(F.broadcast(ref.select("ref", one)), "k")
    age_us = F.unix_micros(F.col("ref")) - F.unix_micros(F.col("started_at"))
    out = j.filter(F.col("started_at") < F.col("ref") - F.expr(f"INTERVAL {max_age_days} DAYS"))
    return out.select(
        "domain",
        F.col("started_at").alias("crawled_at"),
        F.floor(age_us / (86400 * 1_000_000)).cast("bigint").alias("age_days"),
        "website_status",
    )


def email_provider_agreement(leads: DataFrame, providers: DataFrame) -> DataFrame:
    classified = distinct_leads(leads).filter(~is_pending(F.col("category"))).select("lead_id")
    flags = flag_email_providers(leads, providers)
    j = flags.join(classified, "lead_id", "left_semi")
    return j.groupBy(F.col("is_listed_provider").alias("listed"), F.col("stated_provider").alias("stated")).agg(
        F.count(F.lit(1)).alias("leads")
    )


def approx_distinct_domains_by_country(leads: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    rows = distinct_leads(leads).select(
        country_key(F.col("country")).alias("country_key"), domain_key(F.col("domain")).alias("d")
    )
    countable = F.when(F.col("d") != "", F.col("d"))
    return rows.groupBy("country_key").agg(
        F.count(F.lit(1)).alias("leads"),
        F.approx_count_distinct(countable, rsd).alias("distinct_domains_est"),
    ).select("country_key", "leads", "distinct_domains_est")


def approx_latency_quantiles(replies: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    rows = replies.filter(F.col("latency_s").isNotNull()).dropDuplicates(["reply_id"])
    q = F.percentile_approx("latency_s", [0.5, 0.9, 0.99], accuracy)
    g = rows.groupBy("prompt_profile").agg(
        F.count(F.lit(1)).alias("n"), q.alias("q"), F.max("latency_s").alias("max_latency_s")
    )
    return g.select(
        "prompt_profile", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"), "max_latency_s",
    )


def approx_page_length_quantiles(attempts: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    is_html = F.coalesce(F.lower(F.col("content_type")).contains("text/html"), F.lit(False))
    pages = attempts.filter(F.col("html").isNotNull()).select("content_type", "html")
    j = pages.select(
        F.when(is_html, F.lit("html")).otherwise(F.lit("other")).alias("content_class"),
        F.length("html").alias("html_len"),
        F.length(html_to_text(F.col("html"))).alias("text_len"),
    )
    hq = F.percentile_approx("html_len", [0.5, 0.9], accuracy)
    tq = F.percentile_approx("text_len", [0.5, 0.9], accuracy)
    g = j.groupBy("content_class").agg(
        F.count(F.lit(1)).alias("pages"), hq.alias("hq"), tq.alias("tq"),
        F.count_if(F.col("text_len") > 4000).alias("over_4000"),
        F.count_if(F.col("text_len") > 3000).alias("over_3000"),
    )
    return g.select(
        "content_class", "pages",
        F.col("hq")[0].cast("bigint").alias("html_p50"), F.col("hq")[1].cast("bigint").alias("html_p90"),
        F.col("tq")[0].cast("bigint").alias("text_p50"), F.col("tq")[1].cast("bigint").alias("text_p90"),
        "over_4000", "over_3000",
    )


# Reference SQL (DuckDB, tables as views under their names) stating what the operators return.

LEADS_BY_COUNTRY_SQL = f"""
WITH l AS (SELECT DISTINCT lead_id, country, category FROM leads)
SELECT {_q.country_key()} AS country_key, count(*) AS leads,
       count(*) FILTER (WHERE {_q.pending()}) AS pending,
       count(*) FILTER (WHERE NOT {_q.pending()}) AS classified
FROM l GROUP BY 1
"""

LATE_LEADS_BY_DAY_SQL = """
WITH l AS (SELECT DISTINCT lead_id, signed_up_at, ingested_at FROM leads)
SELECT CAST(signed_up_at AS DATE) AS signup_date, count(*) AS leads,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(signed_up_at) > 86400000000) AS late_leads,
       max(epoch_us(ingested_at) - epoch_us(signed_up_at)) / 3600000000.0 AS max_lag_hours
FROM l GROUP BY 1
"""

DOMAIN_ANSWER_CONFLICTS_SQL = f"""
WITH l AS (SELECT DISTINCT lead_id, domain, category, company_size FROM leads
           WHERE NOT {_q.pending()} AND {_q.has_domain()})
SELECT lower({_q.strip('domain')}) AS domain_key, count(*) AS rows,
       count(DISTINCT coalesce(category, chr(0))) AS categories,
       count(DISTINCT coalesce(company_size, chr(0))) AS sizes
FROM l GROUP BY 1 HAVING categories > 1 OR sizes > 1
"""

TOP_DOMAINS_BY_LEADS_SQL = f"""
WITH l AS (SELECT DISTINCT lead_id, domain, category FROM leads),
k AS (SELECT {_q.domain_key()} AS domain_key, category,
             domain IS NOT NULL AND {_q.strip('domain')} <> '' AS keep FROM l),
c AS (SELECT domain_key, count(*) AS leads, count(*) FILTER (WHERE {_q.pending()}) AS pending
      FROM k WHERE keep GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY leads DESC, domain_key ASC) AS INTEGER) AS rank, domain_key, leads, pending
FROM c ORDER BY leads DESC, domain_key ASC LIMIT 20
"""

MODEL_LATENCY_STATS_SQL = """
WITH r AS (SELECT DISTINCT * FROM model_replies)
SELECT prompt_profile, count(*) AS calls, count(error) AS error_calls, count(latency_s) AS timed_calls,
       avg(latency_s) AS avg_latency_s, max(latency_s) AS max_latency_s, sum(latency_s) AS total_latency_s
FROM r GROUP BY prompt_profile
"""

EMAIL_PROVIDER_AGREEMENT_SQL = f"""
WITH l AS (SELECT DISTINCT lead_id, domain, category, email_provider FROM leads),
p AS (SELECT DISTINCT lower(provider_domain) AS k FROM email_providers)
SELECT p.k IS NOT NULL AS listed, l.email_provider AS stated, count(*) AS leads
FROM l LEFT JOIN p ON {_q.domain_key('l.domain')} = p.k
WHERE NOT {_q.pending('l.category')}
GROUP BY 1, 2
"""


def backlog_by_source_file(leads: DataFrame, providers: DataFrame) -> DataFrame:
    """Per upload file: leads, pending leads, pending leads with a usable domain, and leads on a
    listed e-mail service (which no site probe can classify), to see which uploads need work."""
    flags = flag_email_providers(leads, providers).select("lead_id", "is_listed_provider")
    rows = distinct_leads(leads).select(
        "lead_id", "source_file",
        is_pending(F.col("category")).alias("p"),
        (is_pending(F.col("category")) & has_domain(F.col("domain"))).alias("w"),
    ).join(flags, "lead_id")
    return rows.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("leads"),
        F.count_if(F.col("p")).alias("pending"),
        F.count_if(F.col("w")).alias("pending_with_domain"),
        F.count_if(F.col("is_listed_provider")).alias("on_mail_services"),
    )


BACKLOG_BY_SOURCE_FILE_SQL = f"""
WITH l AS (SELECT DISTINCT lead_id, source_file, domain, category FROM leads),
p AS (SELECT DISTINCT lower(provider_domain) AS k FROM email_providers)
SELECT source_file, count(*) AS leads,
       count(*) FILTER (WHERE {_q.pending()}) AS pending,
       count(*) FILTER (WHERE {_q.pending()} AND {_q.has_domain()}) AS pending_with_domain,
       count(*) FILTER (WHERE p.k IS NOT NULL) AS on_mail_services
FROM l LEFT JOIN p ON {_q.domain_key('l.domain')} = p.k
GROUP BY source_file
"""
