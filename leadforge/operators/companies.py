"""Operators over companies: all leads whose domains are spellings of one company domain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadforge.config import CATEGORIES, RESULT_COLUMNS, SIZES
from leadforge.functions import sql_text as _q
from leadforge.functions.values import category_ok, coerce_confidence, country_key, domain_key, is_pending, size_rank
from leadforge.operators.leads import distinct_leads
from leadforge.operators.results import LATEST_VALID_ANSWERS_SQL, with_broken_rules


def company_key(domain: Column) -> Column:
    """The comparable form of a company domain; null when it has no dot and so names no site."""
    key = domain_key(domain)
    return F.when(key.contains("."), key)


def newest_answer() -> Column:
    """Aggregate: the newest classified lead with its result columns; null when none is classified."""
    results = [coerce_confidence(F.col(c)).alias(c) if c == "confidence" else F.col(c) for c in RESULT_COLUMNS]
    return F.max(F.when(category_ok(F.col("category")), F.struct("ingested_at", "lead_id", *results)))


def reuse_known_answers(leads: DataFrame) -> DataFrame:
    """Answer pending leads from the newest classified lead of the same company.

    One row per lead. ``answered_by`` is the lead whose answer was taken; all others keep their values.
    """
    answers = (
        leads.where(category_ok(F.col("category")))
        .groupBy(company_key(F.col("domain")).alias("company"))
        .agg(newest_answer().alias("answer"))
        .where("company IS NOT NULL")
    )
    # Leads that need no answer look for their own number: it has no dot, so it is no company, and spreads evenly.
    wanted = F.when(is_pending(F.col("category")), company_key(F.col("domain")))
    rows = distinct_leads(leads.select("lead_id", "domain", *RESULT_COLUMNS)).withColumn(
        "company", F.coalesce(wanted, F.col("lead_id").cast("string"))
    )
    answered = F.col("answer").isNotNull()
    merged = [
        F.when(answered, F.col("answer")[c])
        .otherwise(coerce_confidence(F.col(c)) if c == "confidence" else F.col(c))
        .alias(c)
        for c in RESULT_COLUMNS
    ]
    return rows.join(answers, "company", "left").select("lead_id", "domain", *merged, F.col("answer.lead_id").alias("answered_by"))


def company_segments(leads: DataFrame, providers: DataFrame) -> DataFrame:
    """Companies and their leads per category and size, with a row per category and one for all.

    E-mail services are no companies. A null size or category marks a total.
    """
    companies = (
        leads.groupBy(company_key(F.col("domain")).alias("company"))
        .agg(newest_answer().alias("answer"), F.countDistinct("lead_id").alias("leads"))
        .where("company IS NOT NULL")
        .join(providers.select(F.lower("provider_domain").alias("company")), "company", "left_anti")
    )
    size = F.col("answer.company_size")
    parts = companies.groupBy(
        F.coalesce("answer.category", F.lit("Unknown")).alias("category"),
        F.when(size_rank(size).isNotNull(), size).otherwise(F.lit("Unknown")).alias("company_size"),
    ).agg(F.count("*").alias("companies"), F.sum("leads").alias("leads"))
    sums = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("companies", "leads")]
    by_category = parts.groupBy("category").agg(*sums)
    return parts.unionByName(by_category, allowMissingColumns=True).unionByName(parts.agg(*sums), allowMissingColumns=True)


def company_directory(leads: DataFrame, partner_leads: DataFrame, records: DataFrame, providers: DataFrame, results: DataFrame) -> DataFrame:
    """One row per company named by a lead, a partner's lead or a record of a loaded lead file.

    ``records`` are the loaded records with their domain and country. The answer is the newest
    one in the lead table, else the latest valid result; ``answered_from`` says which. E-mail
    services are no companies. Mentions are counted per country before they meet per company.
    """
    company = company_key(F.col("domain")).alias("company")
    known = F.when(category_ok(F.col("category")), F.struct("ingested_at", "lead_id", "category", "company_size"))
    one = F.lit(1).cast("long")
    mentions = (
        distinct_leads(leads).select(
            company, country_key(F.col("country")).alias("country"), one.alias("leads"), F.col("signed_up_at").alias("seen"), known.alias("known")
        )
        .unionByName(distinct_leads(partner_leads).select(company, one.alias("partner_leads"), F.col("received_at").alias("seen")), allowMissingColumns=True)
        .unionByName(records.select(company, country_key(F.col("country")).alias("country"), one.alias("file_records")), allowMissingColumns=True)
    )
    counts = ("leads", "partner_leads", "file_records")

    merged = [*(F.sum(F.coalesce(c, F.lit(0))).alias(c) for c in counts), F.min("seen").alias("seen"), F.max("known").alias("known")]
    votes = F.when(F.col("country").isNotNull(), F.struct(-(F.col("leads") + F.col("file_records")), "country"))
    companies = (
        mentions.where("company IS NOT NULL").groupBy("company", "country").agg(*merged)
        .groupBy("company").agg(*merged, F.min(votes)["country"].alias("country"))
        .join(providers.select(F.lower("provider_domain").alias("company")), "company", "left_anti")
    )
    valid = (
        with_broken_rules(results).where(F.size("broken_rules") == 0).groupBy(company)
        .agg(F.max(F.struct("batch_id", "written_at", "result_id", "category", "company_size")).alias("valid"))
        .where("company IS NOT NULL")
    )
    in_leads = F.col("known").isNotNull()
    return companies.join(valid, "company", "left").select(
        "company", *counts, F.col("seen").alias("first_seen"), "country",
        *(F.when(in_leads, F.col("known")[c]).otherwise(F.col("valid")[c]).alias(c) for c in ("category", "company_size")),
        F.when(in_leads, F.lit("leads")).when(F.col("valid").isNotNull(), F.lit("results")).alias("answered_from"),
    )


# Reference SQL (DuckDB, tables as views under their names) stating what the operators return.

_LABELS = ", ".join(f"'{c}'" for c in CATEGORIES)
_KEYED = f"""
keyed AS (
  SELECT DISTINCT lead_id, domain, ingested_at, category, company_size, email_provider, {_q.confidence()} AS confidence,
         other_industry_category, website, website_status, website_reason,
         CASE WHEN contains({_q.domain_key()}, '.') THEN {_q.domain_key()} END AS company
  FROM leads
),
known AS (
  SELECT * FROM keyed WHERE company IS NOT NULL AND category IN ({_LABELS})
  QUALIFY row_number() OVER (PARTITION BY company ORDER BY ingested_at DESC, lead_id DESC) = 1
)
"""

REUSE_KNOWN_ANSWERS_SQL = f"""
WITH {_KEYED}
SELECT l.lead_id, l.domain, {", ".join(f"CASE WHEN k.lead_id IS NULL THEN l.{c} ELSE k.{c} END AS {c}" for c in RESULT_COLUMNS)},
       k.lead_id AS answered_by
FROM keyed l LEFT JOIN known k ON k.company = l.company AND {_q.pending("l.category")}
"""

COMPANY_SEGMENTS_SQL = f"""
WITH {_KEYED},
companies AS (
  SELECT l.company, coalesce(any_value(k.category), 'Unknown') AS category, count(DISTINCT l.lead_id) AS leads,
         CASE WHEN any_value(k.company_size) IN ({", ".join(f"'{s}'" for s in SIZES)}) THEN any_value(k.company_size) ELSE 'Unknown' END AS company_size
  FROM keyed l LEFT JOIN known k USING (company)
  WHERE l.company IS NOT NULL AND l.company NOT IN (SELECT lower(provider_domain) FROM email_providers)
  GROUP BY l.company
)
SELECT category, company_size, count(*) AS companies, CAST(coalesce(sum(leads), 0) AS BIGINT) AS leads
FROM companies GROUP BY GROUPING SETS ((category, company_size), (category), ())
"""

# Needs ``file_records``: the loaded records of the lead files, with domain and country.
COMPANY_DIRECTORY_SQL = f"""
WITH {_KEYED},
mentions AS (
  SELECT DISTINCT 'l' AS source, lead_id, domain, signed_up_at AS seen, country FROM leads
  UNION ALL SELECT DISTINCT 'p', lead_id, domain, received_at, NULL FROM partner_leads
  UNION ALL SELECT 'f', NULL, domain, NULL, country FROM file_records
),
named AS (
  SELECT *, {_q.domain_key()} AS company, {_q.country_key()} AS place FROM mentions
  WHERE contains({_q.domain_key()}, '.') AND {_q.domain_key()} NOT IN (SELECT lower(provider_domain) FROM email_providers)
),
places AS (
  SELECT company, place FROM named WHERE place IS NOT NULL AND source <> 'p' GROUP BY company, place
  QUALIFY row_number() OVER (PARTITION BY company ORDER BY count(*) DESC, place) = 1
),
valid AS (
  SELECT {_q.domain_key()} AS company, a.category, a.company_size
  FROM ({LATEST_VALID_ANSWERS_SQL}) a JOIN (SELECT result_id, written_at FROM batch_results) USING (result_id)
  QUALIFY row_number() OVER (PARTITION BY {_q.domain_key()} ORDER BY batch_id DESC, written_at DESC, result_id DESC) = 1
)
SELECT n.company, count(*) FILTER (WHERE source = 'l') AS leads, count(*) FILTER (WHERE source = 'p') AS partner_leads,
       count(*) FILTER (WHERE source = 'f') AS file_records, min(seen) AS first_seen, any_value(p.place) AS country,
       any_value(CASE WHEN k.lead_id IS NULL THEN v.category ELSE k.category END) AS category,
       any_value(CASE WHEN k.lead_id IS NULL THEN v.company_size ELSE k.company_size END) AS company_size,
       any_value(CASE WHEN k.lead_id IS NOT NULL THEN 'leads' WHEN v.company IS NOT NULL THEN 'results' END) AS answered_from
FROM named n LEFT JOIN places p USING (company) LEFT JOIN known k USING (company) LEFT JOIN valid v USING (company)
GROUP BY n.company
"""
