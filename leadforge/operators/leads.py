"""Operators over the lead table: schema, selection of pending work, duplicates, providers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadforge.config import RESULT_COLUMNS, TEXT_RESULT_COLUMNS, URL_PREFIXES
from leadforge.functions import sql_text as _q
from leadforge.functions.values import coerce_confidence as coerce_confidence_col
from leadforge.functions.values import domain_key, has_domain, is_pending


def conform_schema(leads: DataFrame) -> DataFrame:
    """Give the lead table the fixed result schema.

    Missing result columns are added as "" (confidence 0), the seven text columns are
    cast to string with nulls kept, and confidence becomes a whole number. Column order
    is kept; added columns go to the end in result order.
    """
    if "domain" not in leads.columns:
        raise ValueError("the lead table has no 'domain' column")
    present = set(leads.columns)
    cols = []
    for name in leads.columns:
        if name == "confidence":
            cols.append(coerce_confidence_col(F.col(name)).alias(name))
        elif name in TEXT_RESULT_COLUMNS:
            cols.append(F.col(name).cast("string").alias(name))
        else:
            cols.append(F.col(name))
    for name in RESULT_COLUMNS:
        if name not in present:
            value = F.lit(0).cast("bigint") if name == "confidence" else F.lit("")
            cols.append(value.alias(name))
    return leads.select(*cols)


def coerce_confidence(leads: DataFrame) -> DataFrame:
    """Per distinct lead, the stored confidence text and its whole-number reading."""
    return leads.select(
        "lead_id",
        F.col("confidence").alias("confidence_raw"),
        coerce_confidence_col(F.col("confidence")).alias("confidence"),
    ).dropDuplicates(["lead_id"])


def pending_leads(leads: DataFrame) -> DataFrame:
    """Lead rows that still need classifying, repeated rows kept."""
    return leads.filter(is_pending(F.col("category"))).select("lead_id", "domain", "category")


def rows_with_domain(leads: DataFrame) -> DataFrame:
    """Lead rows with a usable domain (not null, not ""), as stored."""
    return leads.filter(has_domain(F.col("domain"))).select("lead_id", "domain")


def pending_with_domain(leads: DataFrame) -> DataFrame:
    """Pending lead rows that have a usable domain: the rows an enrichment run works on."""
    return leads.filter(is_pending(F.col("category")) & has_domain(F.col("domain")))


def pending_domains(leads: DataFrame) -> DataFrame:
    """Distinct pending domains (exact strings) with their pending row and lead counts.

    The partial aggregation before the shuffle folds a hot domain's rows on each
    executor, so a domain holding a large share of the leads costs no skewed task.
    """
    return (
        pending_with_domain(leads)
        .groupBy("domain")
        .agg(
            F.count(F.lit(1)).alias("pending_rows"),
            F.countDistinct("lead_id").alias("distinct_leads"),
        )
    )


def dedupe_leads(leads: DataFrame) -> DataFrame:
    """One row per lead_id, with the number of stored copies."""
    others = [c for c in leads.columns if c != "lead_id"]
    return leads.groupBy("lead_id").agg(
        *[F.first(c).alias(c) for c in others], F.count(F.lit(1)).alias("copies")
    ).select("lead_id", *others, "copies")


def distinct_leads(leads: DataFrame) -> DataFrame:
    """Drop the copies of twice-loaded rows (copies are identical)."""
    return leads.dropDuplicates(["lead_id"])


def candidate_urls(domains: DataFrame) -> DataFrame:
    """The four URLs to try per domain, ranked in the order they must be tried."""
    urls = F.array(*[F.concat(F.lit(p), F.col("domain")) for p in URL_PREFIXES])
    return domains.select("domain", F.posexplode(urls).alias("pos", "url")).select(
        "domain", (F.col("pos") + 1).cast("int").alias("rank"), "url"
    )


def flag_email_providers(leads: DataFrame, providers: DataFrame) -> DataFrame:
    """Mark leads whose domain is a listed e-mail service.

    The provider list is a small reference table; the planner broadcasts it when its
    scan is below the broadcast threshold and falls back to a shuffle join otherwise.
    """
    listed = providers.select(
        F.lower(F.col("provider_domain")).alias("key"), "provider_kind"
    ).groupBy("key").agg(F.min("provider_kind").alias("provider_kind"))
    rows = distinct_leads(leads).select(
        "lead_id", "domain", F.col("email_provider").alias("stated_provider"),
        domain_key(F.col("domain")).alias("key"),
    )
    return rows.join(listed, "key", "left").select(
        "lead_id",
        "domain",
        F.col("provider_kind").isNotNull().alias("is_listed_provider"),
        "provider_kind",
        "stated_provider",
    )


def provider_flag_disagreements(sources: dict[str, DataFrame], providers: DataFrame) -> DataFrame:
    """Leads of all ``sources`` whose stated ``email_provider`` contradicts the list of e-mail services.

    ``sources`` names the lead tables. Only a plain Yes or No can contradict the list.
    """
    stated = None
    for name, leads in sources.items():
        rows = leads.where(F.col("email_provider").isin("Yes", "No")).select(
            F.lit(name).alias("source"), "lead_id", "domain", F.col("email_provider").alias("stated"),
            domain_key(F.col("domain")).alias("key"),
        )
        stated = rows if stated is None else stated.unionByName(rows)
    services = providers.select(F.lower("provider_domain").alias("key"), F.lit(True).alias("listed")).distinct()
    return (
        stated.join(services, "key", "left")
        .select("source", "lead_id", "domain", F.coalesce("listed", F.lit(False)).alias("listed"), "stated")
        .where(F.col("listed") != (F.col("stated") == "Yes"))
        .dropDuplicates(["source", "lead_id"])
    )


# Reference SQL (DuckDB, tables as views under their names) stating what the operators return.
CONFORM_SCHEMA_SQL = f"""
SELECT lead_id, source_file, country, domain, category, company_size, email_provider,
       {_q.confidence()} AS confidence, other_industry_category, website, website_status,
       website_reason, signed_up_at, ingested_at
FROM leads
"""

COERCE_CONFIDENCE_SQL = f"""
SELECT DISTINCT lead_id, confidence AS confidence_raw, {_q.confidence()} AS confidence FROM leads
"""

PENDING_LEADS_SQL = f"SELECT lead_id, domain, category FROM leads WHERE {_q.pending()}"

ROWS_WITH_DOMAIN_SQL = f"SELECT lead_id, domain FROM leads WHERE {_q.has_domain()}"

PENDING_DOMAINS_SQL = f"""
SELECT domain, count(*) AS pending_rows, count(DISTINCT lead_id) AS distinct_leads
FROM leads WHERE {_q.pending()} AND {_q.has_domain()} GROUP BY domain
"""

DEDUPE_LEADS_SQL = """
SELECT lead_id, any_value(source_file) AS source_file, any_value(country) AS country,
       any_value(domain) AS domain, any_value(category) AS category,
       any_value(company_size) AS company_size, any_value(email_provider) AS email_provider,
       any_value(confidence) AS confidence, any_value(other_industry_category) AS other_industry_category,
       any_value(website) AS website, any_value(website_status) AS website_status,
       any_value(website_reason) AS website_reason, any_value(signed_up_at) AS signed_up_at,
       any_value(ingested_at) AS ingested_at, count(*) AS copies
FROM leads GROUP BY lead_id
"""

FLAG_EMAIL_PROVIDERS_SQL = f"""
WITH l AS (SELECT DISTINCT lead_id, domain, email_provider FROM leads),
     p AS (SELECT lower(provider_domain) AS k, min(provider_kind) AS provider_kind FROM email_providers GROUP BY 1)
SELECT lead_id, domain, p.k IS NOT NULL AS is_listed_provider, p.provider_kind,
       email_provider AS stated_provider
FROM l LEFT JOIN p ON {_q.domain_key('l.domain')} = p.k
"""

CANDIDATE_URLS_SQL = f"""
WITH d AS (SELECT DISTINCT domain FROM leads WHERE {_q.pending()} AND {_q.has_domain()})
SELECT domain, 1 AS rank, 'https://' || domain AS url FROM d
UNION ALL SELECT domain, 2, 'http://' || domain FROM d
UNION ALL SELECT domain, 3, 'https://www.' || domain FROM d
UNION ALL SELECT domain, 4, 'http://www.' || domain FROM d
"""

PROVIDER_FLAG_DISAGREEMENTS_SQL = f"""
WITH stated AS (
  SELECT 'leads' AS source, lead_id, domain, email_provider AS stated FROM leads
  UNION SELECT 'partner_leads', lead_id, domain, email_provider FROM partner_leads
),
flagged AS (
  SELECT source, lead_id, domain,
         coalesce({_q.domain_key()} IN (SELECT lower(provider_domain) FROM email_providers), false) AS listed, stated
  FROM stated
)
SELECT * FROM flagged WHERE (listed AND stated = 'No') OR (NOT listed AND stated = 'Yes')
"""
