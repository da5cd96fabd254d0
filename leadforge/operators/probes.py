"""Site probing over a crawl table: attempt classification, per-crawl and per-domain probe results,
visible text, snippets and the text-based rules.

A crawl is one sequence of up to four URL attempts for one domain. The decision for a
crawl is the first attempt (by rank, then attempt_id) that got any HTTP response; with
none, the crawl is unreachable and its last attempt's error is the reason. A domain's
probe is the decision of its latest crawl. Both steps are aggregations (``min``/``max``
over structs), which combine map-side, so a domain crawled once per lead costs no
skewed task and no window over a hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadforge.config import NO_CRAWL_REASON, NO_CRAWL_STATUS
from leadforge.functions import sql_text as _q
from leadforge.functions.text import html_to_text
from leadforge.functions.values import size_from_text
from leadforge.operators.joins import join_answers

GRADE_LOW = 200
GRADE_HIGH = 1500


def response_status(status_code: Column, content_type: Column) -> Column:
    """'reachable' for a status below 400 whose Content-Type contains 'text/html' (case-sensitive)."""
    ok = (status_code < 400) & F.coalesce(content_type.contains("text/html"), F.lit(False))
    return F.when(ok, F.lit("reachable")).otherwise(F.lit("unreachable"))


def error_reason(error_kind: Column, error_message: Column) -> Column:
    """Reason text for an attempt with no response: the label of its error kind, else the message."""
    return (
        F.when(error_kind == "timeout", F.lit("Timeout"))
        .when(error_kind == "ssl", F.lit("SSL Error"))
        .when(error_kind == "connection", F.lit("Connection Error"))
        .otherwise(error_message)
    )


def classify_responses(attempts: DataFrame) -> DataFrame:
    """Reachability and reason for each attempt that got an HTTP response."""
    return attempts.filter(F.col("status_code").isNotNull()).select(
        "attempt_id",
        response_status(F.col("status_code"), F.col("content_type")).alias("website_status"),
        F.col("status_code").cast("string").alias("website_reason"),
    )


def classify_fetch_errors(attempts: DataFrame) -> DataFrame:
    """Reason text for each attempt that got no response."""
    return attempts.filter(F.col("status_code").isNull()).select(
        "attempt_id", error_reason(F.col("error_kind"), F.col("error_message")).alias("reason")
    )


def crawl_summaries(attempts: DataFrame) -> DataFrame:
    """One row per crawl: domain, start time, status, reason and the deciding attempt."""
    resp = [F.col("rank"), F.col("attempt_id"), F.col("status_code"), F.col("content_type")]
    first_response = F.min(
        F.when(F.col("status_code").isNotNull(), F.struct(*resp))
    ).alias("first_response")
    last_attempt = F.max(
        F.struct("rank", "attempt_id", "error_kind", "error_message")
    ).alias("last_attempt")
    summary = attempts.groupBy("crawl_id", "domain").agg(
        F.min("fetched_at").alias("started_at"), first_response, last_attempt
    )
    fr = F.col("first_response")
    la = F.col("last_attempt")
    responded = fr.isNotNull()
    return summary.select(
        "crawl_id",
        "domain",
        "started_at",
        F.when(responded, response_status(fr.status_code, fr.content_type))
        .otherwise(F.lit("unreachable"))
        .alias("website_status"),
        F.when(responded, fr.status_code.cast("string"))
        .otherwise(error_reason(la.error_kind, la.error_message))
        .alias("website_reason"),
        fr["rank"].cast("int").alias("decided_rank"),
        fr.attempt_id.alias("decided_attempt_id"),
    )


def latest_crawls(summaries: DataFrame) -> DataFrame:
    """Per domain, the crawl with the greatest start time, ties by greater crawl_id."""
    rest = [c for c in summaries.columns if c not in ("domain", "started_at", "crawl_id")]
    latest = summaries.groupBy("domain").agg(
        F.max(F.struct("started_at", "crawl_id", *rest)).alias("c")
    )
    return latest.select("domain", *[F.col("c")[n].alias(n) for n in ["crawl_id", "started_at", *rest]])


def resolve_probes(attempts: DataFrame) -> DataFrame:
    """One probe result per domain from its latest crawl."""
    return latest_crawls(crawl_summaries(attempts)).select(
        "domain", "crawl_id", "website_status", "website_reason", "decided_rank"
    )


def probe_texts(attempts: DataFrame) -> DataFrame:
    """Per domain, its probe result and the visible text of the deciding page (null when unreachable)."""
    # Decided on narrow columns; only the deciding attempts' pages are then fetched, by their unique id,
    # so a domain with many crawls is spread over all tasks. Crawls without a response get a key of their own.
    page = F.coalesce("decided_attempt_id", -F.col("crawl_id"))
    probes = latest_crawls(crawl_summaries(attempts)).withColumn("page_id", page)
    pages = attempts.where("status_code is not null and html is not null").select(F.col("attempt_id").alias("page_id"), "html")
    probes = probes.join(pages, "page_id", "left")
    # The condition stands inside, since Spark works out an expression again each time it is repeated in a branch.
    text = html_to_text(F.when(F.col("website_status") == "reachable", F.col("html")))
    return probes.select(
        "domain", "crawl_id", "started_at", "website_status", "website_reason",
        "decided_rank", "decided_attempt_id", text.alias("site_text"),
    )


def extract_text(attempts: DataFrame) -> DataFrame:
    """Visible text of every stored page."""
    pages = attempts.filter(F.col("html").isNotNull()).select("attempt_id", "html")
    return pages.select("attempt_id", html_to_text(F.col("html")).alias("site_text"))


def snippets(texts: DataFrame) -> DataFrame:
    """Add the 4000- and 3000-character snippets and the uncut text length to probe texts."""
    reachable = F.col("website_status") == "reachable"
    text = F.coalesce(F.col("site_text"), F.lit(""))
    return texts.select(
        "*",
        F.when(reachable, F.substring(text, 1, 4000)).otherwise(F.lit("")).alias("snippet_4000"),
        F.when(reachable, F.substring(text, 1, 3000)).otherwise(F.lit("")).alias("snippet_3000"),
        F.when(reachable, F.length(text)).otherwise(F.lit(0)).cast("bigint").alias("text_length"),
    )


def site_snippets(attempts: DataFrame) -> DataFrame:
    """The text sent to the model per domain, cut to each profile's limit; "" when unreachable."""
    return snippets(probe_texts(attempts)).select("domain", "snippet_4000", "snippet_3000", "text_length")


def size_from_site_text(snips: DataFrame) -> DataFrame:
    """Keyword size rule applied to both snippet lengths."""
    return snips.select(
        "domain",
        size_from_text(F.col("snippet_3000")).alias("size_3000"),
        size_from_text(F.col("snippet_4000")).alias("size_4000"),
    )


def grade_websites(snips: DataFrame, low: int = GRADE_LOW, high: int = GRADE_HIGH) -> DataFrame:
    """Grade each probed site by reachability and the amount of visible text.

    ``snips`` needs website_status and text_length (as from ``snippets``).
    """
    n = F.col("text_length")
    grade = (
        F.when(F.col("website_status") != "reachable", F.lit("unreachable"))
        .when(n < low, F.lit("no_info"))
        .when(n < high, F.lit("little_info"))
        .otherwise(F.lit("much_info"))
    )
    return snips.select("domain", "text_length", grade.alias("website_grade"))


def fetch_sites(domains: DataFrame, attempts: DataFrame) -> DataFrame:
    """The fetch step over a stored crawl.

    For each domain, the attempts of its latest crawl in rank order up to and including
    the first response. A domain with no crawl gets one connection-error attempt.
    """
    latest = latest_crawls(crawl_summaries(attempts)).select(
        "domain", "crawl_id", "decided_rank", "decided_attempt_id"
    )
    return attempts_until_decision(domains.select("domain").distinct().join(latest, "domain", "left"), attempts)


def attempts_until_decision(decisions: DataFrame, attempts: DataFrame) -> DataFrame:
    """Attempts of each domain's chosen crawl up to its deciding attempt.

    ``decisions`` holds domain, crawl_id, decided_rank and decided_attempt_id, with a null
    crawl_id for a domain that has no crawl; that domain gets one connection-error row.
    """
    crawled = decisions.filter(F.col("crawl_id").isNotNull()).select(
        "crawl_id", "decided_rank", "decided_attempt_id"
    )
    kept = attempts.join(crawled, "crawl_id").filter(
        F.col("decided_rank").isNull()
        | (F.col("rank") < F.col("decided_rank"))
        | ((F.col("rank") == F.col("decided_rank")) & (F.col("attempt_id") <= F.col("decided_attempt_id")))
    )
    cols = ["domain", "rank", "url", "status_code", "content_type", "error_kind", "error_message"]
    missing = decisions.filter(F.col("crawl_id").isNull()).select(
        "domain",
        F.lit(1).cast("int").alias("rank"),
        F.concat(F.lit("https://"), F.col("domain")).alias("url"),
        F.lit(None).cast("int").alias("status_code"),
        F.lit(None).cast("string").alias("content_type"),
        F.lit("connection").alias("error_kind"),
        F.lit("no stored response").alias("error_message"),
    )
    return kept.select(*cols, "attempt_id").unionByName(missing.withColumn("attempt_id", F.lit(None).cast("bigint")))


def with_probe_defaults(df: DataFrame) -> DataFrame:
    """Fill the probe of a domain absent from the crawl: unreachable, connection error."""
    absent = F.col("website_status").isNull()
    return df.withColumn(
        "website_reason", F.when(absent, F.lit(NO_CRAWL_REASON)).otherwise(F.col("website_reason"))
    ).withColumn("website_status", F.coalesce(F.col("website_status"), F.lit(NO_CRAWL_STATUS)))


def recrawl_changes(attempts: DataFrame) -> DataFrame:
    """Domains whose last two crawls differ in probe status or reason."""
    s = crawl_summaries(attempts)
    ordered = s.select(
        "domain", F.struct("started_at", "crawl_id", "website_status", "website_reason").alias("c")
    )
    # The two greatest crawls per domain through a bounded top-2 aggregate: max, then max below it.
    last = ordered.groupBy("domain").agg(F.max("c").alias("last"), F.count(F.lit(1)).alias("n"))
    prev = (
        join_answers(ordered, last.filter(F.col("n") >= 2))
        .filter(F.col("c") < F.col("last"))
        .groupBy("domain")
        .agg(F.max("c").alias("prev"), F.first("last").alias("last"))
    )
    changed = (prev.prev.website_status != prev["last"].website_status) | ~(
        prev.prev.website_reason.eqNullSafe(prev["last"].website_reason)
    )
    return prev.filter(changed).select(
        "domain",
        F.col("prev.crawl_id").alias("prev_crawl_id"),
        F.col("prev.website_status").alias("prev_status"),
        F.col("prev.website_reason").alias("prev_reason"),
        F.col("last.crawl_id").alias("last_crawl_id"),
        F.col("last.website_status").alias("last_status"),
        F.col("last.website_reason").alias("last_reason"),
    )


# Reference SQL (DuckDB, tables as views under their names) stating what the operators return.

CLASSIFY_RESPONSES_SQL = """
SELECT attempt_id,
       CASE WHEN status_code < 400 AND coalesce(contains(content_type, 'text/html'), false)
            THEN 'reachable' ELSE 'unreachable' END AS website_status,
       CAST(status_code AS VARCHAR) AS website_reason
FROM fetch_attempts WHERE status_code IS NOT NULL
"""

CLASSIFY_FETCH_ERRORS_SQL = """
SELECT attempt_id,
       CASE error_kind WHEN 'timeout' THEN 'Timeout' WHEN 'ssl' THEN 'SSL Error'
            WHEN 'connection' THEN 'Connection Error' ELSE error_message END AS reason
FROM fetch_attempts WHERE status_code IS NULL
"""

# Per crawl: its start, first responding attempt and last attempt; then the latest crawl per domain.
_CRAWLS_SQL = """
crawl_start AS (
  SELECT crawl_id, domain, min(fetched_at) AS started_at FROM fetch_attempts GROUP BY crawl_id, domain
),
ordered AS (
  SELECT a.*,
         row_number() OVER (PARTITION BY crawl_id ORDER BY status_code IS NULL, rank, attempt_id) AS rn_resp,
         row_number() OVER (PARTITION BY crawl_id ORDER BY rank DESC, attempt_id DESC) AS rn_last
  FROM fetch_attempts a
),
crawl AS (
  SELECT s.crawl_id, s.domain, s.started_at,
         CASE WHEN f.status_code IS NOT NULL THEN
              CASE WHEN f.status_code < 400 AND coalesce(contains(f.content_type, 'text/html'), false)
                   THEN 'reachable' ELSE 'unreachable' END
              ELSE 'unreachable' END AS website_status,
         CASE WHEN f.status_code IS NOT NULL THEN CAST(f.status_code AS VARCHAR)
              ELSE CASE l.error_kind WHEN 'timeout' THEN 'Timeout' WHEN 'ssl' THEN 'SSL Error'
                   WHEN 'connection' THEN 'Connection Error' ELSE l.error_message END END AS website_reason,
         CASE WHEN f.status_code IS NOT NULL THEN f.rank END AS decided_rank,
         CASE WHEN f.status_code IS NOT NULL THEN f.attempt_id END AS decided_attempt_id
  FROM crawl_start s
  JOIN ordered f ON f.crawl_id = s.crawl_id AND f.rn_resp = 1
  JOIN ordered l ON l.crawl_id = s.crawl_id AND l.rn_last = 1
),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY domain ORDER BY started_at DESC, crawl_id DESC) AS rn FROM crawl
  ) WHERE rn = 1
)
"""

RESOLVE_PROBES_SQL = f"""
WITH {_CRAWLS_SQL}
SELECT domain, crawl_id, website_status, website_reason, CAST(decided_rank AS INTEGER) AS decided_rank
FROM latest
"""

RECRAWL_CHANGES_SQL = f"""
WITH {_CRAWLS_SQL},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY domain ORDER BY started_at DESC, crawl_id DESC) AS k FROM crawl
)
SELECT l.domain, p.crawl_id AS prev_crawl_id, p.website_status AS prev_status,
       p.website_reason AS prev_reason, l.crawl_id AS last_crawl_id,
       l.website_status AS last_status, l.website_reason AS last_reason
FROM ranked l JOIN ranked p ON p.domain = l.domain AND l.k = 1 AND p.k = 2
WHERE l.website_status <> p.website_status OR l.website_reason IS DISTINCT FROM p.website_reason
"""

_PENDING_DOMAINS = (
    f"pend AS (SELECT domain, count(*) AS pending_rows FROM leads "
    f"WHERE {_q.pending()} AND {_q.has_domain()} GROUP BY domain)"
)
_PENDING_ROWS = (
    f"pend_rows AS (SELECT domain, count(*) AS pending_rows FROM leads "
    f"WHERE {_q.pending()} AND domain IS NOT NULL GROUP BY domain)"
)

FETCH_SITES_SQL = f"""
WITH {_CRAWLS_SQL}, {_PENDING_DOMAINS}
SELECT a.domain, a.rank, a.url, a.status_code, a.content_type, a.error_kind, a.error_message
FROM pend JOIN latest c ON c.domain = pend.domain
JOIN fetch_attempts a ON a.crawl_id = c.crawl_id
WHERE c.decided_rank IS NULL OR a.rank < c.decided_rank
   OR (a.rank = c.decided_rank AND a.attempt_id <= c.decided_attempt_id)
UNION ALL
SELECT pend.domain, 1, 'https://' || pend.domain, NULL, NULL, 'connection', 'no stored response'
FROM pend WHERE pend.domain NOT IN (SELECT domain FROM fetch_attempts)
"""

UNREACHABLE_REASONS_SQL = f"""
WITH {_CRAWLS_SQL}, {_PENDING_ROWS}
SELECT website_reason, count(*) AS domains, CAST(coalesce(sum(pending_rows), 0) AS BIGINT) AS pending_rows
FROM latest LEFT JOIN pend_rows USING (domain)
WHERE website_status = 'unreachable'
GROUP BY website_reason
"""

STALE_CRAWLS_SQL = f"""
WITH {_CRAWLS_SQL}, {_PENDING_DOMAINS},
ref AS (SELECT max(fetched_at) AS ref FROM fetch_attempts)
SELECT l.domain, l.started_at AS crawled_at,
       CAST(floor((epoch_us(ref.ref) - epoch_us(l.started_at)) / 86400000000.0) AS BIGINT) AS age_days,
       l.website_status
FROM latest l JOIN pend USING (domain), ref
WHERE l.started_at < ref.ref - INTERVAL 60 DAY
"""
