"""Model replies: resolving request sequences, strict parsing, field projection, failure rows
and prompt rendering.

A request is one sequence of up to three attempts for one domain and prompt profile.
Its first successful or fatal attempt decides it; quota, disabled and empty attempts
are retried, and three of them exhaust the request. The per-request decision is a
``min`` over structs in attempt order, and the latest request per domain and profile
is a ``max`` joined back on the unique request_id, so a hot domain never lands in one
window partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadforge.config import (
    CATEGORIES,
    NO_CRAWL_REASON,
    NO_CRAWL_STATUS,
    PROFILES,
    REPLY_FIELD_DEFAULTS,
    REQUIRED_REPLY_KEYS,
    SIZES,
    UNKNOWN_SIZES,
    WEBSITE_MEANINGS,
    Profile,
)
from leadforge.functions import replies as R
from leadforge.functions import sql_text as _q
from leadforge.functions.text import strip_ws

MAX_ATTEMPTS = 3


def strip_fences(replies: DataFrame) -> DataFrame:
    """Stripped reply text per distinct reply_id with a reply."""
    return (
        replies.filter(F.col("reply").isNotNull())
        .select("reply_id", R.strip_fences(F.col("reply")).alias("stripped"))
        .dropDuplicates(["reply_id"])
    )


def extract_json(replies: DataFrame) -> DataFrame:
    """JSON candidate span of each fence-stripped reply."""
    return strip_fences(replies).select("reply_id", R.extract_json(F.col("stripped")).alias("json_text"))


def classify_attempts(replies: DataFrame) -> DataFrame:
    """Every attempt row with its stripped text, JSON span and attempt class."""
    stripped = R.strip_fences(F.col("reply"))
    return replies.withColumn("stripped", stripped).withColumn(
        "json_text", R.extract_json(F.col("stripped"))
    ).withColumn(
        "attempt_class",
        R.attempt_class(F.col("error"), F.col("reply"), F.col("stripped"), F.col("json_text")),
    )


def resolve_replies(replies: DataFrame, calls: bool = False) -> DataFrame:
    """One decision per request_id, with the latest request per domain and profile marked.

    Copies of a reply row change no ``min`` or ``max``, so no de-duplication pass is needed.
    With ``calls``, that column lists the request's distinct attempts and their seconds.
    """
    attempts = [F.collect_set(F.struct("reply_id", "latency_s")).alias("calls")] if calls else []
    a = classify_attempts(replies)
    in_budget = F.col("attempt").between(1, MAX_ATTEMPTS)
    decisive = in_budget & F.col("attempt_class").isin(*R.DECISIVE_CLASSES)
    requests = a.groupBy("request_id").agg(
        F.min("domain").alias("domain"),
        F.min("prompt_profile").alias("prompt_profile"),
        F.min("requested_at").alias("started_at"),
        F.min(
            F.when(decisive, F.struct("attempt", "reply_id", "attempt_class", "json_text"))
        ).alias("d"),
        *attempts,
    )
    latest = requests.groupBy("domain", "prompt_profile").agg(
        F.max(F.struct("started_at", "request_id")).request_id.alias("request_id")
    ).select("request_id", F.lit(True).alias("is_latest"))
    d = F.col("d")
    success = d.attempt_class == "success"
    return requests.join(latest, "request_id", "left").select(
        "request_id",
        "domain",
        "prompt_profile",
        F.coalesce(d.attempt_class, F.lit("exhausted")).alias("outcome"),
        d.attempt.cast("int").alias("decided_attempt"),
        F.when(success, d.json_text).alias("json_text"),
        F.coalesce(F.col("is_latest"), F.lit(False)).alias("is_latest"),
        "started_at",
        *(["calls"] if calls else []),
    )


def parse_replies(resolved: DataFrame) -> DataFrame:
    """Strict JSON check of each successful request's span, with its sorted distinct keys."""
    ok = resolved.filter(F.col("outcome") == "success")
    valid = R.strict_json_object(F.col("json_text"))
    keys = F.array_sort(F.array_distinct(F.json_object_keys(F.col("json_text"))))
    return ok.select(
        "request_id", "domain", "prompt_profile", "json_text", "is_latest",
        valid.alias("is_valid"),
    ).withColumn("keys", F.when(F.col("is_valid"), keys))


def project_fields(parsed: DataFrame) -> DataFrame:
    """The six result fields of each parsed reply, with defaults for absent keys.

    An invalid span reads as an empty object (``failed_bulk`` marks it for the bulk
    profile, where it fails). A confidence with no strict whole-number reading makes
    the status 'failed'.
    """
    obj = F.when(F.col("is_valid"), F.try_parse_json(F.col("json_text"))).otherwise(
        F.parse_json(F.lit("{}"))
    )
    df = parsed.withColumn("obj", obj)
    cols = []
    for name, default in REPLY_FIELD_DEFAULTS:
        v = F.try_variant_get(F.col("obj"), f"$.{name}", "variant")
        cols.append(F.when(v.isNull(), F.lit(default)).otherwise(R.variant_text(v)).alias(name))
    vc = F.try_variant_get(F.col("obj"), "$.confidence", "variant")
    conf = F.when(vc.isNull(), F.lit(0).cast("bigint")).otherwise(R.variant_confidence(vc))
    df = df.select(
        "request_id", "domain", "prompt_profile", "is_latest", "is_valid", *cols, conf.alias("confidence")
    )
    return df.select(
        "request_id",
        "domain",
        "prompt_profile",
        "is_latest",
        "is_valid",
        F.when(F.col("confidence").isNull(), F.lit("failed")).otherwise(F.lit("ok")).alias("status"),
        (~F.col("is_valid")).alias("failed_bulk"),
        "category",
        "company_size",
        "email_provider",
        "confidence",
        "other_industry_category",
        "website",
    )


def _profile_failure_size():
    out = None
    for p in PROFILES.values():
        cond = F.col("prompt_profile") == p.name
        out = F.when(cond, F.lit(p.failure_size)) if out is None else out.when(cond, F.lit(p.failure_size))
    return out.otherwise(F.lit("Unknown"))


def request_results(resolved: DataFrame) -> DataFrame:
    """Per request: the projected fields joined to its decision, with ``failed`` and ``outcome``.

    ``failed`` follows the request's own profile: fatal or exhausted, a failed
    confidence, or, where the profile says so, invalid JSON. ``outcome`` is 'failed',
    'invalid_json' or 'ok'.
    """
    fields = project_fields(parse_replies(resolved)).drop("domain", "prompt_profile", "is_latest")
    df = resolved.join(fields, "request_id", "left")
    strict = F.lit(False)
    for p in PROFILES.values():
        if p.invalid_json_fails:
            strict = strict | (F.col("prompt_profile") == p.name)
    failed = (
        (F.col("outcome") != "success")
        | (F.col("status") == "failed")
        | (strict & F.coalesce(F.col("failed_bulk"), F.lit(False)))
    )
    outcome = (
        F.when(F.col("outcome") != "success", F.lit("failed"))
        .when(~F.col("is_valid"), F.lit("invalid_json"))
        .when(F.col("status") == "failed", F.lit("failed"))
        .otherwise(F.lit("ok"))
    )
    return df.withColumn("failed", failed).withColumn("result_outcome", outcome)


def failed_fields(profile: Profile) -> list[Column]:
    """The six answered fields of a domain without a usable answer."""
    values = {**dict.fromkeys(("category", "email_provider", "website"), "Unknown"), "company_size": profile.failure_size, "other_industry_category": "N/A"}
    return [*(F.lit(v).alias(c) for c, v in values.items()), F.lit(0).cast("bigint").alias("confidence")]


def failure_defaults(resolved: DataFrame, probes: DataFrame) -> DataFrame:
    """The failure row of each latest request that yields no usable answer, with its site probe."""
    failed = request_results(resolved).filter(F.col("is_latest") & F.col("failed"))
    rows = failed.select(
        "request_id",
        "domain",
        "prompt_profile",
        F.lit("Unknown").alias("category"),
        _profile_failure_size().alias("company_size"),
        F.lit("Unknown").alias("email_provider"),
        F.lit(0).cast("bigint").alias("confidence"),
        F.lit("N/A").alias("other_industry_category"),
        F.lit("Unknown").alias("website"),
    )
    p = probes.select("domain", "website_status", "website_reason")
    joined = rows.join(p, "domain", "left")
    absent = F.col("website_status").isNull()
    return joined.select(
        "request_id", "domain", "prompt_profile", "category", "company_size", "email_provider",
        "confidence", "other_industry_category", "website",
        F.coalesce(F.col("website_status"), F.lit(NO_CRAWL_STATUS)).alias("website_status"),
        F.when(absent, F.lit(NO_CRAWL_REASON)).otherwise(F.col("website_reason")).alias("website_reason"),
    )


def domain_results(resolved: DataFrame, profile: Profile, sizes: DataFrame | None = None) -> DataFrame:
    """Per domain, the six answered fields of its latest request under ``profile``.

    Failed requests get the profile's failure row. The bulk profile replaces an
    unknown size by the keyword rule on the domain's 3000-character snippet
    (``sizes``: domain, size_3000); a JSON null size stays null.
    """
    rr = request_results(
        resolved.filter(F.col("is_latest") & (F.col("prompt_profile") == profile.name))
    )
    failed = F.col("failed")
    fields = {}
    for name, _ in REPLY_FIELD_DEFAULTS:
        fields[name] = F.when(failed, F.lit("Unknown")).otherwise(F.col(name))
    fields["other_industry_category"] = F.when(failed, F.lit("N/A")).otherwise(
        F.col("other_industry_category")
    )
    fields["company_size"] = F.when(failed, F.lit(profile.failure_size)).otherwise(F.col("company_size"))
    conf = F.when(failed, F.lit(0).cast("bigint")).otherwise(F.col("confidence"))
    out = rr.select(
        "domain",
        *[fields[n].alias(n) for n in ("category", "company_size", "email_provider")],
        conf.alias("confidence"),
        fields["other_industry_category"].alias("other_industry_category"),
        fields["website"].alias("website"),
        "failed",
        F.col("result_outcome").alias("outcome"),
    )
    if profile.keyword_size_fallback:
        if sizes is None:
            raise ValueError("the keyword size fallback needs the per-domain keyword sizes")
        out = out.join(sizes.select("domain", "size_3000"), "domain", "left")
        unknown = ~F.col("failed") & F.col("company_size").isin(*UNKNOWN_SIZES)
        out = out.withColumn(
            "company_size",
            F.when(unknown, F.coalesce(F.col("size_3000"), F.lit("5 to 20"))).otherwise(F.col("company_size")),
        ).drop("size_3000")
    return out


def reply_contract(parsed: DataFrame) -> DataFrame:
    """For valid replies: which required keys are missing, and whether the reply names its domain."""
    valid = parsed.filter(F.col("is_valid"))
    required = F.array(*[F.lit(k) for k in REQUIRED_REPLY_KEYS])
    missing = F.array_sort(F.array_except(required, F.col("keys")))
    obj = F.try_parse_json(F.col("json_text"))
    v = F.try_variant_get(obj, "$.domain", "variant")
    is_string = F.schema_of_variant(v) == "STRING"
    named = F.try_variant_get(v, "$", "string")
    same = F.lower(strip_ws(named)) == F.lower(strip_ws(F.col("domain")))
    domain_ok = F.coalesce(v.isNotNull() & is_string & same, F.lit(False))
    return valid.select("request_id", missing.alias("missing_keys"), domain_ok.alias("domain_ok"))


def _quoted_list(values) -> str:
    return ", ".join(f"'{v}'" for v in values)


def render_prompts(snips: DataFrame, profile: Profile) -> DataFrame:
    """Model prompt per domain from its domain, site status and the profile's snippet.

    ``snips`` needs domain, website_status and the profile's snippet column.
    """
    size_rule = (
        "Give a size only when the site states it or clearly shows it; otherwise give the "
        "closest estimate from what the site shows."
        if profile.evidence_wording
        else "Always give your best estimate of the size, even when the site is silent."
    )
    website_labels = "; ".join(f"'{label}' ({meaning})" for label, meaning in WEBSITE_MEANINGS.items())
    head = (
        "Classify the company behind a web domain. Reply with one JSON object and nothing else, "
        "with the keys domain, category, other_industry_category, company_size, email_provider, "
        "website and confidence.\n"
        f"category: one of {_quoted_list(CATEGORIES)}.\n"
        "other_industry_category: a short industry description when category is 'Other', else 'N/A'.\n"
        f"company_size: one of {_quoted_list(SIZES)}. {size_rule}\n"
        "email_provider: 'Yes' when the domain is mainly an e-mail service, else 'No'.\n"
        f"website: one of {website_labels}.\n"
        "confidence: a whole number from 0 to 100 (90-100 very confident, 70-89 moderate, "
        "40-69 low, 0-39 very low).\n"
    )
    prompt = F.concat(
        F.lit(head),
        F.lit("Domain: "), F.coalesce(F.col("domain"), F.lit("")), F.lit("\n"),
        F.lit("Website status: "), F.coalesce(F.col("website_status"), F.lit("unreachable")), F.lit("\n"),
        F.lit("Website text:\n"), F.coalesce(F.col(profile.snippet_column), F.lit("")),
    )
    return snips.select("domain", F.lit(profile.name).alias("prompt_profile"), prompt.alias("prompt"))


# Reference SQL (DuckDB, tables as views under their names) stating what the operators return.


def _error_class_sql(e: str) -> str:
    return (
        f"CASE WHEN contains({e}, '429') OR contains(lower({e}), 'quota') THEN 'quota' "
        f"WHEN contains({e}, '403') OR contains({e}, 'SERVICE_DISABLED') THEN 'disabled' "
        f"WHEN contains({e}, 'Empty response') THEN 'empty' ELSE 'fatal' END"
    )


_TRIMMED = _q.strip("reply")
_FENCED = _q.strip(f"split_part({_TRIMMED}, '```', 2)")
_STRIPPED_SQL = f"CASE WHEN starts_with({_TRIMMED}, '```') THEN {_FENCED} ELSE {_TRIMMED} END"

_ATTEMPTS_SQL = f"""
dedup AS (SELECT DISTINCT * FROM model_replies),
stripped AS (SELECT *, {_STRIPPED_SQL} AS stripped FROM dedup),
spans AS (SELECT *, nullif(regexp_extract(stripped, '(?s)\\{{.*\\}}'), '') AS json_text FROM stripped),
classed AS (
  SELECT *, CASE WHEN error IS NOT NULL THEN {_error_class_sql('error')}
                 WHEN reply IS NULL OR {_q.strip('reply')} = '' THEN 'empty'
                 WHEN json_text IS NOT NULL THEN 'success'
                 ELSE {_error_class_sql("('Could not extract JSON from response: ' || stripped)")} END AS attempt_class
  FROM spans
)
"""

STRIP_FENCES_SQL = f"""
SELECT DISTINCT reply_id, {_STRIPPED_SQL} AS stripped FROM model_replies WHERE reply IS NOT NULL
"""

EXTRACT_JSON_SQL = f"""
WITH s AS (SELECT DISTINCT reply_id, {_STRIPPED_SQL} AS stripped FROM model_replies WHERE reply IS NOT NULL)
SELECT reply_id, nullif(regexp_extract(stripped, '(?s)\\{{.*\\}}'), '') AS json_text FROM s
"""

_REQUESTS_SQL = f"""
{_ATTEMPTS_SQL},
req AS (
  SELECT request_id, min(domain) AS domain, min(prompt_profile) AS prompt_profile,
         min(requested_at) AS started_at,
         arg_min(attempt_class, (attempt, reply_id)) FILTER (
           WHERE attempt BETWEEN 1 AND 3 AND attempt_class IN ('success', 'fatal')) AS decided_class,
         arg_min(attempt, (attempt, reply_id)) FILTER (
           WHERE attempt BETWEEN 1 AND 3 AND attempt_class IN ('success', 'fatal')) AS decided_attempt,
         arg_min(json_text, (attempt, reply_id)) FILTER (
           WHERE attempt BETWEEN 1 AND 3 AND attempt_class IN ('success', 'fatal')) AS decided_json,
         count(DISTINCT reply_id) AS n_attempts
  FROM classed GROUP BY request_id
),
resolved AS (
  SELECT request_id, domain, prompt_profile, coalesce(decided_class, 'exhausted') AS outcome,
         CAST(decided_attempt AS INTEGER) AS decided_attempt,
         CASE WHEN decided_class = 'success' THEN decided_json END AS json_text,
         row_number() OVER (PARTITION BY domain, prompt_profile ORDER BY started_at DESC, request_id DESC) = 1 AS is_latest,
         n_attempts
  FROM req
)
"""

RESOLVE_REPLIES_SQL = f"""
WITH {_REQUESTS_SQL}
SELECT request_id, domain, prompt_profile, outcome, decided_attempt, json_text, is_latest FROM resolved
"""

REPLY_OUTCOME_COUNTS_SQL = f"""
WITH {_REQUESTS_SQL}
SELECT prompt_profile, outcome, count(*) AS requests, CAST(sum(n_attempts) AS BIGINT) AS attempts,
       count(DISTINCT domain) AS domains
FROM resolved GROUP BY prompt_profile, outcome
"""

MODEL_ERRORS_BY_HOUR_SQL = f"""
WITH {_ATTEMPTS_SQL}
SELECT date_trunc('hour', requested_at) AS window_start, attempt_class, count(*) AS attempts
FROM classed GROUP BY 1, 2
"""
