"""Every job with a reference SQL statement returns the same rows as DuckDB over the same tables."""

import pytest

from leadforge import jobs
from leadforge.operators import agreement, companies, leads, probes, replies, reports, results
from tests.compare import assert_same, duck

REFERENCE_SQL = {
    "conform_schema": leads.CONFORM_SCHEMA_SQL,
    "coerce_confidence": leads.COERCE_CONFIDENCE_SQL,
    "pending_leads": leads.PENDING_LEADS_SQL,
    "rows_with_domain": leads.ROWS_WITH_DOMAIN_SQL,
    "pending_domains": leads.PENDING_DOMAINS_SQL,
    "dedupe_leads": leads.DEDUPE_LEADS_SQL,
    "flag_email_providers": leads.FLAG_EMAIL_PROVIDERS_SQL,
    "candidate_urls": leads.CANDIDATE_URLS_SQL,
    "classify_responses": probes.CLASSIFY_RESPONSES_SQL,
    "classify_fetch_errors": probes.CLASSIFY_FETCH_ERRORS_SQL,
    "resolve_probes": probes.RESOLVE_PROBES_SQL,
    "recrawl_changes": probes.RECRAWL_CHANGES_SQL,
    "fetch_sites": probes.FETCH_SITES_SQL,
    "unreachable_reasons": probes.UNREACHABLE_REASONS_SQL,
    "stale_crawls": probes.STALE_CRAWLS_SQL,
    "latest_result_per_domain": results.LATEST_RESULT_PER_DOMAIN_SQL,
    "check_category": results.CHECK_CATEGORY_SQL,
    "check_other_industry": results.CHECK_OTHER_INDUSTRY_SQL,
    "check_size": results.CHECK_SIZE_SQL,
    "band_confidence": results.BAND_CONFIDENCE_SQL,
    "check_website_label": results.CHECK_WEBSITE_LABEL_SQL,
    "merge_results_into_leads": results.MERGE_RESULTS_INTO_LEADS_SQL,
    "retry_failed_domains": results.RETRY_FAILED_DOMAINS_SQL,
    "result_disagreements": results.RESULT_DISAGREEMENTS_SQL,
    "confidence_by_category": results.CONFIDENCE_BY_CATEGORY_SQL,
    "strip_fences": replies.STRIP_FENCES_SQL,
    "extract_json": replies.EXTRACT_JSON_SQL,
    "resolve_replies": replies.RESOLVE_REPLIES_SQL,
    "reply_outcome_counts": replies.REPLY_OUTCOME_COUNTS_SQL,
    "model_errors_by_hour": replies.MODEL_ERRORS_BY_HOUR_SQL,
    "leads_by_country": reports.LEADS_BY_COUNTRY_SQL,
    "late_leads_by_day": reports.LATE_LEADS_BY_DAY_SQL,
    "domain_answer_conflicts": reports.DOMAIN_ANSWER_CONFLICTS_SQL,
    "top_domains_by_leads": reports.TOP_DOMAINS_BY_LEADS_SQL,
    "model_latency_stats": reports.MODEL_LATENCY_STATS_SQL,
    "email_provider_agreement": reports.EMAIL_PROVIDER_AGREEMENT_SQL,
    "backlog_by_source_file": reports.BACKLOG_BY_SOURCE_FILE_SQL,
    "provider_flag_disagreements": leads.PROVIDER_FLAG_DISAGREEMENTS_SQL,
    "reuse_known_answers": companies.REUSE_KNOWN_ANSWERS_SQL,
    "company_segments": companies.COMPANY_SEGMENTS_SQL,
    "publish_valid_answers": results.LATEST_VALID_ANSWERS_SQL,
    "run_history": results.RUN_HISTORY_SQL,
    "compare_profiles": agreement.COMPARE_PROFILES_SQL,
    "calibrate_confidence": agreement.CALIBRATE_CONFIDENCE_SQL,
}


@pytest.mark.parametrize("which", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    df = getattr(jobs, name)(spark, folder)
    assert_same(df, duck(folder), REFERENCE_SQL[name], name)
