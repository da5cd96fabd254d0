"""Ready-to-run jobs over a folder of stored tables: each takes ``(spark, folder)`` and returns
a DataFrame with the job's output columns.

Jobs that write tables (the batch and stream enrichment, ingest, export) put them in a
new run folder under the session's checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadforge.config import BULK, EVIDENCE, STANDARD
from leadforge.operators import agreement as A
from leadforge.operators import companies as C
from leadforge.operators import leads as L
from leadforge.operators import learn as ML
from leadforge.operators import links as LINKS
from leadforge.operators import probes as P
from leadforge.operators import replies as RP
from leadforge.operators import reports as REP
from leadforge.operators import results as RES
from leadforge.operators import similarity as SIM
from leadforge.plans import enrich as E
from leadforge.plans import lead_files as LF
from leadforge.session import configure, materialize, run_folder
from leadforge.sources import csv_files as CSV
from leadforge.sources.tables import Tables
from leadforge.streaming import enrichment as INC
from leadforge.streaming import jobs as S
from leadforge.streaming import site_history as SH


def _t(spark: SparkSession, folder: str) -> Tables:
    configure(spark)
    return Tables(spark, folder)


# Lead table

def conform_schema(spark: SparkSession, folder: str) -> DataFrame:
    return L.conform_schema(_t(spark, folder).leads)


def coerce_confidence(spark: SparkSession, folder: str) -> DataFrame:
    return L.coerce_confidence(_t(spark, folder).leads)


def pending_leads(spark: SparkSession, folder: str) -> DataFrame:
    return L.pending_leads(_t(spark, folder).leads)


def rows_with_domain(spark: SparkSession, folder: str) -> DataFrame:
    return L.rows_with_domain(_t(spark, folder).leads)


def pending_domains(spark: SparkSession, folder: str) -> DataFrame:
    return L.pending_domains(_t(spark, folder).leads)


def dedupe_leads(spark: SparkSession, folder: str) -> DataFrame:
    return L.dedupe_leads(_t(spark, folder).leads)


def flag_email_providers(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return L.flag_email_providers(t.leads, t.email_providers)


def candidate_urls(spark: SparkSession, folder: str) -> DataFrame:
    return L.candidate_urls(L.pending_domains(_t(spark, folder).leads).select("domain"))


# Crawl and site text

def fetch_sites(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    out = P.fetch_sites(L.pending_domains(t.leads).select("domain"), t.fetch_attempts)
    path = run_folder(spark, "fetch_sites") + "/attempts"
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select(
        "domain", "rank", "url", "status_code", "content_type", "error_kind", "error_message"
    )


def classify_responses(spark: SparkSession, folder: str) -> DataFrame:
    return P.classify_responses(_t(spark, folder).fetch_attempts)


def classify_fetch_errors(spark: SparkSession, folder: str) -> DataFrame:
    return P.classify_fetch_errors(_t(spark, folder).fetch_attempts)


def resolve_probes(spark: SparkSession, folder: str) -> DataFrame:
    return P.resolve_probes(_t(spark, folder).fetch_attempts)


def extract_text(spark: SparkSession, folder: str) -> DataFrame:
    return P.extract_text(_t(spark, folder).fetch_attempts)


def site_snippets(spark: SparkSession, folder: str) -> DataFrame:
    return P.site_snippets(_t(spark, folder).fetch_attempts)


def size_from_site_text(spark: SparkSession, folder: str) -> DataFrame:
    return P.size_from_site_text(P.site_snippets(_t(spark, folder).fetch_attempts))


def grade_websites(spark: SparkSession, folder: str) -> DataFrame:
    snips = P.snippets(P.probe_texts(_t(spark, folder).fetch_attempts))
    return P.grade_websites(snips)


def recrawl_changes(spark: SparkSession, folder: str) -> DataFrame:
    return P.recrawl_changes(_t(spark, folder).fetch_attempts)


def unreachable_reasons(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return REP.unreachable_reasons(t.fetch_attempts, t.leads)


def stale_crawls(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return REP.stale_crawls(t.leads, t.fetch_attempts)


def pending_lead_site_sizes(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return E.pending_lead_site_sizes(t.leads, t.fetch_attempts)


def approx_page_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return REP.approx_page_length_quantiles(_t(spark, folder).fetch_attempts)


# Model replies

def strip_fences(spark: SparkSession, folder: str) -> DataFrame:
    return RP.strip_fences(_t(spark, folder).model_replies)


def extract_json(spark: SparkSession, folder: str) -> DataFrame:
    return RP.extract_json(_t(spark, folder).model_replies)


def resolve_replies(spark: SparkSession, folder: str) -> DataFrame:
    return RP.resolve_replies(_t(spark, folder).model_replies).drop("started_at")


def parse_replies(spark: SparkSession, folder: str) -> DataFrame:
    parsed = RP.parse_replies(RP.resolve_replies(_t(spark, folder).model_replies))
    return parsed.select("request_id", "is_valid", "keys")


def project_fields(spark: SparkSession, folder: str) -> DataFrame:
    parsed = RP.parse_replies(RP.resolve_replies(_t(spark, folder).model_replies))
    return RP.project_fields(parsed).drop("domain", "prompt_profile", "is_latest", "is_valid")


def failure_defaults(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return RP.failure_defaults(RP.resolve_replies(t.model_replies), P.resolve_probes(t.fetch_attempts))


def check_reply_contract(spark: SparkSession, folder: str) -> DataFrame:
    parsed = RP.parse_replies(RP.resolve_replies(_t(spark, folder).model_replies))
    return RP.reply_contract(parsed)


def render_prompts(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    work = L.pending_domains(t.leads).select("domain")
    probes = materialize(E.domain_probes(work, t.fetch_attempts))
    prompts = [RP.render_prompts(probes, p) for p in (STANDARD, BULK, EVIDENCE)]
    return prompts[0].unionByName(prompts[1]).unionByName(prompts[2])


def reply_outcome_counts(spark: SparkSession, folder: str) -> DataFrame:
    return REP.reply_outcome_counts(_t(spark, folder).model_replies)


def model_latency_stats(spark: SparkSession, folder: str) -> DataFrame:
    return REP.model_latency_stats(_t(spark, folder).model_replies)


def model_errors_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    return REP.model_errors_by_hour(_t(spark, folder).model_replies)


def approx_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return REP.approx_latency_quantiles(_t(spark, folder).model_replies)


# Whole jobs

def _enrich(spark: SparkSession, folder: str, profile) -> DataFrame:
    t = _t(spark, folder)
    return E.enrich_leads(spark, t.leads, t.fetch_attempts, t.model_replies, profile)


def enrich_leads_standard(spark: SparkSession, folder: str) -> DataFrame:
    return _enrich(spark, folder, STANDARD)


def enrich_leads_bulk(spark: SparkSession, folder: str) -> DataFrame:
    return _enrich(spark, folder, BULK)


def enrich_leads_evidence(spark: SparkSession, folder: str) -> DataFrame:
    return _enrich(spark, folder, EVIDENCE)


def enrich_leads_incremental(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return INC.enrich_leads_incremental(spark, folder, t.fetch_attempts, t.model_replies)


def stream_enrich_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Domains enriched and skipped, and seconds spent, in each weekly batch of arriving leads."""
    t = _t(spark, folder)
    return INC.stream_enrich_latency(spark, t.leads, t.fetch_attempts, t.model_replies)


def run_metrics(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return E.run_metrics(t.leads, t.fetch_attempts, t.model_replies)


def ingest_lead_files(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return CSV.ingest_lead_files(spark, t.lead_files, run_folder(spark, "ingest_lead_files"))


def enrich_lead_files(spark: SparkSession, folder: str) -> DataFrame:
    """Answer the pending domains of raw CSV lead files and write each file again, enriched."""
    t = _t(spark, folder)
    return LF.enrich_lead_files(spark, t.lead_files, t.fetch_attempts, t.model_replies)


def lead_file_quality(spark: SparkSession, folder: str) -> DataFrame:
    return CSV.lead_file_quality(_t(spark, folder).lead_files)


def export_leads_csv(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return CSV.export_leads_csv(spark, t.leads, run_folder(spark, "export_leads_csv"))


# Results table

def merge_results_into_leads(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    merged = RES.merge_results_into_leads(t.leads, t.batch_results)
    path = run_folder(spark, "merge_results_into_leads") + "/leads"
    merged.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def retry_failed_domains(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return RES.retry_failed_domains(t.leads, t.batch_results)


def latest_result_per_domain(spark: SparkSession, folder: str) -> DataFrame:
    return RES.latest_result_per_domain(_t(spark, folder).batch_results)


def result_disagreements(spark: SparkSession, folder: str) -> DataFrame:
    return RES.result_disagreements(_t(spark, folder).batch_results)


def confidence_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return RES.confidence_by_category(_t(spark, folder).batch_results)


def check_category(spark: SparkSession, folder: str) -> DataFrame:
    return RES.check_category(_t(spark, folder).batch_results)


def check_other_industry(spark: SparkSession, folder: str) -> DataFrame:
    return RES.check_other_industry(_t(spark, folder).batch_results)


def check_size(spark: SparkSession, folder: str) -> DataFrame:
    return RES.check_size(_t(spark, folder).batch_results)


def band_confidence(spark: SparkSession, folder: str) -> DataFrame:
    return RES.band_confidence(_t(spark, folder).batch_results)


def check_website_label(spark: SparkSession, folder: str) -> DataFrame:
    return RES.check_website_label(_t(spark, folder).batch_results)


# Reports over leads

def leads_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return REP.leads_by_country(_t(spark, folder).leads)


def late_leads_by_day(spark: SparkSession, folder: str) -> DataFrame:
    return REP.late_leads_by_day(_t(spark, folder).leads)


def domain_answer_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return REP.domain_answer_conflicts(_t(spark, folder).leads)


def top_domains_by_leads(spark: SparkSession, folder: str) -> DataFrame:
    return REP.top_domains_by_leads(_t(spark, folder).leads)


def email_provider_agreement(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return REP.email_provider_agreement(t.leads, t.email_providers)


def enrichment_backlog(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return REP.enrichment_backlog(t.leads, t.fetch_attempts, t.model_replies)


def enrichment_coverage_by_country(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return REP.enrichment_coverage_by_country(t.leads, t.fetch_attempts, t.model_replies)


def approx_distinct_domains_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return REP.approx_distinct_domains_by_country(_t(spark, folder).leads)


# Streams

def stream_dedupe_leads(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return S.stream_dedupe_leads(spark, folder)


def stream_signups_per_day(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return S.stream_signups_per_day(spark, folder)


def stream_reply_windows(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return S.stream_reply_windows(spark, folder)


def stream_crawl_outcomes_hourly(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return S.stream_crawl_outcomes_hourly(spark, folder)


def stream_site_history(spark: SparkSession, folder: str) -> DataFrame:
    return SH.stream_site_history(spark, folder)


# Similarity and learning

def near_duplicate_sites(spark: SparkSession, folder: str) -> DataFrame:
    return SIM.near_duplicate_sites(_t(spark, folder).fetch_attempts)


def domain_clusters(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return SIM.domain_clusters(spark, t.leads, t.fetch_attempts)


def learn_category_from_text(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return ML.learn_category_from_text(t.batch_results, t.fetch_attempts, t.leads)


def learn_size_from_text(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return ML.learn_size_from_text(t.batch_results, t.fetch_attempts, t.leads)


def learn_email_provider_domains(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return ML.learn_email_provider_domains(t.leads, t.email_providers, t.fetch_attempts)


def backlog_by_source_file(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return REP.backlog_by_source_file(t.leads, t.email_providers)


# Companies and answers

def _written(df: DataFrame, job: str) -> DataFrame:
    """Write a job's table into a new run folder and read it back."""
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def provider_flag_disagreements(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return L.provider_flag_disagreements({"leads": t.leads, "partner_leads": t.partner_leads}, t.email_providers)


def reuse_known_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Write the lead table with pending leads answered from the same company's classified leads."""
    return _written(C.reuse_known_answers(_t(spark, folder).leads), "leads_with_known_answers")


def company_segments(spark: SparkSession, folder: str) -> DataFrame:
    t = _t(spark, folder)
    return C.company_segments(t.leads, t.email_providers)


def publish_valid_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Write each domain's latest valid answer, and apart from it every invalid result with the rules it breaks."""
    checked = RES.with_broken_rules(_t(spark, folder).batch_results)
    _written(checked.where(F.size("broken_rules") > 0), "quarantined_results")
    return _written(RES.latest_valid_answers(checked), "published_answers")


def run_history(spark: SparkSession, folder: str) -> DataFrame:
    return RES.run_history(_t(spark, folder).batch_results)


def company_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Write one record per company from the lead table, the partners' leads and the raw lead files."""
    t = _t(spark, folder)
    records = CSV.loaded_leads(CSV.parse_lead_files(t.lead_files))
    return _written(C.company_directory(t.leads, t.partner_leads, records, t.email_providers, t.batch_results), "company_directory")


def compare_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return A.compare_profiles(_t(spark, folder).batch_results)


def calibrate_confidence(spark: SparkSession, folder: str) -> DataFrame:
    return A.calibrate_confidence(_t(spark, folder).batch_results)


def find_section_pages(spark: SparkSession, folder: str) -> DataFrame:
    return LINKS.find_section_pages(_t(spark, folder).fetch_attempts)
