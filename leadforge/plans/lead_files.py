"""The enrichment job from raw CSV lead lists to enriched ones."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadforge.config import RESULT_COLUMNS, STANDARD, Profile
from leadforge.operators.leads import conform_schema
from leadforge.operators.probes import resolve_probes, with_probe_defaults
from leadforge.operators.replies import failed_fields
from leadforge.plans.enrich import domain_requests, merge_results, result_rows, work_domains
from leadforge.session import configure, materialize, run_folder
from leadforge.sources.csv_files import named_field, parse_lead_files, report_rejects, write_csv_per_file


def leads_of_files(parsed: DataFrame) -> DataFrame:
    """Loaded records as leads: country, domain and the result columns that their file has; the others are empty."""
    results = [
        F.when(F.array_contains("names", c), named_field(c)).otherwise(F.lit("")).alias(c) for c in RESULT_COLUMNS
    ]
    country, domain = (named_field(c).alias(c) for c in ("country", "domain"))
    return parsed.where("loaded").select("file_name", F.col("record_no").cast("int"), country, domain, *results, "header", "names", "fields")


def results_for_all(work: DataFrame, attempts: DataFrame, replies: DataFrame, profile: Profile) -> DataFrame:
    """A result for every work domain; one that the model was never asked about gets the profile's failure row."""
    probes = resolve_probes(attempts.join(work, "domain", "left_semi"))
    probes = with_probe_defaults(work.join(probes, "domain", "left")).withColumn("size_3000", F.lit(None).cast("string"))
    answered = materialize(result_rows(domain_requests(work, replies, profile), probes, profile))
    missing = probes.join(answered, "domain", "left_anti")
    failed = missing.select("*", *failed_fields(profile), F.lit("failed").alias("outcome"), F.lit(profile.name).alias("profile"))
    return answered.unionByName(failed.select(answered.columns))


def csv_records(leads: DataFrame) -> DataFrame:
    """The header and records of each enriched file: its own columns in their order, then the result columns it lacked."""
    results = F.create_map(*[x for c in RESULT_COLUMNS for x in (F.lit(c), F.col(c).cast("string"))])
    lacking = F.array_except(F.array(*map(F.lit, RESULT_COLUMNS)), F.col("names"))
    own = F.transform("names", lambda name, i: F.when(F.map_contains_key("answer", name), F.col("answer")[name]).otherwise(F.col("fields")[i]))
    records = leads.withColumn("answer", results).select(
        "file_name", "record_no", F.concat(own, F.transform(lacking, lambda name: F.col("answer")[name])).alias("values")
    )
    return records


def csv_headers(parsed: DataFrame) -> DataFrame:
    lacking = F.array_except(F.array(*map(F.lit, RESULT_COLUMNS)), F.col("names"))
    return parsed.select("file_name", F.lit(0).alias("record_no"), F.concat("header", lacking).alias("values")).dropDuplicates(["file_name"])


def enrich_lead_files(
    spark: SparkSession,
    lead_files: DataFrame,
    attempts: DataFrame,
    replies: DataFrame,
    profile: Profile = STANDARD,
    out_dir: str | None = None,
) -> DataFrame:
    """Read raw CSV lead files, answer their pending domains, and write one enriched CSV file for each.

    Each distinct pending domain is looked up once, so it gets the same answer in all files.
    Writes ``csv`` (a folder per input file), ``leads``, ``quarantine`` and ``rejected_files``
    under ``out_dir``, replacing earlier output, and returns the leads. Files without any record
    that fits their header are not written.
    """
    configure(spark)
    folder = run_folder(spark, "enrich_lead_files", out_dir)
    parsed = materialize(parse_lead_files(lead_files))
    report_rejects(lead_files, parsed, folder)
    leads = conform_schema(leads_of_files(parsed))
    work = materialize(work_domains(leads))
    enriched = materialize(merge_results(leads, results_for_all(work, attempts, replies, profile)))
    write_csv_per_file(csv_headers(enriched).unionByName(csv_records(enriched)), os.path.join(folder, "csv"))
    path = os.path.join(folder, "leads")
    enriched.select("file_name", "record_no", "country", "domain", *RESULT_COLUMNS).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
