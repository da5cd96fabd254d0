"""Raw CSV lead files in, one enriched CSV file each out. Domains and replies are made up for the tests."""

import csv
import glob
import json
import os
from urllib.parse import unquote

import pytest

from leadforge.config import RESULT_COLUMNS
from leadforge.plans.enrich import enrich_leads
from leadforge.plans.lead_files import enrich_lead_files

FILES = {
    "a/leads.csv": ["\ufeffCountry, Domain ,notes", 'India,new.test,"says ""hi"", then\nleaves"', "N/A,known.test,", "Chad,never.test,x", "too,many,fields,here"],
    "b.csv": ["domain,category,confidence", "new.test,Unknown,7.9", "known.test,Healthcare,85.7", ",nan,"],
    "c.csv": ["country,notes", "Peru,x"],
}


@pytest.fixture
def tables(spark):
    records = [(f, n, r) for f, lines in FILES.items() for n, r in enumerate(lines)]
    reply = json.dumps({"category": "Other", "other_industry_category": "Fish, fresh", "company_size": "solo", "email_provider": None, "confidence": 80})
    replies = [(i, i, d, 1, "standard", reply, None, 1.0, None) for i, d in enumerate(("new.test", "known.test"))]
    return (
        spark.createDataFrame(records, "file_name string, record_no int, record string"),
        spark.createDataFrame([(1, 1, "new.test", 1, "u", 200, "text/html", "<p>x", None, None, None)],
                              "attempt_id long, crawl_id long, domain string, rank int, url string, status_code int, content_type string, "
                              "html string, error_kind string, error_message string, fetched_at timestamp"),
        spark.createDataFrame(replies, "reply_id long, request_id long, domain string, attempt int, prompt_profile string, reply string, "
                                       "error string, latency_s double, requested_at timestamp"),
    )


def test_each_file_is_written_with_its_own_columns(spark, tables, scratch):
    for _ in range(2):  # a second run replaces the first one's output
        leads = {(r.file_name, r.record_no): r for r in enrich_lead_files(spark, *tables, out_dir=scratch).collect()}
    found = {}
    for path in glob.glob(os.path.join(scratch, "csv", "*", "part-*")):
        with open(path, newline="", encoding="utf-8") as file:
            name = unquote(os.path.basename(os.path.dirname(path)).removeprefix("file_name="))
            assert name not in found
            found[name] = list(csv.reader(file))
    answer = ["Other", "solo", "", "80", "Fish, fresh", "Unknown", "reachable", "200"]
    unreachable = ["unreachable", "Connection Error"]
    assert found["a/leads.csv"] == [
        ["Country", " Domain ", "notes", *RESULT_COLUMNS],
        ["India", "new.test", 'says "hi", then\nleaves', *answer],
        ["N/A", "known.test", "", *answer[:6], *unreachable],
        ["Chad", "never.test", "x", "Unknown", "Unknown", "Unknown", "0", "N/A", "Unknown", *unreachable],
    ]
    rest = [c for c in RESULT_COLUMNS if c not in ("category", "confidence")]
    assert found["b.csv"] == [
        ["domain", "category", "confidence", *rest],
        ["new.test", "Other", "80", "solo", "", *answer[4:]],
        ["known.test", "Healthcare", "85", *[""] * 6],
        ["", "", "0", *[""] * 6],
    ]
    assert found["c.csv"] == [["country", "notes", *RESULT_COLUMNS], ["Peru", "x", "", "", "", "0", "", "", "", ""]]
    assert leads["a/leads.csv", 2].country is None and leads["b.csv", 3].category is None and len(leads) == 7
    assert [r.file_name for r in spark.read.parquet(os.path.join(scratch, "rejected_files")).collect()] == ["c.csv"]
    assert spark.read.parquet(os.path.join(scratch, "quarantine")).count() == 1
