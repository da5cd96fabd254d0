"""Lead files with very long fields and unusual headers; all records are made up for the tests."""

SCHEMA = "record_id long, file_name string, record_no int, record string"


def test_pages_stay_out_of_aggregations(spark, sf001):
    from leadforge.operators.probes import probe_texts
    from leadforge.sources.tables import read_table

    plan = probe_texts(read_table(spark, sf001, "fetch_attempts"))._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Aggregate" in line and "html#" in line]
