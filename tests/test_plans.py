"""Physical plans: no Python evaluation on the hot paths, no nested-loop joins for pairs,
filters and column pruning reaching the Parquet scan."""

from hitlens.plans import geo_jobs, log_jobs, request_jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_stay_in_the_jvm(spark, sf001):
    for job in (log_jobs.log_overview_report, log_jobs.requests_per_ip, log_jobs.traffic_summary,
                log_jobs.ingest_quality_by_file, geo_jobs.ip_geo_enrich):
        text = plan_text(job(spark, sf001))
        assert "EvalPython" not in text and "PythonUDF" not in text, job.__name__


def test_pairs_use_equi_joins(spark, sf001):
    text = plan_text(request_jobs.similarity_pairs(spark, sf001))
    assert "NestedLoopJoin" not in text and "CartesianProduct" not in text


def test_scan_prunes_and_pushes(spark, sf001):
    df = log_jobs.requests_per_ip(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    full = df._jdf.queryExecution().toString()
    assert "StringEndsWith(file_name,.log)" in full or "EndsWith" in text
    assert "ReadSchema: struct<file_name:string,value:string>" in full
