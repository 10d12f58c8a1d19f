import pytest

from hitlens.operators import reports_sql as Q
from hitlens.plans import log_jobs as J
from tests.helpers import assert_same_rows, duck

CASES = [
    (J.rejected_lines, Q.REJECTED_LINES),
    (J.ingest_quality_by_file, Q.INGEST_QUALITY_BY_FILE),
    (J.requests_per_ip, Q.REQUESTS_PER_IP),
    (J.frequent_ips, Q.FREQUENT_IPS),
    (J.distinct_ip_count, Q.DISTINCT_IP_COUNT),
    (J.clean_requests, Q.CLEAN_REQUESTS),
    (J.cleaned_count, Q.CLEANED_COUNT),
    (J.traffic_summary, Q.TRAFFIC_SUMMARY),
    (J.positive_traffic_stats, Q.POSITIVE_TRAFFIC_STATS),
    (J.traffic_text, Q.TRAFFIC_TEXT),
    (J.clock_keys, Q.CLOCK_KEYS),
    (J.log_overview_report, Q.LOG_OVERVIEW_REPORT),
    (J.frequent_ip_status_counts, Q.FREQUENT_IP_STATUS_COUNTS),
    (J.server_traffic_stats, Q.SERVER_TRAFFIC_STATS),
    (J.parsed_requests, Q.INGESTED_REQUESTS),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_report_matches_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same_rows(job(spark, base), duck(base, sql))


def test_format_log_lines_round_trip(spark, sf0001):
    from hitlens.operators import ingest
    from hitlens.session import work_dir

    out = work_dir(spark, "text-test")
    lines = J.format_log_lines(spark, sf0001, out)
    assert_same_rows(lines, duck(sf0001, Q.FORMAT_LOG_LINES))
    written = [r for f in sorted(spark.read.text(out).inputFiles()) for r in spark.read.text(f).collect()]  # Spark reads large files first
    assert [r.value for r in written] == [r.line for r in lines.orderBy("line_no").collect()]
    again = ingest.requests(lines.selectExpr("line_no", "'f.log' AS file_name", "line AS value"))
    original = J.parsed_requests(spark, sf0001)
    cols = ["line_no", "ip", "client_id", "user_id", "ts_raw", "method", "endpoint", "protocol", "status"]
    assert sorted(map(tuple, again.select(*cols).collect())) == sorted(map(tuple, original.select(*cols).collect()))
