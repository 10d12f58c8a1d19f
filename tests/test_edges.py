"""Hand-made rows for cases that sample tables rarely hold."""

import datetime

from pyspark.sql import functions as F

from hitlens.operators import geo, reports, reports_sql
from hitlens.plans import log_jobs
from tests.helpers import assert_same_rows, duck


def test_text_after_a_geo_object_is_refused(spark):
    # Made-up answers; only the first two are one JSON object.
    bodies = ['{"city":"A"}', ' {"city":"B"} ', '{"city":"C"} <html>', '{"city":"D"}}', '{"city":"E"}]', '{"city":"F"},{"a":1}', '{"city":"G"},"y":1', "[]", None]
    now = datetime.datetime(2026, 3, 1)
    df = spark.createDataFrame([(i, "10.0.0.1", now, 200, b) for i, b in enumerate(bodies)],
                               "response_id long, ip string, fetched_at timestamp, http_status int, body string")
    assert sorted(r.city for r in geo.decode_geo_responses(df).collect()) == ["A", "B"]
    assert [r.city for r in geo.current_geo_records(df).collect()] == ["B"]


def requests(spark):
    rows = [(1, "a.log", "x", "/p?q=1", 200, 5, "2026-03-01 10:59:59"), (2, "a.log", "y", "/p", 200, 7, "2026-03-01 10:59:00"),
            (3, "a.log", "y", "/p?", 503, 0, None), (4, "b.log", "x", "/P", 404, 1, "2026-03-01 11:00:00")]
    return spark.createDataFrame(rows, "line_no long, file_name string, ip string, endpoint string, status int, content_size long, ts string").withColumn("ts", F.to_timestamp("ts"))


def test_new_reports_on_hand_made_requests(spark):
    reqs = requests(spark)
    assert sorted(map(tuple, reports.endpoint_traffic(reqs).collect())) == [("/P", 1, 1, 1, 2), ("/p", 3, 2, 12, 1)]
    files = spark.createDataFrame([("a.log", "web1")], "file_name string, server string")
    hourly = {(r.hour and r.hour.hour, r.server, r.status_class): r.requests for r in reports.hourly_status_classes(reqs, files).collect()}
    assert hourly == {(10, "web1", "2xx"): 2, (None, "web1", "5xx"): 1, (11, None, "4xx"): 1}
    assert sorted(map(tuple, reports.late_lines_by_file(reqs).collect())) == [("a.log", 2, 1, 59), ("b.log", 1, 0, None)]


def test_new_reports_match_sql(spark, sf001):
    for name in ("endpoint_traffic", "hourly_status_classes", "late_lines_by_file"):
        assert_same_rows(getattr(log_jobs, name)(spark, sf001), duck(sf001, getattr(reports_sql, name.upper())))
