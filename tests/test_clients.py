"""Client reports, daily traffic and text file loading on hand-made rows and against SQL."""

import datetime
import os

from pyspark.sql import functions as F

from hitlens.operators import clients, clients_sql, reports
from hitlens.plans import daily_traffic, incremental, log_jobs
from tests.helpers import assert_same_rows, duck

UTC = datetime.timezone.utc


def at(text):
    return datetime.datetime.fromisoformat(f"2026-03-01T{text}")


def requests(spark):
    rows = [(1, "x", "/in", 200, 5, "10:00:00"), (2, "x", "/b", 200, 7, "10:30:00"), (3, "x", "/out", 404, 0, "10:30:00"),
            (4, "x", "/late", 200, 1, "11:00:01"), (5, "x", "/none", 200, 1, None), (6, "y", "/b", 500, 0, "10:00:30"),
            (7, "y", "/b", 500, 0, "10:01:29"), (8, "y", "/b", 500, 0, "10:01:30"), (9, "y", "/b", 500, 0, "10:05:00"), (10, "y", "/b", 500, 0, "10:05:59")]
    return spark.createDataFrame(rows, "line_no long, ip string, endpoint string, status int, content_size long, t string").withColumn(
        "ts", F.to_timestamp(F.concat(F.lit("2026-03-01 "), "t")))


def test_visits_end_after_more_than_the_gap(spark):
    got = sorted(tuple(r) for r in clients.client_visits(requests(spark)).collect())
    assert got == [("x", at("10:00:00"), at("10:30:00"), 3, 12, "/in", "/out"), ("x", at("11:00:01"), at("11:00:01"), 1, 1, "/late", "/late"),
                   ("y", at("10:00:30"), at("10:05:59"), 5, 0, "/b", "/b")]


def test_peaks_may_cross_a_full_minute_and_leave_out_their_end(spark):
    got = sorted(tuple(r) for r in clients.client_peak_rates(requests(spark)).collect())
    assert got == [("x", 2, at("10:30:00")), ("y", 2, at("10:00:30"))]


def test_frequent_status_counts(spark):
    got = sorted(tuple(r) for r in reports.frequent_ip_status_counts(requests(spark), threshold=4).collect())
    assert got == [("x", 200, 4), ("x", 404, 1), ("y", 500, 5)]


def test_reports_match_sql(spark, sf0001, odd):
    for base in (sf0001, odd):
        assert_same_rows(log_jobs.client_visits(spark, base), duck(base, clients_sql.CLIENT_VISITS))
        assert_same_rows(log_jobs.client_peak_rates(spark, base), duck(base, clients_sql.CLIENT_PEAK_RATES))
        assert_same_rows(daily_traffic.refresh_daily_traffic(spark, base), duck(base, clients_sql.DAILY_TRAFFIC))


def test_behavior_clusters_hold_every_client(spark, sf0001):
    rows = log_jobs.client_behavior_clusters(spark, sf0001).collect()
    totals = log_jobs.distinct_ip_count(spark, sf0001).first()
    assert [r.cluster_no for r in sorted(rows)] == [1, 2, 3, 4, 5]
    assert (sum(r.clients for r in rows), sum(r.requests for r in rows)) == tuple(totals)


def line(ip, day, status=200):
    return f'{ip} - - [{day:02d}/Mar/2026:10:00:00 +0000] "GET /a HTTP/1.1" {status} 5'


def test_daily_traffic_takes_late_lines_and_survives_a_stop(spark, tmp_path):
    lines = spark.createDataFrame([(1, "w/a.log", line("x", 1)), (2, "w/b.log", line("x", 1, 503)), (3, "w/b.log", line("y", 2)), (4, "new.log", line("y", 1))],
                                  "line_no long, file_name string, value string")
    listed = spark.createDataFrame([("w/a.log", "w", datetime.datetime(2026, 3, 1, tzinfo=UTC)), ("w/b.log", "w", datetime.datetime(2026, 3, 3, tzinfo=UTC))],
                                   "file_name string, server string, arrived_at timestamp")
    files, state = incremental.with_unlisted_files(lines, listed), str(tmp_path)
    daily_traffic.refresh_once(spark, lines, files, state, datetime.datetime(2026, 3, 2, tzinfo=UTC))
    daily_traffic.refresh_once(spark, lines, files, state, incremental.LAST, stop_before_commit=True)
    assert [tuple(r)[1:] for r in daily_traffic.daily_traffic(spark, state).collect()] == [("w", 1, 1, 0, 5)]
    daily_traffic.refresh_once(spark, lines, files, state, incremental.LAST)
    assert daily_traffic.refresh_once(spark, lines, files, state, incremental.LAST) == 0
    got = {(r.day.day, r.server): tuple(r)[2:] for r in daily_traffic.daily_traffic(spark, state).collect()}
    assert got == {(1, "w"): (2, 1, 1, 10), (2, "w"): (1, 1, 0, 5), (1, None): (1, 1, 0, 5)}
