"""Parser behavior on hand-made lines; every line here is made up for the test."""

import datetime

from hitlens.operators import ingest, reports

BASE = '192.0.2.1 - - [10/Mar/2024:09:15:01 +0000] "GET /a HTTP/1.1" 200 100'

SAMPLE = [
    '192.0.2.1 - - [10/Mar/2024:09:15:01 +0000] "GET /a HTTP/1.1" 200 100',
    '192.0.2.1 - ann [11/Mar/2024:21:15:40 +0000] "GET /a HTTP/1.1" 200 100',
    '192.0.2.1 - - [10/Mar/2024:09:16:00 +0000] "POST /b HTTP/1.1" 200 250',
    '198.51.100.2 - - [10/Mar/2024:11:15:30 +0200] "GET /a HTTP/1.1" 200 100 "-" "agent/1.0"',
    '198.51.100.2 - - [10/Mar/2024:10:00:00 +0000] "HEAD /c HTTP/1.1" 200 -',
    '203.0.113.3 - - [10/Mar/2024:10:01:00 +0000] "GET /d HTTP/1.0" 404 51',
    '203.0.113.3 - - [10/Mar/2024:10:02:00 +0000] "GET /a HTTP/1.1" 304 -',
    '192.0.2.1 - - [10/Mar/2024:10:03:00 +0000] "GET /e HTTP/1.1" 302 0',
]


def lines_df(spark, values):
    return spark.createDataFrame([(i, "x/a.log", v) for i, v in enumerate(values)], "line_no long, file_name string, value string")


def parse_one(spark, line):
    rows = ingest.parse_lines(lines_df(spark, [line])).collect()
    return rows[0]


def test_edges(spark):
    cases = {
        BASE.replace("192.0.2.1", "2001:db8::1"): None,
        BASE.replace("192.0.2.1", "host.example.org"): None,
        BASE.replace("/a", "/a?x=1"): None,
        "": "no_match",
        "   ": "no_match",
        " " + BASE: "no_match",
        BASE.replace('"GET /a HTTP/1.1"', '"-"'): "no_match",
        BASE.replace('"GET /a HTTP/1.1"', '"GET /a"'): "no_match",
        BASE.replace('"GET /a HTTP/1.1"', '"GET /a b HTTP/1.1"'): "no_match",
        BASE.replace(" 200 ", " 20 "): "no_match",
        BASE.replace(" 200 ", " 2000 "): "no_match",
        BASE.replace(" 100", " abc"): "bad_size",
        BASE.replace(" 100", " 1.5"): "bad_size",
        BASE.replace(" 100", " 0x1F"): "bad_size",
        BASE.replace(" 100", " 99999999999999999999"): "bad_size",
        BASE.replace(" 100", " -5"): None,
        BASE.replace(" 100", " +5"): None,
        BASE + "\r": None,
        BASE.replace(" - - ", " -  - "): "no_match",
        BASE.replace("10/Mar/2024:09:15:01", "10/Mar/2024.09:15:01"): "no_match",
    }
    for line, reason in cases.items():
        assert parse_one(spark, line).reason == reason, line
    assert parse_one(spark, BASE.replace(" 100", " -5")).content_size == -5
    assert parse_one(spark, BASE.replace(" 100", " +5")).content_size == 5
    assert parse_one(spark, BASE + "\r").content_size == 100


def test_dates(spark):
    utc = datetime.timezone.utc
    good = {
        "1/Mar/2024:09:15:01 +0000": datetime.datetime(2024, 3, 1, 9, 15, 1, tzinfo=utc),
        "10/mar/2024:09:15:01 +0000": datetime.datetime(2024, 3, 10, 9, 15, 1, tzinfo=utc),
        "10/March/2024:09:15:01 +0200": datetime.datetime(2024, 3, 10, 7, 15, 1, tzinfo=utc),
    }
    for raw, want in good.items():
        row = parse_one(spark, BASE.replace("10/Mar/2024:09:15:01 +0000", raw))
        assert row.reason is None and row.ts_raw == raw
        assert row.ts.replace(tzinfo=utc) == want.replace(tzinfo=None).replace(tzinfo=utc) or row.ts.timestamp() == want.timestamp()
    for raw in ["10/Foo/2024:00:00:00 +0000", "32/Jan/2024:00:00:00 +0000", "010/Mar/2024:09:15:01 +0000",
                "10/Mar/2024:9:15:01 +0000"]:
        row = parse_one(spark, BASE.replace("10/Mar/2024:09:15:01 +0000", raw))
        assert row.reason is None and row.ts is None, raw


def test_small_log_reports(spark):
    reqs = ingest.requests(lines_df(spark, SAMPLE))
    per_ip = {r.ip: r.requests for r in reports.requests_per_ip(reqs).collect()}
    assert per_ip == {"192.0.2.1": 4, "198.51.100.2": 2, "203.0.113.3": 2}
    assert [r.ip for r in reports.frequent_ips(reqs, 2).collect()] == ["192.0.2.1"]
    assert {r.status: r.requests for r in reports.status_counts(reqs).collect()} == {200: 5, 302: 1, 304: 1, 404: 1}
    s = reports.traffic_summary(reqs).collect()[0]
    assert (s.minimum, s.average, s.maximum) == (0, 75, 250)
    p = reports.traffic_summary(reqs, positive_only=True).collect()[0]
    assert (p.minimum, p.average, p.maximum) == (51, 120, 250)
    assert sorted(r.line_no for r in reports.clean_requests(reqs).collect()) == [0, 1, 2, 3, 4, 5]
    assert reports.traffic_text(reqs).collect()[0].text == "Minimum: 0; Average: 75; Maximum: 250"


def test_empty_input(spark):
    reqs = ingest.requests(lines_df(spark, [""]))
    s = reports.traffic_summary(reqs).collect()[0]
    assert (s.minimum, s.average, s.maximum) == (None, None, None)
    assert reports.traffic_text(reqs).count() == 0
    d = reports.distinct_ip_count(reqs).collect()[0]
    assert (d.distinct_ips, d.requests) == (0, 0)


def test_overview_from_aggregates_on_small_and_empty_logs(spark):
    from tests.helpers import normalize, rows_of

    reqs = ingest.requests(lines_df(spark, SAMPLE))
    direct = reports.log_overview_report(reqs, threshold=2)
    one_pass = reports.overview_from_aggregates(reports.report_aggregates(reqs), threshold=2)
    assert normalize(rows_of(one_pass)) == normalize(rows_of(direct))
    empty = ingest.requests(lines_df(spark, [""]))
    rows = reports.overview_from_aggregates(reports.report_aggregates(empty)).collect()
    assert sorted((r.section, r.label, r.value) for r in rows) == [
        ("traffic", "average", None), ("traffic", "maximum", None), ("traffic", "minimum", None)]
