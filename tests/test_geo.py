import datetime

import pytest
from pyspark.sql import functions as F

from hitlens.operators import geo
from hitlens.operators import geo_sql as Q
from hitlens.plans import geo_jobs as J
from hitlens.session import work_dir
from hitlens.sources import geo_store
from tests.helpers import assert_same_rows, duck, normalize, rows_of

CASES = [
    (J.decode_geo_responses, Q.DECODE_GEO_RESPONSES),
    (J.current_records, Q.UPSERT_GEO_CACHE),
    (J.ip_geo_enrich, Q.IP_GEO_ENRICH),
    (J.frequent_ip_geo_report, Q.FREQUENT_IP_GEO_REPORT),
    (J.country_request_counts, Q.COUNTRY_REQUEST_COUNTS),
    (J.pending_geo_lookups, Q.PENDING_GEO_LOOKUPS),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_geo_matches_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same_rows(job(spark, base), duck(base, sql))


def test_frequent_report_is_ordered_by_ip(spark, sf001):
    ips = [r.ip for r in J.frequent_ip_geo_report(spark, sf001).collect()]
    assert ips == sorted(ips)


def test_merge_in_batches_and_any_order(spark, odd):
    responses = J.geo_responses(spark, odd)
    whole = J.current_records(spark, odd)
    cache_dir = work_dir(spark, "geo-batches")
    # Merge newest answers first, in three batches, so older answers arrive late.
    ranked = responses.selectExpr("*", "ntile(3) OVER (ORDER BY fetched_at DESC, response_id) AS batch")
    for b in (1, 2, 3):
        merged = geo_store.merge_into(spark, cache_dir, ranked.where(f"batch = {b}").drop("batch"))
    assert normalize(rows_of(merged.select(*geo.CACHE_COLUMNS))) == normalize(rows_of(whole))
    # Merging the same answers again changes nothing.
    again = geo_store.merge_into(spark, cache_dir, responses)
    assert normalize(rows_of(again)) == normalize(rows_of(whole))


def test_merge_leaves_the_files_of_other_buckets(spark, tmp_path):
    def answers(ids, hour):  # made up for the test
        rows = [(i, f"10.0.0.{i}", datetime.datetime(2026, 3, 1, hour, tzinfo=datetime.timezone.utc), 200, f'{{"city": "{hour}"}}') for i in ids]
        return spark.createDataFrame(rows, "response_id long, ip string, fetched_at timestamp, http_status int, body string")

    def files():
        return set(geo_store.read_current(spark, str(tmp_path)).inputFiles())

    geo_store.merge_into(spark, str(tmp_path), answers(range(200), 5))
    before = files()
    merged = geo_store.merge_into(spark, str(tmp_path), answers([7, 8], 6))
    assert len(before) - len(before & files()) in (1, 2)
    assert {r.ip: r.city for r in merged.collect()} == {f"10.0.0.{i}": "6" if i in (7, 8) else "5" for i in range(200)}
    failed = answers([9], 7).withColumn("http_status", F.lit(500))
    assert geo_store.merge_into(spark, str(tmp_path), failed).count() == 200


def test_decode_edge_bodies(spark):
    # Bodies made up for the test: wrong JSON types, truncated JSON, HTML, empty and null bodies.
    rows = [
        (1, "a", 200, '{"ip":"a","city":" Stray ","zip_code":"01234","latitude":1,"longitude":2.5,"metro_code":0,"x":1}'),
        (2, "a", 200, '{"city":12,"latitude":"1.5","metro_code":"7"}'),
        (3, "a", 200, '{"ip": "a", "city": "Cut'),
        (4, "a", 200, "<html>busy</html>"),
        (5, "a", 200, ""),
        (6, "a", 200, None),
        (7, "a", 500, '{"city":"Err"}'),
        (8, "a", 200, "[1, 2]"),
        (9, "a", 200, '{"city":"One","city":"Two"}'),
    ]
    df = spark.createDataFrame(rows, "response_id long, ip string, http_status int, body string").selectExpr(
        "response_id", "ip", "timestamp'2026-03-01 00:00:00' + make_interval(0,0,0,0,0,0,response_id) AS fetched_at",
        "http_status", "body")
    out = {r.response_id: r for r in geo.decode_geo_responses(df).collect()}
    assert sorted(out) == [1, 2]
    assert out[1].city == " Stray " and out[1].zip_code == "01234" and out[1].latitude == 1.0
    assert out[1].metro_code == 0 and out[1].body_ip == "a"
    assert out[2].city is None and out[2].latitude is None and out[2].metro_code is None
