"""Streaming and incremental ingestion on small made-up log files, with stops and restarts."""

import datetime
import os
import re
import tempfile

from hitlens.operators import ingest
from hitlens.operators.similarity import similarity_input
from hitlens.plans import incremental
from hitlens.plans.request_jobs import fit_request_kmeans
from hitlens.sources import tables, versioned
from hitlens.streaming import geo as sgeo
from tests.helpers import normalize, rows_of
from tests.test_request_kmeans import random_log

FILES = ["s1/a.log", "s2/b.txt", "s1/c.bak", "s2/d.data", "s1/e.log.1", "s2/f.log"]


def make_files(spark):
    rows, files, line_no = [], [], 0
    t0 = datetime.datetime(2026, 3, 1, tzinfo=datetime.timezone.utc)
    for i, name in enumerate(FILES):
        for text in random_log(100 + i, 40) + ["", "junk line"]:
            rows.append((line_no, name, text))
            line_no += 1
        files.append((name, name.split("/")[0], t0 + datetime.timedelta(hours=i if i != 3 else 10)))
    lines = spark.createDataFrame(rows, "line_no long, file_name string, value string")
    manifest = spark.createDataFrame(files, "file_name string, server string, arrived_at timestamp")
    return lines, manifest


def land(spark, lines, names, landing, start):
    for i, name in enumerate(names):
        path = os.path.join(landing, f"{start + i:04d}")
        lines.where(lines.file_name == name).coalesce(1).write.parquet(path + "-tmp")
        part = [f for f in os.listdir(path + "-tmp") if f.endswith(".parquet")][0]
        os.replace(os.path.join(path + "-tmp", part), path + ".parquet")
        os.utime(path + ".parquet", (1_700_000_000 + start + i,) * 2)


def expected(lines):
    readable = lines.where(lines.file_name.rlike(r"\.(log|txt|data)$"))
    return ingest.requests(readable)


def test_change_log_keeps_the_latest_rows_across_stored_wholes(spark):
    root = tempfile.mkdtemp(prefix="hitlens-changes-")
    assert versioned.read_changes(spark, root, ["ip"]) is None
    for number, rows in enumerate(([("a", 1), (None, 2)], [("a", 3)], [("b", 4)], [(None, 5)], [("a", 6)])):
        for _ in range(2):  # every batch is replayed once
            versioned.append_changes(spark.createDataFrame(rows, "ip string, requests long"), root, number, ["ip"], whole_every=2)
    assert versioned.committed(spark, root, "whole") == [1, 3]
    assert set(map(tuple, versioned.read_changes(spark, root, ["ip"]).collect())) == {("a", 6), ("b", 4), (None, 5)}


def test_geo_stream_keeps_latest_answers_across_restarts(spark):
    root = tempfile.mkdtemp(prefix="hitlens-geo-")
    day = datetime.datetime(2026, 3, 1, tzinfo=datetime.timezone.utc)
    # Made-up service answers: the newest usable one comes first, then an older one and a newer failure.
    chunks = [[(2, "1.1.1.1", 5, 200, '{"city": "New"}')],
              [(1, "1.1.1.1", 1, 200, '{"city": "Old"}'), (3, "1.1.1.1", 9, 200, '{"city": "Bad"} <html>'), (4, "2.2.2.2", 1, 200, '{"city": "Two"}')]]
    for chunk in chunks:
        rows = [(i, ip, day + datetime.timedelta(hours=h), status, body) for i, ip, h, status, body in chunk]
        spark.createDataFrame(rows, sgeo.RESPONSE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/landing")
        sgeo.geo_cache_stream(spark, f"{root}/landing", f"{root}/cache", f"{root}/ckpt")
    got = sgeo.current_cache(spark, f"{root}/cache").select("ip", "city").collect()
    assert set(map(tuple, got)) == {("1.1.1.1", "New"), ("2.2.2.2", "Two")}


def test_incremental_runs_with_stops(spark):
    lines, manifest = make_files(spark)
    state = tempfile.mkdtemp(prefix="hitlens-incr-")
    t0 = datetime.datetime(2026, 3, 1, tzinfo=datetime.timezone.utc)
    cut1, cut2 = t0 + datetime.timedelta(hours=1), t0 + datetime.timedelta(hours=30)
    incremental.run_once(spark, lines, manifest, state, cut1)
    # A run that stops after writing its data but before committing, then is started again
    # with a later cut-off.
    incremental.run_once(spark, lines, manifest, state, cut2, stop_before_commit=True)
    incremental.run_once(spark, lines, manifest, state, cut2)
    assert incremental.run_once(spark, lines, manifest, state, cut2) == 0
    got = incremental.ingested_requests(spark, state)
    assert normalize(rows_of(got)) == normalize(rows_of(expected(lines)))
    skipped = {r.file_name for r in incremental.processed_files(spark, state).where("status = 'skipped'").collect()}
    assert skipped == {"s1/c.bak", "s1/e.log.1"}
    bad = incremental.quarantined_lines(spark, state)
    assert bad.count() == 2 * 4
