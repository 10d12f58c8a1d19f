"""Movements of clients, silences of servers, cache savings, regions and shared logs."""

import random

import pytest

from hitlens.operators import ingest, servers
from hitlens.operators import journeys_sql as Q
from hitlens.plans import geo_jobs, log_jobs
from tests.helpers import assert_same_rows, duck

CASES = [
    (log_jobs.page_transitions, Q.PAGE_TRANSITIONS),
    (log_jobs.client_retention, Q.CLIENT_RETENTION),
    (log_jobs.server_log_gaps, Q.SERVER_LOG_GAPS),
    (log_jobs.anonymized_log_export, Q.ANONYMIZED_LOG_EXPORT),
    (geo_jobs.daily_region_traffic, Q.DAILY_REGION_TRAFFIC),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_reports_match_sql(spark, request, folder, job, sql):
    base = request.getfixturevalue(folder)
    assert_same_rows(job(spark, base), duck(base, sql))


def test_cache_savings_equal_a_plain_walk(spark):
    chance = random.Random(9)
    lines, want = [], {}
    for i in range(400):  # made-up requests
        path, minute, size = chance.choice(["/a", "/b?x", "/c"]), chance.randrange(600), chance.choice([0, 5, 2**62])
        status, method = chance.choice([200, 200, 200, 404]), chance.choice(["GET", "GET", "POST"])
        lines.append((i, "a.log", f'h - - [10/Mar/2024:{minute // 60:02d}:{minute % 60:02d}:00 +0000] "{method} {path} HTTP/1.1" {status} {size}'))
        if status == 200 and method == "GET":
            want.setdefault(path, []).append((minute, i, size))
    for path, own in want.items():
        stored, hits, saved = None, 0, 0
        for minute, _, size in sorted(own):
            if stored is not None and minute - stored < 60:
                hits, saved = hits + 1, saved + size
            else:
                stored = minute
        want[path] = (len(own), hits, saved)
    reqs = ingest.requests(spark.createDataFrame(lines, "line_no long, file_name string, value string"))
    assert {r.endpoint: (r.requests, r.hits, int(r.saved_bytes)) for r in servers.cache_savings(reqs).collect()} == want
