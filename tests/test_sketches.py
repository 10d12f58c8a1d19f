import random

import pytest

from hitlens.operators import sketches
from hitlens.plans import log_jobs as J


def test_distinct_within_error(spark, sf001, odd):
    for base in (sf001, odd):
        exact = J.distinct_ip_count(spark, base).collect()[0].distinct_ips
        est = J.approx_distinct_ips(spark, base).collect()[0].distinct_ips
        assert abs(est - exact) <= 0.05 * exact


def _check(rows, truth, n, share):
    got = {r[0]: r[1] for r in rows}
    for key, c in truth.items():
        if c >= share * n:
            assert key in got
    for key, est in got.items():
        assert truth[key] >= 0.9 * share * n
        assert abs(est - truth[key]) <= 0.001 * n


def test_heavy_hitters_on_log(spark, sf001):
    reqs = J.parsed_requests(spark, sf001)
    truth = {r.ip: r.requests for r in J.requests_per_ip(spark, sf001).collect()}
    n = sum(truth.values())
    _check(sketches.heavy_hitters(reqs, "ip", 0.005).collect(), truth, n, 0.005)


def test_heavy_hitters_skewed_small_capacity(spark):
    # Made-up keys: one key holds a third of all rows, then a Zipf-like tail.
    rnd = random.Random(3)
    keys = ["hot"] * 3000 + [f"k{int(rnd.paretovariate(1.1))}" for _ in range(6000)]
    rnd.shuffle(keys)
    df = spark.createDataFrame([(k,) for k in keys], "ip string").repartition(7)
    truth = {}
    for k in keys:
        truth[k] = truth.get(k, 0) + 1
    for share in (0.01, 0.05):
        _check(sketches.heavy_hitters(df, "ip", share).collect(), truth, len(keys), share)
