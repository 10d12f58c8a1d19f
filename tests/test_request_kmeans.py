import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from hitlens.operators import ingest, similarity as S
from hitlens.plans import request_jobs as RJ
from tests import dense_similarity as D
from tests.test_parser_edges import SAMPLE, lines_df


def cleaned_of(spark, lines):
    return S.similarity_input(ingest.requests(lines_df(spark, lines)))


def test_fixture_two_means(spark):
    fitted = RJ.fit_request_kmeans(cleaned_of(spark, SAMPLE), k=2, seeds=[0, 5])
    summary = {r.cluster_no: r for r in fitted.summary().collect()}
    assert summary[1].members == 4 and summary[2].members == 2
    assert summary[1].cost == pytest.approx(9.953125, abs=1e-9)
    assert summary[1].last_coordinate == pytest.approx(0.0, abs=1e-12)
    assert summary[2].last_coordinate == pytest.approx(1.0, abs=1e-12)
    cents = {(r.cluster_no, r.basis_line_no): r.value for r in fitted.centroids().collect()}
    assert [cents[(1, j)] for j in range(1, 6)] == pytest.approx([1.5, 0.875, 1.125, 0.1875, 0.0])
    assert [cents[(2, j)] for j in range(1, 6)] == pytest.approx([0.0, 0.0, 0.375, 1.0, 1.0])
    members = {r.line_no: r.cluster_no for r in fitted.members().collect()}
    assert members == {0: 1, 1: 1, 2: 1, 3: 1, 4: 2, 5: 2}


def test_fixture_levels(spark):
    levels = {round(r.score * 100): r.cells for r in S.similarity_levels(cleaned_of(spark, SAMPLE)).collect()}
    assert levels == {0: 16, 75: 5, 125: 3, 200: 6}


def random_log(seed, n):
    """Generated lines (made up for the test) with repeated keys, a hot address and bad dates."""
    rnd = random.Random(seed)
    ips = ["10.0.0.1"] * 6 + ["10.0.0.2", "10.0.0.3", "h.example", "2001:db8::1"]
    paths = ["/", "/", "/a", "/b?x=1", "/c"]
    sizes = ["0", "100", "-", "250", "100"]
    out = []
    for i in range(n):
        day = rnd.choice(["10", "11", "32"])
        hh, mm = rnd.choice([9, 21, 10]), rnd.choice([15, 16])
        status = rnd.choice(["200", "200", "404", "304"])
        out.append(f'{rnd.choice(ips)} - - [{day}/Mar/2024:{hh:02d}:{mm:02d}:00 +0000] "GET {rnd.choice(paths)} HTTP/1.1" '
                   f'{status} {rnd.choice(sizes)}')
    return out


def dense_rows(cleaned):
    return sorted((r.line_no, r.ip, r.content_size, r.endpoint, r.clock_key) for r in cleaned.collect())


@pytest.mark.parametrize("seed,n,k", [(1, 40, 3), (2, 60, 5), (3, 25, 4)])
def test_matches_dense_lloyd(spark, seed, n, k):
    cleaned = cleaned_of(spark, random_log(seed, n))
    rows = dense_rows(cleaned)
    ids, x = D.matrix(rows)
    seeds = D.first_distinct(rows, k)
    assign, centers, dist = D.lloyd(x, seeds)
    fitted = RJ.fit_request_kmeans(cleaned, k=k)
    got = {r.line_no: (r.cluster_no, r.distance) for r in fitted.members().collect()}
    # Number dense clusters by smallest member line_no, as the job does.
    order = sorted(set(assign), key=lambda c: min(ids[i] for i in range(len(ids)) if assign[i] == c))
    number = {c: n + 1 for n, c in enumerate(order)}
    for i, line in enumerate(ids):
        assert got[line][0] == number[assign[i]]
        assert got[line][1] == pytest.approx(dist[i], abs=1e-9)
    summary = {r.cluster_no: r for r in fitted.summary().collect()}
    assert summary[1].cost == pytest.approx(dist.sum(), rel=1e-9)
    for c, no in number.items():
        assert summary[no].last_coordinate == pytest.approx(centers[c][-1], abs=1e-9)
    cents = {(r.cluster_no, r.basis_line_no): r.value for r in fitted.centroids().collect()}
    for c, no in number.items():
        assert [cents[(no, j)] for j in ids[1:]] == pytest.approx(list(centers[c]), abs=1e-9)


def test_levels_and_pairs_match_dense(spark):
    cleaned = cleaned_of(spark, random_log(7, 50))
    rows = dense_rows(cleaned)
    ids, x = D.matrix(rows)
    want = {}
    for v in x.flatten():
        want[round(v * 100)] = want.get(round(v * 100), 0) + 1
    got = {round(r.score * 100): r.cells for r in S.similarity_levels(cleaned).collect()}
    assert got == want
    pairs = {(r.left_id, r.right_id): r.score for r in S.similarity_pairs(cleaned).collect()}
    brute = {}
    for a in range(len(rows)):
        for b in range(a + 1, len(rows)):
            sc = D.score(rows[a][1:], rows[b][1:])
            if sc > 0:
                brute[(rows[a][0], rows[b][0])] = sc
    assert pairs == brute
    strong = {(r.left_id, r.right_id) for r in S.similarity_pairs(cleaned, 1.5).collect()}
    assert strong == {p for p, sc in brute.items() if round(sc * 100) >= 150}


def test_bisecting_leaves_are_means(spark):
    cleaned = cleaned_of(spark, random_log(11, 60))
    rows = dense_rows(cleaned)
    ids, x = D.matrix(rows)
    fitted = RJ.fit_request_bisecting(cleaned, k=4)
    labels = {r.line_no: (r.cluster_no, r.distance) for r in fitted.members().collect()}
    assert {c for c, _ in labels.values()} == {1, 2, 3, 4}
    total = 0.0
    for c in range(1, 5):
        members = [i for i, line in enumerate(ids) if labels[line][0] == c]
        center = x[members].mean(axis=0)
        for i in members:
            want = ((x[i] - center) ** 2).sum()
            assert labels[ids[i]][1] == pytest.approx(want, abs=1e-9)
            total += want
    summary = fitted.summary().collect()
    assert summary[0].cost == pytest.approx(total, rel=1e-9)
    assert sum(r.members for r in summary) == len(ids)


def test_levels_shuffle_requests_for_few_sets_of_keys(spark):
    cleaned = cleaned_of(spark, random_log(61, 30))
    points = cleaned.groupBy(*S.KEYS).agg(F.count(F.lit(1)).alias("n"), F.count(F.lit(1)).alias("b"))
    plan = S.agreeing_cells(points, S.KEYS)._jdf.queryExecution().optimizedPlan().toString()
    copies = [line.count("[") - 1 for line in plan.splitlines() if "Expand [" in line]
    assert copies and max(copies) <= 7  # a copy of each request for every set of keys


def test_cost_runs_share_a_pass_only_while_tables_stay_small():
    assert RJ.runs_together([2, 3, 4, 5], 100) == [[2, 3, 4, 5]]
    assert RJ.runs_together([2, 3, 4, 5], 7) == [[2, 3], [4], [5]]
    assert RJ.runs_together([2, 3], 0) == [[2], [3]]
