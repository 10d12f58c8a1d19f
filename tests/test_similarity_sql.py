import pytest

from hitlens.operators import similarity as S
from hitlens.operators import similarity_sql as Q
from hitlens.plans import request_jobs as J
from tests.helpers import assert_same_rows, duck


@pytest.mark.parametrize("folder", ["sf0001", "sf001", "odd"])
def test_groups_and_strong_pairs(spark, request, folder):
    base = request.getfixturevalue(folder)
    assert_same_rows(J.repeated_request_groups(spark, base), duck(base, Q.REPEATED_REQUEST_GROUPS))
    assert_same_rows(J.similar_request_groups(spark, base), duck(base, Q.SIMILAR_REQUEST_GROUPS))
    assert_same_rows(J.strong_similarity_pairs(spark, base), duck(base, Q.STRONG_SIMILARITY_PAIRS))


def test_all_pairs_small(spark, sf0001):
    assert_same_rows(J.similarity_pairs(spark, sf0001), duck(sf0001, Q.SIMILARITY_PAIRS))


def test_levels_sum_to_matrix_cells(spark, sf001):
    n = J.cleaned_similarity_input(spark, sf001).count()
    total = sum(r.cells for r in J.similarity_levels(spark, sf001).collect())
    assert total == n * (n - 1)


def test_groups_by_a_clock_leave_out_null_clocks(spark):
    rows = [(1, "a", 1, "/x", 5), (2, "b", 2, "/y", 5), (3, "c", 3, "/z", None), (4, "d", 4, "/w", None)]
    cleaned = spark.createDataFrame(rows, "line_no long, ip string, content_size long, endpoint string, clock_key int")
    groups = S.similar_request_groups(cleaned, 0.1).collect()
    assert [(r.shared, r.clock_key, r.requests, int(r.pairs)) for r in groups] == [("clock_key", 5, 2, 1)]


def test_pairs_of_large_groups_are_formed_in_tiles(spark, monkeypatch):
    monkeypatch.setattr(S, "TILE", 7)
    rows = [(i, "a" if i % 3 else "b", i % 4, "/x" if i % 5 else "/y", None if i % 7 == 0 else i % 2) for i in range(60)]
    cleaned = spark.createDataFrame(rows, "line_no long, ip string, content_size long, endpoint string, clock_key int")
    expected = {}
    for x in rows:
        for y in rows:
            score = sum(w for w, a, b in zip(S.WEIGHTS, x[1:], y[1:]) if a == b and a is not None)
            if x[0] < y[0] and score > 0:
                expected[x[0], y[0]] = round(score * 100)
    for least in (None, 1.0, 1.5):
        pairs = S.similarity_pairs(cleaned, least)
        found = [(r.left_id, r.right_id, round(r.score * 100)) for r in pairs.collect()]
        assert sorted(found) == sorted((*ids, score) for ids, score in expected.items() if score >= 100 * (least or 0))


def test_no_task_meets_a_whole_large_group(spark, monkeypatch):
    monkeypatch.setattr(S, "TILE", 50)
    cleaned = spark.range(1000).selectExpr("id line_no", "'a' ip", "id content_size", "'/x' endpoint", "0 clock_key")
    joined = S._pairs_sharing(cleaned, ["ip", "endpoint"])
    meetings = joined.groupBy("l._a", "l._b").count()
    assert joined.count() == 1000 * 999 // 2
    assert meetings.count() == 20 * 21 // 2
    assert meetings.agg({"count": "max"}).first()[0] < 100 * 100
