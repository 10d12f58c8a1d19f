from collections import Counter

from hitlens.functions import text
from hitlens.operators import ingest
from hitlens.operators import similarity as S
from tests.test_request_kmeans import cleaned_of, random_log


def test_shortest_decimals(spark):
    df = spark.createDataFrame([([0.0, 0.75, 1.05, 0.3 + 0.15, 1.2e-5, 2.0],)], "v array<double>")
    got = df.select(text.joined_doubles_text(" ", True)("v").alias("t")).collect()[0].t
    assert got == "0.0 0.75 1.05 0.44999999999999996 0.000012 2.0 "
    got = df.select(text.center_text()("v").alias("t")).collect()[0].t
    assert got == "0.0\n0.75\n1.05\n0.44999999999999996\n0.000012\n2.0"


def test_landmark_vectors_match_scores(spark):
    from tests import dense_similarity as D

    cleaned = cleaned_of(spark, random_log(32, 30))
    basis = S.choose_landmarks(cleaned, 8)
    brows = sorted((r.line_no, r.ip, r.content_size, r.endpoint, r.clock_key) for r in basis.collect())
    for r in S.landmark_vectors(cleaned, basis).collect():
        row = [x for x in cleaned.collect() if x.line_no == r.row_id][0]
        keys = (row.ip, row.content_size, row.endpoint, row.clock_key)
        assert list(r.features) == [D.score(keys, b[1:]) for b in brows]


def test_landmark_groups_stand_for_all_requests(spark):
    cleaned = cleaned_of(spark, random_log(33, 300))
    basis = S.choose_landmarks(cleaned, 3).cache()
    whole = Counter(tuple(r.features) for r in S.landmark_vectors(cleaned, basis).collect())
    groups = S.landmark_vectors(S.landmark_groups(cleaned, basis), basis, "n").collect()
    grouped = Counter()
    for r in groups:
        grouped[tuple(r.features)] += r.n
    assert grouped == whole and len(groups) < cleaned.count()
    shared = S.landmark_vectors(S.landmark_groups(cleaned, basis), basis, *S.KEYS)
    looked_up = S.with_group_features(cleaned, basis, shared).collect()
    assert sorted(map(tuple, looked_up)) == sorted(map(tuple, S.landmark_vectors(cleaned, basis).collect()))


def test_rendered_lines_parse_again(spark):
    lines = spark.createDataFrame([(1, "a.log", 'h - u [10/Mar/2024:09:15:01 +0200] "GET /x HTTP/1.1" 099 -')], "line_no long, file_name string, value string")
    fields = ["ip", "client_id", "user_id", "ts_raw", "method", "endpoint", "protocol", "status", "content_size"]
    first = ingest.requests(lines)
    again = ingest.requests(first.select("line_no", "file_name", text.log_line(*[first[c] for c in fields]).alias("value")))
    assert again.collect() == first.collect() and first.first().status == 99
