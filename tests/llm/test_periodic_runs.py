"""Periodic runs against brute force over made-up word sequences."""

import hashlib
import random

from hitlens.llm import periodic_runs as pr


def plain_runs(words):
    out = []
    for q in range(1, len(words) // 4 + 1):
        same = [words[i] == words[i + q] for i in range(len(words) - q)] + [False]
        start = 0
        for i, s in enumerate(same):
            if not s:
                length = i - start + q
                stretch = words[start : start + length]
                smaller = any(all(x == y for x, y in zip(stretch, stretch[p:])) for p in range(1, q))
                if i > start and length >= max(6, 4 * q) and not smaller:
                    out.append((start, length, q))
                start = i + 1
    return sorted(out, key=lambda r: (r[0], r[2]))


def texts():
    chance = random.Random(2)
    yield from (b"", b"a", b"a a a a a", b"a a a a a a", b"a b a b a b a", b"a b a b a b a b", b"x a a a a a a y a a a a a a")
    for _ in range(300):
        words = []
        for _ in range(chance.randrange(1, 6)):
            block = [chance.choice("abcde") for _ in range(chance.randrange(1, 14))]
            words += block * chance.randrange(1, 8) + block[: chance.randrange(len(block))]
        yield " ".join(words).encode()
    for letters in ("ab", "a", "abc"):
        for _ in range(100):
            yield " ".join(chance.choice(letters) for _ in range(chance.randrange(90))).encode()


def test_runs_equal_brute_force():
    some = 0
    for text in texts():
        want = plain_runs(text.split())
        assert pr.find_runs(text.split()) == want, text
        some += len(want)
    assert some > 500


def test_inner_repeats_of_a_long_period():
    """A period whose own sequences come twice, so that their next occurrence is nearer than the period."""
    block = (b"a b c d e x a b c d e y " * 1).split()
    assert pr.find_runs(block * 5) == [(0, 60, 12)] == plain_runs(block * 5)


def test_very_long_texts():
    assert pr.find_runs([b"w"] * 1_000_000) == [(0, 1_000_000, 1)]
    words = [b"%d" % (i % 1000) for i in range(300_000)] + [b"%d" % (i * i) for i in range(1000, 50_000)]
    assert pr.find_runs(words) == [(0, 300_000, 1000)]


def test_table_with_odd_rows(spark):
    rows = [(1, "p q " * 5 + "end", "a"), (1, "p q " * 5 + "end", "a"), (None, None, "b"), (2, "", "c"), (3, "x\x0b\x0cy z  w", "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = sorted((r.doc_id or 0, [tuple(x) for x in r.runs], r.collapsed) for r in pr.periodic_runs(docs).collect())
    assert got == [(0, [], ""), (1, [(0, 10, 2)], "p q end"), (1, [(0, 10, 2)], "p q end"), (2, [], ""), (3, [], "x y z w")]
    sums = {r.doc_id: r for r in pr.run_digests(pr.periodic_runs(docs)).collect()}
    assert tuple(sums[1])[1:6] == (1, 0, 10, 2, 5000)
    assert sums[1].runs_sha256 == hashlib.sha256(b"0,10,2\n").hexdigest()
    assert sums[1].collapsed_sha256 == hashlib.sha256(b"p q end").hexdigest()
    assert tuple(sums[2])[1:6] == (0, None, None, None, None) and sums[2].runs_sha256 == hashlib.sha256(b"").hexdigest()
    assert pr.periodic_runs(docs.limit(0)).collect() == []
