"""SimHash fingerprints and their classes against brute force on small made-up texts."""

import random

import numpy as np
import pytest
import xxhash

from hitlens.llm import fingerprints as fp

SCHEMA = "doc_id long, text string, node string"


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_classes(prints):
    """The least id reachable over pairs of prints that differ in at most four bits."""
    root = {i: i for i, _ in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints:
            for j, b in prints:
                if (a ^ b).bit_count() <= 4 and root[j] < root[i]:
                    root[i], changed = root[j], True
    return root


@pytest.mark.parametrize("part", [1 << 20, 7, 40])
def test_fingerprint_equals_plain_count_however_texts_are_cut(part, monkeypatch):
    monkeypatch.setattr(fp, "PART", part)
    chance = random.Random(3)
    texts = [None, "", " \t\n", "one", "One TWO three", "É é a b", "a\x0bb\x0cc\rd e", "x y z w v"]
    texts += [" ".join(chance.choice(["ab", "c", "Def", "gh" * 20]) for _ in range(chance.randrange(1, 60))) + chance.choice(["", "  "]) for _ in range(60)]
    for t in texts:
        assert fp.fingerprint(None if t is None else t.encode()) == plain_fingerprint(t), t


@pytest.mark.parametrize("crowd", [16_384, 3])
def test_classes_equal_brute_force(spark, crowd, monkeypatch):
    """Also with blocks that count as crowded from four fingerprints on, which are lengthened and tiled."""
    monkeypatch.setattr(fp, "CROWD", crowd)
    monkeypatch.setattr(fp, "ROWS", 50)
    chance = random.Random(5)
    base = [[f"w{chance.randrange(500)}" for _ in range(120)] for _ in range(8)]
    rows = [(1, None, "x"), (2, "", "x"), (3, "short one", "x"), (4, "short one", "x"), (None, "short one", "x"), (None, "nobody else", "x"), (4, "short one", "x")]
    for i in range(10, 90):
        words = list(chance.choice(base))
        for _ in range(chance.randrange(3)):
            words[chance.randrange(120)] = "changed"
        rows.append((i, " ".join(words), "x"))
    got = [tuple(r) for r in fp.simhash_classes(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()]
    root = plain_classes(list({i: plain_fingerprint(t) for i, t, _ in rows if i is not None}.items()))
    known = {plain_fingerprint(t): root[i] for i, t, _ in rows if i is not None}
    want = [(i, f"{plain_fingerprint(t):016x}", known.get(plain_fingerprint(t))) for i, t, _ in rows]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert len({c for _, _, c in got}) < 40  # near copies met


def test_empty_table(spark):
    assert fp.simhash_classes(spark.createDataFrame([], SCHEMA)).collect() == []


def test_heads_of_one_large_group():
    chance = np.random.default_rng(1)
    centre = chance.integers(0, 1 << 63, dtype=np.uint64)
    prints = np.unique(centre ^ (np.uint64(1) << chance.integers(0, 64, 400, dtype=np.uint64)) ^ (np.uint64(1) << chance.integers(0, 64, 400, dtype=np.uint64)))
    prints = np.append(prints, centre ^ np.uint64((1 << 40) - 1))
    head = fp.heads(prints, np.arange(len(prints)) + 7)
    assert set(head[:-1]) == {7} and head[-1] == len(prints) + 6
