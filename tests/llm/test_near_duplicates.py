"""Candidates from the forest of MinHash tries: what it must find, and what it must not compare."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from hitlens.llm import near_duplicates
from hitlens.session import Scratch


def signed(spark, texts):
    _, _, signature, sketch = near_duplicates.signatures(texts)
    rows = [(i, bytearray(a.tobytes()), bytearray(b.tobytes())) for i, (a, b) in enumerate(zip(signature, sketch, strict=True))]
    return spark.createDataFrame(rows, "node long, signature binary, sketch binary")


def prose(chance, n):
    return [f"w{chance.randrange(5000)}" for _ in range(n)]


@pytest.mark.parametrize("crowd", [1000, 6])
def test_pairs_just_above_the_similarity_are_found(spark, monkeypatch, crowd):
    monkeypatch.setattr(near_duplicates, "CROWD", crowd)
    chance = random.Random(5)
    common = prose(chance, 100)  # in all texts, so that short prefixes are crowded
    texts = []
    for _ in range(150):
        own = common + prose(chance, 200)
        other = list(own)
        for at in range(105, 300, 34):  # six words changed, 30 of 296 runs: a similarity of 0.82
            other[at] = "changed"
        texts += [" ".join(own), " ".join(other)]
    found = near_duplicates.candidates(signed(spark, texts), Scratch(spark, "test"))
    pairs = {(min(r.a, r.b), max(r.a, r.b)) for r in found.collect()}
    assert sum((i, i + 1) in pairs for i in range(0, 300, 2)) >= 147
    assert len(pairs) <= 155  # texts that share only the common passage aren't candidates


def test_prefixes_in_crowded_nodes_stay_longer(spark, monkeypatch):
    """Texts with a common passage meet in short prefixes; few of them are compared."""
    chance = random.Random(6)
    common = prose(chance, 250)
    texts = signed(spark, [" ".join(common + prose(chance, 150)) for _ in range(600)])
    compared = []
    for crowd in (1000, 20):
        monkeypatch.setattr(near_duplicates, "CROWD", crowd)
        scratch = Scratch(spark, "test")
        assert near_duplicates.candidates(texts, scratch).count() < 20
        members = spark.read.parquet(f"{scratch.root}/00002")
        compared.append(members.groupBy("key").agg(F.count("*").alias("n")).agg(F.sum(F.col("n") * F.col("n"))).first()[0])
    assert compared[1] < compared[0] / 2


def test_rows_are_joined_by_agreeing_sketches():
    chance = np.random.default_rng(8)
    size = [1, 2, 5, 31, 33, 60]
    group = np.repeat(np.arange(len(size)), size)
    sketch = chance.integers(0, 4, (len(group), near_duplicates.SKETCH)).astype(np.uint8)
    for i in range(1, len(group)):  # chains of like rows
        if chance.random() < 0.6:
            sketch[i] = sketch[max(0, i - chance.integers(1, 4))]
            sketch[i, chance.integers(0, near_duplicates.SKETCH, 24)] = 9
    want = np.arange(len(group))
    near = [(a, b) for a, b in itertools.combinations(range(len(group)), 2) if group[a] == group[b] and (sketch[a] == sketch[b]).sum() >= 80]
    for _ in group:
        for a, b in near:
            want[a] = want[b] = min(want[a], want[b])
    assert len(near) > 20 and (near_duplicates.joined(group, sketch, 80) == want).all()


def test_recall_target_sets_the_prefix_length():
    for similarity, recall in ((0.8, 0.995), (0.9, 0.999), (0.5, 0.9)):
        n = near_duplicates.prefix_length(similarity, recall)
        chance = [1 - (1 - similarity**k) ** near_duplicates.TREES for k in (n, n + 1)]
        assert chance[0] >= recall or n == 1
        assert chance[1] < recall or n == near_duplicates.DEPTH
