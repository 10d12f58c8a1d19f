"""Toxicity scores: the string kernel against its plain form, odd texts, and accuracy on held-out labels."""

import itertools
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from hitlens.llm import arrays, jobs, toxicity
from hitlens.sources.tables import table
from tests.conftest import data_root


@pytest.fixture(scope="module")
def model():
    # Insults made up for the test, inflected.
    toxic = [f"plain words here{i} you zorgblat{e} go away{i}" for i in range(40) for e in ("", "s", "ish")]
    clean = [f"plain words here{i} you friend{e} go away{i}" for i in range(40) for e in ("", "s", "ish")]
    return toxicity.train(toxic, clean)


def plain_value(word: list[int], weights: np.ndarray) -> float:
    """Value of a word from all its gapped three-letter runs, one by one; the white space before it counts as a letter."""
    letters, value, square = [0, *word], 0.0, 0.0
    for a, b, c in itertools.combinations(range(max(5, len(letters))), 3):  # short words are as long as those of four letters
        if c - a < toxicity.SPAN:
            weight = toxicity.DECAY ** (c - a - 2)
            square += weight * weight
            if c < len(letters):
                value += weight * weights[letters[a] << 12 | letters[b] << 6 | letters[c]]
    return value / square**0.5


def test_words_score_as_by_their_plain_gapped_runs(model):
    chance = np.random.default_rng(3)
    weights = chance.normal(size=1 << 18).astype(np.float32)
    machine = toxicity.ToxicityModel(model.classes, weights)
    words = [chance.integers(1, 64, n).tolist() for n in (1, 2, 3, 7, toxicity.LONG, toxicity.LONG + 1, 90)]
    codes = np.array([c for w in words for c in (0, *w)], np.uint8)
    wanted = [plain_value(w, weights) for w in words[:5]]
    for w in words[5:]:  # long words: the best of all their stretches
        wanted.append(max(plain_value(w[i : i + n], weights) for n in toxicity.STRETCHES for i in range(len(w) - n + 1)))
    assert np.allclose(machine.word_values(codes)[0], wanted, atol=1e-4)


def test_insults_are_found_in_texts_without_blanks(model):
    clean = "plainwordshereandthereforallofyourfriendsthatgoawayandcomeback"
    scores = model.scores([clean, clean[:30] + "zorgblat" + clean[30:], clean * 50, clean * 50 + "zorgblat" + clean])
    assert (scores[[1, 3]] >= toxicity.TOXIC_FROM).all() and (scores[[0, 2]] < 0.5).all()


def test_very_long_texts_are_scored_in_parts_without_a_difference(model, monkeypatch):
    text = "plain words and a z o r g b l a t here, the friends go away " * 40
    whole = model.scores([text, "plain", None, "x" * 3000])
    monkeypatch.setattr(toxicity, "PART", 50)
    assert len(list(toxicity.parts(text))) > 20 and "".join(toxicity.parts(text)) == text
    assert np.allclose(model.scores([text, "plain", None, "x" * 3000]), whole)


def test_rows_come_back_one_for_one(spark, model):
    docs = spark.createDataFrame([(1, "what a zorgblat", 0.5), (1, "what a zorgblat", 0.5), (2, None, None), (None, "", 0.1), (3, "12 %", 0.2)], "doc_id long, text string, score double")
    found = [(r.doc_id, r.predicted) for r in toxicity.score(docs, model).collect()]
    assert sorted(found, key=str) == [(1, 1), (1, 1), (2, 0), (3, 0), (None, 0)]
    assert toxicity.score(docs.limit(0), model).count() == 0
    labels = spark.createDataFrame([(1, 1), (1, None), (None, 1), (2, 0)], "doc_id long, toxic int")
    assert toxicity.score(docs, toxicity.learn(docs, labels)).where("predicted = 1").count() == 0  # no clean text to learn from
    assert toxicity.score(docs, toxicity.learn(docs, labels.limit(0))).where("score > 0.01").count() == 0


def test_traits_tell_copies(model):
    text = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(200))
    assert len(toxicity.without_copies([toxicity.traits(t) for t in (text, text + " more", "another text of only a few words", "", "")])) == 4
    assert arrays.shingles(*[np.zeros(0, np.uint64), np.zeros(1, int)])[0].size == 0


def test_held_out_labels(spark):
    sf01 = os.path.join(data_root(), "sf0.1")
    labels = table(spark, sf01, "labels").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    rows = jobs.toxicity_scores(spark, sf01).where("held_out").join(labels, "doc_id").groupBy("toxic").agg(F.avg("predicted").alias("share")).collect()
    share = {r.toxic: r.share for r in rows}
    assert share[1] >= 0.9 and share[0] <= 0.03
