"""Quality grades of whole texts by ordinal cumulative-link regression on graded ratings.

One set of hashed-text weights places a text on a scale, and ordered thresholds cut the scale into
grades: P(grade <= k) = 1 / (1 + exp(value - threshold k)). So a rating says something about all
grades at once, and the model gives an expected grade and the chance of a grade at or above any level.

A text's features are its words, its runs of three character kinds (case, digits, blanks and each
sign), and whether words repeat the one before; each is hashed to a weight and counts by its share.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitlens.llm import arrays

#: Rated texts learned from, at most.
DOCUMENTS = 4000
WORDS, KINDS = 1 << 14, 1 << 12
STEPS, RATE, DECAY = 250, 0.05, 1e-4


@cache
def _kinds() -> np.ndarray:
    """Kind of each code point: 1 small letter, 2 capital, 3 digit, 4 white space, 5 up for signs."""
    out = np.ones(0x20000, np.int64)
    for c in range(len(out)):
        x = chr(c)
        out[c] = (2 if x.isupper() else 1) if x.isalpha() else 3 if x.isdigit() else 4 if x.isspace() else 5 + c % 59
    return out


def features(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of the texts: text, number of the weight, share; those of a text lie together."""
    points, starts = arrays.characters(texts)
    hashes, _, _, bounds = arrays.words(points, starts)
    count = np.diff(bounds)
    of_word = np.repeat(np.arange(len(texts)), count)
    again = np.concatenate([[False], (hashes[1:] == hashes[:-1]) & (of_word[1:] == of_word[:-1])]) if len(hashes) else np.zeros(0, bool)
    kind = _kinds()[np.minimum(points, 0x1FFFF)]
    runs = (kind[:-2] * 4096 + kind[1:-1] * 64 + kind[2:]).astype(np.uint64)
    of_run = np.repeat(np.arange(len(texts)), np.diff(starts))[: len(runs)]
    whole = of_run == np.repeat(np.arange(len(texts)), np.diff(starts))[2:]  # not across two texts
    width = WORDS + KINDS + 1
    rows = [
        (of_word * width + (hashes >> np.uint64(50)).astype(np.int64), 0.5 / np.maximum(count, 1)[of_word]),
        (of_run[whole] * width + WORDS + (arrays.mixed(runs[whole] + np.uint64(1)) >> np.uint64(52)).astype(np.int64), 3.0 / np.diff(starts)[of_run[whole]]),
        (of_word[again] * width + width - 1, 3.0 / np.maximum(count, 1)[of_word[again]]),
    ]
    total = np.bincount(np.concatenate([r[0] for r in rows]), np.concatenate([r[1] for r in rows]), len(texts) * width)
    at = np.flatnonzero(total)
    return at // width, at % width, total[at]


@dataclass
class QualityModel:
    """``grades`` in ascending order, one threshold fewer, and a weight per feature."""

    grades: list[int]
    thresholds: np.ndarray
    weights: np.ndarray

    def values(self, texts: list[str | None]) -> np.ndarray:
        text, number, share = features(texts)
        return np.bincount(text, share * self.weights[number], len(texts))

    def at_least(self, values: np.ndarray) -> np.ndarray:
        """Chance of each grade but the lowest, or a higher one (texts x grades - 1)."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - values[:, None], -50, 50)))


def train(texts: list[str], ratings: list[int]) -> QualityModel:
    """Fits thresholds and weights by gradient steps on the likelihood of the ratings."""
    grades = sorted(set(ratings))
    weights = np.zeros(WORDS + KINDS + 1)
    if len(grades) < 2:
        return QualityModel(grades, np.zeros(0), weights)
    parts = [(a, features(texts[a : a + 100])) for a in range(0, len(texts), 100)]
    text = np.concatenate([a + p[0] for a, p in parts])
    number, share = (np.concatenate([p[k] for _, p in parts]) for k in (1, 2))
    y = np.searchsorted(grades, ratings)
    below = np.cumsum(np.bincount(y, minlength=len(grades)))[:-1] / len(y)
    start = np.log(below / (1 - below))
    # The first threshold and the logarithms of the gaps: thresholds stay in order whatever the steps.
    free = np.concatenate([start[:1], np.log(np.maximum(np.diff(start), 0.05))])
    state = [np.zeros(len(weights) + len(free)) for _ in range(2)]
    for step in range(1, STEPS + 1):
        gaps = np.exp(free[1:])
        edges = np.concatenate([[-np.inf], free[0] + np.concatenate([[0], np.cumsum(gaps)]), [np.inf]])
        value = np.bincount(text, share * weights[number], len(texts))
        upper, lower = (1 / (1 + np.exp(np.clip(value - edges[y + k], -50, 50))) for k in (1, 0))
        chance = np.maximum(upper - lower, 1e-9)
        up, low = upper * (1 - upper) / chance, lower * (1 - lower) / chance
        by_value = (up - low) / len(y)
        edge = np.bincount(y, -up, len(grades))[:-1] + np.bincount(y, low, len(grades))[1:]
        after = np.cumsum(edge[::-1])[::-1] / len(y)
        slope = np.concatenate([np.bincount(number, share * by_value[text], len(weights)) + DECAY * weights, after[:1], after[1:] * gaps])
        for k, power in ((0, slope), (1, slope**2)):
            state[k] += (power - state[k]) * (0.1, 0.01)[k]
        change = RATE * 4 * (state[0] / (1 - 0.9**step)) / (np.sqrt(state[1] / (1 - 0.99**step)) + 1e-8)
        weights -= change[: len(weights)]
        free -= change[len(weights) :] / 4
    return QualityModel(grades, free[0] + np.concatenate([[0], np.cumsum(np.exp(free[1:]))]), weights)


def learn(docs: DataFrame, ratings: DataFrame, documents: int = DOCUMENTS) -> QualityModel:
    """Learns from ``docs`` (doc_id, text) and ``ratings`` (doc_id, grade): at most ``documents`` rated texts, chosen by id.

    Null texts and grades teach nothing; of several ratings the lowest counts.
    """
    known = ratings.where("grade IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("grade").cast("int").alias("grade"))
    order = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    below = int(min(1.0, 2 * documents / max(1, known.count())) * (1 << 30))
    some = known.where(order < below).orderBy(order, "doc_id").limit(documents)
    rows = docs.where("text IS NOT NULL").join(some, "doc_id").select("doc_id", "text", "grade").orderBy("doc_id", "text").collect()
    return train([r["text"] for r in rows], [r["grade"] for r in rows])


def grade(docs: DataFrame, model: QualityModel, level: int = 1) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, expected_grade, tail_probability, selected.

    tail_probability is the chance of a grade of at least ``level``; a document is selected from 0.5 on.
    Null texts are graded as empty ones. With fewer than two grades known, all get the known one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # weights of fixed number

    def graded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        steps = np.diff(own.grades).astype(float)
        tail = int(np.searchsorted(own.grades, level)) - 1
        for batch in batches:
            column = batch.column("text")
            for a, b in arrays.runs(column):
                chance = own.at_least(own.values(column.slice(a, b - a).to_pylist())) if len(steps) else np.zeros((b - a, 0))
                expected = (own.grades[0] if own.grades else 0) + chance @ steps
                high = chance[:, tail] if 0 <= tail < len(steps) else np.full(b - a, float(tail < 0))
                yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id").slice(a, b - a), "expected_grade": expected, "tail_probability": high, "selected": high >= 0.5})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(graded, "doc_id long, expected_grade double, tail_probability double, selected boolean")
