"""Toxicity of whole texts by a support vector machine over a subsequence string kernel.

Two words are alike in this kernel if they share runs of three letters in the same order, gaps
allowed: each letter skipped multiplies a shared run's weight by DECAY, and a run spans at most SPAN
letters. So an insult stays close to its inflected forms and to spellings with letters put in;
signs and digits inside a word are skipped. Neighbouring one-letter words also count as one word, which
finds insults spelled with blanks. Landmark words span the machine's feature space (Nyström).
As its value for a word is a weighted sum over the word's letter runs, the landmarks fold into one
table of weights after training, and scoring is a few array operations per letter.

Labels belong to texts, not to words: in each round of training, the word of a toxic text that scores
highest stands for the text, against the highest words of clean texts in this and all earlier rounds. A
text scores as its highest word; in very long words, as of texts without blanks, short stretches count as words.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitlens.llm import arrays

#: Labelled texts learned from: at most so many of each label.
DOCUMENTS = 3000
SPAN, DECAY = 5, 0.7
LANDMARKS, ROUNDS, COST = 600, 6, 10.0
#: Least surprise, in nats, of a word that never occurs in clean texts.
SURE = 12
#: A text is called toxic from this score on.
TOXIC_FROM = 0.7
_GAPS = [(a, b) for b in range(2, SPAN) for a in range(1, b)]
#: Words of more letters, as in texts without blanks, are scored by their highest stretch of one of these lengths.
LONG, STRETCHES = 32, range(6, 11)
#: Longer texts are scored in parts of about so many characters.
PART = 1_000_000
#: Two words of several letters, between which a text can be cut without cutting a word, one spelled with blanks included.
_BETWEEN = re.compile(r"[^\W\d_]{2}\s+[^\W\d_]{2}")


def _norm(letters: np.ndarray | int) -> np.ndarray:
    """Length of the feature vector of a word with so many letters and the white space before it, each run counted by itself.

    Words of fewer than four letters count as of four: the start of an insult alone shouldn't look like all of it.
    """
    return np.sqrt(sum(np.maximum(0, np.maximum(letters, 4) + 1 - b) * DECAY ** (2 * (b - 2)) for _, b in _GAPS))


def _letters(points: np.ndarray, starts: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Letter classes of the texts (0: white space) without other signs, and where each text starts."""
    codes = classes[np.minimum(points, len(classes) - 1)]
    keep = codes < 255
    return codes[keep], np.concatenate([[0], np.cumsum(keep)])[starts]


def _spelled(codes: np.ndarray, bounds: np.ndarray, wide: bool) -> tuple[np.ndarray, np.ndarray]:
    """Words spelled with blanks, each behind white space, and the text of each: three or more one-letter words in a row.

    Unless ``wide``, more than one blank ends such a word.
    """
    letter = np.concatenate([[False], codes > 0, [False]])
    alone = letter[1:-1] & ~letter[:-2] & ~letter[2:]
    at = np.flatnonzero(alone)
    text = np.searchsorted(bounds, at, side="right") - 1
    longer = np.cumsum(letter[1:-1] & ~alone)[at]  # letters of longer words so far: the same within a row
    new = (np.diff(text, prepend=-1) > 0) | (np.diff(longer, prepend=-1) > 0)
    if not wide:
        new |= np.diff(at, prepend=-9) > 2
    word = np.cumsum(new) - 1
    keep = np.bincount(word)[word] >= 3
    new, at, text = new[keep], at[keep], text[keep]
    return np.insert(codes[at], np.flatnonzero(new), 0), text[new]


def _runs(codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each gap pattern: the last places of three-letter runs within a word, their keys, and their weight."""
    wide = codes.astype(np.int32)
    begin = np.maximum.accumulate(np.where(codes == 0, np.arange(len(codes), dtype=np.int32), 0))
    for a, b in _GAPS:
        last = np.flatnonzero((begin[b:] <= np.arange(len(codes) - b)) & (codes[b:] > 0)) + b
        yield last, (wide[last - b] << 12) | (wide[last - b + a] << 6) | wide[last], DECAY ** (b - 2)


def parts(text: str) -> Iterator[str]:
    """The text in parts of about PART characters that cut no word; one without blanks stays whole."""
    at = 0
    while len(text) - at > PART and (gap := _BETWEEN.search(text, at + PART)):
        yield text[at : gap.start() + 2]
        at = gap.start() + 2
    yield text[at:]


@dataclass
class ToxicityModel:
    """``classes`` maps code points to letter classes, ``weights`` scores letter runs, ``slope`` and ``shift`` give odds."""

    classes: np.ndarray
    weights: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def word_values(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Value of each word and the place of the white space before it; ``codes`` begins with white space."""
        value = np.zeros(len(codes), np.float32)
        for last, key, weight in _runs(codes):
            value[last] += np.float32(weight) * self.weights[key]
        blank = np.flatnonzero(codes == 0)
        size = np.diff(blank, append=len(codes)) - 1
        total = np.add.reduceat(value, blank) / _norm(size)
        if (size > LONG).any():
            inside = np.repeat(size > LONG, size + 1)
            total[size > LONG] = self._stretches(codes[inside])
        return total[size > 0], blank[size > 0]

    def _stretches(self, codes: np.ndarray) -> np.ndarray:
        """For each word, all longer than any stretch, the value of its highest stretch, each taken as a word of its own."""
        blank = np.flatnonzero(codes == 0)
        ends = np.append(blank[1:], len(codes))
        padded = np.concatenate([codes, np.zeros(SPAN, np.uint8)]).astype(np.int32)
        opening = np.zeros(len(codes))  # values of the runs from the white space that a word beginning here would follow
        inner = {b: np.zeros(len(codes) + 1) for _, b in _GAPS}  # values of the runs that end before a place
        for (a, b), (last, key, weight) in zip(_GAPS, _runs(codes), strict=True):
            inner[b][last + 1] += weight * self.weights[key]
            opening += weight * self.weights[(padded[a - 1 : a - 1 + len(codes)] << 6) | padded[b - 1 : b - 1 + len(codes)]]
        for before in inner.values():
            np.cumsum(before, out=before)
        opening[blank] = -np.inf
        highest = np.full(len(blank), -np.inf)
        for n in STRETCHES:
            total = opening.copy()
            for b, before in inner.items():
                total[: len(codes) - n + 1] += before[n:] - before[b : len(before) - n + b]
            for k in range(1, n):  # stretches that reach into the next word
                total[ends - k] = -np.inf
            highest = np.maximum(highest, np.maximum.reduceat(total, blank) / _norm(n))
        return highest

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Probability that each text is toxic; 0 for texts without a letter."""
        long = [i for i, t in enumerate(texts) if t and len(t) > PART]
        out = self._scores([None if t and len(t) > PART else t for t in texts])
        for i in long:  # a text scores as its highest word, so its parts can be scored one by one
            out[i] = max(self._scores([part])[0] for part in parts(texts[i]))
        return out

    def _scores(self, texts: list[str | None]) -> np.ndarray:
        points, starts = arrays.characters(texts)
        codes, bounds = _letters(points, starts, self.classes)
        value, place = self.word_values(np.concatenate([np.zeros(1, np.uint8), codes]))
        first = np.searchsorted(place, bounds)
        highest = np.zeros(len(texts))
        some = first[1:] > first[:-1]
        if some.any():
            highest[some] = np.maximum.reduceat(value, first[:-1][some])
        for wide in (False, True):
            spelled, owner = _spelled(codes, bounds, wide)
            if len(owner):
                np.maximum.at(highest, owner, self.word_values(spelled)[0])
        return 1 / (1 + np.exp(np.clip(-(self.slope * highest + self.shift), -50, 50))) * some


def _machine(x: np.ndarray, y: np.ndarray, times: np.ndarray, cost: float) -> np.ndarray:
    """Weights (bias last) of a linear machine with squared hinge loss, by Newton steps; each row counts so many ``times``."""
    x = np.concatenate([x, np.ones((len(x), 1))], 1)
    share = cost * times / np.where(y > 0, max(1, times[y > 0].sum()), max(1, times[y < 0].sum()))  # both sides weigh the same
    w = np.zeros(x.shape[1])
    ridge = np.eye(x.shape[1]) * 1e-3
    for _ in range(20):
        near = y * (x @ w) < 1
        part = x[near] * share[near, None]
        new = np.linalg.solve(ridge + part.T @ x[near], part.T @ y[near])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w


def traits(text: str) -> tuple[str, list[int]]:
    """What training needs of a text: its different words in one string, and the least of its five-word runs under a few hash functions."""
    hashes, _, _, bounds = arrays.words(*arrays.characters([text]))
    runs, _ = arrays.shingles(hashes, bounds)
    least = [int(arrays.mixed(runs + np.uint64(k)).min().view(np.int64)) for k in range(6)] if len(runs) else []
    return " ".join(sorted(set(re.sub(r"[^\w\s]|[\d_]", "", text.lower()).split()))), least


def without_copies(texts: list[tuple[str, list[int]]]) -> list[str]:
    """Words of the texts but for copies of earlier ones, near ones too, whose words would count as if many texts had them."""
    seen: set[int] = set()
    out = []
    for words, least in texts:
        if seen.isdisjoint(least):
            out.append(words)
        seen.update(least)
    return out


def train(toxic: list[str], clean: list[str]) -> ToxicityModel:
    """Learns from whole texts. Without texts of either label every text gets the score 0."""
    return fit([traits(t) for t in toxic], [traits(t) for t in clean])


def fit(toxic: list[tuple[str, list[int]]], clean: list[tuple[str, list[int]]]) -> ToxicityModel:
    """Learns from the traits of texts."""
    fold, letter = arrays.tables()
    toxic, clean = without_copies(toxic), without_copies(clean)
    number: dict[str, int] = {}
    found = [np.array([number.setdefault(w, len(number)) for w in words.split()], np.int32) for words in (*toxic, *clean)]
    names = sorted(number)
    place = np.zeros(len(names), np.int32)
    place[[number[w] for w in names]] = np.arange(len(names))
    owner = np.repeat(np.arange(len(found), dtype=np.int32), [len(f) for f in found])
    word = place[np.concatenate([np.zeros(0, np.int32), *found])]
    seen = Counter("".join(names))
    classes = np.where(letter[:0x20000], 63, 255).astype(np.uint8)
    rank = {ord(c): i for i, (c, _) in enumerate(sorted(seen.items(), key=lambda x: (-x[1], x[0]))[:62], 1)}
    for c in np.flatnonzero(letter[:0x20000]):
        classes[c] = rank.get(int(fold[c]), 63)
    classes[[c for c in range(0x3001) if chr(c).isspace()]] = 0
    model = ToxicityModel(classes, np.zeros(1 << 18, np.float32), 0.0, -50.0)
    if not toxic or not clean or not names:
        return model

    codes, bounds = _letters(*arrays.characters(["\n".join(names)]), classes)
    codes = np.concatenate([np.zeros(1, np.uint8), codes[:-1]])
    of_place = np.cumsum(codes == 0) - 1  # one word for each white space
    is_toxic = owner < len(toxic)
    used = [np.bincount(word[is_toxic], minlength=len(names)), np.bincount(word[~is_toxic], minlength=len(names))]
    odds = [np.full(1 << 18, 4 * n / len(found)) for n in (len(toxic), len(clean))]  # even for unseen runs
    for last, key, weight in _runs(codes):
        for k in (0, 1):
            odds[k] += weight * np.bincount(key, used[k][of_place[last]], 1 << 18)
    ratio = np.log(odds[0] / len(toxic)) - np.log(odds[1] / len(clean))
    model.weights = ratio.astype(np.float32)  # the first guess at toxic words

    def highest(value: np.ndarray, own: np.ndarray) -> np.ndarray:
        """The highest word of each text among the given pairs of text and word."""
        order = np.argsort(value, kind="stable")
        rank = np.zeros(len(order), np.int32)
        rank[order] = np.arange(len(order))
        return order[np.maximum.reduceat(rank[word[own]], np.flatnonzero(np.diff(owner[own], prepend=-1)))]

    def features(words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Letter runs of some words: word (by place in ``words``), key, normed weight."""
        text, _ = _letters(*arrays.characters(["\n".join(names[i] for i in words)]), classes)
        text = np.concatenate([np.zeros(1, np.uint8), text[:-1]])
        at = np.cumsum(text == 0) - 1
        norm = _norm(np.bincount(at) - 1)
        rows = [(at[last], key, weight / norm[at[last]]) for last, key, weight in _runs(text)]
        return tuple(np.concatenate(c) for c in zip(*rows, strict=True))

    def value_of_words() -> np.ndarray:
        out = np.full(len(names), -np.inf)
        value, place = model.word_values(codes)
        out[of_place[place]] = value
        return out

    # Words in so many toxic texts and no clean one that chance can't explain it stand for themselves.
    sure = np.flatnonzero((used[0] * np.log(len(found) / len(toxic)) >= SURE) & (used[1] == 0))
    chance = np.random.default_rng(7)
    value = value_of_words()
    mistaken = np.zeros(0, int)  # the highest words of clean texts in any round so far: a later one must not forget them
    rounds = []
    for _ in range(ROUNDS):
        positive = np.concatenate([highest(value, is_toxic), np.repeat(sure, 3)])
        hardest = highest(value, ~is_toxic)
        mistaken = np.union1d(mistaken, hardest)
        negative = np.concatenate([hardest, mistaken, chance.choice(len(names), 1500)])
        negative = negative[used[1][negative] > 0]
        often = [w for w, _ in Counter(positive.tolist()).most_common(LANDMARKS // 2)]
        marks = np.unique(np.concatenate([often, negative[: LANDMARKS // 2]]).astype(int))
        row, key, weight = features(marks)
        keys, column = np.unique(key, return_inverse=True)
        basis = np.zeros((len(marks), len(keys)))
        np.add.at(basis, (row, column), weight)
        positive, often = np.unique(positive, return_counts=True)
        negative, seldom = np.unique(negative, return_counts=True)
        some, times = np.concatenate([positive, negative]), np.concatenate([often, seldom])
        row, key, weight = features(some)
        at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
        kernel = np.zeros((len(some), len(marks)))
        for a in range(0, len(some), 500):  # in parts, as the table of words by runs is large
            own = (row >= a) & (row < a + 500) & (keys[at] == key)
            part = np.zeros((min(500, len(some) - a), len(keys)))
            np.add.at(part, (row[own] - a, at[own]), weight[own])
            kernel[a : a + 500] = part @ basis.T
        # A text whose word resembles that of no two other toxic texts has no word to learn from.
        support = (kernel[: len(positive)] > 0.5) @ np.bincount(positive, often, len(names))[marks]
        kept = np.concatenate([support >= min(3, support.max()), np.ones(len(negative), bool)])
        scale, turn = np.linalg.eigh(basis @ basis.T)
        root = turn[:, scale > 1e-6] / np.sqrt(scale[scale > 1e-6])
        y = np.where(np.arange(len(some)) < len(positive), 1.0, -1.0)
        w = _machine(kernel[kept] @ root, y[kept], times[kept], COST)
        model.weights = np.zeros(1 << 18, np.float32)
        model.weights[keys] = (root @ w[:-1]) @ basis
        rounds.append((model.weights, w[-1]))
        value = value_of_words()
    # Rounds differ in which words they get wrong, so the mean of the later ones is surer than the last.
    model.weights = np.mean([r[0] for r in rounds[ROUNDS // 2 :]], 0)
    bias = float(np.mean([r[1] for r in rounds[ROUNDS // 2 :]]))
    value = value_of_words() + bias
    top = np.array([value[highest(value, m)].mean() for m in (is_toxic, ~is_toxic)])
    model.slope = 6 / max(0.1, top[0] - top[1])  # odds of e^3 at the mean of either side
    model.shift = float(model.slope * (bias - top.mean()))
    return model


def learn(docs: DataFrame, labels: DataFrame, documents: int = DOCUMENTS) -> ToxicityModel:
    """Learns from ``docs`` (doc_id, text) by ``labels`` (doc_id, toxic 0 or 1): at most ``documents`` texts of each label.

    Their ids decide which ones. Null texts and labels teach nothing; of several labels the highest counts.
    """
    known = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place, text in zip(batch.column("place").to_pylist(), batch.column("text"), strict=True):
                words, least = traits(text.as_py())
                yield pa.RecordBatch.from_pylist([{"place": place, "words": words, "least": least}], pa.schema({"place": pa.int64(), "words": pa.string(), "least": pa.list_(pa.int64())}))

    texts: dict[int, list] = {0: [], 1: []}
    for row in known.groupBy("toxic").agg(F.count("*").alias("n")).collect():
        below = int(min(1.0, 2 * documents / row["n"]) * (1 << 30))  # about twice the ids, of which the first are taken
        some = known.where((F.col("toxic") == row["toxic"]) & (order < below)).orderBy(order, "doc_id").limit(documents)
        chosen = docs.where("text IS NOT NULL").join(some, "doc_id", "left_semi").select(F.xxhash64("doc_id").alias("place"), "text")
        found = chosen.mapInArrow(described, "place long, words string, least array<long>").collect()
        texts[int(row["toxic"] > 0)] += [(r["words"], r["least"]) for r in sorted(found)]
    return fit(texts[1], texts[0])


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, score (0 to 1), predicted (1 from TOXIC_FROM on).

    Texts that are null or without letters score 0. Rows are returned one for one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # tables of fixed size

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("text")
            for a, b in arrays.runs(column):
                scores = shared.value.scores(column.slice(a, b - a).to_pylist())
                yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id").slice(a, b - a), "score": scores, "predicted": (scores >= TOXIC_FROM).astype(np.int32)})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(predict, "doc_id long, score double, predicted int")
