"""Benchmark items inside training documents: BM25 retrieval with block-max pruning, then exact overlap.

The index holds the benchmark; the passages of every document are the queries. For each term the index
knows the most it can add to the score of any item, and of any item in each block of BLOCK items, but for
terms of very many blocks, which count with the former everywhere. A passage, and then a block, whose bounds
can't reach the threshold is skipped without being scored. An
item scores against its own text: it is retrieved from SHARE of that on. What is retrieved counts if
the runs of five words of both its question and its answer are found in the document. Of a question or
answer of fewer words the whole sequence must be there, and if both are that short, in this order.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitlens.llm import arrays

#: Words of a passage; each begins half a passage after the last. Items are indexed in parts of half a passage.
PASSAGE = 128
SHARE, OVERLAP = 0.85, 0.8
BLOCK = 4
#: Characters of one index, which takes up to about 40 bytes for each. A larger benchmark is searched index by index.
INDEX_CHARS = 10_000_000
#: A term in more blocks than this, and than one in eight, has no bounds by block.
COMMON = 64
K1, B = 1.2, 0.75


def question_and_answer(text: str) -> tuple[str, str]:
    """Splits an item before its last sentence; an item of one sentence has no separate answer."""
    ends = [m.end() for m in re.finditer(r"[.?!:\n]\s+(?=\S)", text.rstrip())]
    return (text[: ends[-1]], text[ends[-1] :]) if ends else (text, "")


class BenchmarkIndex:
    """Inverted index of benchmark items (id, text); items without words are left out."""

    def __init__(self, items: list[tuple[int, str]]):
        items = [(i, t) for i, t in items if t]
        hashes, _, _, bounds = arrays.words(*arrays.characters([t for _, t in items]))
        half = PASSAGE // 2
        parts = [(k, hashes[a : min(a + half, e)]) for k, (s, e) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)) for a in range(s, e, half) if a == s or e - a >= half // 2]
        parts = [(k, h) for k, h in parts if len(h)]
        common = Counter(np.concatenate([np.unique(h) for _, h in parts]).tolist() if parts else [])
        parts.sort(key=lambda p: max((common[h], h) for h in p[1].tolist())[::-1])  # blocks of like items have tighter bounds
        self.ids = [items[k][0] for k, _ in parts]
        self.owner = [k for k, _ in parts]
        self.sides = list(zip(*map(self._runs, zip(*[question_and_answer(t) for _, t in items], strict=True)), strict=True))
        self.terms, code = np.unique(np.concatenate([h for _, h in parts]) if parts else np.zeros(0, np.uint64), return_inverse=True)
        self.maybe = np.zeros(1 << 22, bool)  # most words of a text are told apart by their hash's first bits
        self.maybe[self.terms >> np.uint64(42)] = True
        owner = np.repeat(np.arange(len(parts)), [len(h) for _, h in parts])
        pair, often = np.unique(owner * max(1, len(self.terms)) + code, return_counts=True)
        owner, code = np.divmod(pair, max(1, len(self.terms)))
        size = np.array([len(h) for _, h in parts], float)
        size /= size.mean() if parts else 1.0
        spread = np.bincount(code, minlength=len(self.terms))
        rarity = np.log(1 + (len(parts) - spread + 0.5) / (spread + 0.5))
        weight = rarity[code] * often * (K1 + 1) / (often + K1 * (1 - B + B * size[owner]))
        self.own = np.bincount(owner, weight, len(parts))
        bounds = np.searchsorted(owner, np.arange(len(parts) + 1))
        self.postings = [(code[a:b], weight[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        blocks = max(1, -(-len(parts) // BLOCK))
        pair = code * blocks + owner // BLOCK
        order = np.argsort(pair, kind="stable")
        first = np.flatnonzero(np.diff(pair[order], prepend=-1))
        code, block = np.divmod(pair[order][first], blocks)
        bound = np.maximum.reduceat(weight[order], first) * 1.0001 if len(first) else weight
        self.most = np.zeros(len(self.terms))  # by term
        np.maximum.at(self.most, code, bound)
        size = np.bincount(code, minlength=len(self.terms))
        self.common = size > max(COMMON, blocks // 8)
        rare = ~self.common[code]
        self.block, self.bound = block[rare].astype(np.int32), bound[rare].astype(np.float32)  # by term, then block
        self.start = np.concatenate([[0], np.cumsum(np.where(self.common, 0, size))])
        self.least = np.minimum.reduceat(self.own, np.arange(0, len(parts), BLOCK)) * SHARE if parts else np.zeros(0)

    @staticmethod
    def _runs(texts: list[str]) -> list[tuple[np.ndarray, bool]]:
        """For each text its runs of five words and True, or its words and False if it has fewer."""
        hashes, _, _, bounds = arrays.words(*arrays.characters(texts))
        runs, starts = arrays.shingles(hashes, bounds)
        return [(np.unique(runs[a:b]), True) if e - s >= 5 else (hashes[s:e], False) for a, b, s, e in zip(starts[:-1], starts[1:], bounds[:-1], bounds[1:], strict=True)]

    def search(self, texts: list[str | None]) -> list[tuple[int, int, float, float]]:
        """Items found in the texts: place of the text, item id, score as a share of the item's own, overlap."""
        if not self.ids:
            return []
        hashes, _, _, bounds = arrays.words(*arrays.characters(texts))
        half = PASSAGE // 2
        count = np.diff(bounds)
        halves = np.maximum(1, -(-count // half))  # a passage is two neighbouring halves
        first = np.concatenate([[0], np.cumsum(halves + 1)])
        hit = np.flatnonzero(self.maybe[hashes >> np.uint64(42)])
        at = np.minimum(np.searchsorted(self.terms, hashes[hit]), len(self.terms) - 1)
        exact = self.terms[at] == hashes[hit]
        hit, at = hit[exact], at[exact]
        text = np.searchsorted(bounds, hit, side="right") - 1
        passage = first[text] + (hit - bounds[text]) // half
        width = len(self.terms)
        pair = np.unique(np.concatenate([passage * width + at, (passage + 1) * width + at]))
        passage, term = np.divmod(pair, width)
        bound = np.bincount(passage, self.most[term], first[-1])
        keep = bound[passage] >= self.least.min()
        passage, term = passage[keep], term[keep]
        found: dict[tuple[int, int], tuple[float, float]] = {}
        if len(passage):
            begin = np.flatnonzero(np.diff(passage, prepend=-1))
            some = int(np.clip(1_000_000 // len(self.least), 1, 500))
            for low in range(0, len(begin), some):
                own = np.append(begin, len(passage))[low : low + some + 1]
                blocks = self._bounds(term[own[0] : own[-1]], np.repeat(np.arange(len(own) - 1), np.diff(own)), len(own) - 1)
                for p, block in np.argwhere(blocks >= self.least):
                    have = term[own[p] : own[p + 1]]
                    k = int(np.searchsorted(first, passage[own[p]], side="right") - 1)
                    for item in range(block * BLOCK, min(len(self.ids), (block + 1) * BLOCK)):
                        codes, weight = self.postings[item]
                        place = np.minimum(np.searchsorted(have, codes), len(have) - 1)
                        score = weight[have[place] == codes].sum() / self.own[item]
                        if score >= SHARE and (k, self.ids[item]) not in found:
                            overlap = self._overlap(item, hashes[bounds[k] : bounds[k + 1]])
                            if overlap >= OVERLAP:
                                found[k, self.ids[item]] = (float(score), overlap)
        return [(k, i, *v) for (k, i), v in found.items()]

    def _bounds(self, term: np.ndarray, passage: np.ndarray, passages: int) -> np.ndarray:
        """The most that any item of a block can score, by passage and block."""
        size = self.start[term + 1] - self.start[term]
        at = np.repeat(self.start[term] - np.cumsum(size) + size, size) + np.arange(size.sum())
        cell = np.repeat(passage * len(self.least), size) + self.block[at]
        everywhere = np.bincount(passage, self.most[term] * self.common[term], passages)
        return np.bincount(cell, self.bound[at], passages * len(self.least)).reshape(passages, -1) + everywhere[:, None]

    def _overlap(self, item: int, words: np.ndarray) -> float:
        """The lesser share of the question's and the answer's runs that the text has; a short side is there as a whole or not."""
        runs, _ = arrays.shingles(words, np.array([0, len(words)]))
        shares, short = [], []
        for side, long in self.sides[self.owner[item]]:
            if long:
                shares.append(np.isin(side, runs).mean())
            elif len(side):
                short.append((places(side, words), len(side)))
                shares.append(float(len(short[-1][0]) > 0))
        if len(short) == 2 and min(shares) > 0:
            (questions, size), (answers, _) = short
            following = np.append(answers, len(words) + PASSAGE)[np.searchsorted(answers, questions + size)]
            return float((following - questions < PASSAGE).any())
        return float(min(shares))


def places(sequence: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Where ``sequence`` begins in ``words``."""
    at = np.flatnonzero(words[: max(0, len(words) - len(sequence) + 1)] == sequence[0])
    for k in range(1, len(sequence)):
        at = at[words[at + k] == sequence[k]]
    return at


def indexes(benchmark: DataFrame) -> Iterator[BenchmarkIndex]:
    """Indexes of at most about INDEX_CHARS characters each that together hold ``benchmark`` (item_id, text)."""
    items = benchmark.where("length(text) > 0").select(F.col("item_id").cast("long"), "text")
    shards = max(1, -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // INDEX_CHARS))
    numbered = items.withColumn("shard", F.pmod(F.xxhash64("item_id", "text"), F.lit(shards)))
    for shard in range(shards):
        yield BenchmarkIndex([(r["item_id"], r["text"]) for r in numbered.where(F.col("shard") == shard).orderBy("item_id", "text").collect()])


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Items of ``benchmark`` (item_id, text) in ``docs`` (doc_id, text): doc_id, item_id, score, overlap.

    One row per document row and item. Null and empty texts on either side match nothing; an empty
    benchmark gives no rows. Other columns play no part.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast
    return reduce(DataFrame.union, (_search(docs, broadcast(index)) for index in indexes(benchmark)))


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` in whose column text no item of ``benchmark`` is found, with all their columns."""
    for index in indexes(benchmark):
        docs = docs.where(~_leaks(docs.sparkSession.sparkContext.broadcast(index))(F.col("text")))
    return docs


def _leaks(index):
    @F.pandas_udf("boolean")
    def leaks(texts):
        out = np.zeros(len(texts), bool)
        for a in range(0, len(texts), 300):
            for k, *_ in index.value.search(texts.iloc[a : a + 300].tolist()):
                out[a + k] = True
        return type(texts)(out)

    return leaks


def _search(docs: DataFrame, index) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("text")
            for a, b in arrays.runs(column):
                found = index.value.search(column.slice(a, b - a).to_pylist())
                own = batch.column("doc_id").slice(a, b - a)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": own.take(pa.array([f[0] for f in found], pa.int64())), "item_id": pa.array([f[1] for f in found], pa.int64()),
                    "score": pa.array([f[2] for f in found], pa.float64()), "overlap": pa.array([f[3] for f in found], pa.float64()),
                })

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, "doc_id long, item_id long, score double, overlap double")
