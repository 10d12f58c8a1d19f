"""Periodic runs of words in documents, such as loops of generated text, by seed and extend.

A run is a longest stretch of words in which words one period apart are equal, of ``TIMES`` periods and
``LEAST`` words or more. Its first word and the word a period later begin equal stretches of at least
(``TIMES`` - 1) periods. So for periods from g to 2g - 1 the seeds are sequences of 3g words: each is
matched with its next occurrence in the same document, which lies exactly one period on inside a run, as
a seed is longer than the period. Matches are extended to both sides along their lag; a table of the
furthest word covered for each lag passes over seeds inside stretches that are known. So the pairs grow
with the words, not with the square of how often a word comes again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitlens.llm import arrays

TIMES, LEAST = 4, 6
#: Words of the sequences that must come again before a word counts as part of any run.
_FIRST = 5


def _again(keys: np.ndarray) -> np.ndarray:
    """True where a key occurs more than once."""
    order = np.argsort(keys)
    same = np.diff(keys[order]) == 0
    out = np.zeros(len(keys), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def _joined(names: np.ndarray, at: np.ndarray, lag: int) -> tuple[np.ndarray, np.ndarray]:
    """Places among ``at`` with a name there and ``lag`` words on, and numbers for the pairs of names."""
    at = at[at < len(names) - lag]
    at = at[(names[at] >= 0) & (names[at + lag] >= 0)]
    pairs = names[at] * (names.max(initial=0) + 1) + names[at + lag]
    return at, np.unique(pairs, return_inverse=True)[1]


def _reach(codes: np.ndarray, at: int, lag: int, step: int) -> int:
    """How many words from ``at`` on, to the right or left by ``step``, equal the words ``lag`` later."""
    length, size = 0, 64
    while True:
        a = at + step * length
        b = min(max(a + step * size, -1), len(codes) - lag)
        one, other = (codes[a:b], codes[a + lag : b + lag]) if step > 0 else (codes[b + 1 : a + 1][::-1], codes[b + 1 + lag : a + 1 + lag][::-1])
        unlike = np.flatnonzero(one != other)
        if len(unlike):
            return length + int(unlike[0])
        length += len(one)
        if len(one) < size:
            return length
        size *= 2


def find_runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) among the words, by start and then period."""
    n = len(words)
    if n < LEAST:
        return []
    hashes = np.fromiter(map(hash, words), np.int64, n).view(np.uint64)
    grams = np.zeros(n - _FIRST + 1, np.uint64)
    for k in range(_FIRST):
        grams = arrays.mixed(grams + hashes[k : n - _FIRST + 1 + k])
    begins = np.flatnonzero(_again(grams))
    if not len(begins):
        return []
    live = np.zeros(n + 1, np.int64)  # words within sequences that come again; equal hashes can only add some
    np.add.at(live, begins, 1)
    np.add.at(live, begins + _FIRST, -1)
    at = np.flatnonzero(np.cumsum(live[:-1]) > 0)
    known: dict[bytes, int] = {}
    codes = -1 - np.arange(n)  # other words are like none
    codes[at] = [known.setdefault(words[i], len(known)) for i in at.tolist()]

    found, names, g = [], codes, 1  # names of sequences of g words
    while len(at):
        at, number = _joined(names, at, g)
        doubled = np.full(n, -1)
        doubled[at] = number
        seeds, number = _joined(doubled, at, g)
        order = np.argsort(number, kind="stable")
        lag = np.diff(seeds[order])
        pair = (np.diff(number[order]) == 0) & (lag >= g) & (lag < 2 * g)
        covered: dict[int, int] = {}
        first, lag = seeds[order[:-1][pair]], lag[pair]
        by_place = np.argsort(first, kind="stable")
        for i, q in zip(first[by_place].tolist(), lag[by_place].tolist(), strict=True):
            if i < covered.get(q, 0):
                continue
            start = i + 1 - _reach(codes, i, q, -1)
            covered[q] = end = i + _reach(codes, i, q, 1)
            if end + q - start >= max(LEAST, TIMES * q):
                found.append((start, end + q - start, q))
        again = _again(doubled[at])
        doubled[at[~again]] = -1
        names, at, g = doubled, at[again], 2 * g
    return sorted(found, key=lambda r: (r[0], r[2]))


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words but for those that a run holds after its first period."""
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period : start + length] = False
    return [words[i] for i in np.flatnonzero(keep).tolist()]


def periodic_runs(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, runs, collapsed.

    ``runs`` lists (start, length, period) in words from 0, by start and then period; ``collapsed`` is the
    text with one period left of each run, its words joined by single blanks. Words are what white space
    separates, compared exactly. Null and empty texts have no runs and an empty ``collapsed``. Repeated
    rows and rows without an id are returned as they are; other columns don't matter.
    """

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            for a, b in arrays.runs(batch.column("text"), 4_000_000):
                runs, collapsed = [], []
                for text in texts.slice(a, b - a):
                    words = (text.as_py() or b"").split()
                    found = find_runs(words)
                    runs.append([dict(zip(("start", "length", "period"), r, strict=True)) for r in found])
                    collapsed.append(b" ".join(without_repeats(words, found) if found else words))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(a, b - a), pa.array(runs, kind), pa.array(collapsed, pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        scanned, "doc_id long, runs array<struct<start:long,length:long,period:long>>, collapsed string")


def run_digests(found: DataFrame) -> DataFrame:
    """What ``periodic_runs`` found, in fixed-size columns: the number of runs, the longest one, and checksums.

    The longest run is the one of greatest length, then least start, then least period; its columns are
    null without runs. exponent_milli is a thousandth of its length over its period, rounded down.
    """
    longest = F.element_at(F.array_sort(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("shorter"), r["start"].alias("start"), r["period"].alias("period")))), 1)
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    best = found.withColumn("best", F.when(F.size("runs") > 0, longest))
    length = -F.col("best.shorter")
    return best.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("best.start").alias("start"), length.alias("length"), F.col("best.period").alias("period"),
        F.floor(length * 1000 / F.col("best.period")).cast("long").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
