"""Best-fit packing of tokenized documents into training sequences, from the histogram of their lengths.

1. Every text is tokenized where it lies; one row per piece of at most ``capacity`` tokens is kept.
2. The histogram of piece lengths (at most ``capacity`` counts) goes to the driver, which enumerates
   patterns of a few documents whose lengths fill a sequence, fits repeat counts to the histogram by
   non-negative least squares, rounds them, and packs what is left best-fit, equal lengths at a time.
3. A piece's place follows from its length and its rank among the pieces of that length: ranks are
   counted in each task and shifted by the counts of the tasks before, so no group meets in one task.
"""

from __future__ import annotations

import bisect
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hitlens.llm import pieces
from hitlens.session import Scratch

CAPACITY = 4096
#: Lengths tried as the second and third document of a pattern.
STEPS = 24
ROUNDS = 60


def few_document_patterns(lengths: np.ndarray, capacity: int, steps: int = STEPS) -> list[tuple[int, ...]]:
    """Patterns of two to four of the given lengths that fill a sequence as far as these lengths can."""
    have = np.sort(lengths)
    some = have[np.unique(np.linspace(0, len(have) - 1, steps).astype(int))]
    found = set()
    for n in (2, 3, 4):
        heads = have[:, None]
        for _ in range(n - 2):
            heads = np.concatenate([np.repeat(heads, len(some), 0), np.tile(some, len(heads))[:, None]], 1)
            heads = heads[(heads.sum(1) < capacity) & (heads[:, -1] <= heads[:, -2])]
            heads = heads[:: max(1, len(heads) // 20_000)]
        left = capacity - heads.sum(1)
        at = np.searchsorted(have, left, side="right") - 1
        full = (at >= 0) & (left - have[at] <= capacity // 256)
        found.update(map(tuple, -np.sort(-np.concatenate([heads[full], have[at[full]][:, None]], 1), 1)))
    return sorted((tuple(map(int, p)) for p in found), reverse=True)


def repeats(patterns: list[tuple[int, ...]], counts: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """How often each pattern occurs in the non-negative least-squares fit to ``counts`` (by length)."""
    owner = np.repeat(np.arange(len(patterns)), [len(p) for p in patterns])
    length = np.array([x for p in patterns for x in p], int)
    x = np.full(len(patterns), max(1e-9, counts.sum() / max(1, len(length))))
    target = np.bincount(owner, counts[length], len(patterns))
    for _ in range(rounds):  # multiplicative updates keep every count at zero or above
        fitted = np.bincount(length, x[owner], len(counts))
        x *= target / np.maximum(np.bincount(owner, fitted[length], len(patterns)), 1e-9)
    return x


def plan(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths with their numbers of sequences; together they hold the histogram exactly."""
    left = np.zeros(capacity + 1, np.int64)
    for length, count in histogram.items():
        left[length] = count
    out: list[tuple[tuple[int, ...], int]] = []
    lengths = np.flatnonzero(left[:capacity])
    patterns = few_document_patterns(lengths, capacity) if len(lengths) else []
    if patterns:
        fit = repeats(patterns, left.astype(float))
        for k in np.argsort(-fit, kind="stable"):
            if fit[k] < 0.5:
                break
            need = Counter(patterns[k])
            if n := min(int(round(fit[k])), *(int(left[x]) // c for x, c in need.items())):
                out.append((patterns[k], n))
                for x, c in need.items():
                    left[x] -= c * n
    # What is left, longest first, each into the sequences with the least room that still hold it.
    by_room: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    rooms: list[int] = []
    for length in np.flatnonzero(left)[::-1].tolist():
        count = int(left[length])
        while count:
            at = bisect.bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                pattern, n = by_room[room].pop()
                if not by_room[room]:
                    rooms.pop(at)
                used = min(n, count)
                if used < n:
                    _put(by_room, rooms, room, pattern, n - used)
            else:  # as many equal documents as fit into new sequences
                room, pattern = capacity, ()
                each = max(1, min(capacity // length, count))
                if each > 1:
                    pattern, room = (length,) * (each - 1), capacity - length * (each - 1)
                    used = count // each
                    count -= used * (each - 1)
                else:
                    used = count
            _put(by_room, rooms, room - length, (*pattern, length), used)
            count -= used
    return out + [x for same in by_room.values() for x in same]


def _put(by_room: dict, rooms: list[int], room: int, pattern: tuple[int, ...], n: int) -> None:
    if not by_room[room]:
        bisect.insort(rooms, room)
    by_room[room].append((pattern, n))


def slots(planned: list[tuple[tuple[int, ...], int]]) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each length the first rank, first sequence and offset of each run of places, by rank."""
    out: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
    rank: Counter = Counter()
    sequence = 0
    for pattern, n in planned:
        offset = 0
        for length in pattern:
            out[length].append((rank[length], sequence, offset))
            rank[length] += n
            offset += length
        sequence += n
    return {k: tuple(np.array(c, np.int64) for c in zip(*v, strict=True)) for k, v in out.items()}


def tokenized_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """One row per piece of each document, with its task and its rank among the task's pieces of that length."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, seen = pieces.encoder(tokenizer, keeps_blanks=False), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            column = batch.column("text")
            for a, b in pieces.runs(column):
                ids, starts = encoder.encode(column.slice(a, b - a))
                rows = []
                for doc_id, s, e in zip(batch.column("doc_id").slice(a, b - a).to_pylist(), starts[:-1], starts[1:], strict=True):
                    own = np.append(ids[s:e], np.uint32(end_id)).astype("<u4")
                    for piece, at in enumerate(range(0, len(own), capacity)):
                        part = own[at : at + capacity]
                        rows.append((doc_id, piece, at, len(part), zlib.crc32(part), task, seen[len(part)]))
                        seen[len(part)] += 1
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth"]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long, task int, nth long")


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = CAPACITY) -> DataFrame:
    """Packs ``docs`` (doc_id, text) into few sequences of at most ``capacity`` tokens.

    ``tokenizer`` is the file of a vocabulary that drops white space; ``end_id`` ends each document.
    Returns one row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset. Only
    documents over ``capacity`` have several pieces. A null or empty text is its end id. Every row is
    packed, repeated and null ids too; other columns play no part; an empty table gives no rows.
    """
    scratch = Scratch(docs.sparkSession, "packing")
    rows = scratch.keep(tokenized_pieces(docs, tokenizer, end_id, capacity))
    tasks = rows.groupBy("length", "task").agg(F.count("*").alias("n"))
    histogram = {r["length"]: r["n"] for r in tasks.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # at most ``capacity`` rows
    places = slots(plan(histogram, capacity))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ranked = rows.join(tasks.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")), ["length", "task"])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            sequence, offset = np.zeros(len(rank), np.int64), np.zeros(len(rank), np.int64)
            order = np.argsort(length, kind="stable")
            for own in np.split(order, np.flatnonzero(np.diff(length[order])) + 1) if len(order) else []:
                first, begin, at = places[int(length[own[0]])]
                run = np.searchsorted(first, rank[own], side="right") - 1
                sequence[own], offset[own] = begin[run] + rank[own] - first[run], at[run]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(sequence), pa.array(offset)], names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    return ranked.select(*names[:5], (F.col("before") + F.col("nth")).alias("rank")).mapInArrow(
        place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
