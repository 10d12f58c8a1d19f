"""Nearest vectors by inner product: inverted lists scanned with an adaptive number of dimensions.

Vectors get one more component that makes their lengths equal, so the largest inner product is the
least distance, and are turned by a random rotation, so any first columns estimate the whole distance.
A list is scanned in blocks of columns. After each block a hypothesis test compares the distance so
far with the k-th best known, and abandons candidates that are farther but for a small chance.

How many lists a query probes is measured: on a sample of vectors, enough to find TARGET of the true
neighbours. Long lists and lists that many queries probe are scanned in parts, by separate tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hitlens.session import Scratch

#: Vectors that centres and probes are fitted on; every vector is indexed.
SAMPLE = 20_000
LISTS = 1024
TARGET = 0.98
COLUMNS, DOUBT = 16, 2.1
#: Vectors and queries of one scan.
PART_VECTORS, PART_QUERIES = 8192, 8192


def usable(embedding: str) -> Column:
    """True for vectors without null, infinite or undefined components that aren't all zero."""
    fine = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(embedding) > 0) & fine & F.exists(embedding, lambda x: x != 0), F.lit(False))


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a**2).sum(1)[:, None] + (b**2).sum(1)[None, :] - 2 * a @ b.T, 0)


class ListIndex:
    """Centres of the inverted lists, the rotation, and the number of lists to probe for ``k`` neighbours."""

    def __init__(self, sample: np.ndarray, length: float, lists: int, k: int):
        chance = np.random.default_rng(5)
        self.length = length
        size = sample.shape[1] + 1
        self.rotation = np.linalg.qr(chance.standard_normal((size, size)))[0]
        x = self.turned(sample)
        self.centres = x[chance.permutation(len(x))[:lists]]
        for _ in range(12):
            nearest = self.lists(x)
            count = np.bincount(nearest, minlength=len(self.centres))
            total = np.zeros_like(self.centres)
            np.add.at(total, nearest, x)
            self.centres = np.where(count[:, None] > 0, total / np.maximum(count, 1)[:, None], self.centres)
        nearest = self.lists(x)
        asked = chance.permutation(len(x))[:400]
        queries = self.turned(sample[asked], query=True)
        true = np.argpartition(distances(queries, x), min(k, len(x) - 1), 1)[:, : k + 1]
        rank = distances(queries, self.centres).argsort(1).argsort(1)
        need = np.take_along_axis(rank, nearest[true], 1)
        self.probes = int(np.quantile(need, TARGET)) + 1

    def turned(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        more = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(self.length**2 - (vectors**2).sum(1), 0))
        return np.concatenate([vectors, more[:, None]], 1) @ self.rotation

    def lists(self, turned: np.ndarray) -> np.ndarray:
        return np.concatenate([distances(turned[a : a + 4096], self.centres).argmin(1) for a in range(0, len(turned), 4096)] or [np.zeros(0, int)])


def scan(index: ListIndex, query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best candidates of each query among ``vectors``: query ids, vector ids, inner products."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    new = np.append(True, (np.diff(ids) > 0) | (vectors[1:] != vectors[:-1]).any(1))  # rows repeated as they are count once
    ids, vectors = ids[new], vectors[new]
    x, q = index.turned(vectors), index.turned(queries, query=True)
    size = x.shape[1]
    edges = [*range(0, size, COLUMNS), size]
    first = distances(q[:, :COLUMNS], x[:, :COLUMNS])
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for i, query in enumerate(queries):
        left = np.flatnonzero(ids != query_ids[i])
        if len(left) > 4 * k:
            part = first[i, left]
            start = left[np.argpartition(part, 2 * k)[: 2 * k]]
            bound = np.partition(((x[start] - q[i]) ** 2).sum(1), k - 1)[k - 1] * (1 + 1e-9) + 1e-9
            for a, b in zip(edges[1:-1], edges[2:], strict=True):  # a columns are known
                keep = part <= bound * (a / size) * (1 + DOUBT / np.sqrt(a)) ** 2
                left, part = left[keep], part[keep]
                part = part + ((x[left, a:b] - q[i, a:b]) ** 2).sum(1)
            left = left[part <= bound]
        score = (vectors[left] * query).sum(1)
        best = np.lexsort((ids[left], -score))[:k]
        out.append((np.full(len(best), query_ids[i]), ids[left][best], score[best]))
    return tuple(np.concatenate(c) for c in zip(*out, strict=True))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def nearest(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` nearest rows found for each query among all other rows of ``vectors`` (vec_id, embedding).

    Returns query_id, rank (from 1), vec_id, score: the inner product in double precision, largest
    first, ties to the lesser vec_id. Rows without an id or a usable vector take no part, nor do
    vectors of another size than most. A query with fewer than ``k`` candidates gets them all. Rows that
    repeat an id count once, by the nearest of their vectors.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark, "nearest-vectors")
    fine = vectors.where(usable("embedding") & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    sizes = fine.groupBy(F.size("embedding").alias("size")).agg(
        F.count("*").alias("n"), F.max(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x)).alias("square")).orderBy(F.desc("n"), "size").first()
    if sizes is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    fine = fine.where(F.size("embedding") == sizes["size"])
    below = int(min(1.0, 1.5 * SAMPLE / sizes["n"]) * (1 << 30))
    order = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30))
    sample = np.array([r[0] for r in fine.where(order < below).orderBy(order, "vec_id").limit(SAMPLE).select("embedding").collect()] or [[1.0] * sizes["size"]])
    index = spark.sparkContext.broadcast(ListIndex(sample, float(np.sqrt(sizes["square"])), int(min(LISTS, max(1, np.sqrt(sizes["n"]) / 2))), k))

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if len(b):
                yield pa.RecordBatch.from_arrays([*b.columns, pa.array(index.value.lists(index.value.turned(_matrix(b.column("embedding")))), pa.int32())], [*b.schema.names, "list"])

    rows = scratch.keep(fine.mapInArrow(listed, "vec_id long, embedding array<double>, asks boolean, list int"))
    held = {r["list"]: r["n"] for r in rows.groupBy("list").agg(F.count("*").alias("n")).collect()}  # at most LISTS rows
    count = np.array([held.get(i, 0) for i in range(len(index.value.centres))])

    def probed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if len(b):
                near = distances(index.value.turned(_matrix(b.column("embedding")), query=True), index.value.centres).argsort(1)
                enough = (np.cumsum(count[near], 1) <= k).sum(1) + 1  # k candidates besides the query itself
                take = np.minimum(np.maximum(enough, index.value.probes), near.shape[1])
                row = np.repeat(np.arange(len(b)), take)
                place = np.arange(len(row)) - np.repeat(np.cumsum(take) - take, take)
                yield pa.RecordBatch.from_arrays([*b.select(["vec_id", "embedding"]).take(pa.array(row)).columns, pa.array(near[row, place], pa.int32())], ["vec_id", "embedding", "list"])

    queries = scratch.keep(rows.where("asks").mapInArrow(probed, "vec_id long, embedding array<double>, list int"))
    parts = rows.groupBy("list").agg(F.ceil(F.count("*") / PART_VECTORS).cast("int").alias("parts")).join(
        queries.groupBy("list").agg(F.ceil(F.count("*") / PART_QUERIES).cast("int").alias("waves")), "list")

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in its own part, against every part of the other side."""
        return side.join(F.broadcast(parts), "list").select(  # at most LISTS rows
            "list", F.pmod(F.xxhash64("vec_id"), own).cast("int").alias(own), F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other), "vec_id", "embedding")

    def best(asked: pa.Table, candidates: pa.Table) -> pa.Table:
        if not len(asked) or not len(candidates):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        found = scan(index.value, asked.column("vec_id").to_numpy(), _matrix(asked.column("embedding")), candidates.column("vec_id").to_numpy(), _matrix(candidates.column("embedding")), k)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), found, strict=True)))

    keys = ("list", "parts", "waves")
    found = dealt(queries, "waves", "parts").groupBy(*keys).cogroup(dealt(rows, "parts", "waves").groupBy(*keys)).applyInArrow(best, "query_id long, vec_id long, score double")
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
