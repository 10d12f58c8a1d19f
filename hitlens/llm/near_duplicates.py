"""Near-duplicate documents: Jaccard similarity of five-word shingles, found by a forest of MinHash tries.

Each text has TREES signatures of DEPTH hashes. In every tree, texts whose signatures begin alike share a
node: the longer the prefix, the smaller the node. A text shortens its prefixes until a text at the
similarity threshold would share one of its nodes with the target chance. Nodes with up to CROWD texts are
used first: where a common passage makes a short prefix crowded, the prefix stays longer, and shorter ones
in the text's other trees make up for it. Only if all trees together miss the target are larger nodes
used, by as many steps of size as it takes.

Texts of a node are candidates if their sketches, the hashes of all trees, agree; what sketches connect is compared
exactly. Equal texts are one text with a number of copies. A large group is split into blocks and each
pair of blocks compared in a task of its own, which returns sums and a spanning forest, no pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitlens.llm import arrays
from hitlens.llm.groups import components
from hitlens.session import Scratch

SIMILARITY, RECALL = 0.8, 0.995
TREES, DEPTH = 16, 8
#: Hashes of a sketch, one byte each: those of all signatures.
SKETCH = TREES * DEPTH
#: Texts of a node that is used without a second thought, and how much larger nodes are at each further step.
CROWD, STEPS = 1000, (1, 8, 64)
#: Rows that a task compares at once.
ROWS = 100_000
#: Texts and shingles in a block of a large group.
BLOCK_TEXTS, BLOCK_SHINGLES = 800, 2_000_000


def certainty(length: int, similarity: float) -> float:
    """What one tree adds to the chance of a meeting at that prefix length: minus the logarithm of its miss."""
    return -math.log(max(1e-300, 1 - similarity**length))


def prefix_length(similarity: float = SIMILARITY, recall: float = RECALL) -> int:
    """The longest prefix that texts of that similarity share in some tree with at least that chance."""
    enough = -math.log(max(1e-300, 1 - recall))
    return max([1, *(n for n in range(1, DEPTH + 1) if TREES * certainty(n, similarity) >= enough)])


def least_agreement(similarity: float = SIMILARITY) -> int:
    """Equal hashes in the sketches of texts of that similarity: four standard deviations below the mean."""
    return math.floor(SKETCH * similarity - 4 * math.sqrt(SKETCH * similarity * (1 - similarity)))


def signatures(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Two text keys, number of shingles, signatures (two bytes a hash, tree by tree) and sketch of each text."""
    hashes, _, _, bounds = arrays.words(*arrays.characters(texts))
    runs, starts = arrays.shingles(hashes, bounds)
    count = np.diff(starts)
    keys, least = np.zeros((len(texts), 2), np.uint64), np.zeros((len(texts), TREES, DEPTH), np.uint64)
    some = np.flatnonzero(count)
    if len(some):
        place = arrays.mixed(np.arange(len(hashes), dtype=np.uint64) - np.repeat(bounds[:-1], np.diff(bounds)).astype(np.uint64) + np.uint64(1))
        for k in (0, 1):  # sums over words mixed with their places
            keys[some, k] = np.add.reduceat(arrays.mixed(hashes * np.uint64(2 * k + 1) + place), bounds[:-1][some])
        multiplier = np.random.default_rng(11).integers(1, 1 << 63, (TREES, DEPTH), dtype=np.uint64) | np.uint64(1)
        for t, d in np.ndindex(TREES, DEPTH):
            least[some, t, d] = arrays.mixed(np.minimum.reduceat(runs * multiplier[t, d], starts[:-1][some]))
    least = least.reshape(len(texts), -1)
    return keys, count, (least >> np.uint64(48)).astype(np.uint16), least.astype(np.uint8)


def _binary(rows: np.ndarray) -> pa.Array:
    """One binary value for each row of a table of numbers."""
    size = rows.shape[1] * rows.itemsize
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(np.arange(len(rows) + 1, dtype=np.int32) * size), pa.py_buffer(np.ascontiguousarray(rows))])


def joined(group: np.ndarray, sketch: np.ndarray, least: int) -> np.ndarray:
    """For each row the first row that agreeing sketches connect it with, within its ``group`` (ascending)."""
    head = np.arange(len(group))
    edges = np.concatenate([[0], np.flatnonzero(np.diff(group)) + 1, [len(group)]])
    size = np.diff(edges)
    small = np.repeat(size <= 32, size)
    links = []
    for step in range(1, min(32, size.max(initial=0))):  # small groups all at once
        a = np.flatnonzero(small[:-step] & (group[:-step] == group[step:]))
        links.append(a[(sketch[a] == sketch[a + step]).sum(1) >= least] + np.array([[0], [step]]))
    if links:
        a, b = np.concatenate(links, 1)
        while (head[a] != head[b]).any():
            low = np.minimum(head[a], head[b])
            np.minimum.at(head, a, low)
            np.minimum.at(head, b, low)
    for start, end in zip(edges[:-1][size > 32], edges[1:][size > 32], strict=True):
        rest = np.arange(start, end)
        while len(rest):
            first, front, rest = rest[0], rest[:1], rest[1:]
            while len(front) and len(rest):  # what is found leaves the rest, so that groups of copies take few steps
                hit = (sketch[rest] == sketch[front[0]]).sum(1) >= least
                head[rest[hit]] = first
                front, rest = np.concatenate([front[1:], rest[hit]]), rest[~hit]
    return head


def _nodes(texts: DataFrame, length: F.Column) -> DataFrame:
    """``texts`` (node, tree, signature) with the key of the node at that prefix length."""
    prefix = F.substring("signature", F.col("tree") * (2 * DEPTH) + 1, length * 2)
    return texts.withColumn("length", length).withColumn("key", F.xxhash64("tree", "length", prefix))


def candidates(texts: DataFrame, scratch: Scratch, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """a, b: connections between all ``texts`` (node, signature, sketch) that share a node and whose sketches agree."""
    short = prefix_length(similarity, recall)
    trees = texts.select("node", "signature", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"))
    first = _nodes(trees, F.lit(short)).select("node", "tree", "key")
    met = scratch.keep(first.join(first.groupBy("key").agg(F.count("*").alias("n")).where("n > 1"), "key"))

    # Longer prefixes, for the trees in which a text's short one is crowded.
    crowded = met.where(F.col("n") > CROWD).select("node", "tree").join(texts.select("node", "signature"), "node")
    longer = _nodes(crowded.withColumn("length", F.explode(F.sequence(F.lit(short), F.lit(DEPTH)))), F.col("length")).select("node", "tree", "length", "key")
    longer = scratch.keep(longer.join(longer.groupBy("key").agg(F.count("*").alias("n")), "key"))
    worth = F.array(*[F.lit(certainty(n, similarity)) for n in range(1, DEPTH + 1)])
    limits = [CROWD * s for s in STEPS]
    fits = longer.groupBy("node", "tree").agg(*[F.coalesce(F.min(F.when(F.col("n") <= m, F.col("length"))), F.lit(DEPTH)).alias(f"l{i}") for i, m in enumerate(limits)])
    sums = fits.groupBy("node").agg(F.count("*").alias("trees"), *[F.sum(F.element_at(worth, F.col(f"l{i}"))).alias(f"s{i}") for i in range(len(limits))])
    others = (TREES - F.col("trees")) * certainty(short, similarity)
    enough = -math.log(max(1e-300, 1 - recall))
    step = F.coalesce(*[F.when(F.col(f"s{i}") + others >= enough, F.lit(i)) for i in range(len(limits))], F.lit(len(limits)))
    length = F.element_at(F.array(*[F.col(f"l{i}") for i in range(len(limits))], F.lit(short)), F.col("step") + 1)
    chosen = fits.join(sums.select("node", step.alias("step")), "node").select("node", "tree", length.alias("length"))
    used = longer.join(chosen, ["node", "tree", "length"]).where("n > 1").select("key").distinct()
    members = scratch.keep(met.where(F.col("n") <= CROWD).select("node", "key", "n").unionByName(longer.join(used, "key", "left_semi").select("node", "key", "n")))

    # A node is compared in tiles, each pair of which is a group of its own.
    tiles = F.ceil(F.col("n") / CROWD).cast("int")
    tiled = members.join(texts.select("node", "sketch"), "node").select("node", "sketch", "key", tiles.alias("tiles"), F.pmod(F.xxhash64("node"), tiles).cast("int").alias("tile"))
    rows = tiled.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).select(
        "node", "sketch", F.xxhash64("key", F.least("tile", "other"), F.greatest("tile", "other")).alias("group"))
    tasks = 1 + (members.agg(F.sum(tiles)).first()[0] or 0) // ROWS
    least = least_agreement(similarity)

    def connected(table: pa.Table) -> pa.Table:
        table = table.select(["node", "group", "sketch"]).sort_by([("group", "ascending"), ("node", "ascending")])
        node = table.column("node").to_numpy()
        sketch = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8).reshape(-1, SKETCH)
        head = node[joined(table.column("group").to_numpy(), sketch, least)]
        return pa.table({"a": node[head < node], "b": head[head < node]})

    return rows.groupBy(F.pmod("group", F.lit(tasks)).alias("task")).applyInArrow(connected, "a long, b long").distinct()


def compared(table: pa.Table, similarity: float = SIMILARITY) -> pa.Table:
    """Exact links within a block of texts or between two: node, head (least node of its links' component), links.

    ``table`` has node, copies, block, a, b and set (hashes of the text's shingles, 8 bytes each).
    """
    node, first = np.unique(table.column("node").to_numpy(), return_index=True)
    copies = table.column("copies").to_numpy()[first]
    block = table.column("block").to_numpy()[first]
    sets = [np.frombuffer(table.column("set")[int(i)].as_py(), np.uint64) for i in first]
    size = np.array([len(s) for s in sets])
    _, code, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.cumsum(often > 1) - 1  # a shingle of one text plays no part in what texts share
    owner = np.repeat(np.arange(len(node)), size)
    keep = often[code] > 1
    owner, code = owner[keep], shared[code[keep]]
    order = np.argsort(code, kind="stable")
    owner, code = owner[order], code[order]
    common = np.zeros((len(node), len(node)), np.float32)
    for low in range(0, int(shared[-1]) + 1, 4096):
        a, b = np.searchsorted(code, (low, low + 4096))
        part = np.zeros((len(node), 4096), np.float32)
        part[owner[a:b], code[a:b] - low] = 1
        common += part @ part.T
    linked = common >= similarity * (size[:, None] + size[None, :] - common) - 1e-3
    np.fill_diagonal(linked, False)
    if table.column("a")[0].as_py() != table.column("b")[0].as_py():  # links within a block are found in its own task
        linked &= block[:, None] != block[None, :]
    head = node.copy()
    while True:
        new = np.minimum(head, np.where(linked, head[None, :], np.iinfo(np.int64).max).min(1))
        if (new == head).all():
            break
        head = new
    links = linked @ copies
    some = links > 0
    return pa.table({"node": node[some], "head": head[some], "links": links[some].astype(np.int64)})


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, class_id, n_links.

    Documents connected by links of at least ``similarity`` form a class, named by its least doc_id;
    n_links counts a document's links to others. Texts with the same words are copies and linked. A
    text of fewer than five words has one shingle; texts without words are alone. Rows that repeat
    an id count as copies; rows without an id get no class unless a copy has one.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("text")
            for a, b in arrays.runs(column):
                keys, count, signature, sketch = signatures(column.slice(a, b - a).to_pylist())
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").slice(a, b - a), "k1": keys[:, 0].view(np.int64), "k2": np.ascontiguousarray(keys[:, 1]).view(np.int64), "shingles": count.astype(np.int64),
                    "signature": _binary(signature), "sketch": _binary(sketch),
                })

    def with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("text")
            for a, b in arrays.runs(column):
                texts = column.slice(a, b - a).to_pylist()
                hashes, _, _, bounds = arrays.words(*arrays.characters(texts))
                runs, starts = arrays.shingles(hashes, bounds)
                sets = [np.unique(runs[s:e]).tobytes() for s, e in zip(starts[:-1], starts[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([*(c.slice(a, b - a) for c in batch.columns[1:]), pa.array(sets, pa.binary())], [*batch.schema.names[1:], "set"])

    rows = scratch.keep(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        signed, "doc_id long, k1 long, k2 long, shingles long, signature binary, sketch binary"))
    texts = scratch.keep(rows.where("shingles > 0").groupBy("k1", "k2").agg(
        F.min("doc_id").alias("node"), F.count("*").alias("copies"), F.first("shingles").alias("shingles"), F.first("signature").alias("signature"), F.first("sketch").alias("sketch")))
    near = components(candidates(texts.where("node IS NOT NULL"), scratch, similarity, recall), scratch, "candidates")

    sized = near.join(texts, "node").select("node", "root", "copies", "shingles")
    blocks = sized.groupBy("root").agg(F.greatest(F.ceil(F.count("*") / BLOCK_TEXTS), F.ceil(F.sum("shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    placed = sized.join(blocks, "root").select("node", "root", "copies", "blocks", F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("block"))
    sets = docs.select(F.col("doc_id").cast("long").alias("node"), "text").join(placed, "node").select("text", "node", "root", "copies", "blocks", "block")
    sets = sets.mapInArrow(with_sets, "node long, root long, copies long, blocks int, block int, set binary")
    pairs = sets.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "root", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"), "node", "copies", "block", "set")
    links = scratch.keep(pairs.groupBy("root", "a", "b").applyInArrow(lambda t: compared(t, similarity), "node long, head long, links long"))

    classes = components(links.select(F.col("node").alias("a"), F.col("head").alias("b")), scratch, "classes")
    named = texts.select("k1", "k2", "node", "copies").join(classes, "node", "left").join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
    out = rows.select("doc_id", F.when(F.col("shingles") > 0, F.col("k1")).alias("k1"), "k2").join(named, ["k1", "k2"], "left")
    return out.select("doc_id", F.coalesce("root", "node", "doc_id").alias("class_id"),
                      (F.coalesce(F.col("copies") - 1, F.lit(0)) + F.coalesce("links", F.lit(0))).alias("n_links"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate class, the one with the least doc_id, and all columns.

    Of rows that repeat an id one stays. Rows without an id stay, as none can be told from another.
    """
    kept = near_duplicates(docs).where("doc_id = class_id").groupBy("doc_id").agg(F.count("*").alias("rows"))
    out = docs.where("doc_id IS NULL").unionByName(docs.join(kept.select("doc_id"), "doc_id", "left_semi").select(*docs.columns))
    return out.dropDuplicates(["doc_id"]) if kept.where("rows > 1").limit(1).count() else out
