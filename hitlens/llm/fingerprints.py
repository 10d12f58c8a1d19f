"""Near-duplicates by SimHash fingerprints: pigeonhole blocks, then Hamming distances.

A text's fingerprint has 64 bits: each is 1 if more than half of the hashes of its word shingles have it.
Two fingerprints that differ in at most ``distance`` bits agree on one of ``distance`` + 1 blocks of bits
at least, so only fingerprints with an equal block are compared. A block that very many fingerprints
share is lengthened by a second one: among them, close pairs agree on one of ``distance`` + 1 blocks of
the remaining bits. What is still crowded is dealt out in tiles, and each pair of tiles compared in a
group of its own. Groups return for each fingerprint the least one that it is connected with, no pairs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hitlens.llm.groups import components
from hitlens.session import Scratch

BITS = 64
DISTANCE, SHINGLE, SEED = 4, 4, 42
#: Fingerprints that are compared at once, and rows that a task gets at once.
CROWD, ROWS = 16_384, 100_000
#: Long texts are hashed in parts of about so many bytes.
PART = 1 << 20
_BLANK = re.compile(rb"[\x20\x09-\x0d]")


def fingerprint(text: bytes | None, size: int = SHINGLE) -> int:
    """The SimHash of a UTF-8 text over runs of ``size`` words, repeats included; 0 for a text without words.

    Words are what white space separates, compared without the case of A to Z. Fewer words make one run.
    """
    from xxhash import xxh64_intdigest

    ones, count = np.zeros(BITS, np.int64), 0

    def add(words: list[bytes], run: int) -> None:
        nonlocal ones, count
        joined, ends = b" ".join(words), np.cumsum([len(w) + 1 for w in words]).tolist()
        hashes = np.array([xxh64_intdigest(joined[a : b - 1], SEED) for a, b in zip([0, *ends], ends[run - 1 :])], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
        count += len(hashes)

    text, at = text or b"", 0
    words: list[bytes] = []
    while at < len(text):
        cut = _BLANK.search(text, at + PART)
        end = cut.start() if cut else len(text)
        words += text[at:end].lower().split()
        if len(words) >= size:
            add(words, size)
            words = words[len(words) - size + 1 :]  # runs go on in the next part
        at = end
    if words and not count:
        add(words, len(words))
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.uint64)[0])


def _blocks(bits: list[int], count: int) -> list[list[int]]:
    return [[int(b) for b in part] for part in np.array_split(bits, count)]


def _mask(bits: list[int]) -> int:
    """The bits as a signed 64-bit number."""
    return int(np.array(sum(1 << b for b in bits), np.uint64).view(np.int64))


def heads(prints: np.ndarray, nodes: np.ndarray, distance: int = DISTANCE) -> np.ndarray:
    """For each of the ``nodes`` (ascending) the least node that links between these ``prints`` connect it with."""

    def near(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.bitwise_count(a[:, None] ^ b[None, :]) <= distance

    head = nodes.copy()
    rest = np.flatnonzero(np.concatenate([near(prints[a : a + 128], prints).sum(1) > 1 for a in range(0, len(prints), 128)]))
    while len(rest):
        first, front, rest = rest[0], rest[:1], rest[1:]
        while len(front) and len(rest):
            hit = near(prints[rest], prints[front[:128]]).any(1)
            head[rest[hit]] = nodes[first]
            front, rest = np.concatenate([front[128:], rest[hit]]), rest[~hit]
    return head


def _linked(prints: DataFrame, distance: int) -> DataFrame:
    """node, head: connections that join all ``prints`` (node, print) within ``distance`` of each other."""
    blocks = _blocks(list(range(BITS)), distance + 1)
    masks = [_mask(b) for b in blocks]
    longer = [[_mask(b + more) for more in _blocks([x for x in range(BITS) if x not in b], distance + 1)] for b in blocks]
    key = ["mask", "block"]

    def keyed(rows: DataFrame, mask_array: F.Column) -> DataFrame:
        return rows.select("node", "print", F.explode(mask_array).alias("mask")).withColumn("block", F.col("print").bitwiseAND(F.col("mask")))

    def crowded(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*key).agg(F.count("*").alias("n")).where(F.col("n") > CROWD)

    by_block = keyed(prints, F.array(*map(F.lit, masks)))
    sized = by_block.join(F.broadcast(crowded(by_block)), key, "left")  # a block has at most 2 ** 13 values
    second = F.element_at(F.create_map(*[x for m, more in zip(masks, longer, strict=True) for x in (F.lit(m), F.array(*map(F.lit, more)))]), F.col("mask"))
    rows = sized.where("n IS NULL").select("node", "print", *key).unionByName(keyed(sized.where("n IS NOT NULL").select("node", "print", second.alias("more")), F.col("more")))

    tiles = F.coalesce(F.ceil(F.col("n") / CROWD), F.lit(1)).cast("int")
    tiled = rows.join(crowded(rows), key, "left").select("node", "print", *key, tiles.alias("tiles"), F.pmod(F.xxhash64("node"), tiles).cast("int").alias("tile"))
    paired = tiled.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).select(
        "node", "print", F.xxhash64(*key, F.least("tile", "other"), F.greatest("tile", "other")).alias("group"))
    tasks = max(1, prints.count() * (distance + 1) // ROWS)

    def compared(table: pa.Table) -> pa.Table:
        table = table.sort_by([("group", "ascending"), ("node", "ascending")])
        group, node = table.column("group").to_numpy(), table.column("node").to_numpy()
        prints = table.column("print").to_numpy().view(np.uint64)
        edges = np.concatenate([[0], np.flatnonzero(np.diff(group)) + 1, [len(group)]])
        head = np.concatenate([heads(prints[a:b], node[a:b], distance) if b - a > 1 else node[a:b] for a, b in zip(edges[:-1], edges[1:], strict=True)])
        return pa.table({"node": node[head < node], "head": head[head < node]})

    return paired.groupBy(F.pmod("group", F.lit(tasks)).alias("task")).applyInArrow(
        lambda t: compared(t.select(["node", "print", "group"])), "node long, head long")


def simhash_classes(docs: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, fingerprint (16 hex digits), component_id.

    Documents whose fingerprints differ in at most ``distance`` bits are linked; component_id is the
    least doc_id that links lead to. Texts without words, null ones included, have fingerprint zero and
    are linked like others. Rows that repeat an id are returned each; rows without an id take the
    component of their fingerprint, which is null if no other row has one. Other columns don't matter.
    """
    scratch = Scratch(docs.sparkSession, "simhash")

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            prints = np.fromiter((fingerprint(t.as_py()) for t in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "print"])

    rows = scratch.keep(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(signed, "doc_id long, print long"))
    prints = scratch.keep(rows.groupBy("print").agg(F.min("doc_id").alias("node")))
    links = _linked(prints.where("node IS NOT NULL"), distance)
    joined = components(links.select(F.col("node").alias("a"), F.col("head").alias("b")), scratch)
    named = prints.join(joined, "node", "left").select("print", F.coalesce("root", "node").alias("component_id"))
    return rows.join(named, "print").select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
