"""Token ids on disk in the fewest bits: packed blocks with document offsets, written and read by Spark.

A store is a Parquet dataset whose rows are blocks, so Spark's commit protocol covers it and any file
system will do. A block is one string of bytes that numpy alone can read:

    4 bytes   mark "TKB1"
    uint32    bits per id: the fewest that hold every id of the vocabulary
    uint64    documents, n
    int64     n document ids
    uint8     n flags: 1 where the document id is null
    uint64    n + 1 offsets: the first token of each document within the block, then all tokens
    bits      the ids, most significant bit first, without gaps

Numbers are little-endian. A document lies in one block. Every id takes the same number of bits, so
any range of tokens is found by multiplication (``ids_between``) and unpacked by array operations.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlens.llm import pieces

MARK = b"TKB1"
#: A block is closed once it holds so many tokens.
BLOCK_TOKENS = 1 << 20


def id_bits(vocabulary: int) -> int:
    """Fewest bits that hold the ids 0 to ``vocabulary`` - 1."""
    return max(1, (vocabulary - 1).bit_length())


def packed(ids: np.ndarray, bits: int) -> bytes:
    if bits in (8, 16, 32):  # whole bytes: the same layout by a cast
        return ids.astype(f">u{bits // 8}").tobytes()
    each = np.unpackbits(ids.astype(">u4").view(np.uint8)).reshape(-1, 32)
    return np.packbits(each[:, 32 - bits :]).tobytes()


def unpacked(data: bytes | memoryview, bits: int, first: int, end: int) -> np.ndarray:
    """Ids ``first`` to ``end`` - 1 of packed ids."""
    if bits in (8, 16, 32):
        return np.frombuffer(data, f">u{bits // 8}", end - first, first * bits // 8).astype(np.uint32)
    begin = first * bits // 8
    raw = np.frombuffer(data, np.uint8, (end * bits + 7) // 8 - begin, begin)
    own = np.unpackbits(raw)[first * bits - begin * 8 :][: (end - first) * bits].reshape(-1, bits)
    wide = np.zeros((len(own), 32), np.uint8)
    wide[:, 32 - bits :] = own
    return np.packbits(wide).view(">u4").astype(np.uint32)


def to_block(doc_ids: list[int | None], ids: np.ndarray, offsets: np.ndarray, bits: int) -> bytes:
    n = len(doc_ids)
    return b"".join((
        MARK, struct.pack("<IQ", bits, n), np.array([d or 0 for d in doc_ids], "<i8").tobytes(),
        bytes(d is None for d in doc_ids), offsets.astype("<u8").tobytes(), packed(ids, bits),
    ))


class Block:
    """A packed block, read in place."""

    def __init__(self, data: bytes):
        if data[:4] != MARK:
            raise ValueError("not a block of packed token ids")
        self.bits, n = struct.unpack_from("<IQ", data, 4)
        known = np.frombuffer(data, np.uint8, n, 16 + 8 * n) == 0
        self.doc_ids = [int(d) if k else None for d, k in zip(np.frombuffer(data, "<i8", n, 16), known, strict=True)]
        self.offsets = np.frombuffer(data, "<u8", n + 1, 16 + 9 * n).astype(np.int64)
        self.data = memoryview(data)[16 + 9 * n + 8 * (n + 1) :]

    def ids_between(self, first: int, end: int) -> np.ndarray:
        """Tokens ``first`` to ``end`` - 1 of the block, without reading the others."""
        return unpacked(self.data, self.bits, first, end)

    def document(self, k: int) -> np.ndarray:
        """Token ids of the block's k-th document."""
        return self.ids_between(int(self.offsets[k]), int(self.offsets[k + 1]))


def write_store(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0, block_tokens: int = BLOCK_TOKENS) -> None:
    """Writes ``docs`` (doc_id, text) to ``path`` in ascending doc_id order, ``end_id`` after each document.

    ``tokenizer`` is the file of a byte-level vocabulary. Null ids come first, rows with one id in the
    order of their texts. A null or empty text has only the end id. Other columns play no part. An
    empty table gives a store without blocks.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = pieces.encoder(tokenizer, keeps_blanks=True)
        bits = id_bits(max(encoder.tokenizer.get_vocab_size(), end_id + 1))
        shard, number, before = TaskContext.get().partitionId(), 0, 0
        names: list[int | None] = []
        parts: list[np.ndarray] = []
        sizes: list[int] = []

        def block() -> pa.RecordBatch:
            ids, ends = np.concatenate(parts), np.concatenate([[0], np.cumsum(sizes)])
            data = to_block(names, ids, ends, bits)
            return pa.RecordBatch.from_pydict({"shard": [shard], "block": [number], "first_token": [before], "tokens": [len(ids)], "data": [data]}, schema)

        for batch in batches:
            column = batch.column("text")
            for a, b in pieces.runs(column):
                ids, starts = encoder.encode(column.slice(a, b - a))
                own = batch.column("doc_id").slice(a, b - a).to_pylist()
                at = 0
                while at < len(own):  # as many documents as the block still takes
                    room = block_tokens - sum(sizes)
                    to = max(at + 1, int(np.searchsorted(starts + np.arange(len(starts)), starts[at] + at + room, side="right")) - 1)
                    names += own[at:to]
                    parts.append(np.insert(ids[starts[at] : starts[to]], starts[at + 1 : to + 1] - starts[at], end_id))
                    sizes += (np.diff(starts[at : to + 1]) + 1).tolist()
                    at = to
                    if sum(sizes) >= block_tokens or at < len(own):
                        yield block()
                        number, before = number + 1, before + sum(sizes)
                        names, parts, sizes = [], [], []
        if names:
            yield block()

    schema = pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("first_token", pa.int64()), ("tokens", pa.int64()), ("data", pa.binary())])
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(blocks, "shard int, block int, first_token long, tokens long, data binary").write.option("compression", "none").parquet(path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of a store: doc_id, start (ids of all documents before it), n_tokens, ids_crc32.

    ids_crc32 is the unsigned CRC-32 of the ids as little-endian unsigned 32-bit integers.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, first, data in zip(*(batch.column(c).to_pylist() for c in ("shard", "first_token", "data")), strict=True):
                block = Block(data)
                crc = [zlib.crc32(block.document(k).astype("<u4")) for k in range(len(block.doc_ids))]
                yield pa.RecordBatch.from_pydict({
                    "shard": pa.array([shard] * len(crc), pa.int32()), "doc_id": pa.array(block.doc_ids, pa.int64()),
                    "first": block.offsets[:-1] + first, "n_tokens": np.diff(block.offsets), "ids_crc32": pa.array(crc, pa.int64()),
                })

    store = spark.read.parquet(path)
    shards = store.groupBy("shard").agg(F.sum("tokens").alias("tokens"))
    before = F.expr("coalesce(sum(tokens) OVER (ORDER BY shard ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0L)")  # a row for each shard
    rows = store.select("shard", "first_token", "data").mapInArrow(documents, "shard int, doc_id long, first long, n_tokens long, ids_crc32 long")
    return rows.join(shards.select("shard", before.alias("before")), "shard").select(
        "doc_id", (F.col("before") + F.col("first")).alias("start"), "n_tokens", "ids_crc32")
