"""Token ids, packed blocks and packing: round trips against the tokenizers library."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from hitlens.llm import packing, pieces, token_store

BYTES, WORDS = pieces.tokenizer_path("byte_bpe_50k.json"), pieces.tokenizer_path("word_bpe_49k.json")
# Made-up texts around blanks, marks and names of special tokens.
ODD = [None, "", " ", "  ", "   a", "a   b", "a\n  b", " a \n b ", "x  y", "a\tb  ", "a 0 00", "<|endoftext|> b", "a <|endoftext|> b", "x<|endoftext|>y  <|startoftext|>", "0", "é\r\n  q", "it's  we'll 's", "İ Σ ΑΣ", "Él ÀÉÎ! ß a×b é÷ ñandú. Þð,", " É", "日本 語", "\x1c a", "a b", "a b " * 3000]


@pytest.mark.parametrize(("path", "keeps_blanks"), [(BYTES, True), (WORDS, False)])
def test_piecewise_ids_equal_whole_text_ids(path, keeps_blanks):
    encoder = pieces.encoder(path, keeps_blanks)
    ids, starts = encoder.encode(pa.array(ODD))
    for i, text in enumerate(ODD):
        assert Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids == ids[starts[i] : starts[i + 1]].tolist(), text


@pytest.mark.parametrize("bits", [1, 5, 8, 13, 16, 17, 32])
def test_blocks_round_trip_and_random_access(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1000).astype(np.uint32)
    block = token_store.Block(token_store.to_block([7, None, 9], ids, np.array([0, 300, 300, 1000]), bits))
    assert block.doc_ids == [7, None, 9]
    assert (np.concatenate([block.document(k) for k in range(3)]) == ids).all()
    assert (block.ids_between(17, 203) == ids[17:203]).all()


def test_store_reads_back_in_order(spark, tmp_path):
    rows = [(i * 3 % 20, t, "x") for i, t in enumerate(ODD)] + [(None, "no id", "x"), (5, "again", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, block string")
    token_store.write_store(docs, f"{tmp_path}/s", BYTES, block_tokens=500)
    found = sorted(token_store.read_index(spark, f"{tmp_path}/s").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == sorted((r[0] for r in rows), key=lambda d: (d is not None, d or 0))
    tokenizer, start = Tokenizer.from_file(BYTES), 0
    crc = {}
    for doc_id, text, _ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        crc.setdefault(doc_id, set()).add((len(ids), zlib.crc32(np.array(ids, "<u4"))))
    for r in found:
        assert r.start == start and (r.n_tokens, r.ids_crc32) in crc[r.doc_id]
        start += r.n_tokens


def test_packing_places_every_piece_once(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(ODD)] + [(None, "a"), (3, "a")] + [(100 + i, "word " * (i % 700)) for i in range(400)], "doc_id long, text string")
    rows = packing.pack_documents(docs, WORDS, capacity=512).collect()
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 512
    total = sum(r.length for r in rows)
    assert len({(r.doc_id, r.piece) for r in rows if r.doc_id not in (None, 3)}) == sum(r.doc_id not in (None, 3) for r in rows)
    assert len(by_sequence) <= 1.02 * total / 512 + 1
    assert packing.pack_documents(docs.limit(0), WORDS).count() == 0
