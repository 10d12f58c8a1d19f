"""Retrieval of benchmark items against plain BM25, and the size of a large index."""

import math
import pickle
import random
from collections import Counter

import pytest

from hitlens.llm import decontamination


def plain_search(items, texts):
    """Pairs of text and item for which some passage reaches the share of the item's own score, item by item."""
    half, k1, b = decontamination.PASSAGE // 2, decontamination.K1, decontamination.B
    parts = [(i, words[a : a + half]) for i, words in items for a in range(0, len(words), half) if a == 0 or len(words) - a >= half // 2]
    spread = Counter(w for _, p in parts for w in set(p))
    mean = sum(len(p) for _, p in parts) / len(parts)
    found = set()
    for n, text in enumerate(texts):
        passages = [set(text[max(0, a) : a + 2 * half]) for a in range(-half, len(text), half)]
        passages[0] = set(text[:half])
        for i, part in parts:
            weight = {w: math.log(1 + (len(parts) - spread[w] + 0.5) / (spread[w] + 0.5)) * c * (k1 + 1) / (c + k1 * (1 - b + b * len(part) / mean))
                      for w, c in Counter(part).items()}
            if any(sum(v for w, v in weight.items() if w in p) >= decontamination.SHARE * sum(weight.values()) for p in passages):
                found.add((n, i))
    return found


@pytest.mark.parametrize("common", [64, 1])
def test_retrieval_equals_plain_bm25(monkeypatch, common):
    monkeypatch.setattr(decontamination, "COMMON", common)
    monkeypatch.setattr(decontamination, "OVERLAP", 0.0)  # retrieval alone
    chance = random.Random(9)

    def words(n):  # few words are frequent, many are rare
        return [f"w{int(400 ** chance.random())}" for _ in range(n)]

    items = [(i, words(chance.choice((6, 30, 64, 100, 300)))) for i in range(60)]
    texts = [words(chance.choice((1, 50, 400))) for _ in range(40)]
    for i in range(0, 40, 2):  # some items, with words left out
        texts[i][9:9] = [w for w in items[i][1] if chance.random() < 0.9]
    index = decontamination.BenchmarkIndex([(i, " ".join(w)) for i, w in items])
    found = {(n, i) for n, i, *_ in index.search([" ".join(t) for t in texts])}
    assert found == plain_search(items, texts) and len(found) > 20


def test_index_of_long_items_is_small():
    chance = random.Random(10)
    items = [(i, " ".join(f"w{int(200_000 ** chance.random())}" for _ in range(1000))) for i in range(1000)]
    index = decontamination.BenchmarkIndex(items)
    assert len(pickle.dumps(index)) < 100_000_000
    assert [(n, i) for n, i, *_ in index.search(["nothing of it", items[7][1]])] == [(1, 7)]
