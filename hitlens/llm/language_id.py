"""Language of whole texts by cross-parsing entropy against labelled text.

For each language a suffix automaton holds the words that are in most of its labelled texts, of which all
are counted. A text is parsed into phrases, each the longest match with some part of these words; the
fewer phrases, the fewer bits the text needs given that language. The language needing the fewest bits
wins. The automata are tables that numpy steps through for thousands of text blocks at once. Each block
of BLOCK letters begins a new phrase.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hitlens.llm import arrays

#: Words learned per language, those in most of its labelled texts, and letters of a word at most.
WORDS, WORD_LETTERS = 6000, 16
#: Groups in which a language's words are ranked first.
GROUPS = 16
BLOCK = 128
#: Letters told apart; rarer ones count as one.
ALPHABET = 46
#: Text that needs more bits per letter, by this margin, than all labelled texts of a language but the highest is in no learned language.
#: The highest are SPARE texts, or this share of them if that is more.
SPARE, SPARE_SHARE, MARGIN = 2, 1 / 120, 1.27
#: Parts into which labelled texts are split to find that limit.
FOLDS = 2
#: Texts with fewer letters are too short to tell that they fit no language.
SHORT = 100
#: Given to texts without a letter.
UNKNOWN = "und"


def suffix_automaton(codes: list[int], size: int) -> np.ndarray:
    """Transitions of the automaton that accepts every part of ``codes``: a row per state, -1 where none.

    Code 0 stands between samples; no match runs across it.
    """
    edges: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in codes:
        if c == 0:
            last = 0
            continue
        if c in edges[last] and length[q := edges[last][c]] == length[last] + 1:
            last = q  # this part has been seen from the start of a sample
            continue
        new = len(edges)
        edges.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in edges[p]:
            edges[p][c] = new
            p = link[p]
        if p >= 0:
            q = edges[p][c]
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                clone = len(edges)
                edges.append(dict(edges[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                while p >= 0 and edges[p].get(c) == q:
                    edges[p][c] = clone
                    p = link[p]
                link[q] = clone
                if length[new] == length[clone]:  # the clone stands for all of the new part
                    new = clone
                else:
                    link[new] = clone
        last = new
    table = np.full((len(edges), size), -1, np.int32)
    for state, own in enumerate(edges):
        for c, to in own.items():
            table[state, c] = to
    return table


@dataclass
class LanguageModel:
    """Parsers of the learned languages; ``classes`` maps code points to letter classes (1: no letter).

    Texts in these languages need at most ``most_bits`` a letter.
    """

    languages: list[str]
    classes: np.ndarray
    tables: list[np.ndarray]
    bits: list[float]
    most_bits: float = np.inf

    def costs(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Bits per letter of each text under each language (texts x languages), and the texts' letters."""
        points, starts = arrays.characters(texts)
        codes = self.classes[np.minimum(points, len(self.classes) - 1)]
        letters = np.diff(np.concatenate([[0], np.cumsum(codes > 1)])[starts])
        keep = (codes > 1) | np.concatenate([[False], codes[:-1] > 1])  # one blank for a run of other characters
        bounds = np.concatenate([[0], np.cumsum(keep)])[starts]
        codes = codes[keep]
        size = np.diff(bounds)
        blocks = -(-size // BLOCK)
        first = np.concatenate([[0], np.cumsum(blocks)])
        laid = np.zeros((first[-1] * BLOCK), np.uint8)
        laid[np.arange(len(codes)) + np.repeat(first[:-1] * BLOCK - bounds[:-1], size)] = codes
        columns = np.ascontiguousarray(laid.reshape(-1, BLOCK).T).astype(np.int32)
        costs = np.zeros((len(texts), len(self.languages)))
        for k, table in enumerate(self.tables):
            state, phrases = np.zeros(columns.shape[1], np.int32), np.ones(columns.shape[1], np.int32)
            for column in columns:
                step = table[state + column]
                phrases += step & 1
                state = step >> 1
            total = np.concatenate([[0], np.cumsum(phrases)])
            costs[:, k] = (total[first[1:]] - total[first[:-1]]) * self.bits[k] / np.maximum(size, 1)
        return costs, letters

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, score (how far the next language is behind, 0 to 1) and bits per letter of each text."""
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts))
        costs, letters = self.costs(texts)
        best = costs.argmin(1)
        least = costs.min(1)
        second = np.partition(costs, 1, 1)[:, 1] if len(self.languages) > 1 else np.full(len(texts), np.inf)
        score = np.where(letters > 0, 1 - least / np.maximum(second, 1e-9), 0.0)
        return [self.languages[b] if n else UNKNOWN for b, n in zip(best, letters, strict=True)], np.clip(score, 0, 1), least


def build_model(samples: dict[str, list[str]]) -> LanguageModel:
    """Learns from pieces of text by language."""
    fold = arrays.tables()[0]
    is_letter = arrays.tables()[1]
    languages = sorted(samples)
    points = {k: arrays.characters(samples[k]) for k in languages}
    seen = Counter()
    for p, _ in points.values():
        seen.update(fold[p[is_letter[p]]].tolist())
    rank = np.where(is_letter, ALPHABET + 1, 1).astype(np.uint8)
    order = {c: 2 + i for i, (c, _) in enumerate(sorted(seen.items(), key=lambda x: (-x[1], x[0]))[: ALPHABET - 1])}
    for c in np.flatnonzero(np.isin(fold, list(order)) & is_letter):
        rank[c] = order[int(fold[c])]
    width = ALPHABET + 2
    tables, bits = [], []
    for k in languages:
        p, starts = points[k]
        codes = rank[np.minimum(p, len(rank) - 1)]
        codes = np.where((codes == 1) & np.concatenate([[False], codes[:-1] == 1]), 255, codes)
        codes[starts[1:] - 1] = 0
        table = suffix_automaton(codes[codes < 255].tolist(), width)
        begin = np.where(table[0] >= 0, table[0], 0)
        ended = table < 0
        step = (np.where(ended, begin, table) * width) * 2 + ended
        step[:, 0] = 0  # padding behind a text
        tables.append(step.astype(np.int32).ravel())
        bits.append(float(np.log2(max(2, len(codes)))))
    return LanguageModel(languages, rank, tables, bits)


def common_words(known: DataFrame, words: int) -> DataFrame:
    """lang, word, n, others: the ``words`` words that are in most texts of each language, the most common first.

    ``known`` has lang, text and fold. n counts the texts with a word, and others those outside each fold. Runs
    of more than WORD_LETTERS letters, as in scripts without blanks, count as several words. Ties go by hash.
    """
    found = known.select("lang", "fold", F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(rf"\p{{L}}{{1,{WORD_LETTERS}}}"), F.lit(0)))).alias("word"))
    counted = found.groupBy("lang", "word").agg(F.count("*").alias("n"), F.array(*[F.count(F.when(F.col("fold") != f, 1)) for f in range(FOLDS)]).alias("others"))
    order = [F.desc("n"), F.xxhash64("word"), F.col("word")]
    group = F.pmod(F.xxhash64("word", F.lit(1)), F.lit(GROUPS))  # so that no task ranks all words of a language
    best = counted.withColumn("place", F.row_number().over(Window.partitionBy("lang", group).orderBy(*order))).where(F.col("place") <= words)
    return best.withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("place") <= words).orderBy("lang", "place").drop("place")


def bits_needed(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """lang, bits: what each of ``texts`` (lang, text) of at least SHORT letters needs per letter, to three decimals."""
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("text")
            for a, b in arrays.runs(column):
                costs, letters = shared.value.costs(column.slice(a, b - a).to_pylist())
                yield pa.RecordBatch.from_pydict({"lang": batch.column("lang").slice(a, b - a), "bits": costs.min(1).round(3)}).filter(pa.array(letters >= SHORT))

    return texts.select("lang", "text").mapInArrow(measure, "lang string, bits double")


def usual_bits(known: DataFrame, rows: list) -> float:
    """Bits per letter that all but a few of the ``known`` texts need when the texts of their own fold are not learned from.

    ``rows`` are those of ``common_words``. Taken by language, and then the highest: so a few texts with a wrong
    label don't count, whatever they hold. Infinite if no text is long enough to tell.
    """
    needed: dict[str, Counter] = {}
    for fold in range(FOLDS):
        model = build_model(_samples((r["lang"], r["word"]) for r in rows if r["others"][fold]))
        if model.languages:
            for r in bits_needed(known.where(F.col("fold") == fold), model).groupBy("lang", "bits").count().collect():  # few different values
                needed.setdefault(r["lang"], Counter())[r["bits"]] += r["count"]
    limits = []
    for bits in needed.values():
        spare = min(max(SPARE, int(bits.total() * SPARE_SHARE)), bits.total() - 1)
        for value in sorted(bits, reverse=True):
            spare -= bits[value]
            if spare < 0:
                limits.append(value)
                break
    return max(limits, default=np.inf)


def _samples(words: Iterable[tuple[str, str]]) -> dict[str, list[str]]:
    """The words of each language as one text."""
    found: dict[str, list[str]] = {}
    for lang, word in words:
        found.setdefault(lang, []).append(word)
    return {lang: [" ".join(own)] for lang, own in found.items()}


def learn(docs: DataFrame, words: int = WORDS, limited: bool = False) -> LanguageModel:
    """Learns from all of ``docs`` (doc_id, text, lang): from the ``words`` words that are in most texts of each language.

    Rows without text or language teach nothing. If ``limited``, the model also learns how many bits texts in
    its languages need at most, again from all of them.
    """
    known = docs.where("lang IS NOT NULL AND length(text) > 0").select("lang", "text", F.pmod(F.xxhash64(F.col("doc_id").cast("long")), F.lit(FOLDS)).alias("fold"))
    rows = common_words(known, words).collect()  # a bounded vocabulary for each language
    model = build_model(_samples((r["lang"], r["word"]) for r in rows))
    if limited:
        model.most_bits = MARGIN * usual_bits(known, rows)
    return model


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, lang_pred, score, bits_per_letter.

    A null text and one without letters give UNKNOWN with score 0. Rows are returned one for one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded: a fixed number of words per language

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("text")
            for a, b in arrays.runs(column):
                lang, score, bits = shared.value.predict(column.slice(a, b - a).to_pylist())
                yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id").slice(a, b - a), "lang_pred": pa.array(lang, pa.string()), "score": score, "bits_per_letter": bits})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(predict, "doc_id long, lang_pred string, score double, bits_per_letter double")


def accepted(text: Column, model: LanguageModel) -> Column:
    """True for texts in a learned language: those with letters that need at most the model's ``most_bits``.

    Without labelled texts there is nothing to tell languages by, and all texts with letters are accepted.
    Texts of fewer than SHORT letters are too short to tell that they fit none, and are accepted.
    """

    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("boolean")
    def fits(texts: pa.Array) -> pa.Array:
        out = [np.zeros(0, bool)]
        for a, b in arrays.runs(texts):  # so that few texts are decoded at once
            costs, letters = shared.value.costs(texts.slice(a, b - a).to_pylist())
            out.append((letters > 0) & ((letters < SHORT) | (costs.min(1, initial=np.inf) <= shared.value.most_bits)))
        return pa.array(np.concatenate(out))

    return fits(text)


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """True for documents of the fold that models never learn from."""
    return F.crc32(doc_id.cast("string")) % parts == part
