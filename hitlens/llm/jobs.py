"""Jobs of (session, tables folder) that apply each corpus operator to its whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitlens.llm import (
    decontamination, fingerprints, language_id, near_duplicates, nearest_vectors, packing, personal_data, quality, token_store, toxicity, whitening)
from hitlens.llm.pieces import tokenizer_path
from hitlens.session import work_dir
from hitlens.sources.tables import table


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones: doc_id, held_out, lang_pred, score."""
    docs = table(spark, sf_dir, "documents")
    held_out = language_id.held_out(F.col("doc_id"), 4, 2)
    model = language_id.learn(docs.where(~held_out))
    return language_id.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Places of all documents in training sequences of at most 4096 tokens."""
    return packing.pack_documents(table(spark, sf_dir, "documents"), tokenizer_path("word_bpe_49k.json"))


def token_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts and checksums of all documents, read back from a store of packed token ids."""
    path = work_dir(spark, "tokens")
    token_store.write_store(table(spark, sf_dir, "documents"), path, tokenizer_path("byte_bpe_50k.json"))
    return token_store.read_index(spark, path)


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    return personal_data.scan(table(spark, sf_dir, "documents"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels: doc_id, held_out, score, predicted."""
    docs, labels = table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")
    held_out = language_id.held_out(F.col("doc_id"), 3, 1)
    model = toxicity.learn(docs, labels.where(~held_out))
    return toxicity.score(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items found in documents: doc_id, item_id, score, overlap."""
    return decontamination.contaminated(table(spark, sf_dir, "documents"), table(spark, sf_dir, "benchmark"))


def document_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every document: doc_id, class_id, n_links."""
    return near_duplicates.near_duplicates(table(spark, sf_dir, "documents"))


def quality_grades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expected grade of every document: 0 poor, 1 well written but toxic, 2 well written and clean."""
    labels = table(spark, sf_dir, "labels").select("doc_id", (F.col("quality") * (2 - F.col("toxic"))).alias("grade"))
    docs = table(spark, sf_dir, "documents")
    return quality.grade(docs, quality.learn(docs, labels))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth vector id, among all others."""
    return nearest_vectors.nearest(table(spark, sf_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the least id in its component of near-duplicates."""
    return fingerprints.simhash_classes(table(spark, sf_dir, "documents"))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All embeddings, in steps of 1/1024, along their eight main components, each with unit variance."""
    steps = F.transform(F.col("embedding").cast("array<double>"), lambda c: F.floor(c * 1024) + 100_000)
    vectors = table(spark, sf_dir, "embeddings").where(whitening.usable("embedding")).select("vec_id", steps.alias("vector"))
    return whitening.whiten(vectors).withColumn("deviation", F.col("deviation").cast("long"))
