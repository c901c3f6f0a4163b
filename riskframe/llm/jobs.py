"""Corpus jobs over a folder of ``<name>.parquet`` tables, one function per report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm import (decontaminate, licenses, lines, neighbours, packing, passages, quality, ranked_search, repetition,
                           simhash)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, up to a twentieth of its characters changed."""
    found = decontaminate.benchmark_matches(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return found.withColumnsRenamed({"id": "doc_id", "item": "item_id"})


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document by a model trained on two thirds of the labelled ids."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = _table(spark, root, "documents")
    model = quality.train_quality_model(docs, _table(spark, root, "labels").filter(~held_out))
    scores = quality.quality_scores(docs, model).withColumnRenamed("id", "doc_id")
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-copy group of every document."""
    groups = simhash.near_copy_groups(_table(spark, root, "documents"))
    return groups.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                         F.col("component").alias("component_id"))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines that an earlier document or line already has, up to one word in ten changed."""
    found = lines.repeated_lines(_table(spark, root, "documents"))
    return found.withColumnsRenamed({"id": "doc_id", "kept_id": "kept_doc_id"})


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices found in documents."""
    return licenses.license_matches(_table(spark, root, "documents")).withColumnRenamed("id", "doc_id")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages that repeat across documents, with their offsets and the occurrence that stays."""
    found = passages.repeated_passages(_table(spark, root, "documents"))
    return found.withColumnsRenamed({"id": "doc_id", "kept_id": "kept_doc_id"})


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Documents as token pieces packed into sequences of 1024, with a checksum of the ids."""
    packed = packing.pack_documents(_table(spark, root, "documents"))
    return packing.with_id_checksums(packed).withColumnRenamed("id", "doc_id")


def repetition_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Repetition counts of every document and whether the repetition rules keep it."""
    scores = repetition.repetition_scores(_table(spark, root, "documents"))
    return repetition.repetition_rules(scores).withColumnRenamed("id", "doc_id").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "covered_words", "longest_repeat")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 vectors with the largest inner product for one embedding in twenty."""
    vectors = _table(spark, root, "embeddings")
    found = neighbours.nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"))
    return found.select(F.col("query").alias("query_id"), "rank", F.col("id").alias("vec_id"), "score")


def ranked_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best, by their words."""
    found = ranked_search.best_documents(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    return found.select(F.col("item").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")
