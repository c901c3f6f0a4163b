"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, root), with ``root`` the folder of tables, and
returns a DataFrame. All but the last return documents with unchanged columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm import decontaminate, lines, packing, quality, simhash
from riskframe.session import run_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that the quality model rejects."""
    return quality.keep_good_documents(docs, spark.read.parquet(f"{root}/labels.parquet"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut lines that an earlier document already has; n_chars follows the text."""
    kept = lines.drop_repeated_lines(docs)
    return kept.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else kept


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-copies."""
    return simhash.keep_one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that hold a benchmark item."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenise what is left and pack it into sequences."""
    return packing.pack_documents(docs).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality classifier", drop_low_quality),
    ("line dedup", drop_repeated_lines),
    ("near-copy dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written to the shared folder and read again."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    folder = run_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
