"""From raw documents to training tokens, in five stages.

Each stage takes the documents that the one before kept: bad texts go, then
copies, near copies and texts that hold benchmark items; the rest is tokenized.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm import bpe, contamination, exact, quality, simhash
from tickframe.llm.shared import documents
from tickframe.sources.tables import work_root


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.keep_good(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: 4-word shingles, 4 bits."""
    return simhash.drop_near_duplicates(docs, shingle=4, max_bits=4)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without benchmark items."""
    return contamination.drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, token ids, their number, and whether they decode to the very text."""
    content = bpe.read_vocabulary()
    tokens = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), bpe.encode(spark, "text", content).alias("ids"))
    return tokens.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), (bpe.decode(spark, "ids", content) == F.col("text")).alias("round_trip"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_texts),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents table; each one's result is written and read again."""
    docs, folder = documents(spark, sf_dir), f"{work_root(spark)}/corpus-pipeline-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, str(number))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
