"""The corpus pipeline: documents in, a clean and balanced training mix out.

Each stage takes (spark, docs, root), where ``root`` is the folder of the side tables,
and returns the documents it keeps, in the columns of ``docs``.  ``run`` writes every
stage's result to the shared checkpoint folder and feeds the next stage from there, so
a lost executor costs no more than the stage at work.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barcast.llm import decontaminate, exactdedup, jobs, mixing, quality, simhash
from barcast.llm.shared import read_table
from barcast.sources.store import checkpoint_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    model = jobs.fit_document_quality(spark, root)
    return docs.where(quality.quality_score(F.col("text"), model) >= jobs.GOOD_ENOUGH)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each text."""
    return exactdedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle=3, max_bits=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontaminate.drop_contaminated(docs, read_table(spark, root, "benchmark"))


def mix_to_targets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The final mix: documents repeated or left out until each source has its share of words."""
    return mixing.mix_sources(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_exact_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing sources to target weights", mix_to_targets),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``root``."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
