"""From raw documents to packed training sequences.

Toxic documents go first, then those that fail quality rules by themselves or by
their host, then near duplicates but for one of each group. What is left is
packed into sequences of 2048 tokens. Each stage's result is written as
Parquet and read again by the next, so a lost executor or a stopped job costs one stage at most.

A NULL or empty text has no words and fails the quality rules. Equal rows count as copies; different texts
that share an id are never taken for copies of each other.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from parcelhouse.llm import minhash, packing, quality, toxicity
from parcelhouse.llm.text import read_table
from parcelhouse.session import job_output_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below the toxicity threshold, learned from the ``labels`` table."""
    return docs.filter(toxicity.learned_toxicity(docs, read_table(spark, sf_dir, "labels")) < toxicity.THRESHOLD)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the rules on their own text and on their source."""
    return quality.passing_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group linked by five-word shingles at similarity 0.8."""
    return minhash.without_near_duplicates(docs, percent=80)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every piece of every document with its token ids and its place in a training sequence."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the whole ``documents`` table."""
    docs, folder = read_table(spark, sf_dir, "documents"), job_output_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
