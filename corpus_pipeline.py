"""From raw documents to token ids: the stages of preparing a training corpus.

Each stage works on all that the one before it kept. Its result is written to the
cluster's shared folder and read again, so a lost executor never costs more than a
part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecheck.llm import bpe, decontamination, jaccard, pseudonyms, quality
from tablecheck.llm.storage import written


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents that the quality classifier, learned from `labels`, finds good."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return quality.good_documents(docs, quality.learn_quality(docs, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each class of near-equal ones."""
    return jaccard.without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the documents without a benchmark item."""
    return decontamination.without_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put pseudonyms in place of personal data."""
    return pseudonyms.pseudonymise(docs, pseudonyms.configured_key(spark))


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document."""
    tokens = bpe.encode_documents(docs, bpe.default_tokenizer())
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality classifier", drop_low_quality),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("PII", replace_personal_data),
    ("BPE encoding and decoding", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages over the documents below `folder`; return the token ids."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.lower().replace(" ", "-"))
    return docs
