"""A corpus from raw documents to training tokens, in five stages.

Each stage takes the documents that the one before kept, written as Parquet and
read again, and returns those it keeps with their columns; the last one adds
token ids.  ``run`` applies all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from incident_streams.llm import bpe, dart_minhash, exact_dedup, mixing, toxicity
from incident_streams.llm.common import read_table
from incident_streams.runtime import remove_scratch, scratch_path


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that don't score as toxic, judged by the labelled ones among them."""
    return toxicity.drop_toxic(docs, read_table(spark, tables_dir, "labels"))


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return dart_minhash.drop_near_copies(docs)


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them: repeats are rows of their own."""
    return mixing.mix(docs)


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with their token ids."""
    return bpe.encode_documents(docs, bpe.default_tokenizer())


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_copies),
    ("source_mix", mixed),
    ("bpe_encoding", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table.

    A stage's result is kept in the shared checkpoint folder until the next one is written.
    """
    docs, before = read_table(spark, tables_dir, "documents"), None
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
        if before:
            remove_scratch(spark, before)
        before = path
    return docs
