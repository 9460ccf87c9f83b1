"""Word jobs over the plain-text line topic and the shared documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incident_streams.functions.text import decode_line
from incident_streams.operators.words import count_words, token_rows
from incident_streams.plans.common import topic_records
from incident_streams.sources.topics import read_table


def _line_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topic_records(spark, tables_dir, "line_records", ["record_value"])


def tokenize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct line record split into lower-cased, space-separated tokens with positions."""
    lines = _line_records(spark, tables_dir)
    return token_rows(lines, decode_line(F.col("record_value")), ["topic_partition", "record_offset"])


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each lower-cased token occurs across all distinct line records."""
    lines = _line_records(spark, tables_dir)
    return count_words(token_rows(lines, decode_line(F.col("record_value"))))


def word_count_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The line word count over the shared documents; each text is one line."""
    docs = read_table(spark, tables_dir, "documents").select("text")
    return count_words(token_rows(docs, decode_line(F.col("text"))))
