"""Small tables for the corpus jobs, made up for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Columns beyond those of documents carry names that the jobs use themselves.
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, "
          "size long, digest string, at long, shard int, _copies int, _id long, target double, score double")


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Documents from (doc_id, text[, lang[, source]]) rows."""
    full = []
    for row in rows:
        doc_id, text, lang, source = (*row, *("en", "web")[len(row) - 2:])
        full.append((doc_id, text, lang, source, len(text or ""), 1, "x", 2, 3, 4, 5, 6.0, 7.0))
    return spark.createDataFrame(full, SCHEMA)


# Nulls in every column, empty and very long texts, white space only, ties and repeated rows.
ODD = [
    (1, None, None, None), (2, "", "en", "web"), (3, " \t\n ", "en", "web"), (4, "a  b\nc", "de", None),
    (5, "a b c", "de", "web"), (5, "a b c", "de", "web"), (None, "a b c", None, "wéb"), (None, None, None, None),
    (7, "long text " * 30000, "en", "books"), (8, "𝄞 ünï\x0bcode \U0001f600", "fr", "books"),
    (9, "a\u00a0b c", "de", "web"), (10, "x" * 50000, "en", "web"), (-3, "Z", "en", ""),
]
