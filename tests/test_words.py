"""Tokenizer and word counts against a brute-force Python version."""

import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from incident_streams.functions.text import tokens
from incident_streams.plans import words


def py_tokens(value):
    """Split the way the job does: full lower case, U+0020 only, trailing empties dropped."""
    if value is None:
        return []
    line = value.decode("utf-8", "replace") if isinstance(value, bytes) else value
    if line == "":
        return [""]
    out = line.lower().split(" ")
    while out and out[-1] == "":
        out.pop()
    return out


def distinct_lines(tables_dir):
    t = pq.read_table(os.path.join(tables_dir, "line_records.parquet")).to_pylist()
    seen = {}
    for r in t:
        seen[(r["topic"], r["topic_partition"], r["record_offset"])] = r["record_value"]
    return seen


@pytest.mark.parametrize("line,expected", [
    ("To be TO", ["to", "be", "to"]), (" A  b  ", ["", "a", "", "b"]), ("", [""]), ("  ", []),
    ("a\tb\n", ["a\tb\n"]), ("Hi, hi", ["hi,", "hi"]), (None, []), ("ΟΔΟΣ Σ", ["οδος", "σ"]),
    ("İ ǅ ß", ["i̇", "ǆ", "ß"]),
])
def test_tokens(spark, line, expected):
    df = spark.createDataFrame([(line,)], "s string")
    from pyspark.sql import functions as F
    assert df.select(tokens(F.col("s")).alias("t")).first().t == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_word_count_brute_force(spark, folder):
    tables_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    if not os.path.isdir(tables_dir):
        pytest.skip("no tables")
    want = Counter()
    for v in distinct_lines(tables_dir).values():
        want.update(py_tokens(v))
    got = {r.word: r.n for r in words.word_count(spark, tables_dir).collect()}
    assert got == dict(want)


def test_tokenize_positions(spark, sf001):
    lines = distinct_lines(sf001)
    want = Counter()
    for (_, p, o), v in lines.items():
        for i, tok in enumerate(py_tokens(v)):
            want[(p, o, i, tok)] += 1
    got = Counter(tuple(r) for r in words.tokenize_lines(spark, sf001).collect())
    assert got == want


def test_word_count_documents(spark, sf001):
    docs = pq.read_table(os.path.join(sf001, "documents.parquet"), columns=["text"]).column(0).to_pylist()
    want = Counter()
    for d in docs:
        want.update(py_tokens(d))
    got = {r.word: r.n for r in words.word_count_documents(spark, sf001).collect()}
    assert got == dict(want)
