import hashlib
import re
from collections import defaultdict

from pyspark.sql import functions as F

from incident_streams.llm.exact_dedup import document_copies, drop_copies, mark_copies
from tests.llm.rows import ODD, documents


def plain(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[plain(text)].append(doc_id)
    return {text: (min((i for i in ids if i is not None), default=None), len(ids)) for text, ids in groups.items()}


def check(spark, rows, heavy):
    groups = expected(rows)
    marks = mark_copies(documents(spark, rows), heavy).withColumn("sha", F.lower(F.hex("digest"))).collect()
    assert len(marks) == len(rows)
    by_sha = {hashlib.sha256(text.encode()).hexdigest(): g for text, g in groups.items()}
    for m in marks:
        assert (m.keep_id, m.group_size) == by_sha[m.sha]
        assert not m.kept or m.doc_id == m.keep_id
    assert sum(m.kept for m in marks) == len(groups)


def test_odd_rows(spark):
    check(spark, ODD, 1000)


def test_more_frequent_texts_than_counters(spark):
    rows = [(i, f"text {i % 7 if i % 3 else 0}") for i in range(500)] + [(1000 + i, f"single {i}") for i in range(200)]
    check(spark, rows, 2)


def test_drop_copies_keeps_one_row_of_each_text_and_all_columns(spark):
    docs = documents(spark, ODD)
    left = drop_copies(docs)
    assert left.columns == docs.columns
    assert sorted(plain(r.text) for r in left.collect()) == sorted(expected(ODD))


def test_empty_table(spark):
    docs = documents(spark, [])
    assert mark_copies(docs).count() == 0 and drop_copies(docs).count() == 0


def test_shared_tables(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    groups = expected(rows)
    got = {r.doc_id: (r.keep_id, r.group_size) for r in document_copies(spark, sf001).collect()}
    assert got == {r.doc_id: groups[plain(r.text)] for r in rows}
