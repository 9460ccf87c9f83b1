import math
import re
from collections import Counter

import pytest

from incident_streams.llm import lexical
from incident_streams.runtime import scratch_path
from tests.llm.rows import ODD, documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def expected(docs, items, best):
    """Every document scored by the formula, for every item."""
    counted = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    counted = [(doc_id, found, sum(found.values())) for doc_id, found in counted if found]
    n_docs, words = len(counted), sum(n for _, _, n in counted)
    df = Counter(term for _, found, _ in counted for term in found)
    weight = {term: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[term] + 1))) for term in df}
    out = []
    for item_id, text in items:
        asked, scores = Counter(terms(text)), []
        for doc_id, found, n in counted:
            m = 75 + 25 * n * n_docs // words
            score = sum(times * weight[t] * (1_000_000_000 * found[t] // (1000 * found[t] + 12 * m)) for t, times in asked.items() if t in found)
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0))
        out += [(item_id, rank, None if none else doc_id, -score) for rank, (score, none, doc_id) in enumerate(sorted(scores)[:best], 1)]
    return Counter(out)


def found(spark, docs, items, best=20, block_bytes=lexical.BLOCK_BYTES):
    path = scratch_path(spark, "index")
    lexical.build_index(docs, path, block_bytes)
    return Counter(tuple(r) for r in lexical.search(spark, path, items, best).collect())


def items_table(spark, items):
    return spark.createDataFrame([(*i, 1, 2) for i in items], "item_id long, text string, score long, rank int")


@pytest.mark.parametrize("block_bytes", [1, 300, 1 << 20])
def test_odd_rows(spark, block_bytes):
    rows = ODD + [(i % 50, f"word{i % 7} " * (i % 11) + f"B c{i % 3} x") for i in range(400)]
    items = [(1, "a B c"), (2, None), (3, ""), (4, "word1 WORD1 word2 x"), (4, "long text"), (None, "ünï code c1"), (5, "unheard"), (6, "\U0001f600 a b")]
    got = found(spark, documents(spark, rows), items_table(spark, items), 7, block_bytes)
    assert got == expected([r[:2] for r in rows], items, 7)


def test_several_passes(spark, monkeypatch):
    monkeypatch.setattr(lexical, "QUERIES", 2)
    rows = [(i, f"t{i % 5} t{i % 3}") for i in range(60)]
    items = [(i, f"t{i}") for i in range(5)]
    assert found(spark, documents(spark, rows), items_table(spark, items), 3) == expected(rows, items, 3)


def test_empty_tables(spark):
    some, none = documents(spark, [(1, "a")]), documents(spark, [])
    assert not found(spark, none, items_table(spark, [(1, "a")])) and not found(spark, some, items_table(spark, []))
    assert not found(spark, documents(spark, [(1, "!")]), items_table(spark, [(1, "a")]))


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_shared_tables(spark, tables, request):
    folder = request.getfixturevalue(tables)
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{folder}/benchmark.parquet").collect()]
    assert Counter(tuple(r) for r in lexical.benchmark_neighbours(spark, folder).collect()) == expected(docs, items, 20)
