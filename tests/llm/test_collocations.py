import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from incident_streams.llm import collocations as C
from tests.llm.rows import ODD, documents


def expected(docs, least=10, best=2000):
    """Phrases counted one by one in every piece."""
    langs = defaultdict(Counter)
    for text, lang in docs:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda c: c[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in (1, 2, 3):
                langs[lang or "und"].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in langs.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        longer = Counter()
        for p, c in f.items():
            if len(p) == 3 and c >= least:
                longer[p[:2]], longer[p[1:]] = max(longer[p[:2]], c), max(longer[p[1:]], c)
        rows = []
        for p, a in f.items():
            if len(p) > 1 and a >= least and not (longer[p] and 100 * longer[p] >= 50 * a):
                score, _, l, r = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, n, -score) for i, (score, a, p, l, r) in enumerate(sorted(rows)[:best], 1)]
    return Counter(out)


def found(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("shard_words", [1, 50, 1 << 20])
def test_odd_rows(spark, shard_words):
    rng = np.random.default_rng(3)
    made = [(i, " ".join(rng.choice(["A", "b", "c d", "é.", "f\t", "  g", "h,i", "\x01"], 30)), ["en", None, "und", "de"][i % 4]) for i in range(60)]
    rows = ODD + made + made[:5] + [(99, "a a a a " * 40, "aa")]
    got = found(C.collocations(documents(spark, rows), 3, 40, shard_words=shard_words))
    assert got == expected([(r[1], r[2]) if len(r) > 2 else (r[1], "en") for r in rows], 3, 40)


def test_a_full_bit_map_only_lets_more_through(spark, monkeypatch):
    monkeypatch.setattr(C, "MAP_BITS", 64)
    monkeypatch.setattr(C, "FREQUENT", 2)
    rows = [(i, f"w{i % 7} w{i % 5} w{i % 3} w{i % 2}") for i in range(300)]
    assert found(C.collocations(documents(spark, rows))) == expected([(r[1], "en") for r in rows])


def test_empty_table(spark):
    assert C.collocations(documents(spark, [])).count() == 0


def test_shared_tables(spark, sf001):
    docs = [(r.text, r.lang) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    assert found(C.document_collocations(spark, sf001)) == expected(docs)


def test_products_beyond_64_bits(spark, monkeypatch):
    a = 3_000_000_019
    table = [("en", 0, "", 10**13), ("en", 1, "x", 7 * a), ("en", 1, "y", 5 * a + 1), ("en", 2, "x y", a)]
    monkeypatch.setattr(C, "phrase_counts", lambda docs, *_: spark.createDataFrame(table, "lang string, size int, phrase string, n long"))
    (row,) = C.collocations(documents(spark, [])).collect()
    assert row.score == 10**6 * a * a // (7 * a * (5 * a + 1))
