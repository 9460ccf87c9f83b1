import zlib
from collections import Counter, defaultdict

import numpy as np

from incident_streams.llm.hilbert import hilbert_index, shard_documents, sharded_documents
from tests.llm.rows import ODD, documents


def test_curve_visits_every_cell_once_in_unit_steps():
    for bits in (1, 2, 3):
        side = 1 << bits
        cells = np.array([(a, b, c) for a in range(side) for b in range(side) for c in range(side)])
        place = hilbert_index(cells.T, bits)
        assert sorted(place) == list(range(side ** 3))
        path = cells[np.argsort(place)]
        assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()


def check(rows, got, shards):
    assert len(got) == len(rows)
    want = Counter((i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t, *_ in rows)
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in got) == want
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [len(slots.get(i, [])) for i in range(shards)]
    assert set(slots) <= set(range(shards)) and max(sizes) - min(sizes) <= 1


def test_odd_rows_and_empty_table(spark):
    check(ODD, shard_documents(documents(spark, ODD), 4).collect(), 4)
    check(ODD, shard_documents(documents(spark, ODD), 24).collect(), 24)
    assert shard_documents(documents(spark, [])).count() == 0


def test_copies_stay_together_and_shards_cover_few_values(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = [tuple(r) for r in docs.select("doc_id", "text", "lang", "source").collect()]
    got = sharded_documents(spark, sf001).collect()
    check(rows, got, 24)
    spread = defaultdict(set)
    for r in got:
        spread[(r.size, r.text_crc32)].add(r.shard)
    assert sum(len(s) - 1 for s in spread.values()) <= 23  # only a run's end parts copies
    lang = {r[0]: r[2] for r in rows}
    languages = defaultdict(set)
    for r in got:
        languages[r.shard].add(lang[r.doc_id])
    assert sum(map(len, languages.values())) < 24 * 3


def test_sources_with_a_long_common_beginning_are_told_apart(spark):
    rows = [(i, f"text {i}", "en", f"common_crawl_{2010 + i * 7 % 8}") for i in range(800)]
    source, spread = {r[0]: r[3] for r in rows}, defaultdict(set)
    for r in shard_documents(documents(spark, rows), 8).collect():
        spread[r.shard].add(source[r.doc_id])
    assert sum(map(len, spread.values())) <= 24  # of 64 where sources are not told apart
