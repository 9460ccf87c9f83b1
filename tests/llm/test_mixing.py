import re
from collections import defaultdict

import pytest

from incident_streams.llm.mixing import draw_copies, mix, mixed_documents
from tests.llm.rows import ODD, documents


def targets(sizes, weights=(3, 1, 2), share=1.5, most=2.0):
    """Shares by weight, capping and resharing the excess until no target is above its cap."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, capped = share * sum(sizes.values()), set()
    while True:
        left = total - sum(most * sizes[s] for s in capped)
        free = sum(weight[s] for s in names if s not in capped)
        out = {s: most * sizes[s] if s in capped else left * weight[s] / free for s in names}
        above = {s for s in names if s not in capped and out[s] > most * sizes[s]}
        if not above:
            return out
        capped |= above


def check(rows, drawn, slack):
    sizes, taken, longest = defaultdict(int), defaultdict(int), defaultdict(int)
    for _, text, _, source in rows:
        n = len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        sizes[source] += n
        longest[source] = max(longest[source], n)
    want = targets(sizes)
    for r in drawn:
        assert r.source_size == sizes[r.source]
        assert r.target == pytest.approx(want[r.source])
        assert 0 <= r.copies <= 2
        taken[r.source] += r.copies * r.size
    for source, n in taken.items():
        assert abs(n - want[source]) <= slack * longest[source] + 1e-6


def test_odd_rows(spark):
    drawn = draw_copies(documents(spark, ODD)).collect()
    assert len(drawn) == len(ODD)
    check(ODD, drawn, 2)


def test_sources_meet_their_targets_and_reruns_agree(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = [(r.doc_id, r.text, r.lang, r.source) for r in docs.collect()]
    drawn = draw_copies(docs).collect()
    check(rows, drawn, 2)
    again = {r.doc_id: r.taken for r in mixed_documents(spark, sf001).collect()}
    assert again == {r.doc_id: r.copies * r.size for r in drawn}


def test_mix_repeats_whole_rows(spark):
    docs = documents(spark, [(i, "w " * (i + 1), "en", "ab"[i % 2]) for i in range(40)])
    mixed = mix(docs)
    assert mixed.columns == docs.columns
    copies = {r.doc_id: r.copies for r in draw_copies(docs).collect()}
    got = defaultdict(int)
    for r in mixed.collect():
        got[r.doc_id] += 1
    assert got == {i: n for i, n in copies.items() if n}


def test_empty_table_and_wordless_sources(spark):
    assert mix(documents(spark, [])).count() == 0
    assert [r.target for r in draw_copies(documents(spark, [(1, None), (2, " ")])).collect()] == [0.0, 0.0]
