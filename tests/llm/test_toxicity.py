import random

import numpy as np
import pytest

from incident_streams.llm.toxicity import Counts, ExampleIndex, document_toxicity, drop_toxic, score_toxicity
from tests.llm.rows import ODD, documents


def test_neighbours_equal_those_of_a_full_scan():
    rng = random.Random(5)
    idf = np.array([rng.uniform(1, 5) for _ in range(40)])
    vectors = [Counts.of({rng.randrange(40): rng.randrange(1, 6) for _ in range(rng.randrange(7))}) for _ in range(700)]
    index = ExampleIndex(vectors, [rng.randrange(2) for _ in vectors], list(range(700)), idf)

    def cosine(a, b):
        (ta, wa), (tb, wb) = index.weights(a), index.weights(b)
        return sum(x * y for i, x in zip(ta, wa) for j, y in zip(tb, wb) if i == j)

    for query in [v for v in vectors[:60] if len(v.terms)]:
        want = sorted((cosine(query, v) for v in vectors if len(v.terms)), reverse=True)
        got = [c for c, _ in index.nearest(query)]
        assert got == pytest.approx([c for c in want[:15] if c > 1e-9], abs=1e-6)
        assert all(c == pytest.approx(cosine(query, vectors[index.ids[place]]), abs=1e-6) for c, place in index.nearest(query))


def talk(n):
    """Made-up texts: every fourth has an insult made up for the test."""
    rng = random.Random(n)
    for i in range(n):
        words = [rng.choice("red green blue river stone cloud train garden window letter".split()) for _ in range(40)]
        yield i, " ".join(words + ["blorgface", "snarfle"][:1 + i % 2] * (i % 4 == 0)), int(i % 4 == 0)


def test_learned_words_decide_and_evidence_names_examples(spark):
    rows = list(talk(400))
    docs = documents(spark, [(i, t) for i, t, _ in rows] + [(1000, "you BLORGFACES, really"), (1001, "a quiet river")])
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i < 300], "doc_id long, toxic int")
    got = {r.doc_id: r for r in score_toxicity(docs, labels).collect()}
    assert all((got[i].score >= 0.5) == bool(y) for i, _, y in rows)
    assert got[1000].score >= 0.5 > got[1001].score
    assert got[1000].neighbours and all(i % 4 == 0 for i in got[1000].neighbours)
    kept = drop_toxic(docs, labels)
    assert kept.columns == docs.columns and kept.count() == 301


def test_clean_rows_stay_where_a_toxic_one_shares_their_id(spark):
    rows = list(talk(200))
    clean = ["red river stone", "green cloud train"]
    docs = documents(spark, [(i, t) for i, t, _ in rows] + [(None, t) for t in [*clean, "blorgface snarfle"]])
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, toxic int")
    assert sorted(r.text for r in drop_toxic(docs, labels).filter("doc_id is null").collect()) == sorted(clean)


def test_texts_without_telling_words_have_neighbours(spark):
    # Too few examples for any word to go with a label beyond chance.
    docs = documents(spark, [(1, "rain over the harbour"), (2, "bread and butter"), (3, "harbour lights"), (4, "butter dish"), (5, "")])
    labels = spark.createDataFrame([(1, 0), (2, 1)], "doc_id long, toxic int")
    got = {r.doc_id: r for r in score_toxicity(docs, labels).collect()}
    assert (got[3].neighbours, got[4].neighbours, got[5].neighbours) == ([1], [2], [])
    assert got[3].score < got[4].score


def test_an_example_has_no_vote_on_itself(spark):
    docs = documents(spark, [(1, "one two three four"), (2, "one two five six"), (3, "one two seven eight")])
    for label in (0, 1):
        labels = spark.createDataFrame([(1, label), (2, 0), (3, 1)], "doc_id long, toxic int")
        got = {r.doc_id: r for r in score_toxicity(docs, labels).collect()}
        assert all(i not in got[i].neighbours and len(got[i].neighbours) == 2 for i in got)


def test_odd_rows(spark):
    labels = spark.createDataFrame([(1, 1), (2, None), (5, 0), (5, 1), (None, 1), (99, 1)], "doc_id long, toxic int")
    for docs, table in ((ODD, labels), (ODD, labels.limit(0)), ([], labels)):
        got = score_toxicity(documents(spark, docs), table).collect()
        assert len(got) == len(docs) and all(0 <= r.score <= 1 for r in got)


def test_held_out_accuracy(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    got = document_toxicity(spark, sf001).join(labels, "doc_id").filter("held_out").collect()
    right = sum(r.predicted == r.toxic for r in got)
    assert right >= 0.93 * len(got)
    clean = [r for r in got if not r.toxic]
    assert sum(r.predicted for r in clean) <= 0.02 * len(clean)
