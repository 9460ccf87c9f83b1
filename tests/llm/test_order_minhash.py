import hashlib
import random
from collections import Counter

from pyspark.sql import functions as F

from incident_streams.llm.order_minhash import compare_neighbours, document_fingerprints, fingerprint, likeness
from tests.llm.rows import ODD, documents


def words(seed, n):
    rng = random.Random(seed)
    return [rng.choice("alpha beta gamma delta epsilon zeta eta theta iota kappa".split()) + str(rng.randrange(999)) for _ in range(n)]


def test_likeness_follows_edits_and_order():
    text = words(1, 600)
    mark = fingerprint(" ".join(text))
    few = [w if i % 50 else "edited" for i, w in enumerate(text)]
    many = [w if i % 5 else "edited" for i, w in enumerate(text)]
    blocks = [text[i:i + 20] for i in range(0, 600, 20)]
    random.Random(2).shuffle(blocks)
    close, far = (likeness(mark, fingerprint(" ".join(t))) for t in (few, many))
    assert 1.0 > close > far > likeness(mark, fingerprint(" ".join(words(3, 600))))
    assert likeness(mark, fingerprint(" ".join(w for b in blocks for w in b))) < 0.95  # same words, other order
    assert likeness(mark, fingerprint(" ".join(text))) == 1.0


def test_short_and_long_texts():
    assert likeness(fingerprint(None), fingerprint("")) == 1.0
    assert likeness(fingerprint("a"), fingerprint("")) == 0.0
    assert likeness(fingerprint("same"), fingerprint("same")) == 1.0
    assert likeness(fingerprint("ab" * 100000), fingerprint("ab" * 100000 + "c")) > 0.9


def test_texts_of_any_length_share_their_marks():
    text = " ".join(words(4, 3000))
    mark = fingerprint(text)
    assert likeness(mark, fingerprint(text[:len(text) * 2 // 3])) > 0.6


def expected(rows):
    """Each text's edited version; only rows with ids of their own have one fixed neighbour."""
    for i, (doc_id, text) in enumerate(rows):
        text, after = text or "", rows[(i + 1) % len(rows)][1] or ""
        third = len(text) // 3
        yield doc_id, text, text[:len(text) - third] + after[:third]


def test_neighbours_of_odd_rows(spark):
    once = {r[0]: r[1] for r in ODD if r[0] is not None}
    rows = sorted(once.items(), reverse=True)
    got = sorted((r.doc_id, r.text, r.edited_text) for r in compare_neighbours(documents(spark, rows)).collect())
    assert got == sorted(expected(rows))
    assert compare_neighbours(documents(spark, ODD)).count() == len(ODD)
    assert compare_neighbours(documents(spark, [])).count() == 0
    only = compare_neighbours(documents(spark, [(None, "abcdef")])).collect()
    assert [r.edited_text for r in only] == ["abcdab"]


def test_sparse_ids(spark):
    rows = sorted(((i ** 5 - 10 ** 6, f"text number {i}") for i in range(300)), reverse=True)
    got = sorted((r.doc_id, r.text, r.edited_text) for r in compare_neighbours(documents(spark, rows)).collect())
    assert got == sorted(expected(rows))


def test_one_far_id_leaves_the_others_spread(spark):
    rows = sorted([(i, f"text number {i}") for i in range(800)] + [(2 ** 62, "far"), (-2 ** 62, "away")], reverse=True)
    got = compare_neighbours(documents(spark, rows)).withColumn("task", F.spark_partition_id()).collect()
    assert sorted((r.doc_id, r.text, r.edited_text) for r in got) == sorted(expected(rows))
    tasks = Counter(r.task for r in got)
    assert max(tasks.values()) < 2 * len(rows) / int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_shared_tables(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    want = {i: (len(t), hashlib.sha256(e.encode()).hexdigest())
            for i, t, e in expected(sorted(((r.doc_id, r.text) for r in docs), reverse=True))}
    got = document_fingerprints(spark, sf001).collect()
    assert {r.doc_id: (r.n_chars, r.edited_sha256) for r in got} == want and len(got) == len(want)
    texts, marks = {r.doc_id: r.text for r in docs}, {}
    for r in got:
        assert marks.setdefault(texts[r.doc_id], r.fingerprint) == r.fingerprint
    long = [r for r in got if r.n_chars > 300]
    assert sum(r.near_edited > r.near_next for r in long) > 0.98 * len(long)
