import random
from collections import Counter, defaultdict

import numpy as np

from incident_streams.llm.dart_minhash import (
    BLOCK, drop_near_copies, near_classes, near_duplicates, signature, similarity, weight_units, word_hashes,
)
from incident_streams.llm.components import connected_components
from tests.llm.rows import ODD, documents


def words(rng, n):
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


def shingles(text):
    import re
    w = re.findall(r"\w+", (text or "").lower())
    return Counter(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4)))


def overlap(a, b):
    common = (a & b).total()
    return common / (a.total() + b.total() - common)


def classes_of(texts):
    """Components of all pairs at 0.8 or more, with pairs found through a common shingle."""
    bags, places, root = {i: shingles(t) for i, t in texts.items()}, defaultdict(list), {i: i for i in texts}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, bag in bags.items():
        for s in bag:
            places[s].append(i)
    tried = set()
    for same in places.values():
        for a in same:
            for b in same[:40]:
                if a < b and (a, b) not in tried:
                    tried.add((a, b))
                    if top(a) != top(b) and overlap(bags[a], bags[b]) >= 0.8:
                        a, b = sorted((top(a), top(b)))
                        root[b] = a
    return {i: top(i) for i in texts}


def test_units_and_signatures_follow_weighted_similarity():
    rng = random.Random(1)
    errors = []
    for share in (0.5, 0.8, 0.95):
        for _ in range(20):
            a = words(rng, 300) * 2
            b = [w if rng.random() < share ** 0.2 else "new" for w in a]
            a, b = " ".join(a), " ".join(b)
            ua, ub = weight_units(word_hashes(a)), weight_units(word_hashes(b))
            assert abs(similarity(ua, ub) - overlap(shingles(a), shingles(b))) < 1e-9
            errors.append((signature(ua) == signature(ub)).mean() - similarity(ua, ub))
    assert abs(np.mean(errors)) < 0.02 and np.std(errors) < 0.06


def test_components(spark):
    rng = random.Random(2)
    pairs = [(i, i + 1) for i in range(0, 60)] + [(100, 200 + i) for i in range(50)] + [(7, 7)]
    rng.shuffle(pairs)
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(61)}, **{i: 100 for i in [100, *range(200, 250)]}}


def test_families_of_edited_copies(spark):
    rng = random.Random(3)
    rows, family = [], {}
    for f, size in enumerate([3 * BLOCK, 5, 2, 1, 1]):
        base = words(rng, 200)
        for k in range(size):
            copy = list(base)
            for _ in range(3 * (k > 0)):
                copy[rng.randrange(200)] = "edited"
            family[len(rows)] = f
            rows.append((len(rows), " ".join(copy)))
    docs = documents(spark, rows)
    got = {r.doc_id: r for r in near_classes(docs).collect()}
    first = {f: min(i for i in family if family[i] == f) for f in family.values()}
    assert {i: r.class_id for i, r in got.items()} == {i: first[f] for i, f in family.items()}
    assert all(r.kept == (r.class_id == i) for i, r in got.items())
    left = drop_near_copies(docs)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == sorted(first.values())


def test_links_between_blocks_of_a_large_bucket(spark):
    """Texts too far apart to be linked share large buckets; pairs of siblings among them are still found."""
    rng = random.Random(4)
    base, texts = words(rng, 200), []
    for k in range(500):
        copy = list(base)
        for at in rng.sample(range(200), 4):
            copy[at] = f"edit{k}"
        texts.append(" ".join(copy))
        if k % 10 == 0:
            texts.append(" ".join([*copy, "sibling"]))
    units = [weight_units(word_hashes(t)) for t in texts]
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if root[i] != root[j] and similarity(units[i], units[j]) >= 0.8:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    got = {r.doc_id: r.class_id for r in near_classes(documents(spark, list(enumerate(texts)))).collect()}
    assert got == dict(enumerate(root))
    assert 300 < len(set(root)) <= 500


def test_odd_rows(spark):
    got = near_classes(documents(spark, ODD)).collect()
    assert len(got) == len(ODD)
    classes = {r.doc_id: (r.class_id, r.class_size) for r in got if r.doc_id is not None}
    assert classes[1] == classes[2] == classes[3] == (1, 4)  # no words
    assert classes[4] == classes[5] == classes[9] == (4, 5)
    assert classes[7] == (7, 1) and sum(r.kept for r in got) == 6
    left = [r.doc_id for r in drop_near_copies(documents(spark, ODD)).collect()]
    assert sorted(left) == [-3, 1, 4, 7, 8, 10]
    assert near_classes(documents(spark, [])).count() == 0


def test_shared_tables(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()}
    want = classes_of(texts)
    got = {r.doc_id: r.class_id for r in near_duplicates(spark, sf001).collect()}
    assert got == want


def test_unlike_texts_that_share_an_id_all_stay(spark):
    texts = [f"{word} " * 3 + f"tale number {i}" for i, word in enumerate("river stone cloud train garden window".split())]
    docs = documents(spark, [(None, t) for t in texts] + [(7, "one more story"), (7, "quite another one"), (8, texts[0].upper())])
    left = sorted(r.text for r in drop_near_copies(docs).collect())
    assert left == sorted([*texts[1:], texts[0].upper(), "one more story", "quite another one"])
