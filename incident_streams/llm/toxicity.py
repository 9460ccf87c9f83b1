"""Toxicity scores from the nearest labelled examples.

Terms are words, cut to their stem so that endings don't matter.  Texts become
TF-IDF vectors over all their terms, in which terms that go with a label count
for more.  An inverted index holds the examples: posting lists for the rarer
terms, and blocks of like examples with their weights for the most common ones.
What a text shares with an example through its rarer terms, and a block's
largest weight per common term, bound the cosine of all the block's examples, so
blocks that cannot hold a nearer example are skipped: the neighbours are exact.
Their votes, weighted by closeness, give the score.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incident_streams.llm.common import kept_rows, pinned, read_table, text_key
from incident_streams.llm.lexical import text_terms
from incident_streams.runtime import ship_package

# The most labelled texts that are learned from, and the most characters that they have together.
EXAMPLES, EXAMPLE_CHARS = 8_000, 50_000_000
# A log-likelihood ratio between a term and the label beyond this, far beyond chance, adds to the term's weight.
ASSOCIATED = 10.0
# UTF-8 bytes of a word that make its term.
STEM = 5
NEIGHBOURS = 15
BLOCK = 512
# Terms whose weights are held for every example, and texts that are compared at once.
COMMON = 512
TOGETHER = 256


class Counts(NamedTuple):
    """A text's terms by number, how often it has each, and what terms that no example has add to its squared length."""

    terms: np.ndarray
    counts: np.ndarray
    others: float = 0.0

    @classmethod
    def of(cls, counts: dict[int, int]) -> "Counts":
        terms = np.array(sorted(counts), np.int32)
        return cls(terms, np.array([counts[t] for t in terms], np.int32))


def _terms(texts: list[str | None]) -> tuple[pa.Array, np.ndarray]:
    """The terms of several texts one after the other, and the text that each is from."""
    words = [text_terms(text) for text in texts]
    terms = pc.binary_slice(pa.array(list(chain.from_iterable(words)), pa.binary()), 0, STEM)
    return terms, np.repeat(np.arange(len(texts)), [len(w) for w in words])


def known_terms(texts: list[str | None]) -> pa.Array:
    """All terms of the examples; their places are their numbers."""
    return pa.concat_arrays([pa.array([], pa.binary()), *(_terms(texts[at:at + TOGETHER])[0].unique() for at in range(0, len(texts), TOGETHER))]).unique()


def count_terms(texts: list[str | None], known: pa.Array) -> list[Counts]:
    """The terms of each text."""
    terms, text = _terms(texts)
    number = pc.fill_null(pc.index_in(terms, value_set=known), -1).to_numpy(zero_copy_only=False).astype(np.int64)
    seen, counts = np.unique((text * max(len(known), 1) + number)[number >= 0], return_counts=True)
    ends = np.searchsorted(seen, np.arange(len(texts) + 1) * max(len(known), 1))
    new = terms.filter(pa.array(number < 0)).dictionary_encode()
    unseen, repeats = np.unique(text[number < 0] * max(len(new.dictionary), 1) + new.indices.to_numpy(), return_counts=True)
    others = np.bincount(unseen // max(len(new.dictionary), 1), (1 + np.log(repeats)) ** 2, len(texts))
    seen = (seen % max(len(known), 1)).astype(np.int32)
    return [Counts(seen[a:b], counts[a:b], float(more)) for a, b, more in zip(ends, ends[1:], others)]


class ExampleIndex:
    """Labelled examples by term, and in blocks with their largest weight per common term.

    ``idf`` has the weight of each term of the examples, ``unseen`` that of all
    others, which only add to a text's length.
    """

    def __init__(self, vectors: list[Counts], labels: list[int], ids: list[int], idf: np.ndarray, unseen: float = 1.0):
        self.idf, self.unseen = idf, unseen
        held = [(counts.terms, counts.counts) for counts in vectors]
        filled = [i for i, (terms, _) in enumerate(held) if len(terms)]
        without = [labels[i] for i, (terms, _) in enumerate(held) if not len(terms)]
        self.base_rate = (sum(without) + 0.5 * (sum(labels) + 1) / (len(labels) + 2)) / (len(without) + 0.5)  # without terms
        spread = np.zeros(len(idf), int)
        for terms, _ in held:
            spread[terms] += 1
        self.common = np.argsort(-spread, kind="stable")[:COMMON]
        self.column = np.full(len(idf), -1, np.int32)
        self.column[self.common] = np.arange(len(self.common))
        filled.sort(key=lambda i: (ids[i] is None, ids[i]))
        filled = [filled[i] for i in self._likeness([held[i] for i in filled])]  # like texts share blocks
        self.labels = np.array([labels[i] for i in filled], float)
        self.ids = [ids[i] for i in filled]
        self.first = np.cumsum([0, *[len(held[i][0]) for i in filled]])
        self.terms = np.concatenate([np.zeros(0, np.int32), *[held[i][0] for i in filled]])
        self.counts = np.concatenate([np.zeros(0, np.int32), *[held[i][1] for i in filled]])
        self.blocks: np.ndarray | None = None

    def _likeness(self, held: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """An order in which examples stand by those that share their common terms."""
        few = min(len(self.common), 256)
        dense = np.zeros((len(held), few), np.float32)
        for row, (terms, counts) in enumerate(held):
            at = self.column[terms]
            keep = (at >= 0) & (at < few)
            dense[row, at[keep]] = (1 + np.log(counts[keep])) * self.idf[terms[keep]]
        dense /= np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1e-9)
        centres = dense[::max(len(dense) // 16, 1)][:16].copy()
        nearest = np.zeros(len(dense), int)
        for _ in range(8 if len(dense) else 0):
            nearest = (dense @ centres.T).argmax(axis=1)
            for c in np.unique(nearest):
                centre = dense[nearest == c].sum(axis=0)
                centres[c] = centre / max(np.linalg.norm(centre), 1e-9)
        return np.argsort(nearest, kind="stable")

    def __getstate__(self) -> dict:
        """The examples without what is laid out where they are used."""
        kept = "idf unseen base_rate common column labels ids first terms counts".split()
        return {name: self.__dict__[name] for name in kept} | {"blocks": None}

    def _lay_out(self) -> None:
        n = len(self.ids)
        self.values = (1 + np.log(self.counts.astype(np.float32))) * self.idf.astype(np.float32)[self.terms]
        lengths = np.sqrt(np.add.reduceat(self.values ** 2, self.first[:-1], dtype=float))
        self.values /= np.repeat(lengths, np.diff(self.first)).astype(np.float32)
        places = np.repeat(np.arange(n, dtype=np.int32), np.diff(self.first))
        column = self.column[self.terms]
        self.blocks = np.zeros((n, len(self.common)), np.float32)
        self.blocks[places[column >= 0], column[column >= 0]] = self.values[column >= 0]
        self.asked = np.zeros(len(self.column))
        self.edges = np.arange(0, n, BLOCK)
        self.largest = np.maximum.reduceat(self.blocks, self.edges, axis=0)
        rare = np.flatnonzero(column < 0)
        rare = rare[np.argsort(self.terms[rare], kind="stable")]
        self.start = np.searchsorted(self.terms[rare], np.arange(len(self.column) + 1))
        self.posted, self.posted_values = places[rare], self.values[rare]

    def weights(self, text: Counts) -> tuple[np.ndarray, np.ndarray]:
        """A text's terms that examples have, and their TF-IDF weights; all its terms have length 1 together."""
        values = (1 + np.log(text.counts)) * self.idf[text.terms]
        return text.terms, values / max(np.sqrt((values ** 2).sum() + text.others * self.unseen ** 2), 1e-9)

    def nearest(self, counts: Counts, k: int = NEIGHBOURS) -> list[tuple[float, int]]:
        """The k examples with the largest cosine above 0, as (cosine, place); equal ones by place."""
        return self.nearest_of([self.weights(counts)], k)[0]

    def nearest_of(self, texts: list[tuple[np.ndarray, np.ndarray]], k: int = NEIGHBOURS) -> list[list[tuple[float, int]]]:
        """The nearest examples of several weighed texts."""
        n = len(self.ids)
        if not n:
            return [[] for _ in texts]
        if self.blocks is None:
            self._lay_out()
        dense = np.zeros((len(texts), len(self.common)), np.float32)
        cosines = np.zeros((len(texts), n), np.float32)
        for row, (terms, values) in enumerate(texts):
            column = self.column[terms]
            dense[row, column[column >= 0]] = values[column >= 0]
            rare, values = terms[column < 0], values[column < 0].astype(np.float32)
            sizes = self.start[rare + 1] - self.start[rare]
            at = np.repeat(self.start[rare] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            cosines[row] = np.bincount(self.posted[at], np.repeat(values, sizes) * self.posted_values[at], n)
        bounds = np.maximum.reduceat(cosines, self.edges, axis=1) + dense @ self.largest.T + 1e-5
        least = np.zeros(len(texts), np.float32)
        visited = np.zeros(bounds.shape, bool)
        best = bounds.argmax(axis=1)
        for first in (True, False):  # the most promising block of each text tells which others it needs
            for b, edge in enumerate(self.edges):
                rows = np.flatnonzero(best == b if first else (best != b) & (bounds[:, b] >= least))
                if not len(rows):
                    continue
                here = slice(edge, min(edge + BLOCK, n))
                found = cosines[rows, here] + dense[rows] @ self.blocks[here].T
                cosines[rows, here], visited[rows, b] = found, True
                if first and found.shape[1] >= k:
                    least[rows] = np.partition(found, -k, axis=1)[:, -k] - 1e-5
        out = []
        for row, text in enumerate(texts):
            likely = np.flatnonzero((cosines[row] >= least[row]) & (cosines[row] > 0))
            likely = likely[visited[row, likely // BLOCK]]
            if len(likely) > k:
                likely = likely[cosines[row, likely] >= np.partition(cosines[row, likely], -k)[-k] - 1e-5]
            out.append(sorted(zip(self._exact(text, likely), likely.tolist()), key=lambda f: (-f[0], f[1]))[:k])
        return out

    def _exact(self, text: tuple[np.ndarray, np.ndarray], places: np.ndarray) -> list[float]:
        """Cosines that don't depend on which texts were compared at once."""
        self.asked[text[0]] = text[1]
        cosines = []
        for place in places:
            held = slice(self.first[place], self.first[place + 1])
            cosines.append(round(float((self.asked[self.terms[held]] * self.values[held]).sum()), 7))
        self.asked[text[0]] = 0
        return cosines

    def vote(self, near: list[tuple[float, int]]) -> float:
        """The neighbours' labels, weighted by closeness, with half a vote for the rate without any."""
        votes = np.array([cosine / (1.1 - cosine) for cosine, _ in near])
        return float((votes @ self.labels[[place for _, place in near]] + 0.5 * self.base_rate) / (votes.sum() + 0.5)) if near else self.base_rate

    def votes_without(self, places: list[int]) -> list[float]:
        """What the other examples say of some of the examples."""
        if self.blocks is None:
            self._lay_out()
        texts = [(self.terms[self.first[p]:self.first[p + 1]].astype(np.int64), self.values[self.first[p]:self.first[p + 1]].astype(float)) for p in places]
        return [self.vote([n for n in near if n[1] != place][:NEIGHBOURS]) for place, near in zip(places, self.nearest_of(texts, NEIGHBOURS + 1))]

    def score_of(self, texts: list[Counts], own: list[int | None], curve: tuple[float, float]) -> list[tuple[float, list[int]]]:
        """The chance that each text is toxic, and the ids of the examples that say so, nearest first.

        ``own`` has the texts' ids: an example has no vote on itself.
        """
        out = []
        for found, doc_id in zip(self.nearest_of([self.weights(text) for text in texts], NEIGHBOURS + 1), own):
            near = [n for n in found if self.ids[n[1]] != doc_id][:NEIGHBOURS]
            odds = curve[0] * _log_odds(np.array(self.vote(near))) + curve[1]
            out.append((float(1 / (1 + np.exp(-odds))), [self.ids[place] for _, place in near]) if near else (self.base_rate, []))
        return out


def calibrated(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift of a logistic curve that turns votes into chances."""
    fit, prior = np.array([1.0, 0.0]), np.array([1.0, 0.0])
    x = np.stack([_log_odds(votes), np.ones(len(votes))])
    for _ in range(25):  # Newton steps, held near the uncalibrated curve where examples are few
        chance = 1 / (1 + np.exp(-fit @ x))
        slope = x @ (labels - chance) - (fit - prior)
        fit = fit + np.linalg.solve((x * (chance * (1 - chance))) @ x.T + np.eye(2), slope)
    return (float(fit[0]), float(fit[1])) if fit[0] > 0 else (1.0, 0.0)


def _log_odds(chance: np.ndarray) -> np.ndarray:
    chance = np.clip(chance, 1e-4, 1 - 1e-4)
    return np.log(chance / (1 - chance))


def telling(vectors: list[Counts], labels: list[int], terms: int) -> np.ndarray:
    """How much more each term counts for going with a label: 1 for most."""
    seen = np.zeros((2, terms))
    for counts, label in zip(vectors, labels):
        seen[label, counts.terms] += 1
    sizes = np.maximum(np.bincount(np.array(labels, int), minlength=2), 1)
    expected = seen.sum(axis=0) * sizes[:, None] / sizes.sum()
    ratio = 2 * (seen * np.log(np.where(seen > 0, seen, 1) / np.where(seen > 0, expected, 1))).sum(axis=0)
    return 1 + np.maximum(ratio - ASSOCIATED, 0) / 10


def _learn(spark: SparkSession, texts: DataFrame, chosen: DataFrame) -> tuple:
    """Broadcast numbers of terms and index of examples, and the curve from votes to chances."""
    known = pinned(texts.join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"]))
    earlier = Window.orderBy(F.xxhash64("doc_id"), "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    sizes = known.select("doc_id", F.sum(F.length("text")).over(earlier).alias("before"))
    few = known.join(F.broadcast(sizes.filter(F.col("before").isNull() | (F.col("before") < EXAMPLE_CHARS))), "doc_id")
    rows = few.select("doc_id", "label", "text").collect()  # no more than EXAMPLE_CHARS and one text
    labels, ids = [row["label"] for row in rows], [row["doc_id"] for row in rows]
    known_to_all = known_terms([row["text"] for row in rows])
    vectors = list(chain.from_iterable(count_terms([row["text"] for row in rows[at:at + TOGETHER]], known_to_all) for at in range(0, len(rows), TOGETHER)))
    terms = len(known_to_all)
    numbers = spark.sparkContext.broadcast(known_to_all)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, n = np.zeros(terms, np.int64), 0
        for batch in batches:
            for at in range(0, batch.num_rows, TOGETHER):
                texts = batch.column("text").slice(at, TOGETHER).to_pylist()
                found += np.bincount(np.concatenate([counts.terms for counts in count_terms(texts, numbers.value)]), minlength=terms)
                n += len(texts)
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(at, -1)), pa.array(np.append(found[at], n))], names=["term", "n"])

    counted = texts.select("text").mapInArrow(spread, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    seen = np.zeros(terms + 1)  # the last one counts texts
    seen[counted.column("term").to_numpy()] = counted.column("n").to_numpy()
    idf = np.log((seen[-1] + 1) / (seen[:-1] + 1)) + 1
    index = ExampleIndex(vectors, labels, ids, idf * telling(vectors, labels, terms), float(np.log(seen[-1] + 1) + 1))
    shared = spark.sparkContext.broadcast(index)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = batch.column("id").to_pylist()
            for at in range(0, len(places), TOGETHER):
                part = places[at:at + TOGETHER]
                yield pa.RecordBatch.from_pydict({"place": part, "vote": shared.value.votes_without(part)})

    votes = spark.range(len(index.ids)).mapInArrow(judge, "place long, vote double").orderBy("place").toArrow()
    return numbers, shared, calibrated(votes.column("vote").to_numpy(), index.labels)


def _scored_rows(docs: DataFrame, labelled: DataFrame, examples: int = EXAMPLES) -> DataFrame:
    """Score every row: doc_id, digest (of its text), score, neighbours."""
    spark = docs.sparkSession
    ship_package(spark)
    chosen = pinned(labelled.filter("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("label"))
                    .orderBy(F.xxhash64("doc_id"), "doc_id").limit(examples))
    numbers, index, curve = _learn(spark, docs.select("doc_id", "text"), chosen)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TOGETHER):
                part = batch.slice(at, TOGETHER)
                texts = part.column("text").to_pylist()
                out = index.value.score_of(count_terms(texts, numbers.value), part.column("doc_id").to_pylist(), curve)
                digests = [hashlib.sha256((text or "").encode()).digest() for text in texts]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(digests, pa.binary()), pa.array([s for s, _ in out], pa.float64()),
                                                  pa.array([n for _, n in out], pa.list_(pa.int64()))], names=["doc_id", "digest", "score", "neighbours"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, digest binary, score double, neighbours array<long>")


def score_toxicity(docs: DataFrame, labelled: DataFrame, examples: int = EXAMPLES) -> DataFrame:
    """Score every document: doc_id, score (0 to 1), neighbours (ids of the nearest examples).

    ``labelled`` has doc_id and toxic (0 or 1; null is no label).  At most
    ``examples`` of its rows, chosen by a hash of their ids, are learned from,
    fewer where their texts are very long; an example has no vote on itself;
    term frequencies for the weights come from all documents.  Terms that no example has count
    as the rarest ones.  A text that shares no term with any example, as null
    and empty ones, scores the rate of toxic texts among examples without
    terms.  Without labels every score is 0.5.
    """
    return _scored_rows(docs, labelled, examples).drop("digest")


def held_out(doc_id: str = "doc_id"):
    """Whether a document's label is kept for testing: a fifth of all, by a checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below 0.5, with all their columns; rows that share an id are judged one by one."""
    scores = _scored_rows(docs, labels.filter(~held_out()))
    return kept_rows(docs, scores.select("doc_id", "digest", (F.col("score") < 0.5).alias("kept")), text_key(docs["text"]))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that are not held out."""
    labels = read_table(spark, tables_dir, "labels").filter(~held_out())
    return (score_toxicity(read_table(spark, tables_dir, "documents"), labels)
            .select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted"), "neighbours"))
