"""Ranked search over an inverted index whose documents stand by length.

The index is a table of blocks: the documents of a block, shortest first, and
its terms with their postings.  A document's length counts through a normaliser
m; documents with equal m form a stratum, a run of the block.  Within a stratum
a term's postings are grouped by how often it occurs, so its impact is computed
once per group.  The largest impacts bound the scores of a stratum: the most
promising ones are scored first, and those that can't reach the best documents
found so far are left out.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from incident_streams.llm.common import read_table, write_large_rows
from incident_streams.runtime import scratch_path, ship_package

BEST = 20
# Text per block of the index.
BLOCK_BYTES = 8 << 20
# Queries that are answered in one pass over the index, and the text they may have.
QUERIES, QUERY_BYTES = 5000, 4 << 20
# Each query's best documents per task are first ranked in so many parts.
PARTS = 64
INDEX_SCHEMA = ("doc_ids array<long>, lengths array<int>, filled long, words long, "
                "terms array<string>, starts array<int>, places array<int>, counts array<int>")
# Letters and digits in lower case; all other ASCII characters part terms.
FOLDED = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in bytes(range(256)).lower())


def text_terms(text: str | None) -> list[bytes]:
    """The terms of a text: runs of ASCII letters, digits and all characters beyond ASCII; only A to Z are lower-cased."""
    return (text or "").encode().translate(FOLDED).split()


class _Numbers(dict):
    def __missing__(self, term: bytes) -> int:
        number = self[term] = len(self)
        return number


def _block(ids: list[int | None], texts: list[list[bytes]]) -> dict:
    """One row of the index."""
    order = sorted(range(len(ids)), key=lambda i: len(texts[i]))
    lengths = np.array([len(texts[i]) for i in order], np.int64)
    numbers = _Numbers()
    words = np.fromiter(map(numbers.__getitem__, chain.from_iterable(texts[i] for i in order)), np.int64, lengths.sum())
    postings, counts = np.unique(words * len(ids) + np.repeat(np.arange(len(ids)), lengths), return_counts=True)
    terms, places = np.divmod(postings, len(ids))
    return {"doc_ids": [ids[i] for i in order], "lengths": lengths.astype(np.int32), "filled": int((lengths > 0).sum()), "words": int(lengths.sum()),
            "terms": [term.decode() for term in numbers], "starts": np.searchsorted(terms, np.arange(len(numbers) + 1)).astype(np.int32),
            "places": places.astype(np.int32), "counts": counts.astype(np.int32)}


def build_index(docs: DataFrame, path: str, block_bytes: int = BLOCK_BYTES) -> None:
    """Index all documents (doc_id, text) in a new folder; null texts have no terms."""
    ship_package(docs.sparkSession)
    numbers, many = pa.list_(pa.int32()), pa.int64()
    schema = pa.schema([("doc_ids", pa.list_(many)), ("lengths", numbers), ("filled", many), ("words", many),
                        ("terms", pa.list_(pa.string())), ("starts", numbers), ("places", numbers), ("counts", numbers)])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                text = text.as_py()
                ids.append(doc_id)
                texts.append(text_terms(text))
                size += len(text or "")
                if size >= block_bytes:
                    yield pa.RecordBatch.from_pylist([_block(ids, texts)], schema)
                    ids, texts, size = [], [], 0
        if ids:
            yield pa.RecordBatch.from_pylist([_block(ids, texts)], schema)

    write_large_rows(docs.select("doc_id", "text").mapInArrow(blocks, INDEX_SCHEMA), path)


def _spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of several spans, one after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


class Strata:
    """The postings of one block for the terms asked for, by term, stratum and count."""

    def __init__(self, block: dict, asked: pa.Array, documents: int, words: int):
        lengths = np.asarray(block["lengths"], np.int64)
        norms = 75 + 25 * lengths * documents // words
        self.stratum = np.cumsum(np.diff(norms, prepend=norms[:1]) != 0)
        norms, self.sizes = np.unique(norms, return_counts=True)
        number = pc.fill_null(pc.index_in(block["terms"], value_set=asked), -1).to_numpy(zero_copy_only=False)
        found = np.flatnonzero(number >= 0)
        starts = np.asarray(block["starts"], np.int64)
        sizes = starts[found + 1] - starts[found]
        at = _spans(starts[found], sizes)
        places, counts = np.asarray(block["places"])[at], np.asarray(block["counts"], np.int64)[at]
        lists = np.repeat(number[found], sizes).astype(np.int64) * len(norms) + self.stratum[places]
        order = np.lexsort((counts, lists))
        self.places, counts, lists = places[order], counts[order], lists[order]
        # groups of equal count; the last one of a list has its largest impact
        self.start = np.flatnonzero(np.diff(lists, prepend=-1) | np.diff(counts, prepend=-1))
        self.size = np.diff(self.start, append=len(lists))
        counts, lists = counts[self.start], lists[self.start]
        term, self.at = np.divmod(lists, len(norms))
        self.impact = 1_000_000_000 * counts // (1000 * counts + 12 * norms[self.at])
        self.largest = np.diff(lists, append=-1) != 0
        self.first = np.searchsorted(term, np.arange(len(asked) + 1))

    def scores(self, terms: np.ndarray, weights: np.ndarray, best: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the documents that may be among the best; ``least`` is the score to reach."""
        sizes = self.first[terms + 1] - self.first[terms]
        groups, weights = _spans(self.first[terms], sizes), np.repeat(weights, sizes)
        gains, at = self.impact[groups] * weights, self.at[groups]  # sums stay far below 2**53
        top = self.largest[groups]
        bounds = np.bincount(at[top], gains[top], len(self.sizes))
        order = np.argsort(-bounds, kind="stable")
        enough = np.searchsorted(np.cumsum(self.sizes[order]), best) + 1
        total, visited = np.zeros(len(self.stratum)), np.zeros(len(self.sizes), bool)
        for strata in (order[:enough], order[enough:]):
            now = np.zeros(len(self.sizes), bool)
            now[strata] = bounds[strata] >= max(least, 1)
            some = now[at]
            if some.any():
                held = self.size[groups[some]]
                total += np.bincount(self.places[_spans(self.start[groups[some]], held)], np.repeat(gains[some], held), len(total))
            visited |= now
            if len(total) >= best:
                least = max(least, int(np.partition(total, -best)[-best]))
        places = np.flatnonzero(total >= max(least, 1))
        return places, total[places].astype(np.int64)


def _first(ids: np.ndarray, none: np.ndarray, scores: np.ndarray, best: int) -> np.ndarray:
    """The best rows: highest score first, then smallest id, rows without an id last."""
    return np.lexsort((ids, none, -scores))[:best]


def _answer(index: DataFrame, queries: list[Row], stats: Row, best: int) -> DataFrame:
    """The best documents of each task for some queries: query (its place in the list), item_id, doc_id, score."""
    spark, documents, words = index.sparkSession, stats["documents"] or 0, stats["words"] or 0
    counted = [Counter(text_terms(q["text"])) for q in queries]
    asked = pa.array(sorted({term.decode() for terms in counted for term in terms}), pa.string())
    shared = spark.sparkContext.broadcast(asked)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(shared.value), np.int64)
        for batch in batches:
            for terms, starts in zip(batch.column("terms"), batch.column("starts")):
                number = pc.fill_null(pc.index_in(terms.values, value_set=shared.value), -1).to_numpy(zero_copy_only=False)
                found[number[number >= 0]] += np.diff(starts.values.to_numpy())[number >= 0]
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(found[at])], names=["term", "n"])

    table = index.select("terms", "starts").mapInArrow(spread, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    weight = np.zeros(len(asked))
    for term, n in zip(table.column("term").to_pylist(), table.column("n").to_pylist()):
        weight[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1)))
    number = {term.encode(): i for i, term in enumerate(asked.to_pylist())}
    wanted = []
    for terms in counted:
        at = np.array([number[term] for term in terms], np.int64)
        wanted.append((at, weight[at] * np.array(list(terms.values()), float)))
    plan = spark.sparkContext.broadcast((wanted, [q["item_id"] for q in queries]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, names = plan.value
        held = [(np.zeros(0, np.int64), np.zeros(0, bool), np.zeros(0, np.int64))] * len(wanted)
        for batch in batches:
            for row in range(batch.num_rows):
                ids = batch.column("doc_ids")[row].values
                none, ids = ids.is_null().to_numpy(zero_copy_only=False), ids.fill_null(0).to_numpy()
                block = {name: batch.column(name)[row].values for name in ("lengths", "terms", "starts", "places", "counts")}
                strata = Strata(block, shared.value, documents, words)
                for q, (terms, weights) in enumerate(wanted):
                    had = held[q]
                    places, scores = strata.scores(terms, weights, best, int(had[2][-1]) if len(had[2]) == best else 1)
                    if len(places):
                        both = [np.concatenate(pair) for pair in zip(had, (ids[places], none[places], scores))]
                        keep = _first(*both, best)
                        held[q] = tuple(part[keep] for part in both)
        for q, (ids, none, scores) in enumerate(held):
            if len(ids):
                yield pa.RecordBatch.from_arrays([pa.array([q] * len(ids), pa.int32()), pa.array([names[q]] * len(ids), pa.int64()),
                                                  pa.array(ids, mask=none), pa.array(scores)], names=["query", "item_id", "doc_id", "score"])

    columns = index.select("doc_ids", "lengths", "terms", "starts", "places", "counts").filter(F.lit(words > 0))
    return columns.mapInArrow(search, "query int, item_id long, doc_id long, score long")


def search(spark: SparkSession, path: str, items: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` documents of an index for each item (item_id, text): item_id, rank, doc_id, score.

    Every row of ``items`` is a query of its own, also where ids repeat.  Items
    without terms, as null texts, find nothing.  Documents with equal scores stand
    by id, those without an id last; repeated documents take a rank each.
    """
    ship_package(spark)
    index = spark.read.schema(INDEX_SCHEMA).parquet(path)
    stats = index.agg(F.sum("filled").alias("documents"), F.sum("words").alias("words")).first()
    answers, queries, size = [], [], 0
    for query in items.select(F.col("item_id").cast("long"), "text").toLocalIterator():
        queries.append(query)
        size += len(query["text"] or "")
        if len(queries) == QUERIES or size >= QUERY_BYTES:
            answers.append(_ranked(_answer(index, queries, stats, best), best))
            queries, size = [], 0
    if queries or not answers:
        answers.append(_ranked(_answer(index, queries, stats, best), best))
    found = answers[0]
    for more in answers[1:]:
        found = found.unionByName(more)
    return found


def _ranked(found: DataFrame, best: int) -> DataFrame:
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    part = Window.partitionBy("query", "part").orderBy(*order)
    whole = Window.partitionBy("query").orderBy(*order)
    return (found.withColumn("part", F.spark_partition_id() % PARTS).withColumn("rank", F.row_number().over(part)).filter(F.col("rank") <= best)
            .withColumn("rank", F.row_number().over(whole)).filter(F.col("rank") <= best).select("item_id", "rank", "doc_id", "score"))


def benchmark_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    path = scratch_path(spark, "lexical-index")
    build_index(read_table(spark, tables_dir, "documents"), path)
    return search(spark, path, read_table(spark, tables_dir, "benchmark"))
