"""Collocations: phrases of two or three words that stand together more often than their parts suggest.

Texts are cut into shards of one language.  Each shard has an FM-index over the
numbers of its words: the word before each suffix, suffixes in order.  Extending
all intervals of equal suffixes by the words before them gives every pair of
words with its count, and once more every triple; a triple's interval lies in
that of its first two words, which gives extensions to the right.  Counts are
summed across shards.

Few phrases are frequent, so a first pass sums hashes only.  Those that may reach
the least count are kept in a bit map of fixed size, and the second pass brings
up the phrases that it holds.  The map can only let too many through.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from incident_streams.llm.common import pinned, read_table, write_large_rows
from incident_streams.runtime import scratch_path, ship_package

LEAST = 10
BEST = 2000
# A longer phrase with this share of a phrase's count, in percent, replaces it.
COVERED = 50
SHARD_WORDS = 1_000_000
MAP_BITS = 1 << 26
# The most frequent parts of phrases are broadcast, so phrases that share them needn't meet in one task.
FREQUENT = 10_000
# The best phrases of a language are first ranked in so many parts.
PARTS = 64
INDEX_SCHEMA = "lang string, words array<string>, before array<int>"
# Lower case; tabs as spaces; the ends of pieces as line feeds.
FOLDED = bytes(range(256)).lower().translate(bytes.maketrans(b"\t.,;:!?\x0b\x0c\r", b" " + b"\n" * 9))


class _Numbers(dict):
    """Numbers of words in order of appearance: 0 ends a piece, 1 is no word."""

    def __init__(self):
        super().__init__({b"\n": 0, b"": 1})

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number

    def text(self, text: str | None) -> np.ndarray:
        words = (text or "").encode().translate(FOLDED).replace(b"\n", b" \n ").split(b" ")
        numbers = np.fromiter(map(self.__getitem__, words), np.int32, len(words))
        return np.append(numbers[numbers != 1], np.int32(0))


def index_text(words: np.ndarray) -> np.ndarray:
    """The word before each suffix of a text; suffixes are ordered by their first two words."""
    order = np.argsort(words.astype(np.int64) << 32 | np.roll(words, -1), kind="stable")
    return words[order - 1]


class PhraseIntervals:
    """Pairs and triples of words as intervals of an FM-index.

    A phrase has its ``words`` (one array per place), the place where its
    interval starts and its ``counts``.
    """

    def __init__(self, before: np.ndarray):
        self.before = before
        order = np.sort(before.astype(np.int64) << 32 | np.arange(len(before)))
        self.order, self.added = (order & 0xFFFFFFFF).astype(np.int32), (order >> 32).astype(np.int32)
        self.word_counts = np.bincount(before)
        self.starts, self.words, self.counts, inner = self._extended(np.repeat(np.arange(len(self.word_counts), dtype=np.int32), self.word_counts))
        self.words = [self.words, inner]

    def _extended(self, interval: np.ndarray) -> tuple[np.ndarray, ...]:
        """All intervals extended by the words before them: start, added word, count and the interval extended."""
        inner = interval[self.order]
        starts = np.flatnonzero((np.diff(self.added, prepend=-1) != 0) | (np.diff(inner, prepend=-1) != 0))
        return starts, self.added[starts], np.diff(starts, append=len(inner)), inner[starts]

    def triples(self, kept: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        """Words and counts of the triples whose first and last two words are both among the kept pairs."""
        starts, first, counts, right = self._extended(np.repeat(np.arange(len(self.starts), dtype=np.int32), self.counts))
        left = np.searchsorted(self.starts, starts, "right") - 1  # the pair whose interval holds the triple's
        some = kept[left] & kept[right]
        return [first[some], *(words[right[some]] for words in self.words)], counts[some]


def _word_hashes(lang: str, words: list[str]) -> np.ndarray:
    seed = hashlib.blake2b(lang.encode(), digest_size=16).digest()
    return np.array([int.from_bytes(hashlib.blake2b(w.encode(), digest_size=8, key=seed).digest(), "little") for w in words], np.uint64)


def _pair_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    mixed = first * np.uint64(0x9E3779B97F4A7C15) + (second ^ second >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    return (mixed ^ mixed >> np.uint64(32)) * np.uint64(0x94D049BB133111EB)


def _shards(docs: DataFrame, shard_words: int) -> DataFrame:
    """An FM-index per shard and language."""
    schema = pa.schema([("lang", pa.string()), ("words", pa.list_(pa.string())), ("before", pa.list_(pa.int32()))])

    def shard(lang: str, numbers: _Numbers, texts: list[np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"lang": [lang], "words": [[w.decode() for w in numbers]], "before": [index_text(np.concatenate(texts))]}, schema)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list] = {}
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                numbers, texts, size = held.setdefault(lang, [_Numbers(), [np.zeros(1, np.int32)], 0])
                texts.append(numbers.text(text.as_py()))
                held[lang][2] += len(texts[-1])
                if held[lang][2] >= shard_words:
                    yield shard(lang, numbers, texts)
                    del held[lang]
        for lang, (numbers, texts, _) in held.items():
            yield shard(lang, numbers, texts)

    return docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text").mapInArrow(build, INDEX_SCHEMA)


def _possible(shards: DataFrame, least: int) -> np.ndarray:
    """A bit map of the hashes of words and pairs that may occur ``least`` times."""
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                found = PhraseIntervals(batch.column("before")[row].values.to_numpy())
                word = _word_hashes(batch.column("lang")[row].as_py(), batch.column("words")[row].values.to_pylist())
                (first, second), some = found.words, np.minimum(*found.words) > 0
                pairs, words = _pair_hashes(word[first[some]], word[second[some]]), np.flatnonzero(found.word_counts)
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([word[words], pairs]).view(np.int64)),
                                                  pa.array(np.concatenate([found.word_counts[words], found.counts[some]]))], names=["hash", "n"])

    bit = F.col("hash").bitwiseAND(MAP_BITS - 1)
    counted = shards.mapInArrow(hashes, "hash long, n long").repartition("hash").groupBy("hash").agg(F.sum("n").alias("n")).filter(F.col("n") >= least)
    table = (counted.groupBy(F.shiftright(bit, 6).alias("at"))
             .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(hash & 63 as int))")).alias("bits")).toArrow())
    possible = np.zeros(MAP_BITS // 64, np.int64)
    possible[table.column("at").to_numpy()] = table.column("bits").to_numpy()
    return possible


def phrase_counts(docs: DataFrame, least: int = LEAST, shard_words: int = SHARD_WORDS) -> DataFrame:
    """Counts over all texts by language: lang, size, phrase, n.

    Size 0 is the number of all words, size 1 a word, size 2 and 3 the phrases
    that occur at least ``least`` times.  Words below that count may be missing.
    """
    spark = docs.sparkSession
    ship_package(spark)
    path = scratch_path(spark, "phrase-index")
    write_large_rows(_shards(docs, shard_words), path)
    shards = spark.read.schema(INDEX_SCHEMA).parquet(path)
    possible = spark.sparkContext.broadcast(_possible(shards, least))

    def may_be(hashes: np.ndarray) -> np.ndarray:
        bit = hashes.view(np.int64) & (MAP_BITS - 1)
        return (possible.value[bit >> 6] >> (bit & 63) & 1).astype(bool)

    def rows(lang: str, phrases: pa.Array, counts: np.ndarray, size: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([lang] * len(phrases), pa.string()), pa.array(np.full(len(phrases), size, np.int32)),
                                           phrases.cast(pa.string()), pa.array(counts.astype(np.int64))], names=["lang", "size", "phrase", "n"])

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                lang, words = batch.column("lang")[row].as_py(), batch.column("words")[row].values
                found = PhraseIntervals(batch.column("before")[row].values.to_numpy())
                hashes = _word_hashes(lang, words.to_pylist())
                yield rows(lang, pa.array([""]), found.word_counts[1:].sum(keepdims=True), 0)
                single = np.flatnonzero(may_be(hashes[:len(found.word_counts)]) & (found.word_counts > 0))
                single = single[single > 0]
                yield rows(lang, words.take(pa.array(single)), found.word_counts[single], 1)
                first, second = found.words
                kept = may_be(_pair_hashes(hashes[first], hashes[second])) & (np.minimum(first, second) > 0)
                for places, counts in (([first[kept], second[kept]], found.counts[kept]), found.triples(kept)):
                    for at in range(0, len(counts), 200_000):
                        part = [words.take(pa.array(p[at:at + 200_000])) for p in places]
                        yield rows(lang, pc.binary_join_element_wise(*part, " "), counts[at:at + 200_000], len(places))

    return (shards.mapInArrow(phrases, "lang string, size int, phrase string, n long")
            .groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n")).filter((F.col("size") < 2) | (F.col("n") >= least)))


def _with_count(phrases: DataFrame, part: Column, counts: DataFrame, name: str) -> DataFrame:
    """Add the count of a part of each phrase.

    Phrases whose part is among the most frequent ones find it in a broadcast
    table and go on under their own text, which is no part of a phrase.
    """
    frequent = F.broadcast(pinned(counts.orderBy(F.desc("n"), "lang", "phrase").limit(FREQUENT))
                           .select("lang", F.col("phrase").alias("_part"), F.col("n").alias("_frequent")))
    rest = counts.select("lang", F.col("phrase").alias("_key"), F.col("n").alias("_n"))
    return (phrases.withColumn("_part", part).join(frequent, ["lang", "_part"], "left")
            .withColumn("_key", F.when(F.col("_frequent").isNull(), F.col("_part")).otherwise(F.col("phrase")))
            .join(rest, ["lang", "_key"], "left").withColumn(name, F.coalesce("_frequent", "_n")).drop("_part", "_key", "_frequent", "_n"))


def collocations(docs: DataFrame, least: int = LEAST, best: int = BEST, covered: int = COVERED, shard_words: int = SHARD_WORDS) -> DataFrame:
    """The ``best`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    ``a`` counts the phrase; ``l`` and ``r`` count the parts of the cut with the
    lowest score, which is 1,000,000 a*a / (l*r), rounded down.  A pair of words
    goes where a triple that holds it has ``covered`` percent of its count.  Null
    texts have no words, null languages count as ``und``, and repeated rows count
    each time.  Counts may reach 10**14.
    """
    counts = pinned(phrase_counts(docs, least, shard_words))
    words, pairs, triples = (counts.filter(F.col("size") == size) for size in (1, 2, 3))
    head, tail = F.regexp_replace("phrase", " [^ ]*$", ""), F.regexp_replace("phrase", "^[^ ]* ", "")
    longer = (triples.select("lang", F.explode(F.array(head, tail)).alias("phrase"), F.col("n").alias("longer"))
              .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    left = pairs.join(longer, ["lang", "phrase"], "left").filter(F.expr(f"longer is null or 100 * longer < {int(covered)} * n")).drop("longer")

    def cuts(phrases: DataFrame) -> DataFrame:
        ends = _with_count(phrases, F.substring_index("phrase", " ", 1), words, "first")
        return _with_count(ends, F.substring_index("phrase", " ", -1), words, "last")

    def score(l: str, r: str) -> Column:
        a, l, r = (f"cast({c} as decimal(14, 0))" for c in ("n", l, r))
        return F.expr(f"({a} * {a} * 1000000) div ({l} * {r})")

    two = cuts(left).select("lang", "phrase", "n", F.struct(score("first", "last").alias("score"), F.lit(1).alias("k"), F.col("first").alias("l"), F.col("last").alias("r")).alias("cut"))
    three = _with_count(_with_count(cuts(triples), head, pairs, "head"), tail, pairs, "tail")
    three = three.select("lang", "phrase", "n", F.least(
        F.struct(score("first", "tail").alias("score"), F.lit(1).alias("k"), F.col("first").alias("l"), F.col("tail").alias("r")),
        F.struct(score("head", "last").alias("score"), F.lit(2).alias("k"), F.col("head").alias("l"), F.col("last").alias("r"))).alias("cut"))
    scored = two.unionByName(three).select("lang", "phrase", F.col("n").alias("a"), "cut.l", "cut.r", "cut.score")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    part = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(PARTS))).orderBy(*order)
    ranked = (scored.withColumn("rank", F.row_number().over(part)).filter(F.col("rank") <= best)
              .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).filter(F.col("rank") <= best))
    total = counts.filter("size = 0").select("lang", F.col("n").alias("n"))
    return ranked.join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The collocations of all documents by language."""
    return collocations(read_table(spark, tables_dir, "documents"))
