"""Near-duplicate detection with weighted MinHash by thrown darts.

A text is the multiset of its word shingles.  Every unit of a shingle's weight
is a region at which a hash throws darts, each with a time and a coordinate of
the signature; the earliest dart of each coordinate is kept.  Two texts keep
the same dart with a chance equal to their weighted Jaccard similarity, so
similar texts meet in one of several bands of coordinates.  Texts that meet are
compared exactly, in blocks of bounded size, and linked texts form classes.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incident_streams.llm.common import BROADCAST_IDS, kept_rows, pinned, read_table, text_key
from incident_streams.llm.components import connected_components
from incident_streams.runtime import ship_package

SHINGLE = 5
SIMILAR = 0.8
# Texts at the limit of similarity share one of 20 bands of 5 coordinates with a chance of 0.9996.
BANDS = 20
ROWS = 5
COORDINATES = BANDS * ROWS
# Texts that meet in one band are compared in blocks of about this many.
BLOCK = 48
# Texts of a large bucket that are still in different classes then meet in blocks of up to twice this many.
SECOND_BLOCK = 192
WORD = re.compile(r"\w+")
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half the output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(text: str | None) -> np.ndarray:
    """Hashes of a text's words in lower case, without punctuation."""
    words = WORD.findall((text or "").lower())
    return pd.util.hash_array(np.array(words, dtype=object), categorize=False) if words else np.zeros(0, np.uint64)


def weight_units(words: np.ndarray) -> np.ndarray:
    """One sorted hash per unit of weight: a shingle that occurs n times gives n of them.

    The overlap of two such arrays over their union is the weighted Jaccard
    similarity.  A text of fewer words than a shingle has is one shingle.
    """
    width = min(SHINGLE, len(words))
    if not width:
        return words
    shingles = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        shingles = shingles * _GOLDEN + words[i:i + len(shingles)]
    shingles = np.sort(_mix(shingles))
    places = np.arange(len(shingles))
    starts = np.where(np.append(True, shingles[1:] != shingles[:-1]), places, 0)
    nth = (places - np.maximum.accumulate(starts)).astype(np.uint64)
    return np.sort(_mix(shingles + nth * _GOLDEN))


def signature(units: np.ndarray) -> np.ndarray:
    """The earliest dart of each coordinate; units come from :func:`weight_units`, at least one.

    Darts reach a unit at random intervals, so only the few early ones are
    thrown: up to a time that fills nearly all coordinates, then up to later
    times until all are filled.
    """
    time_limit = COORDINATES * (np.log(COORDINATES) + 2) / len(units)
    while True:
        alive, time, throw = units, np.zeros(len(units)), 0
        darts, times = [], []
        while len(alive):
            throw += 1
            dart = _mix(alive + np.uint64(throw * 0xD6E8FEB86659FD93 % (1 << 64)))
            time = time - np.log(((dart >> np.uint64(11)).astype(np.float64) + 1) / (1 << 53))
            early = time < time_limit
            alive, time = alive[early], time[early]
            darts.append(dart[early])
            times.append(time)
        dart, at = np.concatenate(darts), np.concatenate(times)
        dart = _mix(dart)
        coordinate = (dart % np.uint64(COORDINATES)).astype(int)
        order = np.lexsort((at, coordinate))
        first = order[np.append(True, np.diff(coordinate[order]) > 0)] if len(order) else order
        if len(first) == COORDINATES:
            return dart[first]
        time_limit *= 2


def band_hashes(marks: np.ndarray) -> np.ndarray:
    """One signed 64-bit hash for each band of a signature, different between bands."""
    rows = marks.reshape(BANDS, ROWS)
    out = np.arange(1, BANDS + 1, dtype=np.uint64)
    for i in range(ROWS):
        out = _mix(out * _GOLDEN + rows[:, i])
    return out.view(np.int64)


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two texts' units; 1 for two texts without words."""
    common = len(np.intersect1d(a, b, assume_unique=True))
    return common / (len(a) + len(b) - common) if len(a) or len(b) else 1.0


def word_key(words: np.ndarray) -> bytes:
    """A 128-bit digest of a text's word sequence; texts that share it are copies but for case and signs."""
    return hashlib.blake2b(words.tobytes(), digest_size=16).digest()


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests, keys, bands = [], [], []
        for text in batch.column("text").to_pylist():
            words = word_hashes(text)
            digests.append(hashlib.sha256((text or "").encode()).digest())
            keys.append(word_key(words))
            bands.append(band_hashes(signature(weight_units(words))) if len(words) else [])
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(digests, pa.binary()), pa.array(keys, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                                         names=["doc_id", "digest", "words", "bands"])


def _weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = [word_hashes(text) for text in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([pa.array([word_key(w) for w in words], pa.binary()),
                                          pa.array([weight_units(w).tobytes() for w in words], pa.binary())], names=["words", "units"])


def _links(texts: dict[int, tuple[int, np.ndarray]]) -> list[tuple[int, int]]:
    """Links that join all similar texts of one block: fewer than the block has texts.

    ``texts`` maps nodes to their class so far and their units; texts of one
    class count as joined.
    """
    nodes, units = list(texts), [u for _, u in texts.values()]
    firsts: dict[int, int] = {}
    root = [firsts.setdefault(known, i) for i, (known, _) in enumerate(texts.values())]
    found = []
    for i in range(len(nodes)):
        for j in range(i):
            a, b = i, j
            while root[a] != a:
                a = root[a]
            while root[b] != b:
                b = root[b]
            shorter, longer = sorted((len(units[i]), len(units[j])))
            if a != b and shorter >= SIMILAR * longer and similarity(units[i], units[j]) >= SIMILAR:
                root[a] = b
                found.append((nodes[i], nodes[j]))
    return found


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within blocks; rows come sorted by block."""
    block, held = None, {}
    for batch in batches:
        found: list[tuple[int, int]] = []
        for bucket, part, node, known, units in zip(*[batch.column(c).to_pylist() for c in ("bucket", "part", "node", "known", "units")]):
            if (bucket, part) != block:
                found += _links(held)
                block, held = (bucket, part), {}
            held[node] = known, np.frombuffer(units, np.uint64)
        yield pa.RecordBatch.from_pydict({"a": [a for a, _ in found], "b": [b for _, b in found]}, _LINKS)
    found = _links(held)
    yield pa.RecordBatch.from_pydict({"a": [a for a, _ in found], "b": [b for _, b in found]}, _LINKS)


_LINKS = pa.schema({"a": pa.int64(), "b": pa.int64()})


def _buckets(nodes: DataFrame) -> DataFrame:
    """Texts that share a band: bucket, n (texts in it), node.

    Equal sets of texts that meet in several bands count once.
    """
    met = nodes.select("node", F.explode("bands").alias("bucket"))
    shared = (met.groupBy("bucket").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("members"))
              .filter("n > 1").groupBy("n", "members").agg(F.min("bucket").alias("bucket")))
    return pinned(met.join(shared.select("bucket", "n"), "bucket"))


def _blocks(members: DataFrame) -> DataFrame:
    """The first blocks to compare: bucket, part, node, known (the node itself).

    Large buckets are cut into parts, and the text that meets most others, which
    in a family of edited copies is the one they come from, joins every part.
    """
    large = members.filter(F.col("n") > BLOCK)
    fame = large.groupBy("node").agg(F.sum("n").alias("fame"))
    central = (large.join(fame, "node").groupBy("bucket", "n")
               .agg(F.max(F.struct("fame", "node")).alias("top")).select("bucket", "n", F.col("top.node").alias("node")))
    parts = F.ceil(F.col("n") / BLOCK).cast("int")
    everywhere = central.select("bucket", "node", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))
    return (members.select("bucket", "node", F.pmod(F.xxhash64("node", "bucket"), parts).cast("int").alias("part"))
            .unionByName(everywhere).withColumn("known", F.col("node")))


def _second_blocks(members: DataFrame, found: DataFrame) -> DataFrame:
    """Blocks in which all texts of large buckets meet that the first ones left in different classes.

    ``found`` has the root of each linked node.  The texts outside a bucket's
    largest class are laid out as rows of blocks, and all its texts as columns,
    so any two texts of different classes share a block.  Buckets that are one
    class need none.
    """
    known = F.coalesce("root", "node").alias("known")
    large = members.filter(F.col("n") > BLOCK).join(found, "node", "left").select("bucket", "n", "node", known)
    main = (large.groupBy("bucket", "known").agg(F.count("*").alias("size"))
            .groupBy("bucket").agg(F.max(F.struct("size", "known")).alias("main")))
    split = large.join(main, "bucket").filter("n > main.size")
    rows = F.ceil((F.col("n") - F.col("main.size")) / SECOND_BLOCK).cast("int")
    columns = F.ceil(F.col("n") / SECOND_BLOCK).cast("int")
    place = F.xxhash64("node", "bucket")
    across = split.filter("known <> main.known").select(
        "bucket", "node", "known", F.pmod(place, rows).alias("row"), F.explode(F.sequence(F.lit(0), columns - 1)).alias("column"))
    down = split.select(
        "bucket", "node", "known", F.explode(F.sequence(F.lit(0), rows - 1)).alias("row"), F.pmod(place, columns).cast("int").alias("column"))
    return (across.unionByName(down).distinct()
            .select("bucket", F.xxhash64("row", "column").alias("part"), "node", "known"))


def _links_in(blocks: DataFrame, nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """Links a, b between similar texts that share a block."""
    wanted = pinned(nodes.join(blocks.select("node").distinct(), "node", "left_semi").select("node", "words", "doc_id"))
    ids = wanted.select(F.col("doc_id").alias("wanted_id")).distinct()
    ids = F.broadcast(ids) if wanted.count() <= BROADCAST_IDS else ids  # else texts are shuffled to meet them
    units = (docs.select("doc_id", "text").join(ids, F.col("doc_id").eqNullSafe(F.col("wanted_id")), "left_semi")
             .select("text").mapInArrow(_weigh, "words binary, units binary").dropDuplicates(["words"]))
    return pinned(blocks.join(wanted.join(units, "words").select("node", "units"), "node")
                  .repartition("bucket", "part").sortWithinPartitions("bucket", "part", "node")
                  .select("bucket", "part", "node", "known", "units").mapInArrow(_compare, "a long, b long").distinct())


def _classed_rows(docs: DataFrame) -> DataFrame:
    """The class of every row, as :func:`near_classes` has it, with the digest of the row's text."""
    ship_package(docs.sparkSession)
    rows = pinned(docs.select("doc_id", "text").mapInArrow(_sign, "doc_id long, digest binary, words binary, bands array<long>")
                  .withColumn("row_no", F.monotonically_increasing_id()))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_no"))
    copies = pinned(rows.groupBy("words").agg(F.count("*").alias("n"), first.alias("first")).filter("n > 1")
                    .select("words", F.col("first.row_no").alias("first_row")))
    placed = pinned(rows.join(copies, "words", "left").withColumn("node", F.coalesce("first_row", "row_no")).drop("first_row"))
    nodes = placed.filter("node = row_no")
    members = _buckets(nodes)
    links = _links_in(pinned(_blocks(members)), nodes, docs)
    roots = connected_components(links)
    second = pinned(_second_blocks(members, roots))
    if not second.isEmpty():
        more = _links_in(second, nodes, docs)
        links = links.unionByName(more)
        roots = connected_components(roots.toDF("a", "b").unionByName(more))
    linked = (links.select(F.col("a").alias("node")).unionByName(links.select(F.col("b").alias("node")))
              .groupBy("node").agg(F.count("*").alias("links")))
    found = pinned(roots.join(linked, "node"))
    labelled = pinned(placed.select("doc_id", "digest", "row_no", "node").join(found, "node", "left")
                      .select("doc_id", "digest", "row_no", F.coalesce("root", "node").alias("root"), F.coalesce("links", F.lit(0)).alias("links")))
    classes = pinned(labelled.groupBy("root").agg(F.count("*").alias("class_size"), first.alias("first")).filter("class_size > 1")
                     .select("root", "class_size", F.col("first.doc_id").alias("class_id"), F.col("first.row_no").alias("first_row")))
    alone = F.col("first_row").isNull()
    return (labelled.join(classes, "root", "left")
            .select("doc_id", "digest", F.when(alone, F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
                    F.coalesce("class_size", F.lit(1)).alias("class_size"), "links",
                    (alone | (F.col("first_row") == F.col("row_no"))).alias("kept")))


def near_classes(docs: DataFrame) -> DataFrame:
    """Classes of near-duplicates: doc_id, class_id, class_size, links, kept; one row per document.

    Texts are linked when the weighted Jaccard similarity of their five-word
    shingles is 0.8 or more, and a class holds all texts that links connect.
    Case and punctuation don't count.  ``class_id`` is the smallest doc_id of the
    class, whose row is kept; ``links`` counts links found to other texts.
    Texts without words (null and empty ones too) form one class.  Null ids
    come last, and of rows that repeat an id one is kept.
    """
    return _classed_rows(docs).drop("digest")


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """One document of each class of near-duplicates, with all its columns."""
    return kept_rows(docs, _classed_rows(docs).select("doc_id", "digest", "kept"), text_key(docs["text"]), once=True)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-duplicates of every document."""
    return near_classes(read_table(spark, tables_dir, "documents"))
