"""Order MinHash fingerprints: likeness that follows edit distance.

A text's k-mers are numbered by occurrence and hashed.  The hash deals them into
sketches; each sketch takes its two smallest, puts them back into text order and
hashes the pair.  Two texts share a sketch value where they share both k-mers in
the same order, so moved passages lower the likeness as edits do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from incident_streams.llm.common import read_table
from incident_streams.runtime import ship_package

SKETCHES = 64
PER_SKETCH = 2
# Characters in a k-mer: 2^3.
DOUBLINGS = 3
# A k-mer is known by its hash without these low bits, which hold its place while sorting.
PLACE_BITS = 24


def _mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half the output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _kmers(text: str) -> np.ndarray:
    """Hashes of all k-mers in text order; a shorter text is one k-mer."""
    h = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
    factor, width = 0x9E3779B97F4A7C15, 1
    for _ in range(DOUBLINGS):
        if len(h) <= width:
            break
        h = h[:-width] * np.uint64(factor) + h[width:]
        factor, width = factor * factor % (1 << 64), width * 2
    return _mix(h)


def _first_in_runs(sorted_values: np.ndarray) -> np.ndarray:
    """For each place in a sorted array, how many equal values stand before it."""
    places = np.arange(len(sorted_values))
    starts = np.where(np.append(True, sorted_values[1:] != sorted_values[:-1]), places, 0)
    return places - np.maximum.accumulate(starts)


def fingerprint(text: str | None) -> np.ndarray:
    """One 16-bit value per sketch; 0 where no k-mer fell into it, as in empty texts."""
    values = np.zeros(SKETCHES, np.uint16)
    if not text:
        return values
    kmers = _kmers(text)
    if len(kmers) < 1 << PLACE_BITS:  # one sort of hash and place together
        low = np.uint64((1 << PLACE_BITS) - 1)
        ordered = np.sort((kmers & ~low) | np.arange(len(kmers), dtype=np.uint64))
        same, place = ordered >> np.uint64(PLACE_BITS), ordered & low
    else:
        same = kmers >> np.uint64(PLACE_BITS)
        place = np.argsort(same, kind="stable").astype(np.uint64)
        same = same[place]
    hashes = _mix(same * np.uint64(0xD6E8FEB86659FD93) + _first_in_runs(same).astype(np.uint64))
    # The low 6 bits deal k-mers into sketches, the rest order them; a sketch's two smallest are
    # nearly always below a bound that holds 12 on average, and all are looked at where they aren't.
    shift = np.uint64(SKETCHES.bit_length() - 1)
    rest = hashes >> shift
    bound = int((1 << 58) * min(1.0, 12 * SKETCHES / len(kmers)))
    for few in (rest < np.uint64(bound), np.ones(len(rest), bool)):
        sketch = hashes[few] & np.uint64(SKETCHES - 1)
        order = np.argsort((sketch << np.uint64(58)) | rest[few])
        sketch = sketch[order]
        chosen = _first_in_runs(sketch) < PER_SKETCH
        if chosen.sum() == SKETCHES * PER_SKETCH:
            break
    sketch, value, at = sketch[chosen].astype(int), hashes[few][order][chosen], place[few][order][chosen]
    back = np.lexsort((at, sketch))
    sketch, value = sketch[back], value[back]
    tuples = np.zeros(SKETCHES, np.uint64)
    nth = _first_in_runs(sketch)
    for i in range(PER_SKETCH):
        pick = nth == i
        tuples[sketch[pick]] = _mix(tuples[sketch[pick]] * np.uint64(0x9E3779B97F4A7C15) + value[pick])
    filled = np.bincount(sketch, minlength=SKETCHES) > 0
    values[filled] = (tuples[filled] % np.uint64(65535)).astype(np.uint16) + 1
    return values


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of text that two fingerprints' texts have in common, in the same order.

    The share of equal sketches, among those filled in either, is the chance that
    all k-mers of a tuple are common; its root is their overlap over their
    union, which is turned into common k-mers per k-mer.  1 for two empty texts.
    """
    filled = (a > 0) | (b > 0)
    if not filled.any():
        return 1.0
    overlap = float((a == b)[filled].mean()) ** (1 / PER_SKETCH)
    return 2 * overlap / (1 + overlap)


def _in_sequence(docs: DataFrame) -> DataFrame:
    """Documents dealt to tasks by falling id, each range followed by the row that comes after it.

    Columns are doc_id, text and follows (true for a row that only serves the
    one before it).  The ids are cut at their quantiles into one range per shuffle
    partition, however unevenly they are spread, so each text moves once.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    least = (docs.agg(F.min("doc_id")).first()[0] or 0) - 1  # null ids come after all others
    key = F.coalesce("doc_id", F.lit(least))
    cuts = docs.agg(F.percentile_approx(key, [i / parts for i in range(parts)], 100 * parts)).first()[0]
    if cuts is None:
        return docs.select("doc_id", "text", F.lit(False).alias("follows"))
    cuts = sorted(set(cuts))
    # Binary search: how many cuts an id has reached.
    steps = [F.lit(2 ** i) for i in reversed(range(len(cuts).bit_length()))]
    reached = F.aggregate(F.array(*steps), F.lit(0), lambda at, step: F.when(
        F.get(F.lit(cuts), at + step - 1) <= key, at + step).otherwise(at))
    dealt = docs.select("doc_id", "text", key.alias("key"), (len(cuts) - reached).alias("bucket"))
    firsts = dict(docs.select(key.alias("key"), (len(cuts) - reached).alias("bucket"))
                  .groupBy("bucket").agg(F.max("key")).collect())
    used = sorted(firsts)
    before = {firsts[b]: used[i - 1] for i, b in enumerate(used)}  # the first of all follows the last
    starts = F.create_map(*[F.lit(x) for pair in before.items() for x in pair])
    also = F.element_at(starts, F.col("key"))
    copies = F.when(also.isNull(), F.array(F.struct("bucket", F.lit(False).alias("follows")))).otherwise(
        F.array(F.struct("bucket", F.lit(False).alias("follows")), F.struct(also.alias("bucket"), F.lit(True).alias("follows"))))
    return (dealt.withColumn("to", F.explode(copies))
            .select("doc_id", "text", "key", F.col("to.bucket").alias("bucket"), F.col("to.follows").alias("follows"))
            .repartitionById(parts, F.col("bucket"))
            .sortWithinPartitions("bucket", "follows", F.desc("key"), F.xxhash64("text"))
            .select("doc_id", "text", "follows"))


def compare_neighbours(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and an edited version that ends like the next one begins.

    The next document is that of the next smaller id; the last is followed by
    the first.  The edited text has its last third replaced by as many
    characters from the start of the next text, or all of that text if it is
    shorter.  Returns doc_id, text, edited_text, both fingerprints as
    hexadecimal text, and their likeness to each other and to the next
    document's.  Null text counts as empty, null ids come last, and rows that
    share an id follow each other in an order that their texts decide.
    """
    ship_package(docs.sparkSession)
    schema = ("doc_id long, text string, edited_text string, fingerprint string, edited_fingerprint string, "
              "near_edited double, near_next double")
    names = [field.split()[0] for field in schema.split(", ")]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            out = []
            for doc_id, text, follows in zip(*[batch.column(i).to_pylist() for i in range(3)]):
                text = text or ""
                now = fingerprint(text)
                if waiting:
                    last_id, last, mark = waiting
                    third = len(last) // 3
                    edited = last[:len(last) - third] + text[:third]
                    edited_mark = fingerprint(edited) if edited != last else mark
                    out.append((last_id, last, edited, mark.tobytes().hex(), edited_mark.tobytes().hex(),
                                likeness(mark, edited_mark), likeness(mark, now)))
                waiting = None if follows else (doc_id, text, now)
            columns = zip(*out) if out else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    types = [pa.int64(), *[pa.string()] * 4, *[pa.float64()] * 2]
    return _in_sequence(docs).mapInArrow(judge, schema)


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, compared with an edited version and with the next document."""
    return (compare_neighbours(read_table(spark, tables_dir, "documents"))
            .select("doc_id", F.length("text").cast("long").alias("n_chars"),
                    F.sha2("edited_text", 256).alias("edited_sha256"),
                    "fingerprint", "edited_fingerprint", "near_edited", "near_next"))
