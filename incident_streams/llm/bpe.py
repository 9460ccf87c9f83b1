"""Byte-pair encoding by fragments between certain cuts.

A pair of neighbouring bytes that no vocabulary token contains can never end up
inside one token, so a word may be cut there before any merge is tried.  The
fragments are encoded on their own, remembered, and their ids concatenated;
the result is that of encoding the whole word at once.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

from incident_streams.llm.common import read_table
from incident_streams.runtime import ship_package

# Unicode white space.
SPACES = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Entries kept of words and fragments seen, and the longest word that is kept.
REMEMBERED = 1 << 17
LONGEST_KEPT = 48


def byte_letters() -> list[str]:
    """The printable character that stands for each byte value in vocabulary files."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class Encoder:
    """Encodes texts with a word-based BPE vocabulary: lower case, white space dropped.

    ``spec`` is the tokenizer's JSON text.  Supported are files whose words end
    in a suffix, in which every merge makes a token of its own, and whose pattern
    takes a run of letters as one word.
    """

    def __init__(self, spec: str):
        parts = json.loads(spec)
        model = parts["model"]
        self.suffix = model["end_of_word_suffix"]
        self.vocabulary: dict[str, int] = model["vocab"]
        pairs = (tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"])
        self.ranks = {pair: rank for rank, pair in enumerate(pairs)}
        if len({a + b for a, b in self.ranks}) < len(self.ranks):
            raise ValueError("two merges make the same token")
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.names = {i: t for t, i in (self.vocabulary | self.special).items()}
        self.letters = byte_letters()
        # Neighbouring letters inside any token; all other pairs are certain cuts.
        inside = (t.removesuffix(self.suffix) for t in self.vocabulary)
        self.joined = {pair for t in inside for pair in zip(t, t[1:])}
        self.words = regex.compile(parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        marks = sorted(self.special, key=len, reverse=True)
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, marks)) + ")") if marks else None
        self.chunks = regex.compile(f"[^{SPACES}]+")
        self.seen: dict[str, tuple[int, ...]] = {}
        self.fragments: dict[str, tuple[int, ...]] = {}

    @cached_property
    def numbers(self) -> dict[int, str]:
        return {i: str(i) for i in self.names}

    def merge(self, fragment: str, ends_word: bool) -> tuple[int, ...]:
        """Ids of one fragment: the pair of lowest rank is joined wherever it stands, until none is left."""
        symbols = list(fragment)
        if ends_word:
            symbols[-1] += self.suffix
        never, rank = len(self.ranks), self.ranks.get
        ranks = [rank(pair, never) for pair in zip(symbols, symbols[1:])]
        while ranks and (low := min(ranks)) < never:
            at = ranks.index(low)
            if low not in ranks[at + 1:]:
                joined = symbols[at] = symbols[at] + symbols.pop(at + 1)
                del ranks[at]
                if at:
                    ranks[at - 1] = rank((symbols[at - 1], joined), never)
                if at < len(ranks):
                    ranks[at] = rank((joined, symbols[at + 1]), never)
                continue
            merged, i = [], 0
            while i < len(symbols):
                joins = i < len(ranks) and ranks[i] == low
                merged.append(symbols[i] + symbols[i + 1] if joins else symbols[i])
                i += 2 if joins else 1
            symbols = merged
            ranks = [rank(pair, never) for pair in zip(symbols, symbols[1:])]
        return tuple(map(self.vocabulary.__getitem__, symbols))

    def _fragment(self, fragment: str, ends_word: bool) -> tuple[int, ...]:
        key = fragment + " " if ends_word else fragment
        ids = self.fragments.get(key)
        if ids is None:
            ids = self.merge(fragment, ends_word)
            if len(fragment) <= LONGEST_KEPT:
                if len(self.fragments) >= REMEMBERED:
                    self.fragments.clear()
                self.fragments[key] = ids
        return ids

    def _chunk(self, chunk: str) -> tuple[int, ...]:
        """Ids of a text without white space."""
        ascii_only = chunk.isascii()  # then lower case has no exceptions and bytes stand for themselves
        plain = chunk.lower() if ascii_only else "".join(map(str.lower, unicodedata.normalize("NFC", chunk)))
        ids: list[int] = []
        for word in [plain] if ascii_only and plain.isalpha() else self.words.findall(plain):
            letters = word if ascii_only and word.isprintable() else "".join([self.letters[b] for b in word.encode("utf-8", "replace")])
            start = 0
            if not self.joined.issuperset(zip(letters, letters[1:])):
                for cut, pair in enumerate(zip(letters, letters[1:]), 1):
                    if pair not in self.joined:
                        ids += self._fragment(letters[start:cut], False)
                        start = cut
            ids += self._fragment(letters[start:], True)
        if len(chunk) <= LONGEST_KEPT:
            if len(self.seen) >= REMEMBERED:
                self.seen.clear()
            self.seen[chunk] = tuple(ids)
        return tuple(ids)

    def encode(self, text: str | None) -> list[int]:
        """Ids of a whole text; null and empty texts have none.  Special tokens in the text count as such."""
        ids: list[int] = []
        pieces = [text or ""]
        if self.special_split and "<" in pieces[0]:
            pieces = self.special_split.split(pieces[0])
        for piece in pieces:
            if piece in self.special:
                ids.append(self.special[piece])
                continue
            for chunk in self.chunks.findall(piece):
                ids += self.seen.get(chunk) or self._chunk(chunk)
        return ids

    def decode(self, ids: list[int]) -> str:
        """The tokens' texts, joined by spaces, special tokens included."""
        return " ".join(map(self.names.__getitem__, ids))


@lru_cache(maxsize=1)
def shared_encoder(spec: str) -> Encoder:
    """One encoder for all tasks of a worker process, so that it remembers the words of earlier ones."""
    return Encoder(spec)


def map_texts(docs: DataFrame, tokenizer: str, schema: pa.Schema,
              judge: Callable[[Encoder, str | None], tuple], keep: list[str] | None = None) -> DataFrame:
    """Run a function of an encoder and a text over all documents.

    Adds the columns of ``schema`` after those of ``docs`` (or only those in
    ``keep``), in place of columns of the same name.  The tokenizer file is read
    once, by the caller, and shipped with the tasks; its size does not depend on
    the data.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer, encoding="utf-8") as file:
        spec = spark.sparkContext.broadcast(file.read())
    others = [c for c in (keep or docs.columns) if c not in schema.names]
    carried = docs.select(*others, docs["text"].alias("_encoded_text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(spec.value)
        for whole in batches:
            for start in range(0, whole.num_rows, 500):  # ids take more room than their texts
                batch = whole.slice(start, 500)
                values = zip(*[judge(encoder, t) for t in batch.column("_encoded_text").to_pylist()])
                columns = [batch.column(c) for c in others]
                yield pa.RecordBatch.from_arrays([*columns, *map(pa.array, values, schema.types)],
                                                 names=[*others, *schema.names])

    kept = docs.select(*others).schema
    return carried.mapInArrow(encode, T.StructType([*kept.fields, *from_arrow_schema(schema).fields]))


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """The documents with their token ids in ``token_ids`` and their number in ``n_tokens``."""
    def ids_of(encoder: Encoder, text: str | None) -> tuple:
        ids = encoder.encode(text)
        return len(ids), ids

    return map_texts(docs, tokenizer, pa.schema({"n_tokens": pa.int64(), "token_ids": pa.list_(pa.int32())}), ids_of)


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to.

    ``tokenizer`` is the vocabulary file; by default ``word_bpe_49k.json`` in the
    folder that the environment variable ``TOKENIZER_DIR`` names.
    """
    def digests(encoder: Encoder, text: str | None) -> tuple:
        ids = encoder.encode(text)
        numbers = " ".join(map(encoder.numbers.__getitem__, ids))
        return len(ids), hashlib.sha256(numbers.encode()).hexdigest(), hashlib.sha256(encoder.decode(ids).encode()).hexdigest()

    docs = read_table(spark, tables_dir, "documents")
    schema = pa.schema({"n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string()})
    return map_texts(docs, tokenizer or default_tokenizer(), schema, digests, keep=["doc_id"])


def default_tokenizer() -> str:
    """The word-based vocabulary in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
