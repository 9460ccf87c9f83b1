import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from incident_streams.llm.bpe import Encoder, default_tokenizer, document_tokens, encode_documents
from tests.llm.rows import ODD, documents


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(default_tokenizer())


with open(default_tokenizer(), encoding="utf-8") as file:
    ENCODER = Encoder(file.read())


@settings(max_examples=400, deadline=None)
@given(st.lists(st.one_of(st.text(st.characters(max_codepoint=0x2FFF, exclude_categories=["Cs", "Cn"]), max_size=12),
                          st.sampled_from(["the", "Σ", "İ", "'LL", "aaaa", " ", "<|endoftext|>", "<|start", "\x85", "é"])),
                max_size=12).map("".join))
def test_ids_and_decoded_text_equal_the_library(library, text):
    ids = library.encode(text, add_special_tokens=False).ids
    assert ENCODER.encode(text) == ids
    assert ENCODER.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_cut_fragments_equal_whole_words():
    for word in ("thttioneering", "qxzjqkvbwq", "naïveté", "abcabcabcabc" * 5):
        letters = "".join(ENCODER.letters[b] for b in word.encode())
        assert ENCODER.merge(letters, True) == tuple(ENCODER.encode(word))


def test_odd_rows_keep_their_columns(spark, library):
    docs = documents(spark, ODD)
    got = encode_documents(docs, default_tokenizer())
    assert got.columns == [*docs.columns, "n_tokens", "token_ids"]
    for r in got.collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert r.token_ids == ids and r.n_tokens == len(ids)
    assert encode_documents(documents(spark, []), default_tokenizer()).count() == 0


def test_shared_tables(spark, sf001, library):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()}
    got = document_tokens(spark, sf001).collect()
    assert len(got) == len(texts)
    for r in got:
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()
