"""Tables whose rows hold several MB each."""

import glob

import pyarrow.parquet as pq

from incident_streams.llm import collocations, lexical


def row_groups(folder):
    return [(group.num_row_groups, group.num_rows) for group in (pq.read_metadata(f) for f in glob.glob(f"{folder}/*.parquet"))]


def test_each_index_block_is_read_by_itself(spark, tmp_path, monkeypatch):
    docs = spark.createDataFrame([(i, "en", f"some words of text {i}") for i in range(12)], "doc_id long, lang string, text string").coalesce(1)
    lexical.build_index(docs, str(tmp_path / "lexical"), block_bytes=40)
    monkeypatch.setattr(collocations, "scratch_path", lambda spark, name: str(tmp_path / name))
    collocations.phrase_counts(docs, shard_words=10)
    for folder in ("lexical", "phrase-index"):
        groups = row_groups(tmp_path / folder)
        assert max(rows for _, rows in groups) > 1 and all(number == rows for number, rows in groups if rows)
