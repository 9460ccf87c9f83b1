from collections import Counter

import corpus_pipeline
from incident_streams.llm.bpe import default_tokenizer, encode_documents
from tests.llm.rows import ODD, documents


def test_every_stage_takes_effect(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    got = corpus_pipeline.run(spark, sf001)
    assert got.columns == [*docs.columns, "n_tokens", "token_ids"]
    rows = got.drop("token_ids").collect()
    texts = {r.doc_id: r.text for r in rows}
    assert len(set(texts.values())) == len(texts)
    copies = Counter(r.doc_id for r in rows)
    assert set(copies.values()) == {1, 2}
    words = docs.filter(docs.doc_id.isin(list(texts))).select("text").collect()
    assert sum(len(r.text.split()) for r in rows) / sum(len(r.text.split()) for r in words) > 1.4


def test_filters_keep_clean_and_different_documents(spark, sf001, tmp_path):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:3]:
        stage(spark, docs, sf001).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        left[name] = docs.select("doc_id", "text").collect()
    judged = {r.doc_id: r.toxic for r in labels.collect() if r.toxic is not None}
    kept = {r.doc_id for r in left["toxicity"]}
    assert sum(i in kept for i, toxic in judged.items() if not toxic) >= 0.98 * sum(not toxic for toxic in judged.values())
    # some forty toxic examples leave a part of the others unlike any of them
    assert sum(i in kept for i, toxic in judged.items() if toxic) <= 0.4 * sum(judged.values())
    assert len(left["exact_dedup"]) == len({" ".join(r.text.split()) for r in left["toxicity"]})
    assert 0.95 * len(left["exact_dedup"]) <= len(left["near_dedup"]) < len(left["exact_dedup"])


def test_stages_take_odd_and_empty_tables(spark, tmp_path):
    spark.createDataFrame([(5, 0, 1), (None, None, None)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for rows in (ODD, []):
        docs = documents(spark, rows)
        for name, stage in corpus_pipeline.STAGES[:-1]:
            after = stage(spark, docs, str(tmp_path))
            assert after.columns == docs.columns
            after.write.parquet(f"{tmp_path}/{name}-{len(rows)}")
            docs = spark.read.parquet(f"{tmp_path}/{name}-{len(rows)}")
        assert encode_documents(docs, default_tokenizer()).count() == docs.count()
