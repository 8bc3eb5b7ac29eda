"""The corpus pipeline: what each stage keeps."""

import corpus_pipeline
from shoplake.llm import jobs


def test_each_stage_drops_what_it_should(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    ids, tables = {r.doc_id for r in docs.collect()}, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001).checkpoint()
        tables[name] = {r.doc_id for r in docs.select("doc_id").collect()}
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        assert 0 < len(tables[name]) < len(ids) and tables[name] <= ids
        ids = tables[name]
    leaks = {r.doc_id for r in jobs.benchmark_leaks(spark, sf001).collect()}
    assert leaks and not leaks & ids
    texts = [" ".join(r.text.split()) for r in docs.collect()]
    assert len(set(texts)) == len(texts)
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf001)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == ids
