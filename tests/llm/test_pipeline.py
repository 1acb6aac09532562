"""The chain of corpus stages over the small tables."""

from __future__ import annotations

import corpus_pipeline
from auditlake.llm.storing import stored


def test_stages_narrow_the_corpus_and_keep_its_columns(spark, sf_tiny):
    docs = spark.read.parquet(f"{sf_tiny}/documents.parquet")
    columns, rows = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_tiny), name.replace(" ", "-"))
        assert docs.columns == columns, name
        assert 0 < docs.count() <= rows, name
        rows = docs.count()
    last = corpus_pipeline.STAGES[-1][1](spark, docs, sf_tiny)
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert {r.doc_id: r.text for r in last.collect()} == texts
