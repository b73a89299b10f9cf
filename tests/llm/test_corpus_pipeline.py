from __future__ import annotations

import corpus_pipeline
from storeline.llm.common import documents


def test_stages_pass_documents_on(spark, sf0001):
    docs = documents(spark, sf0001)
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001)
        assert docs.columns == columns, name
        docs = corpus_pipeline.stored(docs, "test_stage")
        assert docs.count() > before / 3, name
    tokens = corpus_pipeline.run(spark, sf0001)
    assert tokens.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert tokens.count() == docs.count()
