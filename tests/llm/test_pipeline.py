"""The corpus pipeline over the small tables: every stage keeps the documents' columns and works on what was kept."""

import os

import pytest

import corpus_pipeline
from areastat.llm.storage import saved
from areastat.sources.tables import read_table


def test_stages(spark, sf001):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    documents = read_table(spark, sf001, "documents")
    kept, before = documents, documents.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = saved(stage(spark, kept, sf001), "stage")
        assert kept.columns == documents.columns, name
        if name != "source mix":
            now = kept.count()
            assert 0.3 * before < now <= before, name
            before = now
    packed = corpus_pipeline.STAGES[-1][1](spark, kept, sf001)
    assert packed.selectExpr("count(DISTINCT doc_id)").first()[0] == kept.select("doc_id").distinct().count()
    assert corpus_pipeline.run(spark, sf001).count() == packed.count()
