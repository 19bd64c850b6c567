"""The corpus pipeline from documents to token ids."""

import corpus_pipeline
from expworks.sources.tables import load


def test_every_stage_drops_its_documents_and_keeps_the_columns(spark, sf0001):
    docs = load(spark, sf0001, "documents")
    assert len(corpus_pipeline.STAGES) == 5
    before, columns = docs, docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, before, sf0001)
        assert after.columns == columns
        assert after.count() < before.count(), name
        before = after.checkpoint()
    last = corpus_pipeline.run(spark, sf0001)
    assert last.count() == before.count() and "token_ids" in last.columns
