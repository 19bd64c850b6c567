"""Held-out accuracy, and insults with inserted characters. The short texts are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from expworks.llm.toxicity import ToxicityModel, document_toxicity, drop_toxic, train
from expworks.sources.tables import load


@pytest.fixture(scope="module")
def model(spark, data_root):
    folder = f"{data_root}/sf0.1"
    return train(load(spark, folder, "documents"), load(spark, folder, "labels"))


def test_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    told = document_toxicity(spark, folder).filter("held_out").join(load(spark, folder, "labels"), "doc_id")
    counts = {(r.toxic, r.predicted): r["count"] for r in told.groupBy("toxic", "predicted").count().collect()}
    found, missed, wrong, right = (counts.get(k, 0) for k in ((1, 1), (1, 0), (0, 1), (0, 0)))
    assert found / (found + missed) > 0.8
    assert wrong / (wrong + right) < 0.04


def test_inserted_and_gapped_letters_score_above_clean_words(model):
    disguised = ["id-iot and mor*on", "an i d i o t and a m o r o n", "idxiot morxon", "STUPID!! LOSER!!"]
    clean = model.margins(["the house on the hill is green", "", None]).max()
    assert model.margins(disguised)[:, 0].min() > clean + 0.5


def test_odd_texts_and_columns(spark, model):
    rows = [(1, None, "a"), (2, "", "b"), (3, "x" * 50_000, "c"), (3, "x" * 50_000, "c"), (None, "stupid idiot, worthless loser scum", "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    stay = drop_toxic(docs, model)
    assert stay.columns == docs.columns
    assert sorted(r.score for r in stay.collect()) == ["a", "b", "c", "c"]
    assert drop_toxic(docs.filter(F.lit(False)), model).collect() == []


def test_without_labels_nothing_is_toxic():
    assert ToxicityModel.fit([], []).score(["any text"])[0] < 0.3
