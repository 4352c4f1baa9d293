"""Quality and toxicity on held-out labels, and on odd rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from epiflow.llm import toxicity as toxicity_module
from epiflow.llm.quality import document_quality, quality
from epiflow.llm.toxicity import document_toxicity, toxicity


def auc(rows) -> float:
    good, bad = ([r.score for r in rows if r.label == x] for x in (1, 0))
    return sum((a > b) + (a == b) / 2 for a in good for b in bad) / (len(good) * len(bad))


@pytest.mark.parametrize("score, label, least", [(document_quality, "quality", 0.95), (document_toxicity, "toxic", 0.75)])
def test_held_out_accuracy(spark, score, label, least):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col(label).alias("label"))
    rows = score(spark, folder).where("held_out").join(labels.where("label is not null"), "doc_id").collect()
    assert auc(rows) >= least


@pytest.mark.parametrize("score, label", [(quality, "quality"), (toxicity, "toxic")])
def test_odd_rows(spark, score, label):
    texts = ["", None, "word " * 20_000, "a", "!!!", "same text", "same text", "é" * 70_000]
    docs = spark.createDataFrame([(i if i else None, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, label int")
    labels = spark.createDataFrame([(1, 1), (2, 0), (2, 1), (3, None), (None, 1), (4, 0)], f"doc_id long, {label} int")
    rows = score(docs, labels).collect()
    assert len(rows) == len(texts) and all(0 <= r.score <= 1 for r in rows)
    assert score(docs.limit(0), labels).count() == 0
    assert score(docs, labels.limit(0)).count() == len(texts)


def test_words_of_a_rare_language_stand_out(spark, monkeypatch):
    # Texts and words are made up for the test.
    texts = [(1, "grumblefish over there")] * 400 + [(1, "zankapfel dort")] * 12 + [(0, "quiet words over there dort")] * 1600
    sample = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "id long, label int, text string")
    for most in (200, 2):
        monkeypatch.setattr(toxicity_module, "DICTIONARY_SEGMENTS", most)
        toxic, ordinary = toxicity_module._dictionaries(sample)
        assert toxic == ["grumblefish", "zankapfel"] and "quiet" in ordinary


def test_long_runs_are_scored_to_their_end():
    # Words are made up for the test.
    distance = toxicity_module.Distance(["grumblefish", "zankapfel"], [f"word{i}" for i in range(60)])
    for before in range(0, 150, 7):
        run = "天" * before + "grumblefish" + "地" * 40
        assert distance.saving(run) > distance.saving("天" * before + "地" * 40) + 0.05
