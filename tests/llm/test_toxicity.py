"""Tests for toxicity scoring. The abusive words are made up."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from blotter.llm import text_cnn
from blotter.llm.frames import read_corpus
from blotter.llm.queries import is_held_out, toxicity_scores
from blotter.llm.toxicity import (
    calibrate_thresholds,
    fit_toxicity,
    toxicity_score,
    sample_training_docs,
    apply_thresholds,
)
from tests.llm.corpus import LONG_TEXT, documents, generate_text
from tests.support import to_multiset, frame, sample_dir

LABELS_SCHEMA = "doc_id bigint, toxic int"


def generate_texts_with_phrases(phrases, n_texts, seed):
    """Generate texts by cycling through `phrases` and surrounding each with random filler."""
    rng = Random(seed)
    return [
        f"{generate_text(rng, 15, 300)} {phrases[index % len(phrases)]} {generate_text(rng, 15, 300)}"
        for index in range(n_texts)
    ]


def test_gradients_equal_finite_differences():
    texts = pa.array(generate_texts_with_phrases(["fine", "grubworm"], 40, 0))
    labels = np.arange(40) % 2
    model = text_cnn.train(texts, labels, steps=3)
    table = model.row_table()
    rows, offsets = text_cnn._padded_rows(texts, table)
    for param, gradient in zip(
        model.parameters(), model.gradients(np.hsplit(rows, offsets[1:-1]), labels)
    ):
        index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        losses = []
        for delta in (1e-3, -2e-3, 1e-3):
            param[index] += delta
            losses.append(
                -np.log(np.abs(1 - labels - model.probabilities(texts, table))).mean()
            )
        assert (losses[0] - losses[1]) / 2e-3 == pytest.approx(
            gradient[index], rel=0.05
        )


def test_wide_filters_learn_word_order():
    phrases = ["go you away", "you go away"]
    model = text_cnn.train(
        pa.array(generate_texts_with_phrases(phrases, 1000, 1)),
        np.arange(1000) % 2,
        steps=400,
    )
    scores = model.probabilities(
        pa.array(generate_texts_with_phrases(phrases, 200, 2)), model.row_table()
    )
    assert ((scores > 0.5) == np.arange(200) % 2).mean() > 0.95


def test_held_out_accuracy_on_the_sample_corpus(spark):
    predictions = toxicity_scores(spark, sample_dir("sf0.1")).join(
        read_corpus(spark, sample_dir("sf0.1"), "labels"), "doc_id"
    )
    for prediction_expr in ("predicted", "int(rejected)"):
        confusion = to_multiset(
            predictions.filter("held_out").selectExpr("toxic", prediction_expr)
        )
        assert (
            confusion[1, 1] / (confusion[1, 1] + confusion[1, 0]) > 0.93
            and confusion[0, 1] / (confusion[0, 1] + confusion[0, 0]) < 0.01
        )


def test_held_out_labels_and_metadata_do_not_leak_into_scores(spark, tmp_path):
    source_dir = sample_dir("sf0.01")
    flipped_label = F.when(is_held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    read_corpus(spark, source_dir, "labels").withColumn(
        "toxic", flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    masked_docs = read_corpus(spark, source_dir).withColumns(
        {"lang": F.lit("xx"), "source": F.lit("xx")}
    )
    masked_docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    before, after = (
        toxicity_scores(spark, data_dir).toArrow().sort_by("doc_id")["score"]
        for data_dir in (source_dir, str(tmp_path))
    )
    assert np.allclose(before, after, atol=1e-6)


def test_detects_single_toxic_word_at_end_of_long_text(spark):
    labels = frame(
        spark, LABELS_SCHEMA, [(doc_id, doc_id % 2) for doc_id in range(300)]
    )
    model = fit_toxicity(
        documents(spark, generate_texts_with_phrases(["fine", "grubworm"], 300, 3)),
        labels,
        steps=100,
    )
    scores = (
        documents(spark, [LONG_TEXT, f"{LONG_TEXT} “GRUBWORMS”!"])
        .sort("doc_id")
        .select(toxicity_score(model))
        .collect()
    )
    assert scores[0][0] < 0.3 < scores[1][0]


def test_training_sample_respects_size_limits(spark):
    docs = documents(spark, ["0123456789"] * 50)
    labels = frame(spark, LABELS_SCHEMA, [(doc_id, 1) for doc_id in range(50)])
    assert [
        sample_training_docs(docs, labels, *bounds).count()
        for bounds in ((7, 1000), (1000, 55))
    ] == [7, 5]


@pytest.mark.parametrize("bounds", [(40, 10**6), (1000, 5000)])
def test_model_trains_on_bounded_sample_regardless_of_partitioning(spark, bounds):
    docs = documents(spark, generate_texts_with_phrases(["fine", "grubworm"], 90, 4))
    labels = frame(spark, LABELS_SCHEMA, [(doc_id, doc_id % 2) for doc_id in range(90)])
    sample = sample_training_docs(docs, labels, *bounds).toArrow().sort_by("doc_id")
    expected = text_cnn.train(
        sample["text"].combine_chunks(), sample["toxic"].to_numpy(), steps=5
    )
    fitted = fit_toxicity(docs.repartition(5), labels, *bounds, steps=5)
    assert len(sample) < 90 and all(
        map(np.allclose, fitted.parameters(), expected.parameters())
    )


def test_calibration_selects_optimal_threshold_nearest_default_per_language(spark):
    scores_by_lang = {
        "high": (0.555, 0.9),
        None: (0.01, 0.105),
        "easy": (0.0, 1.0),
        "rare": (0.7, 0.8),
    }
    rows = [
        (lang, scores[toxic], toxic)
        for lang, scores in scores_by_lang.items()
        for toxic in (0, 1) * (3 if lang == "rare" else 30)
    ]
    scored = frame(
        spark,
        "doc_id bigint, lang string, score double, toxic int",
        [(doc_id, *row) for doc_id, row in enumerate(rows)],
    )
    predictions = apply_thresholds(scored, calibrate_thresholds(scored, scored))
    assert set(to_multiset(predictions.select("lang", "threshold"))) == {
        ("high", 0.56),
        (None, 0.1),
        ("easy", 0.3),
        ("rare", 0.3),
    }
    assert predictions.filter("int(rejected) != toxic").count() == 3


@pytest.mark.parametrize(
    "labels",
    [[], [(6, 0)], [(1, 0), (4, 0), (6, 1), (6, 1), (7, None), (None, 1), (99, 1)]],
)
def test_handles_edge_case_rows_and_empty_input(spark, odd_docs, no_docs, labels):
    score_col = toxicity_score(
        fit_toxicity(odd_docs, frame(spark, LABELS_SCHEMA, labels), steps=3)
    )
    scores = odd_docs.select("doc_id", score_col).collect()
    assert (
        len(scores) == 10
        and all(0 <= score <= 1 for _, score in scores)
        and dict(scores)[1] == dict(scores)[2]
    )
    assert no_docs.select(score_col).isEmpty()
