"""Score texts for toxicity with a convolutional classifier and reject them using per-language thresholds."""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm import text_cnn
from blotter.llm.frames import lean_steps, text_or_empty, unpack_struct
from blotter.llm.memory import releases_memory
from blotter.llm.text_cnn import TextCnn
from blotter.operators.joins import lookup
from blotter.sources.scratch import materialize

DEFAULT_THRESHOLD = 0.3
THRESHOLD_STEPS = 100


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_texts: int = 12_000,
    max_bytes: int = 40_000_000,
    steps: int = 400,
) -> TextCnn:
    """Train a classifier on `labels` (doc_id, toxic), using only the full text of `docs` (doc_id, text) as input.

    Training runs in a single task on the output of `sample_training_docs`, bounded by `max_texts` and `max_bytes`.
    Only the weights are collected to the driver, and task retries produce the same weights. If either class is
    missing, all texts get the same score.
    """

    @releases_memory
    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        training_batch = pa.concat_batches(list(batches))
        model = text_cnn.train(
            training_batch["text"], training_batch["toxic"].to_numpy(), steps
        )
        yield pa.record_batch({"weights": [pickle.dumps(vars(model))]})

    sample = (
        sample_training_docs(docs, labels, max_texts, max_bytes)
        .coalesce(1)
        .sortWithinPartitions("doc_id")
    )
    with lean_steps(docs.sparkSession):
        model_rows = sample.mapInArrow(fit_partition, "weights binary").collect()
    if not model_rows:
        return text_cnn.train(pa.array([], pa.string()), np.zeros(0, int), steps)
    return TextCnn(**pickle.loads(model_rows[0].weights))


def sample_training_docs(
    docs: DataFrame, labels: DataFrame, max_texts: int, max_bytes: int
) -> DataFrame:
    """Sample up to `max_texts` labelled documents in hash order, with at most `max_bytes` of text in total.

    Returns doc_id, toxic and the untruncated text. Labels that are not 0 or 1, or have no document, are ignored.
    """
    sampled_labels = (
        _deduplicate_labels(labels)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_texts)
    )
    examples = docs.select("doc_id", _to_valid_utf8("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    examples = materialize(
        examples.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    )
    sizes = examples.select("doc_id", F.octet_length("text").alias("size"))
    cumulative_bytes = F.sum("size").over(
        Window.partitionBy(F.lit(0)).orderBy(F.xxhash64("doc_id"), "doc_id")
    )
    within_budget = (
        sizes.filter(F.col("size") <= max_bytes)
        .withColumn("so_far", cumulative_bytes)
        .filter(F.col("so_far") <= max_bytes)
    )
    return examples.join(F.broadcast(within_budget), "doc_id", "semi")


def toxicity_score(model: TextCnn, text_col: str = "text") -> Column:
    """Return a toxicity score from 0 to 1 for the full, untruncated text. Null is scored as an empty string."""

    @F.arrow_udf("double")
    @releases_memory
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        row_table = model.row_table()
        return (pa.array(model.probabilities(texts, row_table)) for texts in batches)

    return score(_to_valid_utf8(text_col))


def calibrate_thresholds(
    scored: DataFrame, labels: DataFrame, min_examples: int = 20
) -> DataFrame:
    """Find the `threshold` per `lang` that misclassifies the fewest labelled rows of `scored` (doc_id, lang, score).

    Ties go to the threshold closest to the default. Languages with fewer than `min_examples` of either
    class are omitted. A null `lang` forms its own group.
    """
    examples = lookup(
        scored.select("doc_id", "lang", "score"),
        _deduplicate_labels(labels),
        "doc_id",
        "inner",
    )
    histogram = examples.groupBy(
        "lang", "toxic", _score_bin("score").alias("step")
    ).count()
    is_toxic = F.col("toxic") == 1
    count = F.col("count")
    threshold = F.col("cut") / THRESHOLD_STEPS
    return (
        histogram.withColumn(
            "cut", F.explode(F.sequence(F.lit(1), F.lit(THRESHOLD_STEPS - 1)))
        )
        .groupBy("lang", "cut")
        .agg(
            F.sum(
                F.when(is_toxic != (F.col("step") >= F.col("cut")), count).otherwise(0)
            ).alias("mistakes"),
            F.least(
                *(
                    F.sum(F.when(in_class, count).otherwise(0))
                    for in_class in (is_toxic, ~is_toxic)
                )
            ).alias("rarer"),
        )
        .filter(F.col("rarer") >= min_examples)
        .groupBy("lang")
        .agg(
            F.min_by(
                threshold,
                F.struct("mistakes", F.abs(threshold - DEFAULT_THRESHOLD), "cut"),
            ).alias("threshold")
        )
    )


def apply_thresholds(scored: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add or replace `threshold` (per language, falling back to the default) and `rejected` (score >= threshold)."""
    join_key = F.struct("lang").alias("language")
    joined = lookup(
        scored.select(join_key, F.struct("*").alias("row")),
        materialize(thresholds.select(join_key, "threshold")),
        "language",
    )
    threshold = F.coalesce("threshold", F.lit(DEFAULT_THRESHOLD))
    return unpack_struct(
        joined, "row", threshold=threshold, rejected=F.col("row.score") >= threshold
    )


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    """Return one valid label per doc_id, resolving conflicts as toxic."""
    valid_labels = labels.filter(
        F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()
    )
    return valid_labels.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))


def _to_valid_utf8(text_col: str) -> Column:
    return F.make_valid_utf8(text_or_empty(text_col)).alias(text_col)


def _score_bin(score_col: str) -> Column:
    return F.floor(F.col(score_col) * THRESHOLD_STEPS)
