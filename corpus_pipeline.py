"""Corpus preprocessing pipeline: toxicity filtering, exact and near deduplication, source mixing, and tokenization.

Each stage takes the session, the previous stage's output, and the data directory. Its result is materialized to
shared storage, so no stage is recomputed and losing an executor only reruns its in-flight tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.bpe import Vocabulary, decode, encode
from blotter.llm.exact_dedup import drop_exact_duplicates
from blotter.llm.frames import lean_steps, read_corpus, unpack_struct
from blotter.llm.jaccard_join import drop_near_duplicates
from blotter.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix
from blotter.llm.queries import SOURCE_WEIGHTS, VOCABULARY_FILE, read_training_labels
from blotter.llm.toxicity import (
    calibrate_thresholds,
    fit_toxicity,
    toxicity_score,
    apply_thresholds,
)
from blotter.sources.scratch import materialize

# The last stage shares executor memory with idle Python workers from all earlier stages.
BLOCK_BYTES = 1 << 24


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows below their language's toxicity threshold, using a model trained on the labelled documents in `sf_dir`.

    Rows are scored independently, null text is treated as empty, and all input columns are preserved.
    """
    labels_df = read_training_labels(spark, sf_dir)
    score = toxicity_score(fit_toxicity(read_corpus(spark, sf_dir), labels_df))
    with lean_steps(spark):
        scored_df = materialize(
            docs.select(
                "doc_id", "lang", score.alias("score"), F.struct("*").alias("document")
            )
        )
    return unpack_struct(
        apply_thresholds(scored_df, calibrate_thresholds(scored_df, labels_df)).filter(
            "NOT rejected"
        ),
        "document",
    )


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the full row with the largest doc_id. Null and empty texts are treated as equal."""
    return drop_exact_duplicates(docs, keep="largest")


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the full row with the smallest doc_id per near-duplicate cluster. Rows with no words or no ID are kept."""
    return drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to three times so that every source, including null, reaches its target share of words."""
    return apply_mix(docs, plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)))


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add token_ids and n_tokens to every row, including duplicates, and replace text with the decoded tokens.

    Null text becomes an empty string.
    """
    vocabulary = Vocabulary(VOCABULARY_FILE)
    encoded_df = encode(docs, vocabulary, BLOCK_BYTES).drop("id_bytes")
    token_columns = {
        "token_ids": encoded_df.ids,
        "n_tokens": F.size(encoded_df.ids).cast("bigint"),
    }
    return decode(encoded_df.withColumns(token_columns), vocabulary)


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("jaccard_join", without_near_copies),
    ("source_mix", mixed),
    ("bpe", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents in `sf_dir`."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
