"""Queries that run each corpus operator with its production settings on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.bpe import Vocabulary, decode, encode
from blotter.llm.exact_dedup import mark_exact_duplicates
from blotter.llm.extraction import extract_main_text, fit_extractor
from blotter.llm.frames import read_corpus, text_or_empty
from blotter.llm.jaccard_join import jaccard_join
from blotter.llm.licenses import scan_licenses
from blotter.llm.mixing import assign_cyclic_weights, plan_mix
from blotter.llm.neighbours import find_nearest_neighbours
from blotter.llm.sharding import assign_shards
from blotter.llm.toxicity import (
    DEFAULT_THRESHOLD,
    calibrate_thresholds,
    fit_toxicity,
    toxicity_score,
    apply_thresholds,
)
from blotter.sources.scratch import materialize

SOURCE_WEIGHTS = (1.0, 2.0, 3.0)
N_SHARDS = 40
VOCABULARY_FILE = "byte_bpe_50k.json"


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licence notices in each document and report the most restrictive one."""
    return scan_licenses(read_corpus(spark, data_dir).select("doc_id", "text")).drop(
        "text"
    )


def is_held_out() -> Column:
    """Flag a deterministic 25% holdout split, whose labels are excluded from training and reserved for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus(spark, data_dir, "labels").filter(~is_held_out())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and classify it using both the default and the per-language threshold."""
    docs = read_corpus(spark, data_dir)
    labels = read_training_labels(spark, data_dir)
    score = toxicity_score(fit_toxicity(docs, labels))
    scored = materialize(docs.select("doc_id", "lang", score.alias("score")))
    predicted = (F.col("score") >= DEFAULT_THRESHOLD).cast("int")
    predictions = scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "lang",
    )
    return apply_thresholds(predictions, calibrate_thresholds(scored, labels))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each vector whose id is divisible by 20."""
    vectors = read_corpus(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter("vec_id % 20 = 0"), k=20
    ).neighbours


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = extract_main_text(read_corpus(spark, data_dir, "pages"), fit_extractor())
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a data mix the size of the corpus, assigning the source weights 1, 2 and 3 round-robin."""
    docs = read_corpus(spark, data_dir)
    return plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 40 shards whose row counts differ by at most one."""
    text_bytes = text_or_empty("text").cast("binary")
    records = read_corpus(spark, data_dir).select(
        "doc_id",
        (F.length(text_bytes).cast("bigint") + 16).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    return assign_shards(records, N_SHARDS).withColumn(
        "grown_shard", F.lit(None).cast("int")
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates by text and mark the largest doc_id in each group as the one to keep."""
    return mark_exact_duplicates(read_corpus(spark, data_dir), keep="largest")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents connected by a Jaccard similarity of at least 0.8 on five-word shingles."""
    return jaccard_join(read_corpus(spark, data_dir)).classes


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and return checksums of its token ids and of the decoded text."""
    vocabulary = Vocabulary(VOCABULARY_FILE)
    encoded = encode(read_corpus(spark, data_dir).select("doc_id", "text"), vocabulary)
    encoded = encoded.withColumns(
        {
            "n_tokens": F.size("ids").cast("bigint"),
            "ids_sha256": F.sha2("id_bytes", 256),
        }
    )
    return (
        decode(encoded.drop("id_bytes"), vocabulary)
        .withColumn("decoded_sha256", F.sha2("text", 256))
        .drop("text")
    )


QUERIES = (
    page_texts,
    license_notices,
    toxicity_scores,
    exact_copies,
    near_copies,
    embedding_neighbours,
    source_mix,
    token_round_trip,
    shuffled_shards,
)
