"""Approximate nearest neighbour search by inner product, using multi-probe cross-polytope LSH with exact reranking.

Vectors are hashed to one bucket per table and cogrouped with the queries that probe that bucket. Each group
is scored by matrix multiplication, so candidate pairs are never materialized as rows. A first pass over each
query's primary buckets gives a lower bound on its top-k scores, which prunes most matches in the other buckets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.cross_polytope import CrossPolytopeLsh
from blotter.llm.words import enumerate_runs
from blotter.operators.joins import lookup
from blotter.sources.scratch import materialize

ROWS_PER_BUCKET = 256
MIN_BITS = 5
# Skewed buckets are salted into cells of about this many vectors by this many queries.
CELL_SIDE = 1024

_SCORES_PER_BATCH = 1 << 20
_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class SearchResult:
    """`neighbours` has query_id, rank (1-based), vec_id and score; `recall` is measured on the tuning sample."""

    neighbours: DataFrame
    n_probes: int
    recall: float


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float = 0.96,
    n_tables: int = 6,
    tuning_queries: int = 200,
    seed: int = 0,
) -> SearchResult:
    """Find the top `k` vectors by inner product for each query, excluding its own id. Ties go to the smaller id.

    Both inputs need vec_id and embedding; other columns are ignored. The probe count is the smallest
    that achieves the target `recall` against brute force on a sample of `tuning_queries` queries.
    Rows with a null id, and vectors that are null, zero or have a null or non-finite component, are
    dropped. Shorter vectors are zero-padded. For duplicate ids, the lexicographically greatest vector is kept.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be positive and the recall above 0, at most 1")
    # Identical vectors tie on score, so only their k + 1 smallest ids can ever be returned.
    duplicate_rank = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    corpus = materialize(
        _clean_vectors(vectors)
        .withColumn("copy", duplicate_rank)
        .filter(F.col("copy") <= k + 1)
        .drop("copy")
    )
    queries = materialize(_clean_vectors(queries).withColumn("floor", F.lit(-math.inf)))
    dimensions = (
        corpus.union(queries.drop("floor")).agg(F.max(F.size("vector"))).first()[0] or 1
    )
    lsh = CrossPolytopeLsh(
        dimensions,
        n_tables,
        max(MIN_BITS, (corpus.count() // ROWS_PER_BUCKET).bit_length()),
        seed,
    )
    sample = queries.orderBy(F.xxhash64("id")).limit(tuning_queries).toArrow()
    n_probes, sample_recall = _tune_probe_count(lsh, corpus, sample, k, recall)

    corpus = materialize(corpus.withColumn("buckets", _probe_buckets(lsh, 1)))
    single_probe_queries = materialize(
        queries.withColumn("buckets", _probe_buckets(lsh, 1))
    )
    min_scores = _rank_top_k(
        _search_buckets(corpus, single_probe_queries, k, dimensions), k
    ).filter(F.col("rank") == k)
    min_scores = min_scores.select(F.col("query_id").alias("id"), "score")
    queries = queries.join(min_scores, "id", "left").select(
        "id", "vector", F.coalesce("score", "floor").alias("floor")
    )
    queries = materialize(queries.withColumn("buckets", _probe_buckets(lsh, n_probes)))
    neighbours = materialize(
        _rank_top_k(_search_buckets(corpus, queries, k, dimensions), k)
    )

    # Queries with fewer than k matches fall back to scanning every bucket of the first hash table.
    complete_ids = neighbours.filter(F.col("rank") == k).select("query_id")
    if not (
        fallback_queries := queries.join(complete_ids.toDF("id"), "id", "anti")
    ).isEmpty():
        fallback_queries = fallback_queries.withColumn(
            "buckets", F.sequence(F.lit(0), F.lit(lsh.n_buckets - 1).cast("bigint"))
        )
        neighbours = neighbours.join(complete_ids, "query_id", "semi").union(
            _rank_top_k(_search_buckets(corpus, fallback_queries, k, dimensions), k)
        )
    return SearchResult(neighbours, n_probes, sample_recall)


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        F.col("vec_id").cast("bigint").alias("id"), F.col("embedding").alias("vector")
    )
    is_finite = F.forall("vector", lambda x: F.abs(x) < math.inf)
    df = df.filter(
        F.col("id").isNotNull() & is_finite & F.exists("vector", lambda x: x != 0)
    )
    return df.groupBy("id").agg(F.max("vector").alias("vector"))


def _probe_buckets(lsh: CrossPolytopeLsh, n_probes: int) -> Column:
    @F.arrow_udf("array<bigint>")
    def compute_buckets(vectors: pa.Array) -> pa.Array:
        matrix = _to_matrix(vectors, lsh.dimensions)
        batch_size = max(1, 2048 // n_probes)
        probes = np.concatenate(
            [
                lsh.probes(matrix[i : i + batch_size], n_probes)
                for i in range(0, len(matrix), batch_size)
            ]
        )
        return pa.FixedSizeListArray.from_arrays(probes.ravel(), probes[0].size).cast(
            pa.list_(pa.int64())
        )

    return compute_buckets("vector")


def _tune_probe_count(
    lsh: CrossPolytopeLsh, corpus: DataFrame, sample: pa.Table, k: int, recall: float
) -> tuple[int, float]:
    """Return the probes per table needed on the sample and the recall achieved. Ground truth takes one corpus scan."""

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _find_best_matches(
                pa.table(batch), sample, k, lsh.dimensions
            ).to_batches()

    ground_truth = _rank_top_k(corpus.mapInArrow(brute_force_search, _MATCH_SCHEMA), k)
    ground_truth = (
        corpus.join(F.broadcast(ground_truth), F.col("id") == F.col("vec_id"))
        .select("query_id", "vector")
        .toArrow()
    )
    if not len(ground_truth):
        return 1, 1.0
    neighbour_buckets = lsh.probes(
        _to_matrix(ground_truth["vector"], lsh.dimensions), 1
    )
    query_matrix = _to_matrix(sample["vector"], lsh.dimensions)
    query_ids = ground_truth["query_id"].to_numpy()
    probes_needed = np.full(len(ground_truth), math.inf)
    max_probes = 1
    while np.isfinite(probes_needed).mean() < recall:
        max_probes = min(4 * max_probes, lsh.n_buckets)
        for query_id, vector in zip(sample["id"].to_numpy(), query_matrix):
            hits = (
                lsh.probes(vector[None], max_probes)
                == neighbour_buckets[query_ids == query_id]
            ).any(axis=1)
            probes_needed[query_ids == query_id] = np.where(
                hits.any(axis=1), hits.argmax(axis=1) + 1, math.inf
            )
    n_probes = int(np.quantile(probes_needed, recall, method="inverted_cdf"))
    return n_probes, float((probes_needed <= n_probes).mean())


def _search_buckets(
    corpus: DataFrame, queries: DataFrame, k: int, dimensions: int
) -> DataFrame:
    """Return each query's best matches in every bucket it probes, salting skewed buckets."""

    def search_cell(cell_corpus: pa.Table, cell_queries: pa.Table) -> pa.Table:
        return _find_best_matches(cell_corpus, cell_queries, k, dimensions)

    sides = {"n_down": corpus, "n_across": queries}
    sides = {
        name: df.withColumn("bucket", F.explode("buckets")).drop("buckets")
        for name, df in sides.items()
    }
    corpus_splits, query_splits = (
        df.groupBy("bucket").agg(F.ceil(F.count("*") / CELL_SIDE).alias(name))
        for name, df in sides.items()
    )
    skewed_buckets = materialize(
        corpus_splits.join(query_splits, "bucket", "full").filter(
            "n_down > 1 OR n_across > 1"
        )
    )

    def salt_and_replicate(salt_col: str, replica_col: str) -> DataFrame:
        df = lookup(sides[f"n_{salt_col}"], skewed_buckets, "bucket").fillna(
            1, list(sides)
        )
        df = df.withColumn(salt_col, F.pmod(F.hash("id"), f"n_{salt_col}"))
        return df.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.col(f"n_{replica_col}") - 1))
        ).drop(*sides)

    cell_keys = ["bucket", "down", "across"]
    cogrouped = (
        salt_and_replicate("down", "across")
        .groupBy(cell_keys)
        .cogroup(salt_and_replicate("across", "down").groupBy(cell_keys))
    )
    return cogrouped.applyInArrow(search_cell, _MATCH_SCHEMA)


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    score_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = matches.select(
        "query_id", F.dense_rank().over(score_window).alias("rank"), "vec_id", "score"
    )
    return ranked.filter(F.col("rank") <= k).distinct()


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    values = pc.list_flatten(vectors).to_numpy().astype(float)
    if len(values) == len(vectors) * dimensions:
        return values.reshape(-1, dimensions)
    matrix = np.zeros((len(vectors), dimensions))
    matrix[enumerate_runs(pc.list_value_length(vectors).to_numpy())] = values
    return matrix


def _find_best_matches(
    corpus: pa.Table, queries: pa.Table, k: int, dimensions: int
) -> pa.Table:
    """Return each query's top k matches among those that reach its minimum score (`floor`).

    Matrix multiplication only selects candidates, because its rounding depends on the matrix layout. Scores are
    then recomputed in component order, so a pair scores the same in every bucket and identical vectors tie.
    """
    corpus_matrix, query_matrix = (
        _to_matrix(table["vector"], dimensions) for table in (corpus, queries)
    )
    vec_ids = corpus["id"].to_numpy()
    query_ids = queries["id"].to_numpy()
    min_scores = queries["floor"].to_numpy()
    tolerance = (
        1e-15
        * dimensions
        * np.abs(corpus_matrix).max(initial=0)
        * np.abs(query_matrix).sum(axis=1)
    )
    matches = [(vec_ids[:0], vec_ids[:0], min_scores[:0])]
    batch_size = max(1, _SCORES_PER_BATCH // max(1, len(vec_ids)))
    for start in range(0, len(query_matrix), batch_size):
        approx_scores = query_matrix[start : start + batch_size] @ corpus_matrix.T
        cutoffs = min_scores[start : start + batch_size]
        if len(vec_ids) > k:
            cutoffs = np.fmax(cutoffs, np.partition(approx_scores, -k - 1)[:, -k - 1])
        query_idx, vec_idx = np.nonzero(
            ~(
                approx_scores
                < (cutoffs - tolerance[start : start + batch_size])[:, None]
            )
        )
        query_idx += start
        scores = sum(
            left[query_idx] * right[vec_idx]
            for left, right in zip(query_matrix.T, corpus_matrix.T)
        )
        order = np.lexsort((vec_ids[vec_idx], -scores, query_idx))
        order = order[(vec_ids[vec_idx] != query_ids[query_idx])[order]]
        order = order[enumerate_runs(np.bincount(query_idx[order]))[1] < k]
        matches.append(
            (query_ids[query_idx[order]], vec_ids[vec_idx[order]], scores[order])
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*matches)],
        ["query_id", "vec_id", "score"],
    )
