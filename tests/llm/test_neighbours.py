from __future__ import annotations

import math

import numpy as np
import pytest

from blotter.llm import neighbours
from blotter.llm.cross_polytope import CrossPolytopeLsh, hadamard_transform
from blotter.llm.frames import read_corpus
from blotter.llm.neighbours import find_nearest_neighbours
from blotter.llm.queries import embedding_neighbours
from tests.llm.corpus import with_conflicting_columns
from tests.support import to_multiset, sample_dir

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def compute_recall(results, embeddings, k):
    """Return recall@k using every 20th row as a query, and assert that scores and ordering are exact."""
    results, n_hits = results.sort("query_id", "rank").collect(), 0
    for query_id in range(0, len(embeddings), 20):
        scores = np.cumsum(embeddings * embeddings[query_id], axis=1)[:, -1]
        exact_ranking = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ]
        query_results = [row for row in results if row.query_id == query_id]
        ids = [row.vec_id for row in query_results]
        assert [(row.rank, row.score) for row in query_results] == list(
            enumerate(scores[ids], 1)
        ) and len(query_results) == k
        assert ids == sorted(ids, key=exact_ranking.index)
        n_hits += len(set(ids) & set(exact_ranking[:k]))
    return n_hits / len(results)


def test_fast_transform_matches_hadamard_matrix():
    h2 = np.array([[1.0, 1.0], [1.0, -1.0]])
    assert np.allclose(
        hadamard_transform(np.eye(8)), np.kron(h2, np.kron(h2, h2)) / 8**0.5
    )


def test_multiprobe_starts_at_query_bucket_and_covers_all_buckets():
    lsh = CrossPolytopeLsh(10, 2, 7, seed=0)
    vectors = np.random.default_rng(0).normal(size=(50, 10))
    probes = lsh.probes(vectors, 128)
    assert (probes[:, :, :1] == lsh.probes(4 * vectors, 1)).all()
    assert (np.sort(probes.reshape(50, -1)) == np.arange(256)).all()


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_recall_on_sample_embeddings(spark, scale):
    rows = read_corpus(spark, sample_dir(scale), "embeddings").sort("vec_id").collect()
    assert (
        compute_recall(
            embedding_neighbours(spark, sample_dir(scale)),
            np.array([row.embedding for row in rows]),
            20,
        )
        > 0.94
    )


def test_clustered_unnormalized_vectors_need_few_probes_when_skewed_buckets_are_split(
    large, monkeypatch
):
    monkeypatch.setattr(neighbours, "CELL_SIDE", 32)
    rng = np.random.default_rng(1)
    embeddings = rng.normal(size=(30, 24))[rng.integers(30, size=2400)] + rng.normal(
        0, 0.2, (2400, 24)
    )
    embeddings *= rng.uniform(0.8, 1.2, (2400, 1))
    embeddings[:800] = embeddings[0] + rng.normal(0, 0.01, (800, 24))
    embeddings[800:1000] = embeddings[800]
    vectors_df = large.createDataFrame(enumerate(embeddings.tolist()), VECTORS_SCHEMA)
    result = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 20 = 0"), 10, tuning_queries=40
    )
    assert (
        result.n_probes <= 2
        and compute_recall(result.neighbours, embeddings, 10) > 0.93
    )


def test_edge_cases(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (1, [2.0]),
        (2, [2.0, 5.0]),
        (2, [2.0, 5.0]),
        (3, [-1.0, 1.0]),
        (None, [9.0, 9.0]),
    ]
    vectors_df = with_conflicting_columns(
        spark.createDataFrame([*rows, *enumerate(invalid_vectors, 4)], VECTORS_SCHEMA)
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0 OR vec_id > 3"), 20
    ).neighbours
    assert to_multiset(neighbours_df) == to_multiset(
        [(0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, 3, -1.0)]
    )
    assert find_nearest_neighbours(
        vectors_df.limit(0), vectors_df, 20
    ).neighbours.isEmpty()
    assert find_nearest_neighbours(
        vectors_df, vectors_df.limit(0), 20
    ).neighbours.isEmpty()


def test_returns_k_neighbours_when_probes_find_too_few_candidates(spark):
    embeddings = np.random.default_rng(2).normal(size=(21, 8))
    vectors_df = spark.createDataFrame(enumerate(embeddings.tolist()), VECTORS_SCHEMA)
    assert (
        compute_recall(
            find_nearest_neighbours(
                vectors_df, vectors_df.filter("vec_id % 20 = 0"), 20, recall=0.5
            ).neighbours,
            embeddings,
            20,
        )
        == 1
    )
