from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from blotter.llm import sharding
from blotter.llm.sharding import assign_shards, feistel_permute, write_shards
from tests.llm.corpus import documents
from tests.support import to_multiset


def places(spark, n_rows, seed):
    return [
        position
        for (position,) in spark.range(n_rows)
        .select(feistel_permute(F.col("id"), n_rows, seed))
        .collect()
    ]


@pytest.mark.parametrize("n_rows", [1, 2, 5, 16, 17, 1025])
@pytest.mark.parametrize("short_walk", [0, 8])
def test_feistel_permute_is_bijective(spark, monkeypatch, n_rows, short_walk):
    monkeypatch.setattr(sharding, "_SHORT_WALK", short_walk)
    assert sorted(places(spark, n_rows, seed=3)) == list(range(n_rows))


def test_permutation_randomizes_order_and_depends_on_seed(spark):
    first, second = (places(spark, 4000, seed) for seed in (0, 1))
    assert 1900 < sum(left < right for left, right in zip(first, first[1:])) < 2100
    assert 900 < sum(position < 2000 for position in first[:2000]) < 1100
    assert sum(left == right for left, right in zip(first, second)) < 10


def test_indices_beyond_32_bits_do_not_collide(spark):
    n_rows = 10**12 + 7
    positions = (
        spark.range(n_rows - 1000, n_rows)
        .select(feistel_permute(F.col("id"), n_rows, 0))
        .collect()
    )
    assert len(set(positions)) == 1000 and all(
        0 <= position < n_rows for (position,) in positions
    )


def test_shards_are_balanced_contiguous_and_independent_of_partitioning(
    large, tmp_path
):
    docs = documents(large, map(str, range(103)))
    sharded = assign_shards(docs, 5)
    assert to_multiset(sharded.select("shard", "slot")) == to_multiset(
        (position % 5, position // 5) for position in range(103)
    )
    assert to_multiset(sharded) == to_multiset(
        assign_shards(docs.orderBy(F.desc("text")).coalesce(1), 5)
    )

    write_shards(sharded, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=2").glob("*.parquet"))
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(21))


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    sharded = assign_shards(odd_docs, 3)
    assert to_multiset(sharded.select("shard", "slot")) == to_multiset(
        (position % 3, position // 3) for position in range(10)
    )
    assert to_multiset(sharded.drop("shard", "slot")) == to_multiset(
        odd_docs.drop("shard")
    )
    assert to_multiset(sharded) == to_multiset(
        assign_shards(odd_docs.repartition(5), 3)
    )
    assert assign_shards(no_docs, 3).isEmpty()
