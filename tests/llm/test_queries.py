"""Tests for the CLI and for behavior shared across queries."""

from __future__ import annotations

import pytest
from pyspark import TaskContext

from blotter.llm import queries
from blotter.llm.__main__ import main
from blotter.llm.frames import read_corpus
from tests.support import to_multiset, sample_dir


def test_cli_runs_query_by_name(spark, tmp_path):
    main(["shuffled_shards", sample_dir("sf0.001"), f"{tmp_path}/shards"])
    assert to_multiset(spark.read.parquet(f"{tmp_path}/shards").select("shard")) == {
        (shard,): 5 for shard in range(40)
    }


@pytest.mark.parametrize(
    "query",
    [
        queries.exact_copies,
        queries.shuffled_shards,
        queries.source_mix,
        queries.near_copies,
    ],
)
def test_task_retries_do_not_change_results(spark, monkeypatch, query):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    docs = read_corpus(spark, sample_dir("sf0.001"))
    expected = to_multiset(query(spark, sample_dir("sf0.001")))
    monkeypatch.setattr(
        queries,
        "read_corpus",
        lambda *_: docs.mapInArrow(fail_first_attempt, docs.schema),
    )
    assert to_multiset(query(spark, sample_dir("sf0.001"))) == expected
