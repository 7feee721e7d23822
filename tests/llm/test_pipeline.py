from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from blotter.llm.bpe import Vocabulary, decode
from blotter.llm.frames import read_corpus
from blotter.llm.queries import VOCABULARY_FILE
from blotter.sources.scratch import materialize
from corpus_pipeline import STAGES, run
from tests.llm.test_jaccard_join import brute_force_clusters
from tests.support import to_multiset, sample_dir


def test_each_stage_processes_previous_stage_output(spark):
    data_dir = sample_dir("sf0.01")
    stage_dfs = [read_corpus(spark, data_dir)]
    for _, stage in STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir)))
    docs, filtered, exact_deduped, near_deduped, mixed, tokenized = stage_dfs
    assert all(df.dtypes == docs.dtypes for df in stage_dfs[:-1])

    labels = read_corpus(spark, data_dir, "labels")
    before, after = (
        to_multiset(labels.join(df, "doc_id").select("toxic"))
        for df in (docs, filtered)
    )
    assert after[1,] < 0.2 * before[1,] and after[0,] > 0.98 * before[0,]
    assert to_multiset(exact_deduped.select("text", "doc_id")) == to_multiset(
        filtered.groupBy("text").agg(F.max("doc_id"))
    )
    rows = exact_deduped.sort("doc_id").collect()
    assert to_multiset(near_deduped) == to_multiset(
        rows[index]
        for index, _, cluster_id in brute_force_clusters([row.text for row in rows])
        if index == cluster_id
    )
    assert (
        set(to_multiset(mixed)) < set(to_multiset(near_deduped))
        and 1 < max(to_multiset(mixed).values()) <= 3
    )
    decoded = decode(
        tokenized.withColumnRenamed("token_ids", "ids"), Vocabulary(VOCABULARY_FILE)
    )
    assert (
        to_multiset(decoded.select(docs.columns))
        == to_multiset(tokenized.select(docs.columns))
        == to_multiset(mixed)
    )
    assert to_multiset(run(spark, data_dir).drop("token_ids")) == to_multiset(
        tokenized.drop("token_ids")
    )


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_handles_edge_case_rows_and_empty_input(spark, odd_docs, no_docs, name, stage):
    result = stage(spark, odd_docs, sample_dir("sf0.001"))
    if name == "bpe":
        assert to_multiset(result.select("doc_id")) == to_multiset(
            odd_docs.select("doc_id")
        )
    else:
        assert (
            result.dtypes == odd_docs.dtypes
            and set(to_multiset(result)) <= set(to_multiset(odd_docs))
            and result.count() >= 8
        )
    assert stage(spark, no_docs, sample_dir("sf0.001")).isEmpty()
