from __future__ import annotations

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from blotter.llm import mixing
from blotter.llm.mixing import apply_mix, assign_cyclic_weights, plan_mix
from tests.llm.corpus import DOCUMENTS_SCHEMA
from tests.support import to_multiset, frame

WEIGHTS_SCHEMA = "source string, weight double"


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    balancing_vars = np.column_stack(
        [np.sort(rng.lognormal(5, 1, 200).round())[::-1], np.ones(200)]
    )
    balancing_vars[100:140, 0] = balancing_vars[100, 0]
    trials = np.full((400, 200), 0.3)
    for inclusion_probs in trials:
        mixing.run_flight_in_triples(inclusion_probs, balancing_vars, rng)
        mixing.run_flight_largest_first(inclusion_probs, balancing_vars, rng)
    assert np.allclose(trials @ balancing_vars, 0.3 * balancing_vars.sum(axis=0))
    assert ((trials % 1 > 0).sum(axis=1) <= mixing.LANDING_UNITS).all()
    assert np.abs(trials.mean(axis=0) - 0.3).max() < 0.09


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    sources_df = frame(
        spark,
        "source string",
        [(name,) for name in ("b", None, "😀", "Z", "\uffff", "b")],
    )
    assert to_multiset(
        assign_cyclic_weights(sources_df, (1.0, 2.0, 3.0))
    ) == to_multiset([("Z", 1), ("b", 2), ("\uffff", 3), ("😀", 1), (None, 2)])


def test_caps_source_targets_and_redistributes_excess(spark):
    sizes = {"tiny": 10, "small": 90, "large": 800, "unwanted": 100}
    docs = frame(
        spark,
        DOCUMENTS_SCHEMA,
        [(size, "w " * size, "en", source) for source, size in sizes.items()],
    )
    plan = plan_mix(
        docs,
        frame(spark, WEIGHTS_SCHEMA, [("tiny", 2.0), ("small", 1.0), ("large", 1.0)]),
    )
    assert to_multiset(plan.select("source", "target")) == to_multiset(
        [("tiny", 30), ("small", 270), ("large", 700), ("unwanted", 0)]
    )


def test_balances_word_and_document_counts_for_multi_block_source(large, monkeypatch):
    monkeypatch.setattr(mixing, "UNITS_PER_BLOCK", 300)
    rng = Random(3)
    rows = [
        (doc_id, "w " * int(rng.lognormvariate(3, 1)), "en", rng.choice("aaaabc"))
        for doc_id in range(4000)
    ]
    docs = frame(large, DOCUMENTS_SCHEMA, rows)
    weights_df = frame(large, WEIGHTS_SCHEMA, [("a", 1.0), ("b", 1.0), ("c", 0.5)])
    plan = plan_mix(docs, weights_df)
    totals_df = plan.groupBy("source_size", "target").agg(
        F.sum("taken"), F.sum("copies"), F.count("*"), F.collect_set("copies")
    )
    for size, target, n_words, n_copies, n_docs, copy_counts in totals_df.collect():
        assert n_words == pytest.approx(target, abs=10) and n_copies == pytest.approx(
            n_docs * target / size, abs=3
        )
        assert sorted(copy_counts) == [target // size, target // size + 1]
    assert to_multiset(plan) == to_multiset(plan_mix(docs.repartition(5), weights_df))
    assert to_multiset(apply_mix(docs, plan).groupBy("doc_id").count()) == to_multiset(
        plan.filter("copies > 0").select("doc_id", "copies")
    )


def test_edge_cases(odd_docs, no_docs):
    plan = plan_mix(odd_docs, assign_cyclic_weights(odd_docs, (1.0,)))
    assert to_multiset(plan.select("doc_id", "size")) == to_multiset(
        zip([1, 2, 3, 4, 5, 6, 6, 7, 7, None], [0, 0, 0, 150_000, 1, 3, 3, 2, 2, 3])
    )
    is_small_source = "source IS DISTINCT FROM 'books'"
    assert to_multiset(apply_mix(odd_docs, plan).filter(is_small_source)) == {
        row: 3 * n for row, n in to_multiset(odd_docs.filter(is_small_source)).items()
    }
    assert apply_mix(
        no_docs, plan_mix(no_docs, assign_cyclic_weights(no_docs, (1.0,)))
    ).isEmpty()
