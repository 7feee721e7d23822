"""Test the generic operators against plain Python references, using query plans for large tables."""

from __future__ import annotations

import statistics
from datetime import datetime, timedelta
from itertools import accumulate, groupby, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from blotter.operators import components
from blotter.operators.constraints import (
    ConstraintViolation,
    find_key_violations,
    find_orphans,
    validate,
)
from blotter.operators.dedupe import deduplicate_by_key
from blotter.operators.dimensions import build_bridge_table, extract_dimensions
from blotter.operators.joins import lookup
from blotter.operators.keys import assign_rank_keys, stable_keys
from blotter.operators.merge import get_rows_to_insert, upsert
from blotter.operators.ordering import (
    with_row_number,
    weighted_median,
    with_exclusive_running_total,
)
from blotter.operators.periods import build_validity_periods
from blotter.operators.sessions import sessionize
from blotter.schema import AREA, CRIME, LINK, REPORT, STATUS
from tests.support import to_multiset, configured, frame

PAIRS_SCHEMA = "id bigint, name string"


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_join_matches_plain_join(large, how):
    rng = Random(1)
    df = frame(
        large,
        "id int, n int",
        [(rng.choice([7, None, rng.randrange(50)]), n % 3) for n in range(600)],
    )
    lookup_df = frame(
        large,
        PAIRS_SCHEMA,
        [
            (7, "again"),
            (None, "null"),
            *((key, f"name {key}") for key in range(1, 50, 2)),
        ],
    )
    assert to_multiset(lookup(df.repartition(5), lookup_df, "id", how)) == to_multiset(
        df.join(lookup_df, "id", how)
    )


@pytest.mark.parametrize(
    ("detail", "n_partitions"),
    [("'the same'", 16), ("id", 1)],
    ids=["copies", "one file"],
)
def test_salting_distributes_hot_key_across_partitions(large, detail, n_partitions):
    range_df = large.range(0, 48_000, numPartitions=n_partitions)
    skewed_df = range_df.selectExpr(
        "if(id % 2 = 0, -1, id) AS id", f"{detail} AS detail"
    )
    joined_df = lookup(
        skewed_df, large.range(-1, 48_000).selectExpr("id", "id * 2 AS twice"), "id"
    )
    partition_counts_df = (
        joined_df.selectExpr("spark_partition_id() AS task", "twice")
        .groupBy("task")
        .count()
    )
    partition_sizes = [n_rows for _, n_rows in partition_counts_df.collect()]
    assert sum(partition_sizes) == 48_000
    assert max(partition_sizes) < 48_000 / 3


def test_deduplicate_by_key_keeps_whole_row_regardless_of_input_order(large):
    rows = [
        (1, "b", None),
        (1, "a", 9),
        (1, "b", None),
        (None, "x", 1),
        (None, "y", 0),
        (2, None, None),
    ]
    for input_rows in (rows, rows[::-1]):
        df = frame(large, "id bigint, name string, age int", input_rows)
        assert to_multiset(deduplicate_by_key(df, ["id"], count_as="n")) == to_multiset(
            [(1, "b", None, 3), (None, "y", 0, 2), (2, None, None, 1)]
        )
        assert to_multiset(
            deduplicate_by_key(df, ["id"], "age").select("id", "name")
        ) == to_multiset([(1, "a"), (None, "x"), (2, None)])


def test_row_numbers_and_running_totals_span_partitions(large):
    rng = Random(2)
    rows = [(key, rng.randrange(9)) for key in rng.sample(range(-500, 500), 300)]
    df = frame(large, "id bigint, weight bigint", rows)
    sorted_rows = sorted(rows)
    assert to_multiset(with_row_number(df, ["id"], "place")) == to_multiset(
        (*row, row_number) for row_number, row in enumerate(sorted_rows, 1)
    )
    totals = accumulate((weight for _, weight in sorted_rows), initial=0)
    assert to_multiset(
        with_exclusive_running_total(df, ["id"], "weight", "n")
    ) == to_multiset((*row, n) for row, n in zip(sorted_rows, totals))


@pytest.mark.parametrize(
    "weights", [[1], [1, 1], [2, 1], [1, 5, 1, 1], [3, 1, 4], [1] * 40]
)
def test_weighted_median_is_exact(large, weights):
    rows = [(index**2 / 4, weight) for index, weight in enumerate(weights)]
    expected = statistics.median(value for value, weight in rows for _ in range(weight))
    assert (
        weighted_median(
            frame(large, "value double, weight bigint", rows), "value", "weight"
        )
        == expected
    )


def test_rank_keys_count_nulls_and_leave_gaps(large):
    names_df = frame(large, "name string", [("b",), ("a",), (None,), ("c",), ("a",)])
    assert to_multiset(assign_rank_keys(names_df, "name", "id")) == to_multiset(
        [(2, "a"), (4, "b"), (5, "c")]
    )


def test_stable_keys_preserve_existing_keys(large):
    existing_df = frame(
        large, PAIRS_SCHEMA, [(9, "m"), (4, "m"), (12, None), (2, "unused")]
    )
    names_df = frame(
        large, "name string", [("z",), ("m",), ("a",), ("a",), (None,), ("",)]
    )
    keyed_df = stable_keys(names_df, existing_df, "name", "id")
    assert to_multiset(keyed_df) == to_multiset(
        [("m", 4, False), ("", 13, True), ("a", 14, True), ("z", 15, True)]
    )
    rerun_df = stable_keys(
        names_df,
        existing_df.union(keyed_df.filter("is_new").select("id", "name")),
        "name",
        "id",
    )
    assert to_multiset(rerun_df) == to_multiset(
        keyed_df.selectExpr("name", "id", "false")
    )


def test_stable_keys_start_above_high_water_mark(spark):
    names_df = frame(spark, "name string", [("a",)])
    existing_df = frame(spark, PAIRS_SCHEMA, [(1, "m")])
    assert to_multiset(
        stable_keys(names_df, existing_df, "name", "id", highest=50)
    ) == to_multiset([("a", 51, True)])


def test_upsert_overwrites_with_null_deletes_nothing_and_is_idempotent(spark):
    staged_df = frame(spark, PAIRS_SCHEMA, [(1, None), (3, "new")])
    merged_df = upsert(
        frame(spark, PAIRS_SCHEMA, [(1, "old"), (2, "kept")]), staged_df, ["id"]
    )
    assert (
        to_multiset(merged_df)
        == to_multiset([(1, None), (2, "kept"), (3, "new")])
        == to_multiset(upsert(merged_df, staged_df, ["id"]))
    )


@pytest.mark.parametrize("staged", [[(1, "a"), (1, "a")], [(None, "a")]])
def test_upsert_rejects_null_and_duplicate_keys(spark, staged):
    with pytest.raises(ConstraintViolation):
        upsert(
            frame(spark, PAIRS_SCHEMA, []), frame(spark, PAIRS_SCHEMA, staged), ["id"]
        )


def test_insert_only_merge_matches_on_partial_or_full_key(spark):
    target_df = frame(spark, LINK, [(1, 10)])
    staged_df = frame(spark, LINK, [(1, 10), (1, 11), (2, 10), (2, 11)])
    assert to_multiset(
        get_rows_to_insert(target_df, staged_df, ["report_id_fk"])
    ) == to_multiset([(2, 10), (2, 11)])
    assert to_multiset(
        get_rows_to_insert(target_df, staged_df, LINK.key)
    ) == to_multiset([(1, 11), (2, 10), (2, 11)])


def test_conflicting_descriptions_are_resolved_or_rejected(spark):
    df = frame(spark, PAIRS_SCHEMA, [(1, "a"), (1, None), (2, None), (None, "x")])
    columns = {"list": ("id", "name")}
    assert to_multiset(extract_dimensions(df, columns)) == to_multiset(
        [("list", "1", "a"), ("list", "2", None)]
    )
    with pytest.raises(ConstraintViolation, match="'code': '1'"):
        extract_dimensions(df, columns, on_conflict="raise")


def test_bridge_table_drops_nulls_and_deduplicates_by_default(spark):
    df = frame(
        spark,
        "id bigint, a int, b int, c int",
        [(1, 5, 5, None), (None, 6, None, None)],
    )
    assert to_multiset(
        build_bridge_table(df, "id", "abc", ["id", "code"])
    ) == to_multiset([(1, 5)])
    assert to_multiset(
        build_bridge_table(df, "id", "abc", ["id", "code"], distinct=False)
    ) == to_multiset([(1, 5), (1, 5)])


def test_primary_and_foreign_key_checks_return_violations(spark):
    links_df = frame(spark, LINK, [(1, 10), (1, 10), (1, 11), (2, None)])
    assert to_multiset(find_key_violations(links_df, LINK.key)) == to_multiset(
        [(1, 10, 2), (2, None, 1)]
    )
    parents_df = frame(spark, "crime_id_fk bigint", [(10,)])
    assert to_multiset(
        find_orphans(links_df, parents_df, ["crime_id_fk"]).select(*LINK.key)
    ) == to_multiset([(1, 11)])


@pytest.mark.parametrize(
    ("table", "rows", "finding"),
    [
        (AREA, [(1, "a"), (1, "b")], "area has 1 repeated_keys"),
        (AREA, [(None, "a")], "area has 1 null_keys"),
        (STATUS, [("ABC", "a")], "status has 1 too_long_rows"),
        (REPORT, [{"report_id_pk": 1, "weapon_id_fk": 5}], "weapon has 1 missing_keys"),
        (LINK, [(1, None)], "crime_report has 1 null_keys"),
    ],
)
def test_validation_error_names_violated_constraint(spark, table, rows, finding):
    with pytest.raises(ConstraintViolation, match=finding):
        validate({table: frame(spark, table, rows)})


def test_validation_accepts_null_foreign_keys_and_existing_parents(spark):
    tables = {
        REPORT: frame(spark, REPORT, [{"report_id_pk": 1}]),
        LINK: frame(spark, LINK, [(1, 10), (1, 11)]),
    }
    existing_tables = {CRIME: frame(spark, CRIME, [(10, None), (11, None)])}
    assert validate(tables, existing_tables).items() >= {
        ("report", 1),
        ("crime_report", 2),
    }


def _follow_pointers(pointers, node):
    for steps in range(len(pointers) + 1):
        if node not in pointers:
            return node, steps
        node = pointers[node]
    return None, None


def _find_connected_components(edges):
    component_by_node = {}
    for left, right in edges:
        component = component_by_node.get(left, {left}) | component_by_node.get(
            right, {right}
        )
        component_by_node |= dict.fromkeys(component, component)
    return [
        (node, min(component), len(component))
        for node, component in component_by_node.items()
        if len(component) > 1
    ]


def test_connected_components_are_exact_with_small_batches(large, monkeypatch):
    rng = Random(4)
    edges = [
        *pairwise(range(300)),
        *pairwise(rng.sample(range(1000, 1300), 300)),
        (9000, 9000),
        (-(2**63), 2**63 - 1),
    ]
    edges += [(2000, leaf) for leaf in range(2001, 2300)]
    edges += [
        (rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(200)
    ]
    monkeypatch.setattr(components, "BATCHES_AT_ONCE", 2)
    with configured(large, {"spark.sql.execution.arrow.maxRecordsPerBatch": "16"}):
        actual = to_multiset(
            components.connected_components(frame(large, "a bigint, b bigint", edges))
        )
    assert actual == to_multiset(_find_connected_components(edges))


def test_sessionize_matches_sequential_reference(large):
    rng, gap = Random(5), timedelta(minutes=30)
    intervals = [
        timedelta(0),
        timedelta(minutes=7),
        gap,
        gap + timedelta(microseconds=1),
        timedelta(hours=5),
    ]
    times = list(
        accumulate(
            (rng.choice(intervals) for _ in range(300)), initial=datetime(1969, 12, 30)
        )
    )
    sessions = [[times[0]]]
    for previous_time, time in pairwise(times):
        if time - previous_time > gap:
            sessions.append([])
        sessions[-1].append(time)
    events_df = frame(
        large,
        "id int, at timestamp_ntz, n int",
        [(key, time, 1) for time in times for key in (1, None)],
    )
    expected = [
        (key, session[0], session[-1], len(session))
        for session in sessions
        for key in (1, None)
    ]
    assert to_multiset(
        sessionize(events_df, ["id"], "at", gap, {"n": F.sum})
    ) == to_multiset(expected)


def test_validity_periods_for_key_spanning_multiple_partitions(large):
    rng = Random(6)
    histories = {
        1: ["a"],
        2: [
            *rng.choices(["a", "b", None], k=100),
            *[None] * 300,
            *rng.choices(["a", "b"], k=100),
        ],
        3: ["a", "a", "b", "a"],
    }
    expected = []
    for key, values in histories.items():
        runs = [(value, len(list(run))) for value, run in groupby(values)]
        starts = [*accumulate((n for _, n in runs[:-1]), initial=0), None]
        expected += [
            (key, index + 1, value, *starts[index : index + 2], n)
            for index, (value, n) in enumerate(runs)
        ]
    rows = [
        (key, step * 3, value, step)
        for key, values in histories.items()
        for step, value in enumerate(values)
    ]
    changes_df = frame(large, "id int, change int, value string, at int", rows)
    assert to_multiset(
        build_validity_periods(changes_df, "id", "change", "value", "at")
    ) == to_multiset(expected)
