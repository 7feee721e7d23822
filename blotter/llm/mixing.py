"""Mix sources to target weights by balanced sampling (Deville and Tillé, "The cube method", 2004).

A source's sampling rate (target / size) splits into an integer number of copies per document and the inclusion
probability of one more. The flight phase moves these probabilities randomly, in directions that
preserve the source's expected word and document counts, until nearly all are 0 or 1.

The flight phase runs in parallel on blocks of each source. Undecided units are merged into fewer blocks until
one remains, and the landing phase then evaluates every rounding of its last few documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.frames import WORD, text_or_empty, unpack_struct
from blotter.operators.joins import lookup
from blotter.operators.ordering import with_row_number
from blotter.operators.reshape import union_all
from blotter.sources.scratch import materialize

UNITS_PER_BLOCK = 4096
# Each block carries over up to this many units, so the final block has small documents to offset large ones.
MAX_UNDECIDED_UNITS = 64
LANDING_UNITS = 10
# Documents above this multiple of the mean size are decided first, while the whole block can still offset them.
LARGE_FACTOR = 3

_TOLERANCE = 1e-9


def assign_cyclic_weights(sources: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """Assign the weights in `cycle` round-robin to the distinct `source` values, in code point order with null last."""
    distinct_sources = (
        sources.select("source").distinct().withColumn("unnamed", F.isnull("source"))
    )
    ranked = with_row_number(distinct_sources, ["unnamed", "source"], "rank")
    return ranked.select(
        "source",
        F.lit(list(cycle))[((F.col("rank") - 1) % len(cycle)).cast("int")].alias(
            "weight"
        ),
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    max_copies: float = 3.0,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each (doc_id, source, text) row to include in the mix.

    The budget, `fraction` of all words, is split across sources by `weights` (source, weight). Each target is
    capped at `max_copies` times its source's size; the excess is redistributed to other sources by weight.
    Returns one row per input row: doc_id, size (words), source_size, target, taken (words), source and copies.

    Null text has zero words. A null source is treated as its own source; sources with no weight or words are not
    sampled. Rows with the same doc_id and source, including nulls, get the same number of copies. The result is
    independent of row order and partitioning. Other columns are ignored.
    """
    sizes = materialize(
        docs.select(
            *_null_safe_keys(),
            F.regexp_count(text_or_empty("text"), F.lit(WORD))
            .cast("bigint")
            .alias("size"),
        )
    )
    size = F.col("size")
    return lookup(
        sizes,
        _draw_balanced_sample(sizes, weights, fraction, max_copies, seed),
        ["unit", "stratum"],
    ).select(
        *("unit.doc_id", size, "source_size", "target"),
        (size * F.col("copies")).alias("taken"),
        *("stratum.source", "copies"),
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Repeat each row of `docs`, unchanged, by its number of copies in `plan`."""
    copy_counts = materialize(
        plan.filter("copies > 0").select(*_null_safe_keys(), "copies").distinct()
    )
    sampled = lookup(
        docs.select(*_null_safe_keys(), F.struct("*").alias("row")),
        copy_counts,
        ["unit", "stratum"],
        "inner",
    )
    return unpack_struct(
        sampled.select("row", F.explode(F.sequence(F.lit(1), "copies"))), "row"
    )


def _null_safe_keys() -> list[Column]:
    """Wrap the join keys in structs so that nulls compare equal."""
    return [F.struct("doc_id").alias("unit"), F.struct("source").alias("stratum")]


def _compute_targets(
    sizes: DataFrame, weights: DataFrame, fraction: float, max_copies: float
) -> DataFrame:
    """Return source_size and target per stratum, raising words per unit of weight until no more sources are capped."""
    weights = weights.groupBy(F.struct("source").alias("stratum")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sources = (
        sizes.groupBy("stratum")
        .agg(F.sum("size").alias("source_size"))
        .join(weights, "stratum", "left")
    )
    sources = materialize(
        sources.withColumn("weight", F.greatest("weight", F.lit(0.0)))
    )
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_copies)
    scale, prev_n_capped = 0.0, -1
    while True:
        is_capped = cap <= weight * scale
        remaining = fraction * F.sum("source_size") - F.sum(
            F.when(is_capped, cap).otherwise(0.0)
        )
        n_capped, next_scale = sources.agg(
            F.count_if(is_capped),
            F.try_divide(remaining, F.sum(F.when(~is_capped, weight))),
        ).first()
        if n_capped == prev_n_capped or next_scale is None:
            return sources.select(
                "stratum", "source_size", F.least(cap, weight * scale).alias("target")
            )
        scale = max(scale, next_scale)
        prev_n_capped = n_capped


def _draw_balanced_sample(
    sizes: DataFrame, weights: DataFrame, fraction: float, max_copies: float, seed: int
) -> DataFrame:
    """Run the cube method and return source_size, target and copies per unit and stratum."""
    units = sizes.groupBy("unit", "stratum").agg(
        F.sum("size").alias("words"), F.count("*").alias("rows")
    )
    units = lookup(
        materialize(units),
        _compute_targets(sizes, weights, fraction, max_copies),
        "stratum",
    ).withColumns(
        {
            "copies": F.round(
                F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)), 12
            ),
            "ticket": F.xxhash64(F.lit(seed), "unit", "stratum"),
        }
    )
    decided, has_multiple_blocks = [], True
    while has_multiple_blocks:
        block_counts = materialize(
            units.groupBy("stratum").agg(
                F.ceil(F.count("*") / UNITS_PER_BLOCK).alias("n_blocks")
            )
        )
        has_multiple_blocks = not block_counts.filter("n_blocks > 1").isEmpty()
        units = lookup(units, block_counts, "stratum").withColumn(
            "ticket", F.xxhash64("ticket")
        )
        by_block = units.groupBy("stratum", F.pmod("ticket", "n_blocks").alias("block"))
        flight_result = materialize(
            by_block.applyInArrow(_run_block_flight, units.schema).drop("n_blocks")
        )
        is_decided = F.col("copies") == F.floor("copies")
        decided.append(flight_result.filter(is_decided))
        units = flight_result.filter(~is_decided)
    return union_all(decided).select(
        "unit", "stratum", "source_size", "target", F.col("copies").cast("int")
    )


def _run_block_flight(block: pa.Table) -> pa.Table:
    block = block.sort_by([("words", "descending"), ("ticket", "ascending")])
    rng = np.random.default_rng(block["ticket"][0].as_py() % 2**64)
    probs, base_copies = np.modf(block["copies"].to_numpy())
    totals = np.column_stack(
        [block["words"].to_numpy(), block["rows"].to_numpy()]
    ).astype(float)
    run_flight_largest_first(
        probs, totals, rng, down_to=LARGE_FACTOR * totals[:, 0].mean()
    )
    run_flight_in_triples(probs, totals, rng)
    if block["n_blocks"][0].as_py() == 1:
        run_flight_largest_first(probs, totals, rng)
        run_landing_phase(probs, totals, rng)
    return block.set_column(
        block.schema.get_field_index("copies"),
        block.field("copies"),
        pa.array(base_copies + probs),
    )


def _undecided_indices(probs: np.ndarray) -> np.ndarray:
    return np.flatnonzero((probs > 0) & (probs < 1))


def _flight_step(
    probs: np.ndarray, direction: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Move each row of `probs` along or against its direction to a face of the cube, preserving the expectation."""
    magnitude = np.maximum(np.abs(direction), 1e-200)
    pos_step = (np.where(direction > 0, 1 - probs, probs) / magnitude).min(
        axis=1, keepdims=True
    )
    neg_step = (np.where(direction > 0, probs, 1 - probs) / magnitude).min(
        axis=1, keepdims=True
    )
    updated = probs + direction * np.where(
        rng.random(pos_step.shape) * (pos_step + neg_step) < neg_step,
        pos_step,
        -neg_step,
    )
    return np.where(
        np.abs(updated - updated.round()) < _TOLERANCE, np.abs(updated.round()), updated
    )


def run_flight_in_triples(
    probs: np.ndarray, totals: np.ndarray, rng: np.random.Generator
) -> None:
    """Decide all but MAX_UNDECIDED_UNITS. For a triple, the two constraints' cross product gives their null space."""
    while len(active := _undecided_indices(probs)) > MAX_UNDECIDED_UNITS:
        triples = active[: len(active) // 3 * 3].reshape(-1, 3)
        word_counts = totals[triples, 0]
        row_counts = totals[triples, 1]
        direction = np.cross(word_counts, row_counts)
        is_collinear = ~direction.any(axis=1)
        direction[is_collinear] = np.cross(row_counts[is_collinear], [0, 0, 1])
        probs[triples] = _flight_step(probs[triples], direction, rng)


def run_flight_largest_first(
    probs: np.ndarray, totals: np.ndarray, rng: np.random.Generator, down_to: float = -1
) -> None:
    """Decide units with more than `down_to` words, leaving LANDING_UNITS. Units must be sorted largest first.

    The direction is the first movable unit's axis projected onto the null space, so the others jointly offset it.
    """
    while (
        len(active := _undecided_indices(probs)) > LANDING_UNITS
        and totals[active[0], 0] > down_to
    ):
        constraints, _ = np.linalg.qr(totals[active])
        projection_diag = 1 - (constraints**2).sum(axis=1)
        pivot = np.argmax(projection_diag > _TOLERANCE)
        direction = -constraints @ constraints[pivot]
        direction[pivot] += 1
        probs[active] = _flight_step(probs[None, active], direction[None], rng)[0]


def run_landing_phase(
    probs: np.ndarray, totals: np.ndarray, rng: np.random.Generator
) -> None:
    """Round undecided units to minimize word count error plus row count error, weighted by a tenth of the mean size."""
    if not len(active := _undecided_indices(probs)):
        return
    roundings = rng.permutation(2 ** len(active))[:, None] >> np.arange(len(active)) & 1
    n_words, n_rows = totals[active].sum(axis=0)
    cost = np.abs((roundings - probs[active]) @ totals[active]) @ [
        1,
        max(n_words / n_rows, 1) / 10,
    ]
    probs[active] = roundings[cost.round(6).argmin()]
