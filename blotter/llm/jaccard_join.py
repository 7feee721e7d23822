"""An exact Jaccard self-join on word shingles, using the pigeonhole principle over a partitioned universe.

1. Prefilter: a text with enough unique segment subsets cannot match any other. This eliminates most of
   a corpus in one aggregation, without shuffling any text.
2. Index: the remaining texts are deduplicated and indexed by their subsets and one-deletion neighbours.
3. Probe: each text probes the cheapest posting lists that still satisfy the pigeonhole condition.
4. Verify: probing texts with the same first candidate are grouped with all their candidates and compared
   exactly in tiles of bounded size. Pairs are never expanded into rows; a tile returns only a spanning forest.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.llm.frames import (
    broadcast_if_small,
    lean_steps,
    text_or_empty,
    unpack_struct,
)
from blotter.llm.pigeonhole import PigeonholeScheme
from blotter.llm.words import iter_batch_slices
from blotter.operators.components import connected_components
from blotter.operators.joins import lookup, with_sort_merge_hint
from blotter.operators.reshape import stack, union_all
from blotter.sources.scratch import materialize

# A tile compares two blocks, each limited to roughly this many bytes or this many texts.
BLOCK_BYTES = 1 << 21
BLOCK_TEXTS = 512

_POSTING_LIST_KEY = ["key", "deleted"]


@dataclass(frozen=True)
class JaccardJoinResult:
    """`classes` has doc_id, n_shingles and component_id, the smallest doc_id in the connected component.

    `links` has verified pairs of distinct texts (doc_id, partner_id, jaccard), enough to connect each component.
    """

    classes: DataFrame
    links: DataFrame


def jaccard_join(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> JaccardJoinResult:
    """Link documents (doc_id, text) whose `width`-word shingle sets have a Jaccard similarity of at least `threshold`.

    Text is split on ASCII whitespace and A-Z is lowercased. A text under `width` words is one shingle, and a null
    or blank text matches nothing. `classes` has one row per doc_id: for duplicate IDs, the text with the
    greatest SHA-256 is used. Rows with a null doc_id and any other columns are ignored.
    """
    scheme = PigeonholeScheme(width, threshold)
    nodes = docs.select(
        F.col("doc_id").cast("bigint").alias("node"),
        text_or_empty("text").alias("text"),
    ).dropna()
    with lean_steps(docs.sparkSession):
        singletons, candidates = _prefilter_documents(nodes, scheme)
        texts = materialize(
            _with_size_metrics(_distinct_texts(nodes, candidates), scheme)
        )
        links, components = _verify_candidates(
            _build_candidate_groups(texts, scheme), texts, scheme
        )
        assignments = texts.join(components.select("node", "component"), "node", "left")
        assignments = materialize(
            assignments.select(
                "digest", "size", F.coalesce("component", "node").alias("component")
            )
        )

    component = F.when(F.col("size") > 0, F.col("component")).otherwise(F.col("node"))
    classes = lookup(candidates, assignments, "digest").select(
        "node", "size", component
    )
    classes = classes.union(singletons.select("node", "size", "node")).toDF(
        "doc_id", "n_shingles", "component_id"
    )
    return JaccardJoinResult(classes, links.toDF("doc_id", "partner_id", "jaccard"))


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep one full row per `jaccard_join` component, with the smallest doc_id, and all rows with a null doc_id."""
    classes = jaccard_join(docs, width, threshold).classes
    duplicates = classes.join(docs.groupBy("doc_id").count(), "doc_id").filter(
        "doc_id != component_id OR count > 1"
    )
    duplicates = materialize(
        duplicates.select(
            "doc_id", (F.col("doc_id") == F.col("component_id")).alias("stays_once")
        )
    )
    packed_docs = docs.select("doc_id", F.struct("*").alias("row"))
    deduplicated = packed_docs.join(broadcast_if_small(duplicates), "doc_id", "anti")
    if not (repeated_ids := duplicates.filter("stays_once")).isEmpty():
        versions = packed_docs.join(broadcast_if_small(repeated_ids), "doc_id", "semi")
        deduplicated = deduplicated.union(
            versions.groupBy("doc_id").agg(F.max_by("row", _digest("row.text")))
        )
    return unpack_struct(deduplicated, "row")


def _digest(text: str) -> Column:
    return F.unhex(F.sha2(text_or_empty(text), 256))


def _compute_signatures(
    texts: DataFrame, scheme: PigeonholeScheme, kind: str, *int_cols: str
) -> DataFrame:
    schema = ", ".join(
        ["key bigint", "node bigint", *(f"{name} int" for name in int_cols)]
    )
    compute = partial(scheme.signatures, kind=kind, columns=["key", "node", *int_cols])
    return texts.select("node", "text").mapInArrow(compute, schema)


def _prefilter_documents(
    docs: DataFrame, scheme: PigeonholeScheme
) -> tuple[DataFrame, DataFrame]:
    """Split documents into singletons that cannot match (node, size) and remaining candidates (node, digest)."""
    nodes = docs.groupBy("node").agg(
        F.max(_digest("text")).alias("digest"), F.count("*").alias("n_rows")
    )
    # Rows sharing a node would have their unique segments counted together, so such a node is never pruned here.
    size = F.when(F.col("n_rows") == 1, F.col("size")).alias("size")
    singletons = (
        _find_singletons(docs, scheme).groupBy("node").agg(F.max("size").alias("size"))
    )
    nodes = materialize(
        nodes.join(singletons, "node", "left").select("node", "digest", size)
    )
    return nodes.filter("size IS NOT NULL").drop("digest"), nodes.filter(
        "size IS NULL"
    ).drop("size")


def _distinct_texts(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return each distinct candidate text with its digest and smallest node."""
    representatives = broadcast_if_small(
        materialize(candidates.groupBy("digest").agg(F.min("node").alias("node")))
    )
    texts = docs.withColumn("digest", _digest("text")).join(
        representatives, ["node", "digest"], "semi"
    )
    return texts.dropDuplicates(["node"])


def _with_size_metrics(texts: DataFrame, scheme: PigeonholeScheme) -> DataFrame:
    """Add `size`, the shingle count, and `load`, the fraction of a block that the text occupies."""

    @F.arrow_udf("bigint")
    def count_shingles(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                pa.array(scheme.hashed_sets(batch[part])[1])
                for part in iter_batch_slices(batch)
            ]
        )

    load = F.greatest(
        F.least(F.octet_length("text") / BLOCK_BYTES, F.lit(1.0)),
        F.lit(1 / BLOCK_TEXTS),
    )
    return texts.withColumns({"size": count_shingles("text"), "load": load})


def _find_singletons(docs: DataFrame, scheme: PigeonholeScheme) -> DataFrame:
    """Return the node and size of texts with too many unique segments to have a match in any of their bands."""
    owner_cols = ["node", "size", "band"]
    edges = F.lit(scheme.edges.tolist())
    size = F.col("size").cast("bigint")
    band = F.col("band")
    smaller_size = F.least(size, edges[band + 1] - 1)
    return (
        _compute_signatures(docs, scheme, "filled", "size", "band")
        .groupBy("key")
        .agg(
            F.count("*").alias("n_owners"),
            *(F.min(name).alias(name) for name in owner_cols),
        )
        .filter("n_owners = 1")
        .groupBy(owner_cols)
        .count()
        .filter(
            F.col("count") * scheme.part > smaller_size * (scheme.whole - scheme.part)
        )
        .groupBy("node", "size")
        .agg(F.min(edges[band]).alias("low"), F.max(edges[band + 1]).alias("high"))
        .filter(
            ((F.col("low") - 1) * scheme.whole < size * scheme.part)
            & (size < F.col("high"))
        )
        .select("node", size)
    )


def _find_shared_signatures(
    texts: DataFrame, scheme: PigeonholeScheme
) -> tuple[DataFrame, DataFrame]:
    """Return the subsets and one-deletion neighbours that have a match, with their posting list lengths.

    Counts are materialized before the join so that Spark can split skewed partitions.
    """
    subsets, neighbours = (
        _compute_signatures(texts, scheme, kind, "segment", "spare")
        for kind in ("subsets", "neighbours")
    )
    subset_counts = materialize(
        subsets.groupBy("key").agg(F.count("*").alias("n_whole"))
    )
    neighbours = materialize(
        with_sort_merge_hint(neighbours).join(subset_counts, "key")
    )
    lengths = subset_counts.join(
        neighbours.groupBy("key").agg(F.count("*").alias("n_deleted")), "key", "left"
    )
    lengths = materialize(lengths.filter("n_whole > 1 OR n_deleted > 0"))
    return materialize(with_sort_merge_hint(subsets).join(lengths, "key")), neighbours


def _build_candidate_groups(texts: DataFrame, scheme: PigeonholeScheme) -> DataFrame:
    """Return (home, node, probes, load). Every matching pair shares a group (`home`) in which one of them probes."""
    subsets, neighbours = _find_shared_signatures(texts, scheme)
    # Level 1 finds equal subsets. Level 2 adds those with one more or one fewer shingle.
    n_whole = F.col("n_whole")
    n_deleted = F.col("n_deleted")
    probe_specs = [
        (subsets, [(1, False, n_whole - 1), (2, True, n_deleted)]),
        (neighbours, [(2, False, n_whole)]),
    ]
    probe_options = union_all(
        signatures.select(
            "node",
            "segment",
            "spare",
            "key",
            stack(["level", "deleted", "cost"], specs),
        )
        for signatures, specs in probe_specs
    )
    probes = materialize(
        allocate_probes(probe_options.filter("spare >= 0 AND cost > 0"))
    )

    index = subsets.select("key", F.lit(False), "node").union(
        neighbours.select("key", F.lit(True), "node")
    )
    index = index.toDF(*_POSTING_LIST_KEY, "node")
    # Ordering by hash makes a few texts the first candidate for most of their neighbours.
    min_hashes = materialize(
        index.groupBy(_POSTING_LIST_KEY).agg(F.min(F.xxhash64("node")).alias("first"))
    )
    node_groups = materialize(
        probes.join(min_hashes, _POSTING_LIST_KEY)
        .groupBy("node")
        .agg(F.min("first").alias("home"))
    )
    group_probes = materialize(
        probes.join(node_groups, "node").select("home", *_POSTING_LIST_KEY).distinct()
    )
    candidates = index.join(group_probes, _POSTING_LIST_KEY).select(
        "home", "node", F.lit(False).alias("probes")
    )
    members = candidates.union(node_groups.select("home", "node", F.lit(True))).groupBy(
        "home", "node"
    )
    return materialize(
        members.agg(F.max("probes").alias("probes")).join(
            texts.select("node", "load"), "node"
        )
    )


def allocate_probes(probe_options: DataFrame) -> DataFrame:
    """Choose the posting lists (node, key, deleted) to probe, given the cost of every non-empty list at each level.

    Every segment starts at level 2, then each set drops its `spare` most expensive levels. A segment's level 2
    costs at least as much as its level 1, so that level 2 is dropped first.
    """
    level_costs = [
        F.sum(F.when(F.col("level") == level, F.col("cost"))) for level in (1, 2)
    ]
    list_keys = [
        F.collect_list(F.when(F.col("level") == level, F.struct(*_POSTING_LIST_KEY)))
        for level in (1, 2)
    ]
    levels = stack(
        ["level", "price", "lists"],
        [(1, F.col("c1"), F.col("l1")), (2, F.greatest("c1", "c2"), F.col("l2"))],
    )
    cost_window = Window.partitionBy("node").orderBy(
        F.desc("price"), F.desc("level"), F.desc("segment")
    )
    return (
        probe_options.repartition("node")
        .groupBy("node", "spare", "segment")
        .agg(*level_costs, *list_keys)
        .toDF("node", "spare", "segment", "c1", "c2", "l1", "l2")
        .select("node", "spare", "segment", levels)
        .filter("price IS NOT NULL")
        .withColumn("rank", F.row_number().over(cost_window))
        .filter("rank > spare")
        .select("node", F.inline("lists"))
    )


def _verify_candidates(
    groups: DataFrame, texts: DataFrame, scheme: PigeonholeScheme
) -> tuple[DataFrame, DataFrame]:
    """Compare candidates exactly and return their spanning links and connected components.

    A large group is split into blocks, with its first text replicated to each. That is enough to connect a
    near-duplicate cluster of any size; only texts left outside the largest component are compared across blocks.
    """

    def compare_tile(tile: pa.Table) -> pa.Table:
        return scheme.spanning_links(tile)

    def find_links(tile_assignments: DataFrame) -> DataFrame:
        tiles = with_sort_merge_hint(tile_assignments).join(
            texts.select("node", "text"), "node"
        )
        tiles = tiles.select(
            "home", F.explode("tiles").alias("tile"), "node", "text", "left", "right"
        )
        return materialize(
            tiles.groupBy("home", "tile").applyInArrow(
                compare_tile, "node bigint, partner bigint, jaccard double"
            )
        )

    block_counts = materialize(
        groups.groupBy("home").agg(F.ceil(F.sum("load")).alias("n_blocks"))
    )
    is_first = F.xxhash64("node") == F.col("home")
    tiles = F.when(is_first, _all_blocks("n_blocks")).otherwise(
        F.array(_assigned_block("n_blocks"))
    )
    links = find_links(
        lookup(groups, block_counts, "home").withColumns(
            {"tiles": tiles, "left": F.lit(True), "right": F.lit(True)}
        )
    )
    components = materialize(connected_components(links.select("node", "partner")))
    if (large_groups := block_counts.filter("n_blocks > 1")).isEmpty():
        return links, components

    members = lookup(groups, large_groups, "home", "semi").join(
        components, "node", "left"
    )
    extra_links = find_links(
        _build_unresolved_tiles(
            materialize(
                members.withColumn("component", F.coalesce("component", "node"))
            )
        )
    )
    if extra_links.isEmpty():
        return links, components
    edges = union_all(
        [components.select("node", "component"), extra_links.select("node", "partner")]
    )
    return links.union(extra_links), connected_components(edges)


def _build_unresolved_tiles(members: DataFrame) -> DataFrame:
    """Build tiles covering each group's probe-candidate pairs, except those within its largest component."""
    sizes = members.groupBy("home", "component").count()
    main = materialize(
        sizes.groupBy("home").agg(
            F.max(F.struct("count", "component")).component.alias("main")
        )
    )
    in_main = F.col("component") == F.col("main")
    probes = F.col("probes")
    side_rules = [
        (0, True, probes & ~in_main),
        (0, False, True),
        (1, True, probes & in_main),
        (1, False, ~probes & ~in_main),
    ]
    sides = lookup(members, main, "home").select(
        "home", "node", "load", stack(["part", "left", "plays"], side_rules)
    )
    sides = materialize(sides.filter("plays"))

    is_left = F.col("left")
    n_left, n_right = (
        F.ceil(F.sum(F.when(side, F.col("load")))) for side in (is_left, ~is_left)
    )
    grid_shape = materialize(
        sides.groupBy("home", "part")
        .agg(n_left.alias("n_left"), n_right.alias("n_right"))
        .dropna()
    )
    row_tiles = F.transform(
        _all_blocks("n_right"),
        lambda block: F.array("part", _assigned_block("n_left"), block),
    )
    column_tiles = F.transform(
        _all_blocks("n_left"),
        lambda block: F.array("part", block, _assigned_block("n_right")),
    )
    sides_with_shape = lookup(sides, grid_shape, ["home", "part"], "inner")
    return sides_with_shape.withColumns(
        {"tiles": F.when(is_left, row_tiles).otherwise(column_tiles), "right": ~is_left}
    )


def _assigned_block(n_blocks_col: str) -> Column:
    return F.pmod(F.hash("node"), n_blocks_col)


def _all_blocks(n_blocks_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(n_blocks_col) - 1)
