"""Executor-side signature generation and exact verification of shingle sets for the Jaccard join.

Suppose two sets differ in at most H shingles, and shingles are hash-partitioned into segments. Assign each
segment a level of 0, 1 or 2, summing to H + 1. By the pigeonhole principle, in some segment the sets differ
in fewer shingles than its level: their subsets are equal, or become equal after deleting one shingle.
(Deng, Li, Wen and Feng, "An Efficient Partition Based Method for Exact Set Similarity Joins", 2015.)
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from blotter.llm.memory import releases_memory
from blotter.llm.words import (
    Words,
    mix64,
    counts_to_offsets,
    enumerate_runs,
    iter_batch_slices,
)

# Use more segments than the pigeonhole bound requires, so empty segments and shared boilerplate can be skipped.
SPARE_SHARE = 0.15
SPARE_SEGMENTS = 3

_MATRIX_CELLS = 1 << 22


class PigeonholeScheme:
    """Size bands and their segment counts for a given shingle width and Jaccard threshold.

    A pair is matched in the band of its smaller set. Each set therefore probes its own band, and is also
    indexed in the band below if that band could contain a match.
    """

    def __init__(self, width: int, threshold: float):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "the width must be positive and the threshold above 0, at most 1"
            )
        self.width = width
        self.part, self.whole = (
            Fraction(threshold).limit_denominator(10_000).as_integer_ratio()
        )
        band_edges = [1]
        while band_edges[-1] < 2**31:
            band_edges.append(math.ceil(band_edges[-1] * max(1.6, 1 / threshold)))
        self.edges = np.array(band_edges)
        min_segments = self.max_difference(self.edges[1:] - 1) + 1
        self.n_segments = (
            np.ceil(min_segments * (1 + SPARE_SHARE)).astype(np.int64) + SPARE_SEGMENTS
        )

    def max_difference(self, size: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference size between a set and a match that is at least as large."""
        return size * (self.whole - self.part) // self.part

    def hashed_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct 64-bit shingle hashes in one flat array, and the count per text."""
        words = Words.between_spaces(texts)
        windows, counts = words.windows(words.hashes(), self.width)
        hashes = mix64(windows @ (mix64(np.arange(self.width)) | np.uint64(1)))
        offsets = counts_to_offsets(counts)
        for start, stop in pairwise(offsets.tolist()):
            hashes[start:stop].sort()
        is_first = np.diff(hashes, prepend=np.uint64(0)) != 0
        is_first[offsets[:-1][counts > 0]] = True
        return hashes[is_first], np.diff(counts_to_offsets(is_first)[offsets])

    @releases_memory
    def signatures(
        self, batches: Iterator[pa.RecordBatch], kind: str, columns: list[str]
    ) -> Iterator[pa.RecordBatch]:
        """Generate signature keys for batches of (node, text) rows.

        `kind` selects all segment `subsets`, the non-empty (`filled`) ones, or their one-deletion `neighbours`.
        The available columns are key, node, size, band, segment and spare. `spare` is how many levels below
        the maximum the set's allocation may be, or -1 in a band where the set is only indexed.
        """
        for batch in batches:
            for batch_slice in iter_batch_slices(batch["text"]):
                rows = batch[batch_slice]
                hashes, sizes = self.hashed_sets(rows["text"])
                probe_band, min_band = (
                    np.searchsorted(self.edges, size, "right") - 1
                    for size in (sizes, -(-sizes * self.part // self.whole))
                )
                slack = 2 * self.n_segments[probe_band] - self.max_difference(sizes) - 1
                for band, in_band, slack in (
                    (probe_band, sizes > 0, slack),
                    (min_band, min_band < probe_band, np.full_like(probe_band, -1)),
                ):
                    selected_idx = np.flatnonzero(in_band)
                    keys, text_idx, segment = self._keys(
                        hashes[np.repeat(in_band, sizes)],
                        sizes[selected_idx],
                        band[selected_idx],
                        kind,
                    )
                    text_idx = selected_idx[text_idx]
                    int_columns = {
                        "size": sizes[text_idx],
                        "band": band[text_idx],
                        "segment": segment,
                        "spare": slack[text_idx],
                    }
                    output = {
                        "key": keys.view(np.int64),
                        "node": rows["node"].take(text_idx),
                    }
                    output |= {
                        name: values.astype(np.int32)
                        for name, values in int_columns.items()
                    }
                    yield pa.record_batch(output).select(columns)

    def _keys(
        self, hashes: np.ndarray, sizes: np.ndarray, band: np.ndarray, kind: str
    ) -> tuple[np.ndarray, ...]:
        """Compute each key as an additive hash of its subset, so deleting a shingle takes one subtraction."""
        n_segments = self.n_segments[band]
        text_idx, segment = enumerate_runs(n_segments)
        subset_idx = np.repeat(counts_to_offsets(n_segments)[:-1], sizes)
        subset_idx += (hashes >> np.uint64(33)).astype(np.int64) * np.repeat(
            n_segments, sizes
        ) >> 31
        keys = mix64(band[text_idx] << 40 | segment)
        terms = mix64(hashes)
        np.add.at(keys, subset_idx, terms)
        if kind == "neighbours":
            return keys[subset_idx] - terms, text_idx[subset_idx], segment[subset_idx]
        keep_mask = np.bincount(subset_idx, minlength=len(keys)) >= (kind == "filled")
        return keys[keep_mask], text_idx[keep_mask], segment[keep_mask]

    def spanning_links(self, tile: pa.Table) -> pa.Table:
        """Compare the left rows with the right rows and return a spanning forest of the pairs that meet the threshold.

        Shingles are compared exactly here, by their words rather than their hashes.
        """
        left, right = (
            np.flatnonzero(tile[side].to_numpy()) for side in ("left", "right")
        )
        intersection, sizes = self._intersections(tile["text"], left, right)
        union = sizes[left, None] + sizes[right] - intersection
        similarity = np.zeros((len(sizes), len(sizes)))
        similarity[np.ix_(left, right)] = (
            (self.whole * intersection >= self.part * union)
            * intersection
            / np.maximum(union, 1)
        )
        similarity = np.maximum(similarity, similarity.T)
        child, parent = _spanning_forest(similarity > 0)
        nodes = tile["node"].to_numpy()
        return pa.table(
            {
                "node": nodes[child],
                "partner": nodes[parent],
                "jaccard": similarity[child, parent],
            }
        )

    def _intersections(
        self, texts: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        words = Words.between_spaces(texts)
        windows, counts = words.windows(words.numbers(), self.width)
        shingles = pa.Array.from_buffers(
            pa.binary(windows.strides[0]), len(windows), [None, pa.py_buffer(windows)]
        )
        shingle_codes = shingles.dictionary_encode().indices.to_numpy().astype(np.int64)
        pairs = np.sort(
            shingle_codes * len(counts) + np.repeat(np.arange(len(counts)), counts)
        )
        shingle_idx, text_idx = np.divmod(
            pairs[np.diff(pairs, prepend=-1) > 0], len(counts)
        )
        sizes = np.bincount(text_idx, minlength=len(counts))

        is_shared = np.bincount(shingle_idx) > 1
        text_idx = text_idx[is_shared[shingle_idx]]
        column_idx = (np.cumsum(is_shared) - 1)[shingle_idx[is_shared[shingle_idx]]]
        intersection = np.zeros((len(left), len(right)), np.int64)
        n_columns = int(is_shared.sum())
        batch_size = max(1, min(n_columns, _MATRIX_CELLS // len(counts)))
        for first_column in range(0, n_columns, batch_size):
            start, stop = np.searchsorted(
                column_idx, [first_column, first_column + batch_size]
            )
            incidence = np.zeros((len(counts), batch_size), np.float32)
            incidence[text_idx[start:stop], column_idx[start:stop] - first_column] = 1
            intersection += (incidence[left] @ incidence[right].T).astype(np.int64)
        return intersection, sizes


def _spanning_forest(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a breadth-first spanning forest of a symmetric adjacency matrix as (children, parents) arrays."""
    np.fill_diagonal(adjacency, False)
    parent = np.full(len(adjacency), -1)
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        frontier = np.array([unvisited.argmax()])
        while len(frontier):
            unvisited[frontier] = False
            next_frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
            parent[next_frontier] = frontier[
                adjacency[np.ix_(frontier, next_frontier)].argmax(axis=0)
            ]
            frontier = next_frontier
    children = np.flatnonzero(parent >= 0)
    return children, parent[children]
