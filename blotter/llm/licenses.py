"""Detect license notices anywhere in a text, using the Dice coefficient of word bigrams against templates.

Dice(P, T) = 2 |P ∩ T| / (|P| + |T|) reaches t only if |P ∩ T|, and so |P|, is at least |T| t / (2 - t), and
|P| is at most |T| (2 - t) / t. The first bound prunes the templates for a text, and the second prunes the passages
for a template. Most texts contain too few template bigrams and are filtered out before per-text matching.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from blotter.llm.frames import text_or_empty, unpack_struct
from blotter.llm.license_templates import KINDS, Template, standard_templates
from blotter.llm.words import Words, mix64, iter_batch_slices

# Spelling variants mapped to their canonical form.
_SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "v": "version",
    "ver": "version",
}


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] | None = None,
    threshold: float = 0.85,
) -> DataFrame:
    """Add the `notices` found in `text`, and the `license`, `license_kind` and `dice` of the most restrictive one.

    A notice has license, kind, dice, first_word (zero-based) and n_words. Matching ignores case, punctuation and
    line breaks. Overlapping matches are resolved by the highest Dice times shared bigram count. All rows are kept;
    null or empty text gives no notices and nulls in the other three columns. Existing columns are overwritten.
    """
    matcher = NoticeMatcher(
        standard_templates() if templates is None else templates, threshold
    )
    schema = DataType.fromDDL(
        "array<struct<license: string, kind: string, dice: double, first_word: int, n_words: int>>"
    )

    @F.arrow_udf(schema)
    def find_notices(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                notices
                for part in iter_batch_slices(texts)
                for notices in matcher.notices(texts[part])
            ],
            to_arrow_type(schema),
        )

    strictest = F.array_max(
        F.transform(
            "notices",
            lambda notice: F.struct(
                F.array_position(F.lit(list(KINDS)), notice.kind),
                notice.dice,
                notice.alias("it"),
            ),
        )
    ).it
    scanned = docs.select(
        F.struct("*").alias("row"),
        find_notices(F.make_valid_utf8(text_or_empty("text"))).alias("notices"),
    )
    return unpack_struct(
        scanned,
        "row",
        license=strictest.license,
        license_kind=strictest.kind,
        dice=strictest.dice,
        notices=F.col("notices"),
    )


class NoticeMatcher:
    """Match texts against license templates using a bigram-by-template incidence matrix."""

    def __init__(self, templates: Sequence[Template], threshold: float):
        if not templates or not 0 < threshold <= 1:
            raise ValueError(
                "a scan needs templates and a threshold above 0, at most 1"
            )
        self.templates = list(templates)
        self.threshold = threshold
        self.spellings = (
            Words.of_letters(pa.array(map(" ".join, _SPELLINGS.items())))
            .hashes()
            .reshape(-1, 2)
        )
        bigrams, bounds = self._bigrams(
            pa.array([template.text for template in templates])
        )
        if np.diff(bounds).min() < 2:
            raise ValueError("a template needs at least two words")
        self.known = np.unique(bigrams[bigrams != 0])
        self.holds = np.array(
            [
                np.isin(self.known, bigrams[start:stop])
                for start, stop in pairwise(bounds)
            ]
        ).T
        self.sizes = self.holds.sum(axis=0)
        self.smallest = np.ceil(self.sizes * threshold / (2 - threshold) - 1e-9).astype(
            int
        )
        self.largest = np.floor(self.sizes * (2 - threshold) / threshold + 1e-9).astype(
            int
        )
        self.maybe_known = (
            np.bincount(self.known.astype(np.uint16), minlength=1 << 16) > 0
        )

    def _bigrams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the bigram hash starting at each word (0 for a text's last word) and the text offsets."""
        words = Words.of_letters(texts)
        hashes = words.hashes()
        for variant, canonical in self.spellings:
            hashes[hashes == variant] = canonical
        bigrams = mix64(hashes) + np.roll(hashes, -1)
        bigrams[words.bounds[words.bounds > 0] - 1] = 0
        return bigrams, words.bounds

    def notices(self, texts: pa.Array) -> list[list[tuple]]:
        bigrams, bounds = self._bigrams(texts)
        hits = np.flatnonzero(self.maybe_known[bigrams.astype(np.uint16)])
        bigram_ids = np.searchsorted(self.known, bigrams[hits]) % len(self.known)
        is_known = self.known[bigram_ids] == bigrams[hits]
        hits = hits[is_known]
        bigram_ids = bigram_ids[is_known]

        results = [[] for _ in range(len(texts))]
        hit_bounds = np.searchsorted(hits, bounds)
        for i in np.flatnonzero(np.diff(hit_bounds) >= self.smallest.min()):
            hit_slice = slice(*hit_bounds[i : i + 2])
            start = bounds[i]
            results[i] = self._in_text(
                bigrams[start : bounds[i + 1]],
                hits[hit_slice] - start,
                bigram_ids[hit_slice],
            )
        return results

    def _in_text(
        self, bigrams: np.ndarray, hits: np.ndarray, bigram_ids: np.ndarray
    ) -> list[tuple]:
        overlap = self.holds[np.unique(bigram_ids)].sum(axis=0)
        matches = [
            (-dice * n_shared, -dice, start, length, template_idx)
            for template_idx in np.flatnonzero(overlap >= self.smallest)
            for start, length, n_shared, dice in self._passages(
                bigrams, hits[self.holds[bigram_ids, template_idx]], template_idx
            )
        ]
        selected = []
        covered = np.zeros(len(bigrams), bool)
        for _, neg_dice, start, length, template_idx in sorted(matches):
            if not covered[start : start + length].any():
                covered[start : start + length] = True
                selected.append(
                    (*self.templates[template_idx][:2], -neg_dice, start, length + 1)
                )
        return sorted(selected, key=lambda notice: notice[3])

    def _passages(
        self, bigrams: np.ndarray, hits: np.ndarray, template_idx: int
    ) -> list[tuple]:
        """Return (start, length, overlap, dice) of the best passage starting at each hit, if it meets the threshold."""
        max_length = self.largest[template_idx]
        passages = []
        window_ends = np.searchsorted(hits, hits + max_length)
        for first in np.flatnonzero(
            window_ends - np.arange(len(hits)) >= self.smallest[template_idx]
        ):
            ends = hits[first : window_ends[first]] - hits[first]
            is_new = np.zeros(ends[-1] + 1, bool)
            is_new[
                np.unique(bigrams[hits[first] :][: len(is_new)], return_index=True)[1]
            ] = True
            n_shared = np.cumsum(is_new[ends])
            dice = 2 * n_shared / (np.cumsum(is_new)[ends] + self.sizes[template_idx])
            if dice[best := dice.argmax()] >= self.threshold:
                passages.append(
                    (
                        int(hits[first]),
                        int(ends[best]) + 1,
                        n_shared[best],
                        float(dice[best]),
                    )
                )
        return passages
