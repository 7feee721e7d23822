"""Extract the main text of web pages with gradient-boosted trees over their DOM nodes.

The model predicts the log-odds that each node contains main text. Labels are then decoded jointly over the
DOM tree, so a long comment isn't kept inside a rejected section and an article isn't dropped with its wrapper.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.boosting import BoostedTrees, fit_boosted_trees
from blotter.llm.dom import Page
from blotter.llm.frames import text_or_empty
from blotter.llm.page_features import DomForest
from blotter.llm.page_layouts import DROP, KEEP, PageComposer
from blotter.llm.words import iter_batch_slices


def fit_extractor(
    annotated_pages: Sequence[str] = (), n_synthetic: int = 800, seed: int = 0
) -> BoostedTrees:
    """Train on `n_synthetic` random-layout pages plus any `annotated_pages` with data-keep and data-drop attributes."""
    synthetic_pages = (
        PageComposer(seed * n_synthetic + index).page() for index in range(n_synthetic)
    )
    forest = DomForest(
        [Page(markup) for markup in (*annotated_pages, *synthetic_pages)]
    )
    in_keep, in_drop = forest.above(
        *(
            np.array([marker in attrs for attrs in forest.attributes])
            for marker in (KEEP, DROP)
        )
    )
    main_chars, total_chars = forest.below(
        forest.chars * in_keep * (1 - in_drop), forest.chars
    )
    return fit_boosted_trees(
        forest.features()[total_chars > 0], main_chars[total_chars > 0] > 0
    )


def predict_main_texts(pages: Sequence[str], model: BoostedTrees) -> list[str]:
    forest = DomForest([Page(markup) for markup in pages])
    return forest.joined(forest.decode(model.log_odds(forest.features())))


def extract_main_text(pages: DataFrame, model: BoostedTrees) -> DataFrame:
    """Add or replace `text` with the main text of the full `html` column, in document order with whitespace collapsed.

    All rows are kept and processed independently. Null or empty pages and those without main text yield an
    empty string.
    """

    @F.arrow_udf("string")
    def extract(markup: pa.Array) -> pa.Array:
        return pa.array(
            [
                text
                for chunk in iter_batch_slices(markup)
                for text in predict_main_texts(markup[chunk].to_pylist(), model)
            ],
            pa.string(),
        )

    return pages.withColumn("text", extract(F.make_valid_utf8(text_or_empty("html"))))
