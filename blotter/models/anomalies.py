"""Detect anomalous reports whose attribute values are individually common but rarely co-occur.

For each pair of aspects, the number of other reports with the same two values is compared with the
count expected under independence (based on Das and Schneider, "Detecting Anomalous Records in
Categorical Datasets", 2007). Rare values have low expected counts, so rarity alone doesn't raise the score.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.times import hour_or_unknown
from blotter.jobs import job
from blotter.operators.joins import lookup
from blotter.operators.ordering import with_row_number
from blotter.operators.reshape import stack
from blotter.schema import LINK, REPORT
from blotter.sources.parquet import read_tables
from blotter.sources.scratch import materialize

ASPECTS = ("crime", "weapon", "premises", "time", "victim")

_ASPECT_PAIRS = tuple(combinations(ASPECTS, 2))
_COMBINATION_KEY = ("pair_no", "first", "second")

# Surprise scores are fixed-point integers, so their sums don't depend on row order.
_UNITS_PER_BIT = 1_000_000


def _extract_aspects(reports: DataFrame, links: DataFrame) -> DataFrame:
    """Add the ASPECTS columns per report and linked crime, hashed to a common type. Null is its own category."""
    age_group = F.width_bucket("victim_age", F.lit(1), F.lit(103), 6)
    aspect_cols = {
        "crime": F.xxhash64("crime_id_fk"),
        "weapon": F.xxhash64("weapon_id_fk"),
        "premises": F.xxhash64("premisis_id_fk"),
        "time": F.xxhash64(F.floor(hour_or_unknown(reports.date_occured) / 6)),
        "victim": F.xxhash64("victim_sex", age_group),
    }
    return reports.join(
        links.withColumnRenamed("report_id_fk", REPORT.id), REPORT.id, "left"
    ).withColumns(aspect_cols)


def _explode_combinations(aspects: DataFrame) -> DataFrame:
    entries = (
        (pair_no, F.col(first), F.col(second))
        for pair_no, (first, second) in enumerate(_ASPECT_PAIRS)
    )
    return aspects.select(REPORT.id, stack(_COMBINATION_KEY, entries))


def _fit_surprise_scores(value_pairs: DataFrame) -> DataFrame:
    """Score each combination as log2(expected / observed count), in millionths of a bit, with a minimum of 0."""
    first_marginal, second_marginal, total = (
        F.sum("count").over(Window.partitionBy("pair_no", *value_cols))
        for value_cols in (["first"], ["second"], [])
    )
    # The observed count includes the report being scored, so add one to the expected count too.
    expected = 1 + first_marginal / total * second_marginal
    surprise = F.greatest(
        F.lit(0), F.floor(F.log2(expected / F.col("count")) * _UNITS_PER_BIT)
    )
    return (
        value_pairs.groupBy(*_COMBINATION_KEY)
        .count()
        .select(*_COMBINATION_KEY, surprise.alias("surprise"))
    )


def build_review_queue(reports: DataFrame, links: DataFrame) -> DataFrame:
    """Return each report's anomaly `score`, 1-based `review_rank` and most anomalous aspects (`oddest_pair`).

    The score is the maximum plus the mean of the surprise scores of the report's combinations.
    """
    value_pairs = _explode_combinations(_extract_aspects(reports, links))
    score = (F.max("surprise") + F.avg("surprise")) / _UNITS_PER_BIT
    top_pair_no = F.max_by(
        "pair_no", F.col("surprise") * len(_ASPECT_PAIRS) + F.col("pair_no")
    )
    scores = (
        lookup(
            value_pairs,
            materialize(_fit_surprise_scores(value_pairs)),
            _COMBINATION_KEY,
        )
        .groupBy(REPORT.id)
        .agg(
            score.alias("score"),
            (-score).alias("ordinariness"),
            top_pair_no.alias("oddest"),
        )
    )
    top_pair_label = F.lit(
        [f"{first} and {second}" for first, second in _ASPECT_PAIRS]
    )[F.col("oddest")]
    ranked = with_row_number(scores, ["ordinariness", REPORT.id], "review_rank")
    return ranked.select(
        REPORT.id, "score", "review_rank", top_pair_label.alias("oddest_pair")
    )


@job
def unusual_report_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank reports for review by how unlikely their combination of crime, weapon, premises, time and victim is."""
    return build_review_queue(*read_tables(spark, data_dir, REPORT, LINK))
