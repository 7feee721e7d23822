"""Fuzzy matching of new addresses to locations already stored under a different name.

No labelled pairs are available. Candidate pairs are compared on spelling, house number and distance,
and `linkage` estimates match probabilities from those comparisons.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.concurrency import run_concurrently
from blotter.functions.geo import is_known_point, haversine_distance
from blotter.functions.logic import weighted_mode
from blotter.functions.text import hash_if_long, normalize_text
from blotter.jobs import job
from blotter.models.linkage import fit_match_probability
from blotter.operators.dedupe import deduplicate_by_key
from blotter.operators.joins import lookup, with_sort_merge_hint
from blotter.operators.merge import get_rows_to_insert
from blotter.operators.reshape import union_all
from blotter.operators.spelling import (
    with_character_deletion_variants,
    with_word_deletion_variants,
)
from blotter.plans.cleanse import ADDRESS_ABBREVIATIONS, location_name
from blotter.schema import EXTRACT, LOCATION, REPORT
from blotter.sources.parquet import read_tables
from blotter.sources.scratch import materialize

# Initial estimates of P(level | true match) for each comparison; see `_compare_candidates`.
INITIAL_M_PROBABILITIES = {
    "spelling_level": (0.4, 0.3, 0.2, 0.1),
    "number_level": (0.99, 0.01),
    "distance_level": (0.9, 0.08, 0.02),
}

# In (point, house number) blocks with more stored spellings than this, each spelling is keyed by its rarest words.
SMALL_BLOCK_SIZE = 8
WORDS_PER_SPELLING = 2


def _normalized_spelling() -> Column:
    """Normalize the case, whitespace and abbreviations of location_name."""
    cleaned_name = F.replace(
        F.upper(LOCATION.label), F.lit("\N{NO-BREAK SPACE}"), F.lit(" ")
    )
    return F.trim(normalize_text(cleaned_name, ADDRESS_ABBREVIATIONS))


def _most_common_points(df: DataFrame, key: str) -> DataFrame:
    """Return each key's most frequent known `point` (null if there is none) and its row count, `n_rows`."""
    return (
        df.groupBy(key, "latitude", "longitude")
        .count()
        .withColumn(
            "point", F.when(is_known_point(), F.struct("latitude", "longitude"))
        )
        .groupBy(key)
        .agg(weighted_mode("point").alias("point"), F.sum("count").alias("n_rows"))
    )


def _distinct_spellings(addresses: DataFrame) -> DataFrame:
    """Deduplicate by normalized spelling, keeping the most frequent address, and extract its `digits`."""
    deduplicated = deduplicate_by_key(
        addresses.withColumn("spelling", _normalized_spelling()), ["spelling"], "n_rows"
    )
    return materialize(
        deduplicated.withColumn("digits", F.regexp_replace("spelling", "[^0-9]+", ""))
    )


def _join_on_remainder(new: DataFrame, old: DataFrame) -> DataFrame:
    return new.join(with_sort_merge_hint(old), "remainder")


def _block_by_location(new: DataFrame, old: DataFrame) -> DataFrame:
    """Pair addresses with the same point and house number. In large blocks, they must also share a rare word."""
    block_key = ["point", "digits"]

    def explode_words(
        df: DataFrame, spelling_col: str, *extra_words: Column
    ) -> DataFrame:
        words = F.array_union(F.split(spelling_col, " "), F.array(*extra_words))
        return df.select(
            *block_key, spelling_col, F.explode(words).alias("word")
        ).dropna()

    large_blocks = (
        old.groupBy(block_key).count().filter(F.col("count") > SMALL_BLOCK_SIZE)
    )
    words = explode_words(old.join(large_blocks, block_key, "semi"), "old_spelling")
    rarity_rank = F.row_number().over(
        Window.partitionBy("old_spelling").orderBy(
            "count", F.desc(F.length("word")), "word"
        )
    )
    ranked = words.join(
        words.groupBy(*block_key, "word").count(), [*block_key, "word"]
    ).withColumn("rarity", rarity_rank)
    # Always keep the rarest word, so every stored spelling has at least one blocking key.
    is_key = (ranked.rarity == 1) | (
        (ranked.rarity <= WORDS_PER_SPELLING) & (F.col("count") <= SMALL_BLOCK_SIZE)
    )
    wildcard = F.lit(" ")
    small_block_rows = old.join(large_blocks, block_key, "anti").select(
        *block_key, "old_spelling", wildcard
    )
    blocking_index = ranked.filter(is_key).select(words.columns).union(small_block_rows)
    return explode_words(new, "new_spelling", wildcard).join(
        with_sort_merge_hint(blocking_index), [*block_key, "word"]
    )


def generate_candidate_pairs(new: DataFrame, old: DataFrame) -> DataFrame:
    """Return the candidate pairs to compare, as (new_spelling, old_spelling, by_word).

    A pair qualifies if the spellings are equal after deleting a character from each or a word from one,
    or if they share a point and house number. Join fan-out is limited: spellings are distinct, so the
    alphabet bounds how many share a character deletion variant, and the word deletion joins have a
    unique key on one side.
    """
    new = new.withColumnRenamed("spelling", "new_spelling")
    old = old.withColumnRenamed("spelling", "old_spelling")
    new_exact_keys = new.select(
        "new_spelling", hash_if_long(new.new_spelling).alias("remainder")
    )
    old_exact_keys = old.select(
        "old_spelling", hash_if_long(old.old_spelling).alias("remainder")
    )
    # A spelling two or more characters longer than every stored one cannot share a character deletion variant.
    length_filtered = new.filter(
        F.length("new_spelling")
        <= old.agg(F.max(F.length("old_spelling")) + 1).scalar()
    )
    candidate_sets = [
        (
            _join_on_remainder(
                with_character_deletion_variants(length_filtered, "new_spelling"),
                with_character_deletion_variants(old, "old_spelling"),
            ),
            False,
        ),
        (
            _join_on_remainder(
                with_word_deletion_variants(new, "new_spelling"), old_exact_keys
            ),
            True,
        ),
        (
            _join_on_remainder(
                new_exact_keys, with_word_deletion_variants(old, "old_spelling")
            ),
            True,
        ),
        (_block_by_location(new, old.dropna(subset="point")), False),
    ]
    pair_key = ("new_spelling", "old_spelling")
    pairs = union_all(
        df.select(*pair_key, F.lit(by_word).alias("by_word"))
        for df, by_word in candidate_sets
    )
    return pairs.groupBy(*pair_key).agg(F.bool_or("by_word").alias("by_word"))


def _compare_candidates(new: DataFrame, old: DataFrame) -> DataFrame:
    """Compute distances and comparison levels between each new `spelling` and its candidates (the `old` struct)."""
    coordinates = (
        F.col(f"{side}.point.{axis}")
        for side in ("new", "old")
        for axis in ("latitude", "longitude")
    )
    edit_distance = F.col("edit_distance")
    metres_apart = F.col("metres_apart")
    levels = {
        "spelling_level": F.when(edit_distance == 0, 0)
        .when(edit_distance <= 2, 1)
        .when(F.col("by_word"), 2)
        .otherwise(3),
        "number_level": (F.col("new.digits") != F.col("old.digits")).cast("int"),
        "distance_level": F.when(metres_apart <= 30, 0)
        .when(metres_apart <= 100, 1)
        .when(metres_apart > 100, 2),
    }
    return (
        generate_candidate_pairs(new, old)
        .join(
            new.select("spelling", F.struct("*")).toDF("new_spelling", "new"),
            "new_spelling",
        )
        .join(
            old.select("spelling", F.struct("*")).toDF("old_spelling", "old"),
            "old_spelling",
        )
        .withColumn("edit_distance", F.levenshtein("new_spelling", "old_spelling"))
        .withColumn("metres_apart", haversine_distance(*coordinates))
        .withColumns(levels)
        .select("new.spelling", "old", edit_distance, metres_apart, *levels)
    )


def match_addresses(
    extract: DataFrame, locations: DataFrame, reports: DataFrame
) -> DataFrame:
    """Return one row per new address in the extract, with its best-matching stored location, if any."""
    address_rows = extract.filter("location IS NOT NULL").select(
        location_name(), "lat", "lon"
    )
    addresses = _most_common_points(
        address_rows.toDF(LOCATION.label, "latitude", "longitude"), LOCATION.label
    )
    location_stats = _most_common_points(
        reports.withColumnRenamed("location_id_fk", LOCATION.id), LOCATION.id
    )
    new_addresses, old_spellings = run_concurrently(
        extract.sparkSession,
        lambda: materialize(get_rows_to_insert(locations, addresses, [LOCATION.label])),
        lambda: _distinct_spellings(
            locations.dropna().join(location_stats, LOCATION.id, "left")
        ),
    )
    comparisons = materialize(
        _compare_candidates(_distinct_spellings(new_addresses), old_spellings)
    )

    match_probability = fit_match_probability(comparisons, INITIAL_M_PROBABILITIES)
    scored = comparisons.select(
        "spelling",
        F.struct(
            match_probability.alias("chance"), -comparisons.edit_distance, "old.n_rows"
        ).alias("merit"),
        "old.location_id_pk",
        F.col("old.location_name").alias("stored_name"),
        "edit_distance",
        "metres_apart",
    )
    return (
        new_addresses.select(
            LOCATION.label, "n_rows", _normalized_spelling().alias("spelling")
        )
        .transform(
            lookup, deduplicate_by_key(scored, ["spelling"], "merit"), "spelling"
        )
        .withColumn("match_chance", F.zeroifnull("merit.chance"))
        .withColumn("is_match", F.col("match_chance") > 0.5)
        .drop("spelling", "merit")
    )


@job
def learned_address_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the extract's new addresses to locations stored under another name, before new IDs are assigned."""
    return match_addresses(*read_tables(spark, data_dir, EXTRACT, LOCATION, REPORT))
