"""Find extract data that would violate database constraints or be dropped to satisfy them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.text import as_text
from blotter.jobs import job
from blotter.operators.constraints import (
    find_key_violations,
    find_orphans,
    find_length_violations,
)
from blotter.operators.dimensions import count_descriptions
from blotter.operators.joins import lookup, materialize_if_overestimated
from blotter.operators.reshape import stack
from blotter.plans.cleanse import MAX_LENGTHS, is_too_long, location_name
from blotter.plans.denormalize import union_code_tables
from blotter.schema import (
    CODE_COLUMNS,
    CODE_REFERENCES,
    CRIME,
    CRIME_COLUMNS,
    DIMENSIONS,
    EXTRACT,
    LOCATION,
    Tables,
)
from blotter.sources.parquet import read_stored, read_table, read_tables


def key_problems(df: DataFrame, key: str) -> DataFrame:
    """Return null or duplicate values of `key`, with n_rows, n_versions (distinct rows) and the problem type.

    Violations are found from the key column alone, so only the affected rows are compared in full.
    """
    # Wrap the key in a struct to make the join null-safe.
    join_key = F.struct(key).alias("_key")
    invalid_keys = materialize_if_overestimated(find_key_violations(df, [key])).select(
        join_key
    )
    problem_type = (
        F.when(F.isnull(key), "null_key")
        .when(F.col("n_versions") == 1, "copies")
        .otherwise("conflict")
    )
    return (
        lookup(df.select("*", join_key), invalid_keys, "_key", "semi")
        .groupBy(*df.columns)
        .count()
        .groupBy(key)
        .agg(F.sum("count").alias("n_rows"), F.count("*").alias("n_versions"))
        .withColumn("problem", problem_type)
    )


def find_duplicate_crime_codes(df: DataFrame) -> DataFrame:
    """Find (report, code) pairs where the code repeats across a row's crime columns, with the max count per row."""
    n_columns = sum(
        df[name].eqNullSafe(F.col("crime_id_fk")).cast("int") for name in CRIME_COLUMNS
    )
    return (
        df.withColumn("crime_id_fk", F.explode(F.array(*CRIME_COLUMNS)))
        .select(
            df.dr_no.alias("report_id_fk"), "crime_id_fk", n_columns.alias("n_columns")
        )
        .filter(
            "report_id_fk IS NOT NULL AND crime_id_fk IS NOT NULL AND n_columns > 1"
        )
        .groupBy("report_id_fk", "crime_id_fk")
        .agg(F.max("n_columns").alias("n_columns"))
    )


def find_conflicting_descriptions(df: DataFrame) -> DataFrame:
    """Return all descriptions, including null, of the codes that have more than one."""
    code_descriptions = materialize_if_overestimated(
        count_descriptions(df, CODE_COLUMNS)
    )
    description_counts = code_descriptions.groupBy("table_name", "code").agg(
        F.count("*").alias("n_descriptions")
    )
    return lookup(
        code_descriptions,
        description_counts.filter("n_descriptions > 1"),
        ["table_name", "code"],
        "inner",
    )


def unpivot_code_references(df: DataFrame, *id_columns: str) -> DataFrame:
    """Return one row per non-null code table reference: `id_columns`, column_name, table_name and code as a string."""
    entries = (
        (name, parent.name, as_text(name)) for name, parent in CODE_REFERENCES.items()
    )
    return df.select(
        *id_columns, stack(["column_name", "table_name", "code"], entries)
    ).filter("code IS NOT NULL")


def find_missing_parents(df: DataFrame, stored_tables: Tables) -> DataFrame:
    """Find codes and addresses that are referenced by reports but missing from the stored tables."""
    reports = df.filter("dr_no IS NOT NULL")
    orphan_codes = find_orphans(
        unpivot_code_references(reports, "dr_no"),
        union_code_tables(stored_tables),
        ["table_name", "code"],
    )
    report_addresses = reports.select("dr_no", location_name().alias(LOCATION.label))
    orphan_addresses = find_orphans(
        report_addresses, stored_tables[LOCATION], [LOCATION.label]
    )
    return (
        orphan_codes.select("table_name", "code", "dr_no")
        .union(orphan_addresses.select(F.lit(LOCATION.name), LOCATION.label, "dr_no"))
        .toDF("parent_table", "missing_key", "dr_no")
        .groupBy("parent_table", "missing_key")
        .agg(
            F.count_distinct("dr_no").alias("n_reports"),
            F.min("dr_no").alias("first_report"),
        )
    )


def find_unlisted_crimes(df: DataFrame, stored_crimes: DataFrame) -> DataFrame:
    """Find codes in the crime columns that never appear as a primary crime and therefore get no link row."""
    crime_references = df.select(
        "dr_no", F.explode(F.array(*CRIME_COLUMNS)).alias("crime_id")
    )
    return (
        find_orphans(
            crime_references,
            materialize_if_overestimated(
                df.select(df.crm_cd.alias("crime_id")).distinct()
            ),
            ["crime_id"],
        )
        .groupBy("crime_id")
        .agg(
            F.count("*").alias("n_mentions"),
            F.count_distinct("dr_no").alias("n_reports"),
        )
        .join(stored_crimes, F.col("crime_id") == F.col(CRIME.id), "left")
        .select(
            "crime_id",
            "n_mentions",
            "n_reports",
            F.isnotnull(CRIME.id).alias("is_stored"),
        )
    )


@job
def duplicate_report_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate report numbers, distinguishing exact duplicates from conflicting versions."""
    return key_problems(read_table(spark, data_dir, EXTRACT), "dr_no")


@job
def duplicate_bridge_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reports that list the same crime twice, which would create a duplicate key in the link table."""
    return find_duplicate_crime_codes(read_table(spark, data_dir, EXTRACT))


@job
def dimension_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes with multiple descriptions; a code table can store only one per code."""
    return find_conflicting_descriptions(read_table(spark, data_dir, EXTRACT))


@job
def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the extract's codes and addresses that have no parent row in the stored tables."""
    return find_missing_parents(
        read_table(spark, data_dir, EXTRACT), read_stored(spark, data_dir, DIMENSIONS)
    )


@job
def length_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List values that exceed their database column's length limit; a load quarantines these rows."""
    invalid_df = (
        read_table(spark, data_dir, EXTRACT)
        .filter(is_too_long())
        .withColumn("location", location_name())
    )
    return find_length_violations(invalid_df, MAX_LENGTHS, keep=["dr_no"])


@job
def dropped_crime_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secondary crime codes that a load drops because no report has them as its primary crime."""
    return find_unlisted_crimes(*read_tables(spark, data_dir, EXTRACT, CRIME))
