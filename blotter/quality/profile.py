"""Profile a raw extract before it is loaded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.logic import weighted_mode
from blotter.functions.times import MIDNIGHT, parse_time_of_day, parse_date
from blotter.jobs import job
from blotter.operators.reshape import stack, pad_missing_groups
from blotter.plans.cleanse import location_name
from blotter.schema import CSV_FIELDS, CSV_LINES, EXTRACT
from blotter.sources.csv_lines import split_lines
from blotter.sources.parquet import read_table

# The (determinant, dependent) column pairs that the normalized schema assumes.
FUNCTIONAL_DEPENDENCIES = (
    ("area", "area_name"),
    ("area_name", "area"),
    ("crm_cd", "crm_cd_desc"),
    ("premis_cd", "premis_desc"),
    ("weapon_used_cd", "weapon_desc"),
    ("status", "status_desc"),
    ("crm_cd_1", "crm_cd"),
    ("location", "area"),
    ("location", "lat"),
    ("location", "lon"),
)
WATCHED_COLUMNS = ("dr_no", "location", "time_occ", "area", "crm_cd", "premis_cd")
MIN_FREQUENT_SHARE = 0.0075


def _cast_to_strings(df: DataFrame) -> DataFrame:
    """Cast all columns to strings that are equal exactly when the values are. Adding 0 normalizes -0.0 to 0.0."""
    columns = (
        df[name] + 0 if dtype == "double" else df[name] for name, dtype in df.dtypes
    )
    return df.select(*(column.cast("string") for column in columns)).toDF(*df.columns)


def _value_counts(string_df: DataFrame) -> DataFrame:
    """Count rows per column_name and value, including nulls."""
    return (
        string_df.unpivot([], None, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )


def _count_rows_where(condition: Column) -> Column:
    """Sum the `count` column over the pre-aggregated rows that match the condition."""
    return F.sum(F.when(condition, F.col("count")).otherwise(0))


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's row, null and exact distinct counts, top value frequency and max string length."""
    is_string_column = F.col("column_name").isin(
        [name for name, dtype in df.dtypes if dtype == "string"]
    )
    return (
        pad_missing_groups(
            _value_counts(_cast_to_strings(df)),
            ((name, None, 0) for name in df.columns),
        )
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("n_rows"),
            _count_rows_where(F.isnull("value")).alias("n_null"),
            F.count("value").alias("n_distinct"),
            F.max(F.nvl2("value", "count", F.lit(0))).alias("top_rows"),
            F.max(F.when(is_string_column, F.length("value"))).alias("max_length"),
        )
    )


def count_dependency_violations(
    df: DataFrame, dependencies: Sequence[tuple[str, str]]
) -> DataFrame:
    """Count violations of each (determinant, dependent) functional dependency. Nulls are ignored."""
    string_df = _cast_to_strings(df)
    entries = (
        (determinant, dependent, string_df[determinant], string_df[dependent])
        for determinant, dependent in dependencies
    )
    violations_by_value = (
        string_df.select(stack(["determinant", "dependent", "given", "found"], entries))
        .filter("given IS NOT NULL AND found IS NOT NULL")
        .groupBy("determinant", "dependent", "given", "found")
        .count()
        .groupBy("determinant", "dependent", "given")
        .agg((F.sum("count") - F.max("count")).alias("outvoted"))
    )
    return (
        pad_missing_groups(
            violations_by_value,
            (
                (determinant, dependent, None, 0)
                for determinant, dependent in dependencies
            ),
        )
        .groupBy("determinant", "dependent")
        .agg(
            F.count("given").alias("n_values"),
            F.count_if(F.col("outvoted") > 0).alias("n_violating"),
            F.sum("outvoted").alias("rows_to_fix"),
        )
        .withColumn("holds", F.col("n_violating") == 0)
    )


def count_parse_outcomes(df: DataFrame) -> DataFrame:
    """Count rows and distinct values per date/time column and parse outcome, parsing each distinct value once."""
    value = F.col("value")
    parsed_time = parse_time_of_day(value)
    outcome = (
        F.when(value.isNull() | (value == ""), "missing")
        .when(
            F.col("column_name") != "time_occ",
            F.when(parse_date(value).isNull(), "invalid").otherwise("valid"),
        )
        .when(parsed_time.isNull(), "invalid")
        .when(parsed_time == MIDNIGHT, "midnight")
        .when(F.length(value) < len("HHmm"), "padded")
        .otherwise("valid")
    )
    return (
        _value_counts(df.select("date_rptd", "date_occ", "time_occ"))
        .groupBy("column_name", outcome.alias("outcome"))
        .agg(
            F.sum("count").alias("n_rows"),
            F.count(value).alias("n_values"),
            F.min(value).alias("example"),
        )
    )


def find_address_variants(df: DataFrame) -> DataFrame:
    """Return cleansed addresses that have multiple raw spellings, with the most frequent spelling of each."""
    return (
        df.filter("location IS NOT NULL")
        .groupBy("location")
        .count()
        .groupBy(location_name().alias("location_name"))
        .agg(
            F.count("*").alias("n_spellings"),
            F.sum("count").alias("n_rows"),
            weighted_mode("location").alias("top_spelling"),
            F.max("count").alias("top_rows"),
        )
        .filter("n_spellings > 1")
    )


def _infer_value_type(value: Column) -> Column:
    """Classify a value as empty, text, decimal or, for integers, the narrowest of int, bigint and huge."""
    bigint_value = value.try_cast("bigint")
    return (
        F.when(value.isNull(), "empty")
        .when(~value.rlike(r"^-?[0-9]++(\.[0-9]++)?\z"), "text")
        .when(value.contains("."), "decimal")
        .when(bigint_value.isNull(), "huge")
        .when(bigint_value.between(-(2**31), 2**31 - 1), "int")
        .otherwise("bigint")
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Count empty, integer, decimal and text values per CSV field and infer the narrowest common type."""
    position = F.col("position")
    value = F.col("value")
    value_type = F.col("kind")
    type_counts = (
        split_lines(lines)
        .filter(F.size("fields") == len(CSV_FIELDS))
        .select(F.posexplode("fields").alias("position", "value"))
        .groupBy(
            position,
            _infer_value_type(value).alias("kind"),
            (value.startswith("0") & (value != "0")).alias("zero_first"),
        )
        .count()
    )
    is_integer = value_type.isin("int", "bigint", "huge")
    inferred_type = (
        F.when(
            F.bool_or(value_type == "text") | F.bool_and(value_type == "empty"),
            "string",
        )
        .when(F.bool_or(value_type.isin("decimal", "huge")), "double")
        .when(F.bool_or(value_type == "bigint"), "bigint")
        .otherwise("int")
    )
    return (
        pad_missing_groups(
            type_counts,
            ((index, "empty", False, 0) for index in range(len(CSV_FIELDS))),
        )
        .groupBy(
            (position + 1).alias("field_no"),
            F.lit(list(CSV_FIELDS))[position].alias("column_name"),
        )
        .agg(
            _count_rows_where(value_type == "empty").alias("n_empty"),
            _count_rows_where(is_integer).alias("n_whole"),
            _count_rows_where(value_type == "decimal").alias("n_decimal"),
            _count_rows_where(value_type == "text").alias("n_text"),
            _count_rows_where(is_integer & F.col("zero_first")).alias("n_leading_zero"),
            inferred_type.alias("inferred_type"),
        )
    )


def find_frequent_values(
    df: DataFrame, min_support: float = MIN_FREQUENT_SHARE
) -> DataFrame:
    """Find each column's non-null values with a relative frequency of at least `min_support`.

    A fixed-size sketch per column selects the candidates, and only those are then counted.
    """
    string_df = _cast_to_strings(df)
    frequent_items = string_df.freqItems(string_df.columns, min_support / 2).first()
    candidates = {
        name: F.when(string_df[name].isin(values), string_df[name])
        for name, values in zip(string_df.columns, frequent_items)
    }
    return (
        _value_counts(string_df.withColumns(candidates))
        .withColumn("n_rows", F.sum("count").over(Window.partitionBy("column_name")))
        .filter(
            F.isnotnull("value") & (F.col("count") >= min_support * F.col("n_rows"))
        )
        .select(
            "column_name",
            F.col("value").alias("frequent_value"),
            F.col("count").alias("approx_rows"),
        )
    )


@job
def extract_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the extract: nulls, distinct values, skew and maximum string length."""
    return profile_columns(read_table(spark, data_dir, EXTRACT))


@job
def functional_dependency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the extract against the functional dependencies that the normalized schema assumes."""
    return count_dependency_violations(
        read_table(spark, data_dir, EXTRACT), FUNCTIONAL_DEPENDENCIES
    )


@job
def date_time_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dates and times that cleansing keeps, repairs or discards, and the actual midnight values."""
    return count_parse_outcomes(read_table(spark, data_dir, EXTRACT))


@job
def location_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which raw address spellings cleansing normalizes to the same location."""
    return find_address_variants(read_table(spark, data_dir, EXTRACT))


@job
def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the type that schema inference would give each CSV column, and the leading zeros it would drop."""
    return infer_column_types(read_table(spark, data_dir, CSV_LINES))


@job
def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect placeholder addresses, dominant codes and heavily repeated report numbers without counting every value."""
    return find_frequent_values(
        read_table(spark, data_dir, EXTRACT).select(*WATCHED_COLUMNS)
    )
