"""Parse downloaded CSV files line by line against the declared schema, so a malformed line can't affect others.

Files of any size are split across tasks. Spark's CSV parser handles the lines that are clearly well
formed, which is nearly all of them. It doesn't report why a line is malformed, accepts NaN and padded
text as numbers, and fails the job on a line with too many fields, so the remaining lines are split by
regex and validated field by field. Use `csv_files` for files with line breaks inside quotes.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.jobs import job
from blotter.operators.reshape import create_literal_df, union_all
from blotter.schema import CSV_LINES, EXTRACT, Table
from blotter.sources.csv_archive import get_source_file_name, restore_download
from blotter.sources.csv_layout import HEADER, CsvFiles, layout
from blotter.sources.parquet import read_table, write_table
from blotter.sources.scratch import materialize, resolve_output_folder

BAD_LINES = Table(
    "bad_lines", {**CSV_LINES.columns, "reason": "string", "bad_column": "string"}
)
REJECTED_FILES = Table("refused_file", {"file_path": "string", "reason": "string"})

_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_AFTER_COMMA_PATTERN = rf',((?:"{_QUOTED_TEXT_PATTERN}"?)?[^,]*+)'
_QUOTED_FIELD_PATTERN = rf'(?s)^"({_QUOTED_TEXT_PATTERN})"?(.*)'
_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"^[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"

# Fields that all CSV parsers read the same way and that are guaranteed to be valid for their type.
_SIMPLE_FIELD_PATTERNS = {
    "string": r'(?:"[^"]+"|[^,"]*)',
    "int": r"(?:-?[0-9]{1,9})?",
    "bigint": r"[0-9]{0,18}",
    "double": r"(?:-?[0-9]+(?:\.[0-9]+)?)?",
}


def split_lines(lines_df: DataFrame, header: str = HEADER) -> DataFrame:
    """Drop blank and header lines and add `fields`, an array of unquoted values with null for empty fields.

    An unclosed quote extends to the end of the line, and quotes inside an unquoted field are literal.
    """
    return _with_fields(lines_df.filter(_is_record(header)), F.lit(True))


def _is_record(header: str) -> Column:
    return (F.trim("line") != "") & (F.col("line") != header)


def _with_fields(lines_df: DataFrame, should_split: Column) -> DataFrame:
    fields = F.transform(
        F.regexp_extract_all(
            F.concat(F.lit(","), "line"), F.lit(_FIELD_AFTER_COMMA_PATTERN)
        ),
        _unquote,
    )
    # explode blocks predicate pushdown, so each line is split once rather than once per validated field.
    return lines_df.withColumn(
        "fields", F.explode(F.array(F.when(should_split, fields)))
    )


def _unquote(field: Column) -> Column:
    quoted_text, trailing_text = (
        F.regexp_extract(field, _QUOTED_FIELD_PATTERN, group) for group in (1, 2)
    )
    return (
        F.when(field.isin("", '"', '""'), None)
        .when(
            field.startswith('"'),
            F.concat(F.replace(quoted_text, F.lit('""'), F.lit('"')), trailing_text),
        )
        .otherwise(field)
    )


def _is_simple_line(header: str) -> Column:
    return F.col("line").rlike(
        "^"
        + ",".join(
            _SIMPLE_FIELD_PATTERNS[dtype] for dtype in layout(header).columns.values()
        )
        + r"\z"
    )


def _is_number(field: Column, kind: str) -> Column:
    """Return whether the field is valid for the numeric type `kind`, or null if the field is null."""
    if kind == "double":
        return field.rlike(_DECIMAL_PATTERN)
    return field.rlike(_INTEGER_PATTERN) & (
        field.isNull() | field.try_cast(kind).isNotNull()
    )


def _with_rejection_reason(fields_df: DataFrame, header: str) -> DataFrame:
    """Add `reason` (null for valid lines) and `bad_column`, the first column with an invalid number."""
    columns = layout(header).columns
    fields = F.col("fields")
    invalid_columns = (
        F.when(~_is_number(F.get(fields, position), dtype), name)
        for position, (name, dtype) in enumerate(columns.items())
        if dtype != "string"
    )
    field_count_matches = F.array_size(fields) == len(columns)
    reason = F.when(~field_count_matches, "field_count").when(
        F.isnotnull("bad_column"), "bad_number"
    )
    return fields_df.withColumn(
        "bad_column", F.when(field_count_matches, F.coalesce(*invalid_columns))
    ).withColumn("reason", reason)


def _parse_and_validate(
    lines_df: DataFrame, header: str, extra_columns: Mapping[str, str]
) -> DataFrame:
    """Add `reason` and `bad_column` to malformed lines and a typed `record` to valid ones. Skipped lines get nulls."""
    schema = layout(header, extra_columns)
    validated_df = _with_rejection_reason(
        _with_fields(lines_df, _is_record(header) & ~_is_simple_line(header)), header
    )
    typed_fields = (
        F.get(validated_df.fields, position).try_cast(dtype).alias(name)
        for position, (name, dtype) in enumerate(schema.columns.items())
    )
    parsed = F.when(
        validated_df.fields.isNull(), F.from_csv("line", schema.ddl, {"escape": '"'})
    ).otherwise(F.struct(*typed_fields))
    is_valid = _is_record(header) & validated_df.reason.isNull()
    record_fields = (
        (
            f"parsed.{name}"
            if name in schema.columns
            else F.lit(None).cast("string").alias(name)
        )
        for name in (*EXTRACT.columns, *extra_columns)
    )
    validated_df = validated_df.withColumn(
        "parsed", F.explode(F.array(F.when(is_valid, parsed)))
    )
    return validated_df.select(
        *lines_df.columns,
        "reason",
        "bad_column",
        F.when(is_valid, F.struct(*record_fields)).alias("record"),
    )


def parse_lines(
    lines_df: DataFrame, header: str = HEADER
) -> tuple[DataFrame, DataFrame]:
    """Return the valid records (file_name and typed extract columns) and the malformed lines (BAD_LINES schema).

    A line is valid if its field count matches the header and each numeric field is empty or valid for its type.
    """
    validated_df = _parse_and_validate(lines_df, header, {})
    return _select_valid_records(validated_df), validated_df.filter(
        "reason IS NOT NULL"
    ).select(*BAD_LINES.columns)


def _select_valid_records(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter("record IS NOT NULL").select("file_name", "record.*")


def read_files(
    spark: SparkSession, files: CsvFiles, extra_columns: Mapping[str, str] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Parse each valid file against its own header, as in `parse_lines`. Every line is parsed once, eagerly.

    `extra_columns` maps additional string columns to header names; they are null for files that lack them.
    A malformed line's line_id is its 1-based line number within its file.
    """

    def read_lines(paths: list[str]) -> DataFrame:
        input_split = F.struct("_metadata.file_path", "_metadata.file_block_start")
        columns = (
            get_source_file_name(input_split.file_path),
            input_split,
            F.monotonically_increasing_id(),
            "value",
        )
        return (
            spark.read.text(paths)
            .select(*columns)
            .toDF("file_name", "split", "line_id", "line")
        )

    paths_by_header = files.by_header or {HEADER: []}
    validated_df = union_all(
        _parse_and_validate(read_lines(paths), header, extra_columns or {})
        for header, paths in paths_by_header.items()
    )
    validated_df = materialize(
        validated_df.withColumn("line", F.when(F.isnotnull("reason"), F.col("line")))
    )

    # IDs are consecutive within each input split, so one offset per split converts them to line numbers.
    preceding_line_count = F.sum("n").over(
        Window.partitionBy("split.file_path").orderBy("split.file_block_start")
    ) - F.col("n")
    splits_df = validated_df.groupBy("split").agg(
        F.count("*").alias("n"), F.min("line_id").alias("first_id")
    )
    malformed_df = validated_df.filter("reason IS NOT NULL").join(
        splits_df.withColumn("shift", preceding_line_count + 1 - splits_df.first_id),
        "split",
    )
    return _select_valid_records(validated_df), malformed_df.withColumn(
        "line_id", malformed_df.line_id + malformed_df.shift
    ).select(*BAD_LINES.columns)


def get_rejected_files(spark: SparkSession, files: CsvFiles) -> DataFrame:
    """Return each rejected file and its reason, with the REJECTED_FILES schema."""
    if not files.refused:
        return REJECTED_FILES.empty(spark)
    return create_literal_df(spark, list(REJECTED_FILES.columns), files.refused.items())


def read_download(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Return the valid records and malformed lines of a CSV folder. Raises HeaderError if any header is invalid."""
    valid_df, malformed_df = read_files(
        spark, CsvFiles.under(spark, folder).all_usable()
    )
    return valid_df.drop("file_name"), malformed_df


@job
def read_incident_csv(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Read a download's files into typed rows and quarantine the malformed lines."""
    valid_df, malformed_df = read_download(spark, restore_download(spark, data_dir))
    write_table(malformed_df, resolve_output_folder(spark, target), BAD_LINES)
    return valid_df


@job
def csv_bad_lines(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine and return a download's malformed lines with their rejection reasons, so they can be resubmitted."""
    _, malformed_df = parse_lines(read_table(spark, data_dir, CSV_LINES))
    return write_table(malformed_df, resolve_output_folder(spark, target), BAD_LINES)
