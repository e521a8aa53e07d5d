"""Parse landing zone files into records.

Blank lines are skipped, the first non-blank line is the header, and records cannot span lines.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, sequence, size

from gridtriage.functions.csv_fields import (
    column_positions,
    normalize_header_names,
    field_count,
    extract_columns,
    split_fields,
)
from gridtriage.functions.months import Month, delivery_month_columns
from gridtriage.functions.text import first_day_in, is_blank
from gridtriage.sources.schemas import CUSTOMER_COLUMNS, SURVEY_COLUMNS
from gridtriage.sources.workspace import materialize_as_parquet

CUSTOMER_FOLDER = "history/customer_count"
SURVEY_FOLDER = "history/load_serving"
FOLDER_COLUMNS = {CUSTOMER_FOLDER: CUSTOMER_COLUMNS, SURVEY_FOLDER: SURVEY_COLUMNS}

LINES_PER_BLOCK = 100_000


def deliveries(files: DataFrame, folder: str) -> DataFrame:
    """Return the CSV files directly in the folder, excluding hidden and temporary files."""
    name = col("file_name")
    is_hidden = name.startswith("_") | name.startswith(".")
    return files.filter((col("folder") == folder) & name.endswith(".csv") & ~is_hidden)


def filter_files_by_month(files: DataFrame, month: Month) -> DataFrame:
    """Return the files whose names contain a date in the given month."""
    year, month_of_year = month
    return files.filter(col("file_name").contains(f"{year:04}-{month_of_year:02}-"))


def with_delivery_month(files: DataFrame) -> DataFrame:
    """Add the year and month of the first date in the file name, both null if there is none."""
    return files.withColumns(delivery_month_columns(first_day_in("file_name")))


def with_headers(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Add header, header_line_no and last_line_no, dropping files that have no header.

    Only the line numbers of these files are aggregated, and the header text is looked up only in
    the leading lines of each landing zone file.
    """
    line_ranges = materialize_as_parquet(get_line_ranges(files, lines), "extents")
    leading_lines = lines.filter(
        col("line_no") <= line_ranges.agg(F.max("header_line_no")).scalar()
    )
    headers = leading_lines.select(
        "file_id",
        col("line_no").alias("header_line_no"),
        col("line_text").alias("header"),
    )
    return files.join(
        line_ranges.join(headers, ["file_id", "header_line_no"]), "file_id"
    )


def get_line_ranges(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the first and last non-blank line numbers of each file."""
    return (
        lines.filter(~is_blank("line_text"))
        .join(files.select("file_id"), "file_id", "left_semi")
        .groupBy("file_id")
        .agg(
            F.min("line_no").alias("header_line_no"),
            F.max("line_no").alias("last_line_no"),
        )
    )


def records(files: DataFrame, lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse each data line into file metadata, line_no, line_text, surplus_fields and `columns`.

    Values are untrimmed strings. They are null if the column is missing from the file or the field
    is missing or empty. surplus_fields is negative for a line with fewer fields than its header.
    """
    return parse_records_with_headers(with_headers(files, lines), lines, columns)


def parse_records_with_headers(
    files_with_headers: DataFrame, lines: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Parse lines as `records` does, given the output of `with_headers`.

    Lines are joined to their header per block, so a large file is spread across tasks. Headers are
    materialized first so that, if they are small, Spark can broadcast them and avoid a shuffle.
    """
    file_columns = files_with_headers.drop(
        "header", "header_line_no", "last_line_no"
    ).columns
    headers = files_with_headers.withColumn(
        "names", normalize_header_names("header")
    ).select(
        *file_columns,
        "header_line_no",
        size("names").alias("width"),
        column_positions("names", columns).alias("positions"),
        explode(
            sequence(_line_block_id("header_line_no"), _line_block_id("last_line_no"))
        ).alias("block"),
    )
    return (
        lines.filter(~is_blank("line_text"))
        .withColumn("block", _line_block_id("line_no"))
        .join(materialize_as_parquet(headers, "headers"), ["file_id", "block"])
        .filter(col("line_no") > col("header_line_no"))
        .withColumn("fields", split_fields("line_text"))
        .select(
            *file_columns,
            "line_no",
            "line_text",
            (field_count("line_text") - col("width")).alias("surplus_fields"),
            *extract_columns(col("fields"), col("positions"), columns),
        )
    )


def _line_block_id(line_no_column: str) -> Column:
    return floor(col(line_no_column) / LINES_PER_BLOCK)
