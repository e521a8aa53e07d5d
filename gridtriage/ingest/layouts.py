"""Infer and validate the schemas of delivered files before ingestion."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    coalesce,
    col,
    concat,
    count,
    lit,
    map_from_arrays,
    min_by,
    size,
    struct,
    transform,
    when,
    zeroifnull,
)

from gridtriage.functions.csv_fields import (
    normalize_header_names,
    field_count,
    header_names,
)
from gridtriage.functions.text import is_blank
from gridtriage.ingest.landing import FOLDER_COLUMNS, with_headers
from gridtriage.operators.joins import lookup_join


def infer_column_definitions(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Infer each folder's column DDLs from file headers, with their first and last seen times.

    is_usual flags the most common schema in the folder; any other indicates schema drift.
    """
    definitions = transform(
        header_names("header"), lambda name: concat(name, lit(" string"))
    )
    layouts = (
        with_headers(files, lines)
        .groupBy("folder", array_join(definitions, ", ").alias("column_ddl"))
        .agg(
            count("*").alias("file_count"),
            F.min("modified_at").alias("first_seen"),
            F.max("modified_at").alias("last_seen"),
        )
    )
    most_common_ddl = F.min(struct(-col("file_count"), "column_ddl"))["column_ddl"]
    most_common_layouts = layouts.groupBy("folder").agg(
        most_common_ddl.alias("usual_ddl")
    )
    return lookup_join(layouts, most_common_layouts, "folder").select(
        *layouts.columns, (col("column_ddl") == col("usual_ddl")).alias("is_usual")
    )


def validate_deliveries(
    files: DataFrame,
    lines: DataFrame,
    expected_columns: Mapping[str, Sequence[str]] = FOLDER_COLUMNS,
) -> DataFrame:
    """Validate the header and lines of each file in the folders listed in `expected_columns`.

    A file is valid if it has data, every expected column and no line with the wrong field count.
    Extra columns are counted but allowed, since ingestion drops them.
    """
    columns_by_folder = map_from_arrays(
        lit(list(expected_columns)),
        lit([[name.lower() for name in c] for c in expected_columns.values()]),
    )
    files_to_validate = files.filter(col("folder").isin(*expected_columns)).select(
        "file_id", columns_by_folder[col("folder")].alias("expected")
    )
    error_count = col("missing_columns") + col("short_lines") + col("long_lines")
    return (
        files_to_validate.join(_summarize_field_counts(lines), "file_id", "left")
        .withColumn("names", coalesce(normalize_header_names("header"), array()))
        .withColumn("found", size(array_intersect("expected", "names")))
        .select(
            "file_id",
            (size("expected") - col("found")).alias("missing_columns"),
            (size("names") - col("found")).alias("extra_columns"),
            *[
                zeroifnull(n).alias(n)
                for n in ("data_lines", "short_lines", "long_lines")
            ],
        )
        .withColumn("is_valid", (col("data_lines") > 0) & (error_count == 0))
    )


def _summarize_field_counts(lines: DataFrame) -> DataFrame:
    """Return each file's header and data line counts: total, too few fields and too many fields.

    Lines are pre-aggregated by field count, so only a few rows per file are shuffled.
    """
    width = col("width")
    header_width = col("header_width")

    def count_lines_where(condition: Column) -> Column:
        return F.sum(when(condition, col("lines")))

    return (
        lines.filter(~is_blank("line_text"))
        .groupBy("file_id", field_count("line_text").alias("width"))
        .agg(
            count("*").alias("lines"),
            F.min("line_no").alias("first_no"),
            min_by("line_text", "line_no").alias("first_text"),
        )
        .withColumn(
            "header_width",
            min_by(width, "first_no").over(Window.partitionBy("file_id")),
        )
        .groupBy("file_id")
        .agg(
            min_by("first_text", "first_no").alias("header"),
            (F.sum("lines") - 1).alias("data_lines"),
            count_lines_where(width < header_width).alias("short_lines"),
            count_lines_where(width > header_width).alias("long_lines"),
        )
    )
