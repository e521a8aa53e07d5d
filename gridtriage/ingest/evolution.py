"""Ingest deliveries with schema evolution, so that no delivered column is lost.

The table starts with lineage columns (source file and line), followed by one string column per
distinct header name, keeping the order and spelling of first delivery. Names are matched
case-insensitively. The <name>_files table tracks fully ingested files and their header names.
"""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    lower,
    percentile_approx,
    posexplode,
    struct,
    to_date,
)

from gridtriage.functions.csv_fields import (
    normalize_header_names,
    deduplicate_column_names,
    header_names,
)
from gridtriage.ingest import landing
from gridtriage.session import small_frame
from gridtriage.sources.tables import AppendOnlyTable, quoted
from gridtriage.sources.workspace import temporary_copies, materialize_as_parquet

LINEAGE_COLUMNS = ["_origin_file_id", "_origin_line_no"]
COLUMN_REPORT_SCHEMA = (
    "column_name string, column_position int, first_file_id bigint, file_count bigint, "
    "row_count bigint, value_count bigint"
)


def ingest_with_schema_evolution(
    files: DataFrame, lines: DataFrame, table: AppendOnlyTable
) -> None:
    """Append the files' data lines and new columns to the table, skipping already ingested files."""
    ingested_files_table = _get_ingested_files_table(table)
    if ingested_files_table.exists():
        files = files.join(ingested_files_table.read(), "file_id", "left_anti")
    with temporary_copies(table.spark):
        files = files.select("file_id", "modified_at")
        files_with_headers = materialize_as_parquet(
            landing.with_headers(files, lines), "headed"
        )
        incoming_columns = _column_names_in_arrival_order(files_with_headers)
        if not incoming_columns:
            return
        columns = deduplicate_column_names(
            [*_get_data_columns(table), *incoming_columns]
        )

        # Rename by position, because a delivered column name may collide with a landing zone column.
        records = landing.parse_records_with_headers(
            files_with_headers.drop("modified_at"), lines, columns
        )
        columns_to_drop = [
            f"_unwanted_{n}"
            for n in range(len(records.columns) - len(LINEAGE_COLUMNS + columns))
        ]
        new_rows = records.toDF(*LINEAGE_COLUMNS, *columns_to_drop, *columns).drop(
            *columns_to_drop
        )
        if table.exists():
            batch_file_ids = files_with_headers.select(
                col("file_id").alias(LINEAGE_COLUMNS[0])
            )
            existing_keys = (
                table.read()
                .select(LINEAGE_COLUMNS)
                .join(batch_file_ids, LINEAGE_COLUMNS[0], "left_semi")
            )
            new_rows = new_rows.join(existing_keys, LINEAGE_COLUMNS, "left_anti")
        table.append(new_rows)
        names = array_distinct(normalize_header_names("header")).alias("names")
        ingested_files_table.append(
            files_with_headers.select("file_id", "modified_at", names)
        )


def ingest_in_batches(
    files: DataFrame, lines: DataFrame, table: AppendOnlyTable, num_batches: int = 3
) -> None:
    """Ingest a backlog in batches by arrival date, so that a failure loses at most one batch."""
    quantiles = [(i + 1) / num_batches for i in range(num_batches)]
    day = to_date("modified_at")
    (batch_end_dates,) = files.agg(percentile_approx(day, quantiles)).first()
    for lower_bound, upper_bound in pairwise(
        [None, *sorted(set(batch_end_dates or ()))]
    ):
        in_batch = (
            (day <= upper_bound) & (day > lower_bound)
            if lower_bound
            else day <= upper_bound
        )
        ingest_with_schema_evolution(files.filter(in_batch), lines, table)


def build_column_report(table: AppendOnlyTable) -> DataFrame:
    """Report each stored column's position, first source file, file count and non-null count."""
    columns = _get_data_columns(table)
    if not columns:
        return small_frame(table.spark, [], COLUMN_REPORT_SCHEMA)
    row_count, *value_counts = (
        table.read().agg(*map(count, ["*", *map(quoted, columns)])).first()
    )
    column_stats = small_frame(
        table.spark,
        [(name, i + 1, row_count, value_counts[i]) for i, name in enumerate(columns)],
        "column_name string, column_position int, row_count bigint, value_count bigint",
    ).withColumn("name", lower("column_name"))
    file_stats = (
        _get_ingested_files_table(table)
        .read()
        .withColumn("name", explode("names"))
        .groupBy("name")
        .agg(
            F.min(struct("modified_at", "file_id"))["file_id"].alias("first_file_id"),
            count("*").alias("file_count"),
        )
    )
    return column_stats.join(file_stats, "name").select(
        [c.split()[0] for c in COLUMN_REPORT_SCHEMA.split(", ")]
    )


def _column_names_in_arrival_order(files_with_headers: DataFrame) -> list[str]:
    """Return the distinct header names in first-seen order and spelling, collecting one row each."""
    first_seen = F.min(struct("modified_at", "file_id", "position", "name")).alias(
        "first"
    )
    names = files_with_headers.select(
        "*", posexplode(header_names("header")).alias("position", "name")
    )
    first_occurrences = (
        names.groupBy(lower("name")).agg(first_seen).select("first.*").collect()
    )
    return [row.name for row in sorted(first_occurrences)]


def _get_data_columns(table: AppendOnlyTable) -> list[str]:
    return table.read().columns[len(LINEAGE_COLUMNS) :] if table.exists() else []


def _get_ingested_files_table(table: AppendOnlyTable) -> AppendOnlyTable:
    return AppendOnlyTable(table.spark, table.database, f"{table.name}_files")
