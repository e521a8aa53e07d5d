"""Ingestion jobs that run on a directory of Parquet exports."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gridtriage.functions.months import Month
from gridtriage.ingest import evolution, history, landing, layouts, supplements
from gridtriage.operators.reshape import union_with_label
from gridtriage.operators.snapshots import in_month
from gridtriage.session import run_concurrently
from gridtriage.sources import schemas
from gridtriage.sources.exports import read_export, read_exports
from gridtriage.sources.schemes import PartitionScheme
from gridtriage.sources.tables import AppendOnlyTable, PartitionedTable
from gridtriage.sources.workspace import create_scratch_database

# Default month to merge supplements for.
SUPPLEMENTED_MONTH = (2022, 9)


def read_landing_zone(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the landing zone's file listing and file lines."""
    return read_exports(spark, data_dir, schemas.LANDING_FILES, schemas.LANDING_LINES)


def column_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column definitions from the file headers in each folder."""
    return layouts.infer_column_definitions(*read_landing_zone(spark, data_dir))


def delivery_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report header and line errors for every file in the customer and survey folders."""
    return layouts.validate_deliveries(*read_landing_zone(spark, data_dir))


def survey_history(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Ingest all delivered survey files and return the stored table."""
    database = database or create_scratch_database(spark, "ingest")
    table = PartitionedTable(
        spark, database, "load_serving_history", PartitionScheme.DELIVERY_MONTH
    )
    files, lines = read_landing_zone(spark, data_dir)
    return history.ingest_history(
        files, lines, landing.SURVEY_FOLDER, schemas.SURVEY_COLUMNS, table
    )


def supplemented_customers(
    spark: SparkSession,
    data_dir: str,
    month: Month = SUPPLEMENTED_MONTH,
    database: str | None = None,
) -> DataFrame:
    """Write one month's customer snapshot, upsert its supplements and return the partition."""
    database = database or create_scratch_database(spark, "ingest")
    table = PartitionedTable(
        spark, database, "customer_count_supplemented", PartitionScheme.MONTH
    )
    snapshot_df = in_month(read_export(spark, data_dir, schemas.CUSTOMER_TABLE), month)
    table.overwrite_partition(
        supplements.to_merged_schema(snapshot_df.hint("rebalance")), month
    )
    return supplements.merge_supplements(
        table, month, *read_landing_zone(spark, data_dir)
    )


def delivered_columns(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Ingest both feeds with schema evolution and report the stored columns."""
    database = database or create_scratch_database(spark, "ingest")
    files, lines = read_landing_zone(spark, data_dir)

    def ingest_folder(folder: str) -> DataFrame:
        table = AppendOnlyTable(
            spark, database, f"{folder.rpartition('/')[2]}_as_delivered"
        )
        evolution.ingest_in_batches(landing.deliveries(files, folder), lines, table)
        return evolution.build_column_report(table)

    reports = run_concurrently(
        spark, [partial(ingest_folder, folder) for folder in landing.FOLDER_COLUMNS]
    )
    return union_with_label(dict(zip(landing.FOLDER_COLUMNS, reports)), "folder")
