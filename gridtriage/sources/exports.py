"""Read and import Parquet exports: one <table>.parquet file or directory per input table."""

from collections.abc import Iterable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gridtriage.functions.conditions import any_of
from gridtriage.operators import snapshots
from gridtriage.operators.snapshots import Sources
from gridtriage.session import run_concurrently
from gridtriage.sources.schemas import SCHEMAS, SNAPSHOT_TABLES
from gridtriage.sources.schemes import PartitionScheme
from gridtriage.sources.tables import PartitionedTable

# Default as-of date for scoring exports, fixed so that results are reproducible.
EXPORT_DATE = date(2022, 11, 7)


def read_export(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def read_exports(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    return [read_export(spark, data_dir, table) for table in tables]


def read_sources(spark: SparkSession, data_dir: str) -> Sources:
    """Read the full monthly history of the four scoring input tables."""
    return Sources(*read_exports(spark, data_dir, *SNAPSHOT_TABLES))


def stream_export(
    spark: SparkSession,
    data_dir: str,
    table: str,
    options: Mapping[str, object] | None = None,
) -> DataFrame:
    """Read an existing export as a stream, passing `options` to Spark's file source."""
    reader = spark.readStream.schema(read_export(spark, data_dir, table).schema)
    # Use a glob pattern: a plain path must be a directory, but a glob can also match a single file.
    return reader.options(**(options or {})).parquet(f"{data_dir}/{{{table}.parquet}}")


def import_exports(
    spark: SparkSession,
    data_dir: str,
    tables: Iterable[PartitionedTable],
    newest_only: bool = False,
) -> None:
    """Load each table from the export of the same name, overwriting the partitions in the export.

    `newest_only` skips history that regular loads never read. It imports only the latest month,
    the latest run date or both, depending on the table's partition scheme.
    """

    def import_table(table: PartitionedTable) -> None:
        df = read_export(spark, data_dir, table.name)
        table.overwrite_partitions(
            _filter_latest_partitions(df, table.scheme) if newest_only else df
        )

    run_concurrently(spark, [partial(import_table, table) for table in tables])


def _filter_latest_partitions(df: DataFrame, scheme: PartitionScheme) -> DataFrame:
    predicates = []
    if scheme is not PartitionScheme.RUN_DATE:
        predicates.append(snapshots.is_of_month(*snapshots.get_latest_months(df)))
    if scheme is not PartitionScheme.MONTH:
        predicates.append(snapshots.matches_run_date(snapshots.get_latest_run_date(df)))
    # Rebalance because the latest rows tend to be clustered, limiting parallelism in later loads.
    return df.filter(any_of(predicates)).hint("rebalance")
