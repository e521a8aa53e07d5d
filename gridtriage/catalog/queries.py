"""Partition report jobs that run on a directory of Parquet exports."""

from pyspark.sql import DataFrame, SparkSession

from gridtriage.catalog import feeds, partitions
from gridtriage.sources.exports import import_exports, read_export, read_exports
from gridtriage.sources.schemas import PARTITION_CATALOG, SNAPSHOT_TABLES, TABLE_FEEDS
from gridtriage.sources.schemes import PartitionScheme
from gridtriage.sources.tables import PartitionedTable
from gridtriage.sources.workspace import create_scratch_database


def source_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the four sources as month-partitioned tables and list their partitions."""
    database = create_scratch_database(spark, "sources")
    tables = [
        PartitionedTable(spark, database, name, PartitionScheme.MONTH)
        for name in SNAPSHOT_TABLES
    ]
    import_exports(spark, data_dir, tables)
    return partitions.list_partitions(tables)


def parsed_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the month and run date from every partition spec in the data lake."""
    return partitions.parse_partitions(read_export(spark, data_dir, PARTITION_CATALOG))


def newest_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's latest partition, which is the one a load would read."""
    return partitions.get_latest_partitions(
        read_export(spark, data_dir, PARTITION_CATALOG)
    )


def month_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps in each table's monthly partitions."""
    return partitions.month_gaps(read_export(spark, data_dir, PARTITION_CATALOG))


def target_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month that each target table's next load would write."""
    return feeds.target_months(*_read_catalog_and_feeds(spark, data_dir))


def unprocessed_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the source months that are missing from their target tables."""
    return feeds.find_unprocessed_months(*_read_catalog_and_feeds(spark, data_dir))


def tables_to_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the tables that are stale because an upstream table has new partitions."""
    return feeds.find_tables_to_reload(*_read_catalog_and_feeds(spark, data_dir))


def _read_catalog_and_feeds(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_exports(spark, data_dir, PARTITION_CATALOG, TABLE_FEEDS)
