"""Control totals computed from the stored tables, used to verify that a load is complete."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, zeroifnull

from gridtriage.operators.counts import count_equipment
from gridtriage.operators.reshape import union_by_name
from gridtriage.plans.loads import extract_latest_partition
from gridtriage.session import small_frame
from gridtriage.sources.schemes import Partition
from gridtriage.sources.tables import PartitionedTable


def count_stored_partitions(tables: Iterable[PartitionedTable]) -> DataFrame:
    """Count rows and distinct equipment in every non-empty partition of the tables."""
    return _count_by_table((table, table.read()) for table in tables)


def count_extracted_partitions(tables: Iterable[PartitionedTable]) -> DataFrame:
    """Count rows and distinct equipment in the partition a load would read from each table."""
    return _count_by_table(
        (table, extract_latest_partition(table).rows) for table in tables
    )


def compute_customer_totals(
    level1_table: PartitionedTable, loaded_partitions: Sequence[Partition] = ()
) -> DataFrame:
    """Count rows and sum customers per level-1 partition, flagging the partitions just loaded."""
    return _aggregate_by_partition(
        level1_table,
        level1_table.scheme.selects(loaded_partitions).alias("loaded_now"),
        count("*").alias("row_count"),
        F.sum("sum_of_customers").alias("customer_total"),
    )


def compute_rating_totals(ratings_table: PartitionedTable) -> DataFrame:
    """Count rows and distinct equipment and sum the financial ratings per partition."""
    sum_columns = {"financial_total": "financial"}
    return count_equipment(
        ratings_table.read(), ratings_table.scheme.columns, sum_columns
    )


def count_by_run(table: PartitionedTable) -> DataFrame:
    """Count rows and distinct equipment per partition."""
    return count_equipment(table.read(), table.scheme.columns)


def audit_partitions(source: PartitionedTable, target: PartitionedTable) -> DataFrame:
    """Report the status and target row count of each source month of a strict load.

    would_take_over flags the invalid months that a load without `strict` would have preferred.
    """
    loaded_month = source.newest_partition(strict=True)
    is_invalid = source.scheme.is_stray

    def get_status(month: Partition) -> str:
        return (
            "stray"
            if is_invalid(month)
            else "loaded" if month == loaded_month else "older"
        )

    partitions_df = small_frame(
        source.spark,
        [
            (source.name, *month, get_status(month), month > loaded_month)
            for month in source.partitions()
        ],
        "table_name string, file_year int, file_month int, status string, would_take_over boolean",
    )
    row_counts_df = _aggregate_by_partition(target, count("*").alias("row_count"))
    joined_df = partitions_df.join(row_counts_df, target.scheme.columns, "left")
    return joined_df.select(
        *partitions_df.columns, zeroifnull("row_count").alias("rows_loaded")
    )


def _count_by_table(
    table_dfs: Iterable[tuple[PartitionedTable, DataFrame]],
) -> DataFrame:
    keys = ["table_name", "partition_spec"]
    labelled_dfs = [
        df.select(lit(table.name), table.scheme.spec(), "equip").toDF(*keys, "equip")
        for table, df in table_dfs
    ]
    return count_equipment(union_by_name(labelled_dfs), keys)


def _aggregate_by_partition(table: PartitionedTable, *agg_exprs: Column) -> DataFrame:
    return table.read().groupBy(*table.scheme.columns).agg(*agg_exprs)
