"""Crash-safe merges and upserts into existing partitions.

Spark overwrites a partition by deleting its directory and moving the new one into place, so a
failure between the two steps would lose data. The merged rows are therefore staged in shared
storage first and the staging path is recorded in a table property, which lets the next merge
complete an interrupted one.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from gridtriage.sources.folders import remove_scratch_folder
from gridtriage.sources.schemes import Partition
from gridtriage.sources.tables import PartitionedTable
from gridtriage.sources.workspace import new_scratch_path

UNFINISHED_MERGE_PROPERTY = "gridtriage.unfinished_merge"


def merge_into(
    table: PartitionedTable,
    partitions: Sequence[Partition],
    merge: Callable[[DataFrame], DataFrame],
    arrange: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Overwrite partitions of an existing table with the result of applying `merge` to their rows.

    The merged rows must include the partition columns. Partitions with no merged rows are left
    unchanged. `arrange` can repartition the staged rows before they are written to the table.
    """
    apply_pending_merge(table)
    merged_df = merge(table.read_partitions(*partitions))
    if not table.files(*partitions):
        table.overwrite_partitions(merged_df)
        return
    staging_path = new_scratch_path(table.spark, "merge")
    merged_df.write.parquet(staging_path)
    table.set_property(UNFINISHED_MERGE_PROPERTY, staging_path)
    apply_pending_merge(table, arrange)
    remove_scratch_folder(table.spark, staging_path)


def upsert(table: PartitionedTable, updates_df: DataFrame, keys: Sequence[str]) -> None:
    """Upsert rows by key, rewriting only the affected partitions.

    A key must always map to the same partition.
    """

    def merge_updates(existing_df: DataFrame) -> DataFrame:
        unchanged_df = existing_df.join(updates_df, list(keys), "left_anti")
        return unchanged_df.unionByName(updates_df).hint(
            "rebalance", *table.scheme.columns
        )

    table.create(updates_df.schema)
    # The initial load is often a full backfill, so skip the partition scan if the table is empty.
    merge_into(
        table,
        table.scheme.partitions_in(updates_df) if table.partitions() else [],
        merge_updates,
    )


def apply_pending_merge(
    table: PartitionedTable, arrange: Callable[[DataFrame], DataFrame] = lambda df: df
) -> None:
    """Write the staged rows of a pending merge to the table, if there is one."""
    if staging_path := table.get_property(UNFINISHED_MERGE_PROPERTY):
        staged_df = table.spark.read.schema(table.read().schema).parquet(staging_path)
        table.overwrite_partitions(arrange(staged_df))
        table.unset_property(UNFINISHED_MERGE_PROPERTY)
