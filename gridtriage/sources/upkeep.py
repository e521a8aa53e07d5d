"""Maintenance for partitioned tables: small-file compaction and archival of old runs."""

from datetime import date, timedelta
from functools import partial
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    pmod,
    regexp_replace,
    substring_index,
)

from gridtriage.session import small_frame
from gridtriage.sources.merges import apply_pending_merge, merge_into
from gridtriage.sources.schemes import Partition, PartitionScheme
from gridtriage.sources.tables import PartitionedTable

TARGET_FILE_BYTES = 128 << 20

# Table property listing the runs that have been archived but not yet dropped from the table.
ARCHIVED_PROPERTY = "gridtriage.archived"


def compact(
    table: PartitionedTable, target_bytes: int = TARGET_FILE_BYTES
) -> list[Partition]:
    """Rewrite only the partitions that need compaction and return them.

    A partition is skipped if it has a single directory with a canonical (unpadded) spec, at most
    one file below half the target size and none above twice the target size. This is determined
    from the file listing. Rerunning after an interruption neither loses nor duplicates rows. Data
    shrinks when small files are merged, so a partition may be rewritten more than once.
    """
    apply_pending_merge(table)
    attempted: set[tuple[Partition, int]] = set()
    while plan := dict(
        _compute_target_file_counts(table, target_bytes).items() - attempted
    ):
        merge_into(
            table,
            list(plan),
            lambda rows: rows,
            partial(_repartition_for_compaction, table.scheme, plan),
        )
        attempted |= plan.items()
    # Any partition that still has a non-canonical spec received no new file, so it is empty.
    empty_partitions = {
        p for p in table.respelled_partitions() if table.read_partitions(p).isEmpty()
    }
    for partition in empty_partitions:
        table.empty_partition(partition)
    return sorted(empty_partitions | {partition for partition, _ in attempted})


def list_data_files(table: PartitionedTable) -> DataFrame:
    """Return (partition_spec, length) for each data file, using file listings only.

    The spec is taken verbatim from the directory path.
    """
    paths = table.read().inputFiles() if table.exists() else []
    folders = sorted({unquote(path.rpartition("/")[0]) for path in paths})
    if not folders:
        return small_frame(table.spark, [], "partition_spec string, length bigint")
    files_df = table.spark.read.format("binaryFile").load(folders)
    return files_df.select(_partition_spec_from_path(table.scheme, "path"), "length")


def read_with_file_stats(table: PartitionedTable) -> DataFrame:
    """Read the table, adding the partition_spec and file_count of each row's directory."""
    file_counts_df = (
        list_data_files(table)
        .groupBy("partition_spec")
        .agg(count("*").alias("file_count"))
    )
    df = table.read().select(
        "*", _partition_spec_from_path(table.scheme, "_metadata.file_path")
    )
    return df.join(broadcast(file_counts_df), "partition_spec").select(
        *df.columns, "file_count"
    )


def archive_old_runs(
    table: PartitionedTable, archive: PartitionedTable, run_date: date, keep_days: int
) -> list[Partition]:
    """Move runs dated more than `keep_days` before `run_date` to the archive and return them.

    The latest run is always retained because the next load reads it. Runs are dropped only after
    all of them have been archived and recorded in a table property, so an interruption loses no
    data and the next call completes the move.
    """
    resumed_runs = _drop_archived_partitions(table)
    cutoff = (run_date - timedelta(days=keep_days),)
    expired_runs = [run for run in table.partitions()[:-1] if run < cutoff]
    if expired_runs:
        archive.overwrite_partitions(table.read_partitions(*expired_runs))
        table.set_property(
            ARCHIVED_PROPERTY, ",".join(day.isoformat() for (day,) in expired_runs)
        )
    return sorted([*resumed_runs, *_drop_archived_partitions(table)])


def _drop_archived_partitions(table: PartitionedTable) -> list[Partition]:
    archived_dates = table.get_property(ARCHIVED_PROPERTY)
    if not archived_dates:
        return []
    runs = [(date.fromisoformat(day),) for day in archived_dates.split(",")]
    table.drop_partitions(runs)
    table.unset_property(ARCHIVED_PROPERTY)
    return runs


def _compute_target_file_counts(
    table: PartitionedTable, target_bytes: int
) -> dict[Partition, int]:
    """Return a target file count, based on current size, for each partition to compact."""
    length = col("length")
    has_uneven_files = (count_if(length < target_bytes / 2) > 1) | (
        F.max(length) > 2 * target_bytes
    )
    folder_stats_df = (
        list_data_files(table)
        .groupBy("partition_spec")
        .agg(F.sum(length), has_uneven_files)
    )
    sizes = {}
    to_compact = table.respelled_partitions()
    for spec, size, is_uneven in folder_stats_df.collect():
        if partition := table.scheme.parse(spec):
            sizes[partition] = sizes.get(partition, 0) + size
            if is_uneven:
                to_compact.add(partition)
    return {
        p: max(round(size / target_bytes), 1)
        for p, size in sizes.items()
        if p in to_compact
    }


def _repartition_for_compaction(
    scheme: PartitionScheme, file_counts: dict[Partition, int], rows: DataFrame
) -> DataFrame:
    """Repartition rows read from the table so that each task writes one output file."""
    offsets = accumulate(file_counts.values(), initial=0)
    partition_ddl = ", ".join(
        f"{name} {data_type}" for name, data_type in scheme.value.items()
    )
    plan_df = small_frame(
        rows.sparkSession,
        [
            (*key, num_files, offset)
            for (key, num_files), offset in zip(file_counts.items(), offsets)
        ],
        f"{partition_ddl}, _files int, _first int",
    )
    return (
        rows.withColumn("_lot", F.hash("_metadata.file_path", "_metadata.row_index"))
        .join(broadcast(plan_df), scheme.columns)
        .repartitionById(
            sum(file_counts.values()), col("_first") + pmod("_lot", "_files")
        )
        .drop("_lot", "_files", "_first")
    )


def _partition_spec_from_path(scheme: PartitionScheme, path_col: str) -> Column:
    folder = regexp_replace(path_col, "/[^/]*$", "")
    return substring_index(folder, "/", -len(scheme.columns)).alias("partition_spec")
