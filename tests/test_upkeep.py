"""Tests that compaction and archiving skip the right partitions and never lose or duplicate rows if interrupted."""

from datetime import date

import pytest
from pyspark.sql.functions import xxhash64

from gridtriage.cli import DONE, main
from gridtriage.sources.schemes import PartitionScheme
from gridtriage.sources.tables import PartitionedTable
from gridtriage.sources.upkeep import (
    archive_old_runs,
    compact,
    list_data_files,
    read_with_file_stats,
)
from tests.support import create_table_over_existing_partitions, row_multiset


def stop(*_args):
    raise InterruptedError


def test_compact_rewrites_only_fragmented_or_non_canonical_partitions(
    spark, database, capsys
):
    table = create_table_over_existing_partitions(
        spark, database, ["7", "08", "9", "09", "09", "10", "10"]
    )
    rows_before = row_multiset(table.read())
    july_files = table.files((2022, 7))
    assert compact(table) == [(2022, 8), (2022, 9), (2022, 10)]
    assert row_multiset(read_with_file_stats(table)) == {
        (*row, f"file_year=2022/file_month={row[-1]}", 1): count
        for row, count in rows_before.items()
    }
    assert table.files((2022, 7)) == july_files
    assert main(["compact", "--database", database, "--table", table.name]) == DONE
    assert "0 partitions compacted" in capsys.readouterr().out


@pytest.mark.parametrize("file_count", [1, 60])
def test_compact_writes_files_near_target_size(spark, database, file_count):
    table = PartitionedTable(spark, database, "sized", PartitionScheme.MONTH)
    input_df = spark.range(0, 30_000, numPartitions=file_count).select(
        xxhash64("id").alias("noise")
    )
    table.overwrite_partition(input_df, (2022, 9))
    assert compact(table, 50_000) == [(2022, 9)]
    assert all(
        25_000 <= file.length <= 100_000 for file in list_data_files(table).collect()
    )
    assert row_multiset(table.read().select("noise")) == row_multiset(input_df)
    assert compact(table, 50_000) == []


def test_compact_recovers_from_interruption_before_dropping_non_canonical_partitions(
    spark, database, monkeypatch
):
    table = create_table_over_existing_partitions(spark, database, ["9", "09"])
    rows_before = row_multiset(table.read())
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedTable, "_drop_other_spellings", stop)
        compact(table)
    compact(table)
    assert (
        row_multiset(table.read()) == rows_before
        and list_data_files(table).count() == 1
    )


def test_archive_moves_old_runs_exactly_once_and_retains_latest_run(
    spark, database, monkeypatch
):
    live_table = PartitionedTable(spark, database, "runs", PartitionScheme.RUN_DATE)
    archive_table = live_table.partitioned_companion("archive")
    live_table.append(
        spark.range(8).selectExpr(
            "id", "make_date(2022, 11, id % 4 + 1) execution_date"
        )
    )
    rows_before = row_multiset(live_table.read())
    retained_files = live_table.files(*live_table.partitions()[2:])

    def empty_first_partition_then_interrupt(table, partitions):
        table.empty_partition(partitions[0])
        stop()

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            PartitionedTable, "drop_partitions", empty_first_partition_then_interrupt
        )
        archive_old_runs(live_table, archive_table, date(2022, 11, 10), keep_days=7)
    assert (
        len(
            archive_old_runs(live_table, archive_table, date(2022, 11, 10), keep_days=7)
        )
        == 2
    )
    assert (
        archive_old_runs(live_table, archive_table, date(2022, 11, 10), keep_days=7)
        == []
    )
    assert set(spark.read.parquet(live_table.folder()).inputFiles()) == retained_files

    assert (
        main(["archive", "--database", database, "--table=runs", "--keep-days=7"])
        == DONE
    )
    assert live_table.partitions() == [(date(2022, 11, 4),)]
    assert (
        row_multiset(live_table.read()) + row_multiset(archive_table.read())
        == rows_before
    )
