"""Tests for catalog tables, upserts and the shared checkpoint directory."""

from datetime import date
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from gridtriage.session import small_frame
from gridtriage.sources.merges import upsert
from gridtriage.sources.schemes import PartitionScheme
from gridtriage.sources.tables import NoPartitionError, PartitionedTable, WholeTable
from gridtriage.sources.workspace import checkpoint, get_checkpoint_dir
from tests.support import (
    create_table_over_existing_partitions,
    row_multiset,
    with_failing_tasks,
    list_checkpoint_dirs,
)

SEPTEMBER, OCTOBER = (2022, 9), (2022, 10)
STORED_ROWS = [("a", "1", 2021, 12), ("b", "2", *SEPTEMBER), ("c", "3", *OCTOBER)]


@pytest.fixture
def rows(spark):
    return partial(
        small_frame, spark, schema="k string, v string, file_year int, file_month int"
    )


@pytest.fixture
def table(spark, database, rows):
    table = PartitionedTable(spark, database, "snapshots", PartitionScheme.MONTH)
    table.overwrite_partitions(rows(STORED_ROWS))
    return table


def test_partitions_sort_numerically_and_exclude_default_partition(table, rows):
    table.append(rows([("d", "4", None, None)]))
    assert table.partitions() == [(2021, 12), SEPTEMBER, OCTOBER]
    assert table.newest_partition() == OCTOBER


def test_reads_only_requested_partitions(table, rows):
    table.append(rows([("d", "4", 2021, 9), ("e", "5", 2022, 12)]))
    selected_df = table.read_partitions((2021, 12), SEPTEMBER)
    assert row_multiset(selected_df) == row_multiset(STORED_ROWS[:2])
    assert len(selected_df.inputFiles()) == 2
    assert table.read_partitions().isEmpty()


def test_no_partition_error_includes_table_name(spark, database):
    with pytest.raises(NoPartitionError, match=f"{database}.absent"):
        PartitionedTable(
            spark, database, "absent", PartitionScheme.MONTH
        ).newest_partition()


def test_overwrite_matches_columns_by_name_and_preserves_other_partitions(spark, table):
    other_files = table.files((2021, 12), OCTOBER)
    for _ in range(2):
        table.overwrite_partition(
            small_frame(spark, [("9", "z")], "V string, K string"), SEPTEMBER
        )
    assert row_multiset(table.read()) == row_multiset(
        [STORED_ROWS[0], ("z", "9", *SEPTEMBER), STORED_ROWS[2]]
    )
    assert table.files((2021, 12), OCTOBER) == other_files


def test_overwrite_with_no_rows_leaves_partition_registered_and_empty(table, rows):
    table.overwrite_partition(rows([]), OCTOBER)
    table.overwrite_partition(rows([]), (2022, 11))
    assert row_multiset(table.read()) == row_multiset(STORED_ROWS[:2])
    assert table.partitions()[-2:] == [OCTOBER, (2022, 11)]


def test_rerun_overwrites_same_run_date_partition(spark, database):
    runs_table = PartitionedTable(spark, database, "runs", PartitionScheme.RUN_DATE)
    monday, tuesday, wednesday = (date(2022, 11, day) for day in (7, 8, 9))
    for row_count, run_date in [
        (1, monday),
        (3, tuesday),
        (2, tuesday),
        (1, wednesday),
        (0, wednesday),
    ]:
        runs_table.overwrite_partition(spark.range(row_count), (run_date,))
    assert row_multiset(runs_table.read()) == row_multiset(
        [(0, monday), (0, tuesday), (1, tuesday)]
    )


def test_failed_write_leaves_table_unchanged(table, rows):
    for partition in (OCTOBER, (2022, 11)):
        with pytest.raises(SparkRuntimeException, match="staged failure"):
            table.overwrite_partition(with_failing_tasks(table.read()), partition)
    assert row_multiset(table.read()) == row_multiset(STORED_ROWS)
    assert table.newest_partition() == OCTOBER


def test_overwrite_rejects_mismatched_columns(table, rows):
    with pytest.raises(ValueError, match=r"missing \['v'\], unknown \['w'\]"):
        table.overwrite_partition(
            rows(STORED_ROWS).withColumnRenamed("v", "w"), OCTOBER
        )


def test_dropped_table_keeps_files_and_recovers_partitions_when_recreated(
    spark, database, table, rows
):
    assert all(
        f"/{database}.db/snapshots/file_year=" in file for file in table.files(OCTOBER)
    )
    spark.sql(f"DROP TABLE {table.identifier}")
    table.create(rows([]).schema)
    assert row_multiset(table.read()) == row_multiset(STORED_ROWS)


@pytest.mark.parametrize("spellings", [["09"], ["9", "09", "009"]])
@pytest.mark.parametrize("new_rows", [[("z", "9", *SEPTEMBER)], []])
def test_overwrite_replaces_all_zero_padded_variants_of_partition(
    spark, database, rows, spellings, new_rows
):
    table = create_table_over_existing_partitions(spark, database, ["08", *spellings])
    august_files = table.files((2022, 8))
    with pytest.raises(SparkRuntimeException, match="staged failure"):
        table.overwrite_partition(with_failing_tasks(table.read()), SEPTEMBER)
    assert table.read_partitions(SEPTEMBER).count() == len(spellings)

    table.overwrite_partition(rows(new_rows), SEPTEMBER)
    for _ in range(2):
        assert row_multiset(table.read()) == row_multiset(
            [("old", "08", 2022, 8), *new_rows]
        )
        assert table.files((2022, 8)) == august_files
        spark.sql(f"DROP TABLE {table.identifier}")
        table.create(rows([]).schema)


def test_overwrite_all_drops_partitions_missing_from_input(table, rows):
    table.overwrite_all(rows([("z", "9", *SEPTEMBER), ("y", "8", 2023, 1)]))
    assert table.partitions() == [SEPTEMBER, (2023, 1)] and table.read().count() == 2


def test_invalid_partition_is_logged_and_skipped_only_in_strict_mode(
    table, rows, caplog
):
    table.append(
        rows(
            [("x", "0", *partition) for partition in [(9999, 12), (2022, 13), (22, 11)]]
        )
    )
    assert table.newest_partition() == (9999, 12)
    assert (
        f"{table} has the stray PARTITION (file_year = 2022, file_month = 13)"
        in caplog.text
    )
    assert table.newest_partition(strict=True) == OCTOBER
    table.drop_partitions([row[2:] for row in STORED_ROWS])
    with pytest.raises(NoPartitionError, match=f"{table} has no valid partition"):
        table.newest_partition(strict=True)


def test_upsert_rewrites_only_affected_partitions(table, rows):
    unaffected_files = table.files((2021, 12))
    checkpoints_before = list_checkpoint_dirs(table.spark)
    changes = [("b", "new", *SEPTEMBER), ("x", "new", *OCTOBER), ("y", "new", 2023, 1)]
    upsert(table, rows(changes), ["k"])
    assert row_multiset(table.read()) == row_multiset(
        [STORED_ROWS[0], STORED_ROWS[2], *changes]
    )
    assert table.files((2021, 12)) == unaffected_files
    assert list_checkpoint_dirs(table.spark) == checkpoints_before


def test_upsert_recovers_from_failure_after_old_files_are_deleted(
    table, rows, monkeypatch
):
    def fail_mid_overwrite(self, _df):
        self.empty_partition(OCTOBER)
        raise InterruptedError

    changes = [("x", "new", *OCTOBER)]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(PartitionedTable, "overwrite_partitions", fail_mid_overwrite)
        upsert(table, rows(changes), ["k"])
    upsert(table, rows(changes), ["k"])
    assert row_multiset(table.read()) == row_multiset(STORED_ROWS + changes)


def test_whole_table_supports_self_overwrite_and_survives_failed_writes(
    spark, database
):
    table = WholeTable(spark, database, "counter")
    table.replace(spark.range(2))
    for _ in range(3):
        table.replace(table.read().withColumn("id", col("id") + 10))
    with pytest.raises(SparkRuntimeException, match="staged failure"):
        table.replace(with_failing_tasks(table.read()))
    with pytest.raises(ValueError, match="do not fit"):
        table.replace(table.read().toDF("other"))
    assert row_multiset(table.read()) == row_multiset([(30,), (31,)])


def test_checkpoint_writes_to_configured_directory(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoints_before = set(checkpoint_dir.glob("*/rdd-*"))
    assert checkpoint(spark.range(3)).count() == 3
    assert set(checkpoint_dir.glob("*/rdd-*")) > checkpoints_before


def test_cluster_requires_configured_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
