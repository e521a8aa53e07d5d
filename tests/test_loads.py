"""Tests for the generic load and the jobs that keep level 1 in sync with the raw tables."""

from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException

from gridtriage.plans import queries, refresh, sql, totals
from gridtriage.plans import scoring_run as run
from gridtriage.plans.loads import (
    Extract,
    Load,
    TableRef,
    UnfinishedLoadError,
    extract_latest_partition,
    run_load,
    resolve_target_partition,
)
from gridtriage.session import small_frame
from gridtriage.sources.schemas import CUSTOMER_TABLE, SURVEY_TABLE
from gridtriage.sources.schemes import PartitionScheme
from gridtriage.sources.tables import NoPartitionError
from tests.support import (
    assert_matches_sql,
    row_multiset,
    with_failing_tasks,
    with_file_month,
    write_exports,
)

TODAY = date(2022, 11, 7)
MONTHLY = TableRef("monthly", PartitionScheme.MONTH)
DAILY = TableRef("daily", PartitionScheme.RUN_DATE)


@pytest.fixture
def databases(spark, tmp_path):
    """Import three customer months and one survey month as raw data, leaving level 1 empty."""
    customer_rows = [
        *with_file_month(2021, 12, {"equip": 1, "sum_of_customers": "N/A"}),
        *with_file_month(
            2022, 9, {"equip": 1, "sum_of_customers": "7"}, {"sum_of_customers": "-2"}
        ),
        *with_file_month(2022, 10, *[{"equip": 1, "sum_of_customers": " 8.0"}] * 3),
    ]
    exports = {
        CUSTOMER_TABLE: customer_rows,
        SURVEY_TABLE: with_file_month(2022, 8, {"equip": 1}),
    }
    folder = write_exports(tmp_path, **exports)
    return queries.import_inputs(spark, folder, run.RAW_INPUTS, newest_only=False)


@pytest.mark.parametrize("older", [(2021, 12), (2022, 3)])
def test_target_partition_uses_latest_month_across_sources(older):
    extracts = [
        Extract(None, PartitionScheme.MONTH, (2022, 9)),
        Extract(None, PartitionScheme.RUN_DATE, (date(2030, 1, 1),)),
        Extract(None, PartitionScheme.MONTH_AND_RUN_DATE, (*older, TODAY)),
    ]
    assert resolve_target_partition(PartitionScheme.MONTH, extracts, TODAY) == (2022, 9)
    assert resolve_target_partition(PartitionScheme.MONTH, extracts[::-1], TODAY) == (
        2022,
        9,
    )
    assert resolve_target_partition(PartitionScheme.MONTH, extracts[1:2], TODAY) == (
        0,
        0,
    )
    assert resolve_target_partition(PartitionScheme.RUN_DATE, extracts, TODAY) == (
        TODAY,
    )
    assert resolve_target_partition(
        PartitionScheme.MONTH_AND_RUN_DATE, extracts, TODAY
    ) == (2022, 9, TODAY)


def test_transform_receives_latest_partitions_in_source_order(spark, database):
    for i, month in enumerate([(2022, 9), (2022, 10)]):
        MONTHLY.at(spark, database).overwrite_partition(spark.range(i, i + 1), month)
    DAILY.at(spark, database).overwrite_partition(
        spark.range(5, 6), (date(2022, 1, 1),)
    )
    received_ids = []

    def transform(*source_dfs):
        received_ids.extend(df.first().id for df in source_dfs)
        return source_dfs[1].select("id")

    load = Load(
        [DAILY, MONTHLY], transform, TableRef("result", PartitionScheme.RUN_DATE)
    )
    assert row_multiset(run_load(spark, load, database, TODAY)) == row_multiset(
        [(1, TODAY)]
    )
    assert received_ids == [5, 1]


def test_monthly_table_can_be_read_by_run_date_column(spark, database):
    rows = [(date(2022, 10, 4), 2022, 10), (TODAY, 2022, 10), (TODAY, 2022, 8)]
    schema = "execution_date date, file_year int, file_month int"
    MONTHLY.at(spark, database).overwrite_partitions(small_frame(spark, rows, schema))
    extract = extract_latest_partition(
        TableRef(MONTHLY.name, PartitionScheme.RUN_DATE).at(spark, database)
    )
    assert (extract.partition, row_multiset(extract.rows)) == (
        (TODAY,),
        row_multiset(rows[1:]),
    )


@pytest.mark.parametrize("source", [MONTHLY, DAILY], ids=lambda source: source.name)
def test_load_fails_before_writing_when_source_has_no_partitions(
    spark, database, source
):
    load = Load([source], lambda df: df, TableRef("result", PartitionScheme.MONTH))
    with pytest.raises(NoPartitionError, match=f"{database}.{source.name}"):
        run_load(spark, load, database, TODAY)
    assert not load.target.at(spark, database).exists()


def test_downstream_load_fails_while_upstream_load_is_unfinished(spark, database):
    MONTHLY.at(spark, database).overwrite_partition(spark.range(1), (2022, 9))
    upstream = Load([MONTHLY], lambda df: df.select("id"), DAILY)
    downstream = Load(
        [DAILY], lambda df: df, TableRef("result", PartitionScheme.RUN_DATE)
    )
    run_load(spark, upstream, database, TODAY)
    with pytest.raises(SparkRuntimeException, match="staged failure"):
        run_load(
            spark,
            Load([MONTHLY], lambda df: with_failing_tasks(df.select("id")), DAILY),
            database,
            TODAY,
        )

    with pytest.raises(UnfinishedLoadError, match=f"{database}.daily"):
        run_load(spark, downstream, database, TODAY)
    run_load(spark, upstream, database, TODAY, resume=True)
    assert row_multiset(run_load(spark, downstream, database, TODAY)) == row_multiset(
        [(0, TODAY)]
    )


def test_custom_load_is_idempotent(spark, data_dir):
    assert_matches_sql(
        queries.rated_survey(spark, data_dir), sql.RATED_SURVEY, data_dir
    )


def test_latest_partitions_are_selected_from_all_listed_partitions(spark, data_dir):
    assert_matches_sql(
        queries.newest_extracts(spark, data_dir), sql.NEWEST_EXTRACTS, data_dir
    )


def test_load_supports_uppercase_columns_and_zero_padded_months(spark, database):
    for name, month_type in [("monthly", "STRING"), ("result", "INT")]:
        spark.sql(
            f"CREATE TABLE {database}.{name} (EQUIP INT, FILE_YEAR INT, FILE_MONTH {month_type}) "
            "USING PARQUET PARTITIONED BY (FILE_YEAR, FILE_MONTH)"
        )
    spark.sql(f"INSERT INTO {database}.monthly VALUES (1, 2021, '12'), (2, 2022, '09')")
    load = Load(
        [MONTHLY],
        lambda df: df.select("equip"),
        TableRef("result", PartitionScheme.MONTH),
    )
    for _ in range(2):
        assert row_multiset(run_load(spark, load, database, TODAY)) == row_multiset(
            [(2, 2022, 9)]
        )


def test_refresh_loads_only_when_raw_table_has_new_partitions(spark, databases):
    assert refresh.refresh_if_new_partitions(spark, *databases, TODAY) == [
        (CUSTOMER_TABLE, 3, 0, True, 3),
        (SURVEY_TABLE, 1, 0, True, 1),
    ]
    refresh.backfill_missing_months(spark, run.LEVEL1_LOADS[0], *databases)
    level1_tables = [target.at(spark, databases[1]) for target in run.LEVELS[1]]
    files_before = [table.files(*table.partitions()) for table in level1_tables]
    assert refresh.refresh_if_new_partitions(spark, *databases, TODAY) == [
        (CUSTOMER_TABLE, 3, 3, False, 0),
        (SURVEY_TABLE, 1, 1, False, 0),
    ]
    assert [table.files(*table.partitions()) for table in level1_tables] == files_before


def test_backfill_adds_missing_months_without_rewriting_existing_partitions(
    spark, databases
):
    raw_db, refined_db = databases
    load = run.LEVEL1_LOADS[0]
    level1_table = run.CUSTOMERS_L1.at(spark, refined_db)
    run.RAW_CUSTOMERS.at(spark, raw_db).empty_partition((2022, 1))
    run_load(spark, load, refined_db, TODAY, raw_db)
    october_files = level1_table.files((2022, 10))

    loaded_months = refresh.backfill_missing_months(spark, load, *databases)
    assert loaded_months == [(2021, 12), (2022, 1), (2022, 9)]
    assert row_multiset(
        totals.compute_customer_totals(level1_table, loaded_months)
    ) == row_multiset(
        [(2021, 12, True, 1, None), (2022, 9, True, 2, 5), (2022, 10, False, 3, 24)]
    )
    assert level1_table.files((2022, 10)) == october_files
    assert refresh.backfill_missing_months(spark, load, *databases) == []
