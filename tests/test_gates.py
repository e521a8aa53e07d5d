"""Tests for the file, freshness and partition gates, as live checks and as listing reports."""

from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, date_sub, lit

from gridtriage.plans import gates, queries, sql
from gridtriage.sources.schemes import PartitionScheme
from gridtriage.sources.tables import PartitionedTable, WholeTable
from tests.support import assert_matches_sql

TODAY = date(2022, 11, 7)


@pytest.mark.parametrize(
    "entry, is_open",
    [
        ("counts_2022-11-07.csv", True),
        ("_2022-11-07.tmp", True),
        (".2022-11-07", True),
        ("2022-11-07T10:00:00.csv", True),
        ("counts_2022-11-06.csv", False),
        ("counts_20221107.csv", False),
        ("archive/counts_2022-11-07.csv", False),
    ],
)
def test_new_file_gate_checks_only_top_level_file_names(
    spark, tmp_path, entry, is_open
):
    landing_dir = tmp_path / "history [2022-11-07]"
    (landing_dir / entry).parent.mkdir(parents=True)
    (landing_dir / entry).touch()
    assert (
        gates.has_new_file(spark, [str(tmp_path / "absent"), str(landing_dir)], TODAY)
        is is_open
    )


def test_gates_are_closed_for_empty_inputs(spark, tmp_path):
    assert not gates.has_new_file(spark, [], TODAY)
    assert not gates.has_new_file(spark, [str(tmp_path)], TODAY)
    assert not gates.has_fresh_rows(spark, [], "day", TODAY)
    assert not gates.has_new_partition(spark, [])


def test_fresh_rows_gate_uses_latest_date(spark, database):
    dates_df = spark.range(2, 5).select(
        date_sub(lit(TODAY), col("id").cast("int")).alias("day")
    )
    WholeTable(spark, database, "two_days_old").replace(dates_df)
    WholeTable(spark, database, "empty").replace(dates_df.limit(0))
    tables = [f"{database}.empty", f"{database}.two_days_old"]
    assert not gates.has_fresh_rows(spark, tables, "day", TODAY)
    assert gates.has_fresh_rows(spark, tables, "day", TODAY, max_age_days=2)
    assert gates.has_fresh_rows(spark, tables, "day", TODAY - timedelta(days=9))
    assert not gates.has_fresh_rows(spark, tables[:1], "day", TODAY, max_age_days=99)


def test_new_partition_gate_compares_partition_counts(spark, database):
    for name, month_range in {
        "two": (1, 3),
        "other_two": (5, 7),
        "one": (9, 10),
    }.items():
        df = spark.range(*month_range).selectExpr(
            "id", "2022 AS file_year", "id AS file_month"
        )
        PartitionedTable(
            spark, database, name, PartitionScheme.MONTH
        ).overwrite_partitions(df)

    def is_open(*pairs: tuple[str, str]) -> bool:
        qualified_pairs = [
            (f"{database}.{source}", f"{database}.{target}") for source, target in pairs
        ]
        return gates.has_new_partition(spark, qualified_pairs)

    assert not is_open(("two", "other_two"), ("one", "two"))
    assert is_open(("two", "other_two"), ("two", "one"))
    assert is_open(("one", "never_loaded"))


@pytest.mark.parametrize(
    "name", ["new_file_gate", "fresh_rows_gate", "new_partition_gate"]
)
def test_gate_report_matches_reference_sql(spark, data_dir, name):
    report_df = getattr(queries, name)(spark, data_dir)
    assert_matches_sql(report_df, getattr(sql, name.upper()), data_dir)
