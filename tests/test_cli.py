"""Tests for the CLI, run in-process against the test SparkSession."""

import pytest

from gridtriage.catalog.sql import MONTH_GAPS
from gridtriage.cli import DONE, FAILED, GATE_CLOSED, main
from gridtriage.history.sql import VALIDITY_PERIODS
from gridtriage.plans.sql import CRITICALITY_SCORES
from gridtriage.reports.sql import PUBLISHED_SCORECARD
from tests.support import assert_matches_sql, row_multiset, get_sample_dir

RUN_DATE = "--run-date=2022-11-07"


def test_end_to_end_from_exports_to_published_tables(spark, tmp_path):
    data_dir = get_sample_dir("sf0.001")
    args_file = tmp_path / "databases.txt"
    args_file.write_text("--raw-db=cli_raw\n--refined-db=cli\n")
    db_args = f"@{args_file}"
    partition_gate_args = [
        "gate",
        "partition",
        "--pair",
        "cli_raw.customer_count",
        "cli.dim_customer_count_l1",
    ]

    assert main(["import", db_args, data_dir]) == DONE
    assert main(partition_gate_args) == DONE
    assert main(["refresh", db_args, RUN_DATE]) == DONE
    assert main(["catch-up", db_args]) == DONE
    assert main(partition_gate_args) == GATE_CLOSED
    assert main(["refresh", db_args, RUN_DATE]) == GATE_CLOSED

    assert main(["score", db_args, RUN_DATE, "--levels", "2", "3"]) == DONE
    assert not spark.catalog.tableExists("cli.fact_criticality_l4")
    assert main(["score", db_args, RUN_DATE, "--resume"]) == DONE
    assert main(["scorecard", db_args, RUN_DATE]) == DONE
    assert main(["history", db_args]) == DONE
    assert main(["rescore", db_args]) == DONE
    assert_matches_sql(
        spark.table("cli.fact_criticality_l4"), CRITICALITY_SCORES, data_dir
    )
    assert_matches_sql(
        spark.table("cli.equipment_scorecard"), PUBLISHED_SCORECARD, data_dir
    )
    assert_matches_sql(
        spark.table("cli.criticality_periods"), VALIDITY_PERIODS, data_dir
    )
    rescored_df = spark.table("cli.monthly_criticality").select(
        "equip", "criticality_score"
    )
    active_df = spark.table("cli.current_criticality").filter("active")
    assert row_multiset(rescored_df) == row_multiset(
        active_df.select(rescored_df.columns)
    )

    freshness_gate_args = [
        "gate",
        "table",
        "cli.fact_criticality_l4",
        "--column=execution_date",
    ]
    assert main([*freshness_gate_args, RUN_DATE]) == DONE
    assert main([*freshness_gate_args, "--run-date=2022-11-08"]) == GATE_CLOSED


def test_missing_source_table_is_logged_by_name(database, caplog):
    assert main(["score", "--raw-db", database, "--refined-db", database]) == FAILED
    assert f"{database}.customer_count has no partition" in caplog.text


def test_new_file_opens_gate_and_is_ingested(database, tmp_path, capsys):
    (tmp_path / "counts_2022-11-07.csv").write_text("equip\n1\n2\n")
    assert main(["gate", "file", str(tmp_path), RUN_DATE]) == DONE
    target_args = ["--database", database, "--table", "counts", "--month", "2022-11"]
    assert main(["ingest-csv", str(tmp_path), *target_args]) == DONE
    assert capsys.readouterr().out.splitlines() == [
        "gate open",
        f"{database}.counts: 2 rows",
    ]


def test_listed_job_runs_by_name(spark, awkward_dir, tmp_path, capsys):
    assert main(["jobs"]) == DONE
    assert "catalog.month_gaps" in capsys.readouterr().out
    output_dir = str(tmp_path / "gaps")
    assert (
        main(["job", "catalog.month_gaps", awkward_dir, "--output", output_dir]) == DONE
    )
    assert_matches_sql(spark.read.parquet(output_dir), MONTH_GAPS, awkward_dir)


def test_job_persists_tables_in_specified_database(spark, awkward_dir):
    assert (
        main(["job", "quality.rule_failures", awkward_dir, "--database", "audits"])
        == DONE
    )
    assert not spark.table("audits.customer_count_quarantine").isEmpty()


@pytest.mark.parametrize(
    "line",
    [
        "",
        "gate",
        "job unknown.job .",
        "ingest-csv . --database=d --table=t --month=2022-13",
    ],
)
def test_rejects_invalid_arguments(line):
    with pytest.raises(SystemExit, match="2"):
        main(line.split())
