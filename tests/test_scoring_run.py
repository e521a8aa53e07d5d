"""End-to-end tests for the six loads: outputs, partition pruning and resuming a failed run."""

from datetime import date, timedelta
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit

from gridtriage.functions.scores import RATINGS, SUPPLY_SCORES
from gridtriage.history.incremental import rescore
from gridtriage.plans import levels, queries, sql, totals
from gridtriage.plans import scoring_run as run
from gridtriage.reports.scorecard import scorecard
from gridtriage.sources import schemas
from gridtriage.sources.exports import EXPORT_DATE
from gridtriage.sources.tables import NoPartitionError, WholeTable
from gridtriage.sources.workspace import materialize_as_parquet
from tests.support import (
    assert_matches_sql,
    row_multiset,
    with_failing_tasks,
    make_input_df,
    largest_task_share,
    with_file_month,
    get_sample_dir,
    write_exports,
)

ISSUE_DATE = date(2022, 11, 5)
QUERIES_BY_TARGET = {
    run.CUSTOMERS_L1: (queries.typed_customers, sql.TYPED_CUSTOMERS),
    run.SURVEY_L1: (queries.typed_survey, sql.TYPED_SURVEY),
    run.CUSTOMERS_L2: (
        queries.registered_customer_impact,
        sql.REGISTERED_CUSTOMER_IMPACT,
    ),
    run.SURVEY_L2: (queries.registered_survey_scores, sql.REGISTERED_SURVEY_SCORES),
    run.QUALITY_L3: (queries.quality_of_supply, sql.QUALITY_OF_SUPPLY),
    run.CRITICALITY_L4: (queries.criticality_scores, sql.CRITICALITY_SCORES),
}
# Expected (equip, quality_of_supply_score, criticality_score) rows for the small_fleet fixture.
SMALL_FLEET_SCORES = [(1, 4, 2.8), (1, 3, 2.4), (2, 1, 1.8), (3, None, 1.5)]


@pytest.fixture
def small_fleet(spark, tmp_path):
    """Import a small fleet and return the raw and refined database names.

    Equipment 1 has two customer counts, 2 is missing from the customer and survey feeds,
    3 is not registered, and 4 appears only in old partitions.
    """
    ratings = {
        "safety": 2,
        "environmental": 1,
        "financial": 3,
        "execution_date": ISSUE_DATE,
    }
    exports = {
        schemas.CUSTOMER_TABLE: with_file_month(
            2022,
            10,
            {"equip": 1, "sum_of_customers": "5001"},
            {"equip": 1, "sum_of_customers": "0"},
            {"equip": 3, "sum_of_customers": "9000"},
        ),
        schemas.SURVEY_TABLE: with_file_month(
            2022, 8, {"equip": 1, "high_load_serving": "3.0"}
        ),
        schemas.REGISTER_TABLE: with_file_month(2022, 9, {"equip": 1}, {"equip": 2}),
        schemas.RATINGS_TABLE: with_file_month(
            2022, 10, *[{"equip": n, **ratings} for n in (1, 2, 3)]
        ),
    }
    for rows in exports.values():
        rows += with_file_month(
            2021, 12, {"equip": 4, "execution_date": date(2022, 1, 4)}
        )
    return queries.import_inputs(
        spark, write_exports(tmp_path, **exports), newest_only=False
    )


def collect_scores(outputs):
    level4_df = outputs[run.CRITICALITY_L4]
    return row_multiset(
        level4_df.select("equip", "quality_of_supply_score", "criticality_score")
    )


def list_files_by_target(spark, refined_db):
    tables = {target: target.at(spark, refined_db) for target in run.TARGETS}
    return {
        target: table.files(*table.partitions()) for target, table in tables.items()
    }


@pytest.mark.parametrize("target", QUERIES_BY_TARGET, ids=lambda target: target.name)
def test_each_load_matches_reference_sql(spark, target):
    (query, expected), data_dir = QUERIES_BY_TARGET[target], get_sample_dir("sf0.001")
    assert_matches_sql(query(spark, data_dir), expected, data_dir)


def test_all_tables_match_reference_sql_after_rerun_on_edge_cases(spark, awkward_dir):
    databases = queries.import_inputs(spark, awkward_dir, newest_only=False)
    for _ in range(2):
        run.run_scoring(spark, *databases, EXPORT_DATE)
    for target, (_, expected) in QUERIES_BY_TARGET.items():
        assert_matches_sql(target.at(spark, databases[1]).read(), expected, awkward_dir)


def test_preview_matches_scores_of_full_run(spark, awkward_dir):
    preview_df = queries.previewed_scores(spark, awkward_dir)
    assert_matches_sql(preview_df, sql.PREVIEWED_SCORES, awkward_dir)


def test_run_prunes_old_partitions_and_preserves_other_run_dates(spark, small_fleet):
    for table in run.get_input_tables(spark, *small_fleet):
        for file in table.files(table.partitions()[0]):
            # Deliberately corrupted for this test: reading the file would fail the run.
            Path(urlparse(file).path).write_text("not parquet")
    assert collect_scores(
        run.run_scoring(spark, *small_fleet, EXPORT_DATE)
    ) == row_multiset(SMALL_FLEET_SCORES)
    sources = run.read_stored_sources(spark, *small_fleet)
    rescored_df = rescore(WholeTable(spark, small_fleet[1], "monthly"), sources)
    for worst_case_df in (
        scorecard(sources, 2022),
        rescored_df.select("equip", "new.*"),
    ):
        assert dict(worst_case_df["equip", "criticality_score"].collect()) == {
            1: 2.8,
            2: 1.8,
            3: 1.5,
        }

    next_day = EXPORT_DATE + timedelta(days=1)
    run.run_scoring(spark, *small_fleet, next_day, run.LEVELS[4])
    level4_df = run.CRITICALITY_L4.at(spark, small_fleet[1]).read()
    dates_df = level4_df.select(
        [name for name in level4_df.columns if name.startswith("execution_date")]
    )
    assert row_multiset(dates_df) == {
        (EXPORT_DATE, ISSUE_DATE, EXPORT_DATE): 4,
        (EXPORT_DATE, ISSUE_DATE, next_day): 4,
    }


def test_strict_run_ignores_invalid_partition(spark, small_fleet):
    invalid_partition_df = make_input_df(
        spark, schemas.CUSTOMER_TABLE, [{"equip": 2, "sum_of_customers": "9000"}]
    )
    run.RAW_CUSTOMERS.at(spark, small_fleet[0]).overwrite_partition(
        invalid_partition_df, (9999, 13)
    )
    outputs = run.run_scoring(spark, *small_fleet, EXPORT_DATE, strict=True)
    assert collect_scores(outputs) == row_multiset(SMALL_FLEET_SCORES)
    for strict, expected_count in [(True, 3), (False, 1)]:
        assert (
            run.read_stored_sources(spark, *small_fleet, strict)
            .newest()
            .customers.count()
            == expected_count
        )


def test_duplicate_rows_of_skewed_equipment_key_are_spread_across_tasks(
    spark, database, as_if_large, configure
):
    configure({"spark.sql.shuffle.partitions": "64"})
    column_names = [
        "equip",
        "serial_num",
        *RATINGS,
        *SUPPLY_SCORES,
        "quality_of_supply_score",
    ]
    constant_cols = [
        lit(1).alias(name)
        for name in [*column_names, "execution_date", "file_year", "file_month"]
    ]
    single_row_df = materialize_as_parquet(spark.range(1).select(constant_cols), "test")
    table = run.CUSTOMERS_L2.at(spark, database)
    table.overwrite_partition(
        spark.range(0, 2_000_000, numPartitions=1).select(constant_cols), (2022, 9)
    )
    duplicates_df = table.read_partitions((2022, 9))
    assert (
        largest_task_share(
            levels.quality_of_supply(single_row_df, duplicates_df, single_row_df)
        )
        < 0.15
    )
    assert largest_task_share(levels.criticality(single_row_df, duplicates_df)) < 0.15


def test_resume_reruns_only_incomplete_or_stale_loads(spark, small_fleet, monkeypatch):
    raw_db, refined_db = small_fleet
    quality_of_supply = levels.quality_of_supply
    with monkeypatch.context() as patch, pytest.raises(SparkRuntimeException):
        patch.setattr(
            levels,
            "quality_of_supply",
            lambda *dfs: with_failing_tasks(quality_of_supply(*dfs)),
        )
        run.run_scoring(spark, *small_fleet, EXPORT_DATE)
    with pytest.raises(NoPartitionError, match=run.QUALITY_L3.name):
        run.run_scoring(spark, *small_fleet, EXPORT_DATE, run.LEVELS[4])

    def resume_run() -> tuple[dict, set]:
        files_before = list_files_by_target(spark, refined_db)
        outputs = run.run_scoring(spark, *small_fleet, EXPORT_DATE, resume=True)
        files_after = list_files_by_target(spark, refined_db)
        return outputs, {
            target
            for target in run.TARGETS
            if files_after[target] != files_before[target]
        }

    outputs, rewritten_targets = resume_run()
    assert collect_scores(outputs) == row_multiset(SMALL_FLEET_SCORES)
    assert rewritten_targets == {run.QUALITY_L3, run.CRITICALITY_L4}
    tables = [
        target.at(spark, refined_db) for target in (run.SURVEY_L2, run.QUALITY_L3)
    ]
    assert set(row_multiset(totals.count_stored_partitions(tables))) == {
        (run.SURVEY_L2.name, "file_year=2022/file_month=9", 2, 2),
        (run.QUALITY_L3.name, "execution_date=2022-11-07", 4, 3),
    }

    corrected_df = make_input_df(
        spark, schemas.SURVEY_TABLE, [{"equip": 2, "high_load_serving": "3"}]
    )
    run.RAW_SURVEY.at(spark, raw_db).overwrite_partition(corrected_df, (2022, 8))
    outputs, rewritten_targets = resume_run()
    assert (2, 3, 2.4) in collect_scores(outputs)
    assert rewritten_targets == set(run.TARGETS) - {run.CUSTOMERS_L1, run.CUSTOMERS_L2}
