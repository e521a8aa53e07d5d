"""Tests for the score history, its reports, and the tables derived from it."""

import re

import pytest
from pyspark.errors import SparkRuntimeException

from gridtriage.functions.months import MONTH, to_month_key, month_key
from gridtriage.functions.scores import QUALITY_RATINGS, SURVEY_SCORES
from gridtriage.history import incremental, periods, queries, sql, trends
from gridtriage.history.backfill import backfill, compute_score_history
from gridtriage.history.current import merge_monthly_scores
from gridtriage.history.restatement import restate_history
from gridtriage.ingest.queries import read_landing_zone
from gridtriage.operators.dealing import HEAVY_KEY_MIN_ROWS
from gridtriage.operators.snapshots import (
    SourceMonths,
    CatalogedSources,
    Sources,
    in_month,
)
from gridtriage.plans.queries import import_inputs
from gridtriage.plans.scoring_run import RAW_CUSTOMERS, read_stored_sources
from gridtriage.plans.worst_case import SCORE_COLUMNS
from gridtriage.session import small_frame
from gridtriage.sources.exports import read_sources
from gridtriage.sources.schemas import RATINGS_TABLE, SNAPSHOT_TABLES
from gridtriage.sources.schemes import PartitionScheme
from gridtriage.sources.tables import PartitionedTable, WholeTable
from gridtriage.sources.workspace import create_scratch_database
from tests.support import (
    assert_matches_sql,
    row_multiset,
    with_failing_tasks,
    get_final_plan,
    make_input_df,
    with_file_month,
    make_query_sql_params,
)


@pytest.fixture(scope="module")
def stored_history(spark, awkward_dir):
    """Backfill the edge-case dataset twice and return the stored score history."""
    table = PartitionedTable(
        spark, create_scratch_database(spark, "test"), "history", PartitionScheme.MONTH
    )
    backfill(read_sources(spark, awkward_dir), table)
    return backfill(read_sources(spark, awkward_dir), table)


@pytest.mark.parametrize("query, expected", make_query_sql_params(queries, sql))
def test_report_matches_reference_sql(spark, data_dir, query, expected):
    assert_matches_sql(query(spark, data_dir), expected, data_dir)


def test_backfill_is_idempotent(stored_history, awkward_dir):
    assert_matches_sql(stored_history.scores, sql.MONTHLY_SCORES, awkward_dir)


def test_validity_periods_reproduce_monthly_scores(stored_history):
    periods_df = periods.build_validity_periods(stored_history)
    for month in stored_history.months:
        expected_df = in_month(stored_history.scores, month).select(
            "equip", "criticality_score"
        )
        assert row_multiset(
            periods.get_scores_as_of(periods_df, month)
        ) == row_multiset(expected_df)


def test_incremental_rescoring_matches_backfilled_history(
    spark, database, awkward_dir, stored_history
):
    sources = read_sources(spark, awkward_dir)
    table = WholeTable(spark, database, "scores")
    months = stored_history.months
    for month in (months[1], months[-2], months[-1]):
        sources_as_of = Sources(
            *[df.filter(month_key() <= to_month_key(month)) for df in sources]
        )
        changes_df = incremental.rescore(table, sources_as_of)
        scores_df = in_month(stored_history.scores, month)
        expected = row_multiset(scores_df.select("equip", *SCORE_COLUMNS, *MONTH))
        assert row_multiset(table.read().drop("inputs")) == expected
    assert {row.change_type for row in changes_df.collect()} == {
        "insert",
        "update",
        "delete",
    }
    assert (
        row_multiset(incremental.apply_changes(table, changes_df, month).drop("inputs"))
        == expected
    )
    assert incremental.rescore(table, sources).isEmpty()
    assert (
        row_multiset(incremental.run_full_scoring(table, sources, month).drop("inputs"))
        == expected
    )


def make_monthly_sources(
    spark,
    customer_counts: list[tuple],
    registered_ids: list,
    safety_ratings: dict,
    month: int = 9,
):
    table_rows = [
        [
            {"equip": equip, "sum_of_customers": count}
            for equip, count in customer_counts
        ],
        [],
        [{"equip": equip} for equip in registered_ids],
        [
            {"equip": equip, "safety": rating, "financial": 1}
            for equip, rating in safety_ratings.items()
        ],
    ]
    dated_rows = [with_file_month(2022, month, *rows) for rows in table_rows]
    return Sources(
        *[make_input_df(spark, *table) for table in zip(SNAPSHOT_TABLES, dated_rows)]
    )


def test_history_plan_has_no_map_side_aggregation_or_implicit_shuffle(
    spark, awkward_dir, as_if_large
):
    catalog_sources = read_stored_sources(
        spark, *import_inputs(spark, awkward_dir, newest_only=False)
    )
    for sources in (read_sources(spark, awkward_dir), catalog_sources):
        plan = get_final_plan(compute_score_history(sources).scores)
        assert "Exchange" in plan and not re.search(r"Exchange .*\n.*Aggregate", plan)
        assert "ENSURE_REQUIREMENTS" not in plan


def test_partition_count_accounts_for_snapshots_reused_across_months(spark):
    rating_rows = [
        row for month in (7, 8, 9) for row in with_file_month(2022, month, {"equip": 1})
    ]
    sources = make_monthly_sources(spark, [], list(range(99)), {}, month=7)
    sources = sources._replace(ratings=make_input_df(spark, RATINGS_TABLE, rating_rows))
    assert (
        compute_score_history(sources, rows_per_task=10).scores.rdd.getNumPartitions()
        == 30
    )


def test_history_counts_all_rows_of_skewed_key(spark):
    num_rows = 2 * HEAVY_KEY_MIN_ROWS
    sources = make_monthly_sources(
        spark, [(1, str(count)) for count in range(num_rows)], [1, 2], {}
    )
    rating_rows = with_file_month(
        2022,
        9,
        *[{"equip": 1, "financial": 1}] * num_rows,
        {"equip": 2, "financial": 1},
    )
    history = compute_score_history(
        sources._replace(ratings=make_input_df(spark, RATINGS_TABLE, rating_rows))
    )
    scores_df = history.scores.select("equip", "criticality_score", "row_count")
    assert row_multiset(scores_df) == row_multiset([(1, 1.5, num_rows**3), (2, 0.6, 1)])


def test_history_keeps_duplicate_conflicting_and_null_key_ratings(spark):
    high_ratings = {"safety": 4, "financial": 1, "reputation": 2}
    conflicting_rows = [{"equip": 1, **high_ratings}] * 2 + [
        {"equip": 1, "safety": 1, "financial": 3}
    ]
    rating_rows = [
        *with_file_month(2022, 9, *conflicting_rows, high_ratings, high_ratings),
        {"equip": 1, **high_ratings},
    ]
    *feed_dfs, _ = make_monthly_sources(
        spark, [(1, "0"), (1, "-5"), (1, None), (None, "6000")], [1], {}
    )
    source_dfs = [*feed_dfs, make_input_df(spark, RATINGS_TABLE, rating_rows)]
    history = compute_score_history(
        CatalogedSources.of(source_dfs, SourceMonths(*[[(2022, 9)]] * 4), None)
    )
    assert row_multiset(history.scores) == {
        (2022, 9, 1, 4, None, 2, 3, 1.9, 27): 1,
        (2022, 9, None, 4, None, None, 1, 1.3, 2): 1,
        (None, None, 1, 4, None, None, 1, 1.3, 1): 1,
    }


def test_explained_changes_shuffles_only_score_factors(spark, awkward_dir, capsys):
    queries.explained_changes(spark, awkward_dir).explain("formatted")
    shuffles = re.findall(
        r"\) Exchange\nInput (.*\nArguments: .*)", capsys.readouterr().out
    )
    assert shuffles and all("REPARTITION_BY_NUM" in shuffle for shuffle in shuffles)
    assert not any(
        name in "".join(shuffles) for name in (*QUALITY_RATINGS, *SURVEY_SCORES)
    )


def test_null_quality_rating_falls_back_to_other_rating(spark):
    base_row = {"equip": 1, "financial": 1}
    rating_rows = [
        *with_file_month(
            2022, 7, base_row | {"reputation": 3}, base_row | {"reputation": 3}
        ),
        *with_file_month(2022, 8, base_row | {"system_restoration": 2}, base_row),
        *with_file_month(2022, 9, base_row),
    ]
    *feed_dfs, _ = make_monthly_sources(spark, [], [], {})
    history = compute_score_history(
        Sources(*feed_dfs, make_input_df(spark, RATINGS_TABLE, rating_rows))
    )
    changes_df = trends.explain_score_changes(history).select(
        "file_month", "new_score", "quality_effect"
    )
    assert row_multiset(changes_df) == row_multiset([(8, 0.9, -30), (9, 0.3, -60)])


def test_empty_sources_produce_empty_history(spark, empty_dir):
    history = queries.load_score_history(spark, empty_dir)
    assert history.months == [] and history.scores.isEmpty()


def test_only_score_relevant_changes_trigger_rescoring(spark, database):
    safety_ratings = dict.fromkeys(range(1, 7))
    old_sources = make_monthly_sources(
        spark,
        [(1, "10"), (2, "499"), (None, "1")],
        [1, 2, 3, 4],
        safety_ratings | {5: 1},
    )
    new_sources = make_monthly_sources(
        spark, [(1, "11.0"), (2, "500")], [1, 1, 2, 4, 6], safety_ratings | {5: 2}
    )
    stored_df = incremental.run_full_scoring(
        WholeTable(spark, database, "scores"), old_sources, (2022, 9)
    )
    changed_df = incremental.find_changed_inputs(
        stored_df, incremental.aggregate_score_inputs(new_sources)
    )
    assert {row.equip for row in changed_df.collect()} == {2, 3, 5, 6}


def test_rescore_handles_late_updated_and_deleted_rows_in_stored_month(spark, database):
    table = WholeTable(spark, database, "scores")
    reference_table = WholeTable(spark, database, "afresh")
    incremental.rescore(
        table, make_monthly_sources(spark, [], [4], {1: 1, 3: 1, 4: 1, 5: 1})
    )
    corrected_sources = make_monthly_sources(
        spark, [(4, "6000")], [4], {1: 4, 2: 4, 4: 1, 5: 1}
    )
    changes_df = incremental.rescore(table, corrected_sources).select(
        "equip", "change_type"
    )
    assert dict(changes_df.collect()) == {
        1: "update",
        2: "insert",
        3: "delete",
        4: "update",
    }
    expected_df = incremental.run_full_scoring(
        reference_table, corrected_sources, (2022, 9)
    )
    assert sorted(table.read().collect()) == sorted(expected_df.collect())


def test_skewed_key_aggregates_to_single_set_of_score_inputs(spark):
    sources = make_monthly_sources(
        spark, [(1, str(count)) for count in range(6_000)], [1], {1: 2}
    )
    ((_, (factors,)),) = incremental.aggregate_score_inputs(sources).collect()
    assert (factors.safety, factors.quality_of_supply_score) == (2, 4)


def test_backfill_drops_month_whose_ratings_were_deleted(spark, database):
    table = PartitionedTable(spark, database, "history", PartitionScheme.MONTH)
    for month in (8, 9):
        history = backfill(make_monthly_sources(spark, [], [], {1: 2}, month), table)
    assert history.months == [(2022, 9)] and history.scores.count() == 1


def test_restate_history_is_idempotent(spark, awkward_dir):
    raw_db, refined_db = import_inputs(spark, awkward_dir, newest_only=False)
    customers_table = RAW_CUSTOMERS.at(spark, raw_db)
    run_results = []
    for _ in range(2):
        history = restate_history(
            *read_landing_zone(spark, awkward_dir), raw_db, refined_db
        )
        quarantined_df = customers_table.companion("quarantine").read()
        run_results.append(
            [
                row_multiset(df)
                for df in (customers_table.read(), quarantined_df, history.scores)
            ]
        )
    assert run_results[0] == run_results[1] and all(run_results[0])
    assert run_results[0][0] != row_multiset(read_sources(spark, awkward_dir).customers)


def test_current_scores_are_independent_of_batch_order(spark, database):
    schema = (
        "equip bigint, file_year int, file_month int, "
        "quality_of_supply_score int, criticality_score double"
    )
    december = [(1, 2021, 12, 4, 3.9), (2, 2021, 12, 1, 1.0)]
    september = [(1, 2022, 9, 2, 2.0), (2, 2022, 9, 3, 2.5)]
    october = [(1, 2022, 10, None, None), (3, 2022, 10, 1, None)]
    expected = [
        (1, 2022, 10, None, None, 2021, 12, 3.9, True),
        (2, 2022, 9, 3, 2.5, 2021, 12, 2.5, False),
        (3, 2022, 10, 1, None, 2022, 10, None, True),
    ]
    batches_by_scenario = {
        "in_order": [december, september + october],
        "late_and_repeated": [october, september, [], december + december],
    }
    for name, batches in batches_by_scenario.items():
        table = WholeTable(spark, database, name)
        for batch in batches:
            merge_monthly_scores(table, small_frame(spark, batch, schema))
        assert row_multiset(table.read()) == row_multiset(expected)

    with pytest.raises(SparkRuntimeException, match="staged failure"):
        merge_monthly_scores(table, with_failing_tasks(table.read()))
    assert row_multiset(table.read()) == row_multiset(expected)
