"""Tests for the input data quality audits and the error bounds of the approximate ones."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql.functions import array_join, col, lit, when, xxhash64

from gridtriage.functions.sql import each, parse_customer_count
from gridtriage.quality import deliveries, queries, sketches, sql, values
from gridtriage.sources.schemas import CUSTOMER_TABLE, SNAPSHOT_TABLES
from gridtriage.sources.tables import WholeTable
from tests.support import (
    assert_matches_sql,
    row_multiset,
    make_input_df,
    with_file_month,
    run_sql,
    get_sample_dir,
    make_query_sql_params,
)


@pytest.mark.parametrize("query, expected", make_query_sql_params(queries, sql))
def test_audit_matches_reference_sql(spark, data_dir, query, expected):
    assert_matches_sql(query(spark, data_dir), expected, data_dir)


def test_invalid_rows_are_quarantined_unchanged_with_all_violated_rules(
    spark, database
):
    raw_counts = [(1, "5"), (2, " "), (3, " -1"), (3, " -1"), (None, "1,204")]
    rows = with_file_month(
        2022, 9, *[{"equip": e, "sum_of_customers": n} for e, n in raw_counts]
    )
    quarantine = WholeTable(spark, database, "quarantine")
    rules = values.build_source_rules()[CUSTOMER_TABLE]
    values.check_rules(make_input_df(spark, CUSTOMER_TABLE, rows), rules, quarantine)
    violated_rules = array_join("broken_rules", ",")
    assert row_multiset(
        quarantine.read().select("equip", "sum_of_customers", violated_rules)
    ) == {
        (3, " -1", "bad_count"): 2,
        (None, "1,204", "null_equip,bad_count"): 1,
    }


def test_delivery_check_uses_one_task_per_million_rows_regardless_of_session_config(
    spark,
):
    fleet_df = spark.range(0, 6_000_000, numPartitions=4).select(
        xxhash64("id").alias("equip"),
        lit(2022).alias("file_year"),
        lit(9).alias("file_month"),
    )
    spark.sparkContext.setJobGroup("deliveries", "")
    actual = row_multiset(deliveries.check_deliveries({"fleet": fleet_df}))
    spark.sparkContext.setJobGroup("others", "")
    assert actual == {("fleet", 2022, 9, 6_000_000, 6_000_000, 0, None): 1}

    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("deliveries"))
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) >= 6


@pytest.fixture(params=["large", "awkward"])
def estimated_dir(request, awkward_dir) -> str:
    """Return the directory of the largest sample (where sketches are inexact) or the edge cases."""
    return get_sample_dir("sf0.1") if request.param == "large" else awkward_dir


def test_distinct_equipment_estimate_is_within_five_percent(spark, estimated_dir):
    exact_counts_sql = """SELECT '@', file_year, file_month, count(*), count(DISTINCT equip)
                      FROM @ GROUP BY ROLLUP (file_year, file_month)"""
    _, exact_rows = run_sql(
        each(exact_counts_sql, SNAPSHOT_TABLES, " UNION ALL "), estimated_dir
    )
    estimates = queries.distinct_equipment(spark, estimated_dir).collect()
    assert row_multiset(row[:4] for row in estimates) == row_multiset(
        row[:4] for row in exact_rows
    )
    distinct_counts = {row[:3]: row[4] for row in exact_rows}
    for row in estimates:
        assert row.equipment_estimate == pytest.approx(
            distinct_counts[row[:3]], rel=0.05, abs=2
        )


def test_percentile_rank_error_is_within_half_a_point(spark, estimated_dir):
    _, monthly_rows = run_sql(
        f"""SELECT file_year, file_month, list(n ORDER BY n)
            FROM (SELECT *, {parse_customer_count()} AS n FROM customer_count) WHERE n >= 0 GROUP BY ALL""",
        estimated_dir,
    )
    counts_by_month = {(year, month): counts for year, month, counts in monthly_rows}
    estimates = queries.customer_percentiles(spark, estimated_dir).collect()
    expected_keys = [
        (*month, pct) for month in counts_by_month for pct in sketches.PERCENTILES
    ]
    assert row_multiset(row[:3] for row in estimates) == row_multiset(expected_keys)
    for year, month, pct, value_count, customers in estimates:
        counts = counts_by_month[year, month]
        assert value_count == len(counts) and customers in counts
        assert 100 * bisect_left(counts, customers) / value_count <= pct + 0.5
        assert 100 * bisect_right(counts, customers) / value_count >= pct - 0.5


def test_customer_heavy_hitters_are_within_error_bounds(spark):
    data_dir = get_sample_dir("sf0.01")
    _, rows = run_sql("SELECT equip::VARCHAR, substation FROM customer_count", data_dir)
    exact_counts = row_multiset(
        pair for row in rows for pair in zip(("equip", "substation"), row)
    )
    estimates = {
        row[:2]: row[2]
        for row in queries.heavy_customer_keys(spark, data_dir).collect()
    }
    heavy_hitters = {
        key
        for key, n in exact_counts.items()
        if n >= 0.01 * len(rows) and key[1] is not None
    }
    assert heavy_hitters and heavy_hitters <= set(estimates)
    for key, estimate in estimates.items():
        assert (
            abs(estimate - exact_counts[key]) <= 0.005 * len(rows) <= exact_counts[key]
        )


def test_finds_heavy_hitters_in_high_cardinality_column(spark, as_if_large):
    row_id, row_count = col("id"), 400_000
    key = (
        when(row_id < row_count // 100, "all in one task")
        .when(row_id % 80 == 0, "spread out")
        .when(row_id % 210 == 1, "too light")
        .when(row_id % 3 != 0, row_id.cast("string"))
    )
    df = spark.range(0, row_count, numPartitions=20).select(
        key.alias("key"), lit(7).alias("constant"), lit(None).alias("unknown")
    )
    estimates = {
        row[:2]: row[2] for row in sketches.find_heavy_hitters(df, df.columns).collect()
    }
    exact_counts = {("key", "all in one task"): 4_000, ("key", "spread out"): 4_950}
    assert estimates == pytest.approx(
        exact_counts | {("constant", "7"): row_count}, abs=row_count * 0.005
    )
