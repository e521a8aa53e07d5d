"""Tests that operators match naive implementations and spread skewed keys across tasks."""

from itertools import accumulate, pairwise, product
from random import Random

import pytest
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    lit,
    rank,
    sort_array,
    spark_partition_id,
    when,
)

from gridtriage.operators.counts import count_equipment, split_skewed_keys
from gridtriage.operators.graphs import connected_components, find_nearest_origin
from gridtriage.operators.joins import lookup_join, salted_left_join
from gridtriage.operators.ordering import rank_with_running_totals, with_running_totals
from gridtriage.operators.snapshots import (
    get_snapshots_as_of,
    list_months,
    get_latest_months,
)
from gridtriage.session import small_frame
from gridtriage.sources.workspace import materialize_as_parquet
from tests.support import row_multiset, get_final_plan, largest_task_share


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame in which half of the rows have key 0."""
    key = when(col("id") % 2 == 0, 0).otherwise(col("id"))
    return spark.range(0, 40_000, numPartitions=8).select(key.alias("key"), "id")


@pytest.mark.parametrize("rows_per_task", [5, 10**6])
def test_count_equipment_matches_plain_aggregation(spark, rows_per_task):
    row_counts = {None: 3, 1: 1, -(2**63): 2, 7: 9}
    rows = [
        (g, e, n or None)
        for g in ("a", None)
        for e in row_counts
        for n in range(row_counts[e])
    ]
    rows += [("unnumbered", None, None), ("heavy", 7, 4)]
    rows = small_frame(spark, rows, "site string, equip bigint, rating int")
    actual_df = count_equipment(rows, ["site"], {"total": "rating"}, rows_per_task)
    expected_df = rows.groupBy("site").agg(
        count("*"), count_distinct("equip"), F.sum("rating")
    )
    assert (
        actual_df.dtypes
        == expected_df.toDF("site", "row_count", "equipment_count", "total").dtypes
    )
    assert row_multiset(actual_df) == row_multiset(expected_df)
    assert not row_multiset(count_equipment(rows.limit(0), ["site"]))


@pytest.mark.parametrize("size", [10_000, 40_000])
def test_split_skewed_keys_bounds_rows_per_task(lopsided, size):
    key = when(col("id") % 10 != 1, col("key"))
    df = lopsided.filter(col("id") < size).withColumn("key", key)
    skewed_df, repartitioned_df = split_skewed_keys(df, "key", rows_per_task=1_000)
    assert row_multiset(skewed_df.select("key")) == {
        (0,): size // 2,
        (None,): size // 10,
    }
    partition_sizes = row_multiset(repartitioned_df.select(spark_partition_id()))
    assert partition_sizes.total() == size * 4 // 10
    assert max(partition_sizes.values()) <= 1_000


def test_salted_join_matches_plain_left_joins(spark):
    # Each key has a different combination of zero, one and many rows across the three sides.
    sizes = dict(enumerate(product([0, 1, 7], repeat=3))) | {None: (7, 7, 7)}

    def make_side(index: int, column: str):
        # With so few rows, some salt buckets stay empty.
        rows = [
            (key, n // 5 or None)
            for key, size in sizes.items()
            for n in range(size[index])
        ]
        return small_frame(spark, rows, f"key int, {column} int")

    a, b, c = map(make_side, range(3), "abc")
    salted_df = salted_left_join([a, b, c], "key", rows_per_slice=2)
    assert salted_df.columns == ["key", "a", "b", "c"]
    assert row_multiset(salted_df) == row_multiset(
        a.join(b, "key", "left").join(c, "key", "left")
    )


@pytest.mark.parametrize("heavy_side", range(3))
def test_salted_join_handles_skew_on_any_side(spark, lopsided, as_if_large, heavy_side):
    sides = [spark.range(40_000).toDF("key") for _ in range(2)]
    sides.insert(heavy_side, lopsided)
    assert (
        largest_task_share(salted_left_join(sides, "key", rows_per_slice=10**6)) > 0.33
    )
    assert largest_task_share(salted_left_join(sides, "key", rows_per_slice=500)) < 0.15


@pytest.mark.parametrize("is_stored", [True, False])
def test_salted_join_spreads_duplicate_rows_from_single_partition(
    spark, as_if_large, is_stored
):
    duplicates_df = spark.range(0, 40_000, numPartitions=1).select(
        lit(0).cast("bigint").alias("key")
    )
    sides = [
        spark.range(3).toDF("key"),
        materialize_as_parquet(duplicates_df, "test") if is_stored else duplicates_df,
    ]
    assert largest_task_share(salted_left_join(sides, "key", rows_per_slice=500)) < 0.15


def test_salted_join_shuffles_each_side_once(spark, lopsided, as_if_large):
    key_dfs = [spark.range(size).toDF("key") for size in (3, 4)]
    plan = get_final_plan(
        salted_left_join([*key_dfs, lopsided], "key", rows_per_slice=500)
    )
    assert plan.count("Exchange hashpartitioning") == 3


def test_salted_join_loses_no_rows_on_task_retry(spark, lopsided, as_if_large):
    def fail_first_attempt(batches):
        yield from batches
        if (
            TaskContext.get().attemptNumber() == 0
            and TaskContext.get().partitionId() < 2
        ):
            raise RuntimeError("staged failure")

    joined_df = salted_left_join(
        [spark.range(3).toDF("key"), lopsided], "key", rows_per_slice=500
    )
    expected = [(0, n) for n in range(0, 40_000, 2)] + [(1, 1), (2, None)]
    assert row_multiset(
        joined_df.mapInArrow(fail_first_attempt, joined_df.schema)
    ) == row_multiset(expected)


def test_lookup_join_lets_spark_split_skewed_key(lopsided, as_if_large):
    joined_df = lookup_join(lopsided, lopsided.groupBy("key").count(), "key")
    assert largest_task_share(joined_df.filter(col("count") + col("id") > 0)) < 0.2


def test_running_totals_carry_across_range_partitions(spark, as_if_large):
    rng = Random(0)
    amounts = [rng.choice([None, -3, 0, 5, 10**12]) for _ in range(2_000)]
    df = small_frame(spark, list(enumerate(amounts))[::-1], "at int, amount bigint")
    totals_df = with_running_totals(
        df, [col("at")], {"n": lit(1), "total": col("amount")}
    )
    totals = accumulate(amount or 0 for amount in amounts)
    expected = [(index, index + 1, total) for index, total in enumerate(totals)]
    assert row_multiset(totals_df.select("at", "n", "total")) == row_multiset(expected)
    assert largest_task_share(totals_df.filter(col("n") > 0)) < 0.3


@pytest.mark.parametrize("direction", [asc, desc])
def test_ties_share_rank_across_range_partitions_with_one_shuffle(
    spark, as_if_large, direction
):
    values = Random(0).choices(
        [None, *range(9)], weights=[20, 1, 1, 40, 1, 9, 1, 1, 5, 1], k=2_000
    )
    df = small_frame(spark, list(enumerate(values)), "at int, value double")
    order_by = [direction("value"), col("at")]
    ranked_df, totals = rank_with_running_totals(
        df, order_by, {"n": lit(1)}, leading="value"
    )
    expected_df = df.select("at", rank().over(Window.orderBy(order_by[0])))
    assert row_multiset(ranked_df.select("at", "rank")) == row_multiset(
        expected_df
    ) and totals == {"n": 2_000}
    assert get_final_plan(ranked_df).count("Exchange hashpartitioning") == 1


def test_connected_components_of_chain_star_and_ring(spark):
    chain = range(150)
    star = range(200, 260)
    ring = range(-5, 0)
    edges = [
        *pairwise(chain),
        *[(star[-1], node) for node in star],
        *pairwise([*ring, ring[0]]),
    ]
    edges += [(0, 1), (1, 0), (999, 999)]
    components_df = connected_components(
        small_frame(spark, edges, "a bigint, b bigint")
    )
    members = (
        components_df.groupBy("component")
        .agg(sort_array(collect_list("node")))
        .collect()
    )
    assert sorted(nodes for _, nodes in members) == [
        list(ring),
        list(chain),
        list(star),
    ]


def test_nearest_origin_follows_long_paths_and_terminates_on_cycles(spark):
    path = [f"n{step}" for step in range(1, 12)]
    edges = [
        ("b", "n1"),
        ("a", "n1"),
        ("a", "n1"),
        *pairwise(path),
        ("n11", "a"),
        ("x", "a"),
    ]
    reached_df = find_nearest_origin(
        small_frame(spark, [("b",), ("a",), ("a",)], "node string"),
        small_frame(spark, edges, "a string, b string"),
    )
    path_rows = [(node, step, "a") for step, node in enumerate(path, 1)]
    assert row_multiset(reached_df) == row_multiset(
        [("a", 0, "a"), ("b", 0, "b"), *path_rows]
    )


def test_nearest_origin_runs_fewer_jobs_than_hops_on_long_chain(spark):
    edges_df = small_frame(spark, [*pairwise(range(200)), (20, 150)], "a int, b int")
    spark.sparkContext.setJobGroup("chain", "")
    reached = row_multiset(
        find_nearest_origin(small_frame(spark, [(0,)], "node int"), edges_df)
    )
    spark.sparkContext.setJobGroup("others", "")
    assert reached == row_multiset(
        (n, n if n < 150 else n - 129, 0) for n in range(200)
    )
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("chain")) < 149


def test_nearest_origin_matches_bfs_on_random_graph(spark):
    rng = Random(0)
    edges = [(n, (n + rng.randint(-2, 5)) % 150) for n in range(150) for _ in range(2)]
    visited, frontier = {}, {origin: (0, origin) for origin in (3, 40, 41, 99)}
    while frontier:
        visited |= frontier
        candidates = [
            (dst, (visited[src][0] + 1, visited[src][1]))
            for src, dst in edges
            if src in frontier
        ]
        frontier = {
            node: nearest
            for node, nearest in sorted(candidates, reverse=True)
            if node not in visited
        }
    origins_df = small_frame(spark, [(3,), (40,), (41,), (99,)], "node int")
    reached_df = find_nearest_origin(
        origins_df, small_frame(spark, edges, "a int, b int")
    )
    assert row_multiset(reached_df) == row_multiset(
        (node, *nearest) for node, nearest in visited.items()
    )


def test_as_of_lookup_uses_latest_snapshot_up_to_target_month(spark):
    snapshots = [("december", 2021, 12), ("march", 2022, 3), ("october", 2022, 10)]
    df = small_frame(spark, snapshots, "name string, file_year int, file_month int")
    assert get_latest_months(df, df.limit(0)) == [(2022, 10), None]
    target_months = [(2021, 11), (2022, 1), (2022, 2), (2022, 3)]
    expected = [("december", 2022, 1), ("december", 2022, 2), ("march", 2022, 3)]
    assert row_multiset(
        get_snapshots_as_of(df, *list_months(df), target_months)
    ) == row_multiset(expected)
