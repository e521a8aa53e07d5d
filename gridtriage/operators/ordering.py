"""Positions, ranks and running totals in one global order, without sorting all in one task."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from gridtriage.operators.joins import lookup_join
from gridtriage.session import small_frame
from gridtriage.sources.workspace import checkpoint


class RunningTotals(NamedTuple):
    """A DataFrame with running total columns, and the grand total of each."""

    rows: DataFrame
    grand_totals: dict[str, int]


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column], amounts: Mapping[str, Column]
) -> DataFrame:
    """Add a running total column, including the current row, for each entry in `amounts`.

    The ordering must have no ties and the amounts must be integers. Nulls count as 0, and a
    constant amount of 1 yields row numbers. The data is range-partitioned and each partition is
    summed independently. Only one row of totals per partition is collected to compute the offsets.
    """
    return _compute_running_totals(
        _range_partition(df, order_by, amounts), order_by, list(amounts)
    ).rows


def rank_with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column],
    amounts: Mapping[str, Column],
    leading: str,
) -> RunningTotals:
    """Add running totals as in `with_running_totals`, plus a `rank` by the `leading` column.

    `leading` must be the first column in `order_by`. Tied rows share a rank and may span any number
    of partitions.
    """
    ranked_df = _with_rank(
        _range_partition(df, order_by, amounts), order_by[0], leading
    )
    return _compute_running_totals(ranked_df, order_by, list(amounts))


def with_group_span(df: DataFrame, group_col: str, position_col: str) -> DataFrame:
    """Add group_start and group_size: the first position and row count of the row's group.

    Rows with a null group key are treated as one group.
    """
    keyed_df = df.withColumn("_group", struct(group_col))
    spans = keyed_df.groupBy("_group").agg(
        F.min(position_col).alias("group_start"), count("*").alias("group_size")
    )
    return lookup_join(keyed_df, spans, "_group").drop("_group")


def _range_partition(
    df: DataFrame, order_by: Sequence[Column], amounts: Mapping[str, Column]
) -> DataFrame:
    # Range boundaries are sampled, so checkpoint to ensure every pass reads the same partitions.
    return checkpoint(
        df.repartitionByRange(*order_by)
        .withColumn("_range", spark_partition_id())
        .withColumns({name: zeroifnull(amount) for name, amount in amounts.items()})
    )


def _compute_running_totals(
    df: DataFrame, order_by: Sequence[Column], amount_cols: Sequence[str]
) -> RunningTotals:
    partition_totals = (
        df.groupBy("_range").agg(*[F.sum(name) for name in amount_cols]).collect()
    )

    offsets, cumulative = [], [0] * len(amount_cols)
    for partition_id, *totals in sorted(partition_totals):
        offsets.append((partition_id, cumulative))
        cumulative = [offset + total for offset, total in zip(cumulative, totals)]
    offsets_df = small_frame(
        df.sparkSession, offsets, "_range int, _starts array<bigint>"
    )

    cumulative_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        name: col("_starts")[index] + F.sum(name).over(cumulative_window)
        for index, name in enumerate(amount_cols)
    }
    result_df = df.join(broadcast(offsets_df), "_range").withColumns(running_totals)
    return RunningTotals(
        result_df.drop("_range", "_starts"), dict(zip(amount_cols, cumulative))
    )


def _with_rank(df: DataFrame, sort_expr: Column, column: str) -> DataFrame:
    """Add a global rank to range-partitioned rows, carrying ties across partition boundaries."""
    partition_window = Window.partitionBy("_range").orderBy(sort_expr)
    last_tie_groups = (
        df.groupBy("_range", column)
        .count()
        .withColumn("_up_to_here", F.sum("count").over(partition_window))
        .groupBy("_range")
        .agg(F.max(struct("_up_to_here", "count", column)))
    )
    boundaries = []
    row_offset = 0
    last_value = None
    last_rank = None
    for partition_id, (row_count, tie_count, value) in sorted(
        last_tie_groups.collect()
    ):
        boundaries.append((partition_id, row_offset, last_rank, last_value))
        if last_rank is None or value != last_value:
            last_value = value
            last_rank = row_offset + row_count - tie_count + 1
        row_offset += row_count

    schema = f"_range int, _before bigint, _open_rank bigint, _open {dict(df.dtypes)[column]}"
    joined_df = df.join(
        broadcast(small_frame(df.sparkSession, boundaries, schema)), "_range"
    )
    carried_rank = when(col(column).eqNullSafe(col("_open")), col("_open_rank"))
    rank = coalesce(carried_rank, col("_before") + F.rank().over(partition_window))
    return joined_df.select(*df.columns, rank.alias("rank"))
