"""Exact distinct equipment counts, with a task size that stays constant as the fleet grows.

`count_distinct` holds every value of a shuffle partition in memory. The partition count comes from
the session config, and adaptive query execution (AQE) coalesces partitions by compressed size,
which for plain numeric columns is far below their in-memory size. This module derives the number
of tasks from the row count instead.
"""

from collections.abc import Mapping, Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit

from gridtriage.operators.joins import ROWS_PER_SALT_BUCKET, find_heavy_keys
from gridtriage.operators.reshape import union_by_name

ROWS_PER_TASK = 1_000_000


def count_equipment(
    df: DataFrame,
    group_cols: Sequence[str],
    sums: Mapping[str, str] | None = None,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Return row_count and equipment_count (distinct non-null equip values) for each group.

    `sums` maps additional output column names to the input columns to sum. The input is scanned
    several times, so materialize it first if it is expensive to compute.
    """
    sum_inputs = {name: col(column) for name, column in (sums or {}).items()}
    sum_exprs = [F.sum(name).alias(name) for name in sum_inputs]
    projected_df = df.withColumns(sum_inputs).select(*group_cols, "equip", *sum_inputs)
    per_equipment = union_by_name(
        part.groupBy(*group_cols, "equip").agg(
            count("*").alias("row_count"), *sum_exprs
        )
        for part in split_skewed_keys(projected_df, "equip", rows_per_task)
    )
    return per_equipment.groupBy(*group_cols).agg(
        F.sum("row_count").alias("row_count"),
        count("equip").alias("equipment_count"),
        *sum_exprs,
    )


def split_skewed_keys(
    df: DataFrame, key: str, rows_per_task: int
) -> tuple[DataFrame, DataFrame]:
    """Split the input into rows with a null or heavy key and all other rows.

    The first part has few distinct keys and is not repartitioned, so partial aggregation reduces it
    before the shuffle. The second is repartitioned by key into about `rows_per_task` rows per task.
    All rows of a key end up in the same part; heavy key detection only determines which one.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, ceil(df.count() / rows_per_task))
    heavy_keys = find_heavy_keys([df], key, min(rows_per_task, ROWS_PER_SALT_BUCKET))
    flagged_df, is_skewed = df, isnull(key)
    if heavy_keys is not None:
        flagged_df = df.join(
            heavy_keys.select(key, lit(True).alias("_heavy")), key, "left"
        )
        is_skewed |= isnotnull("_heavy")
    non_skewed_df = flagged_df.filter(~is_skewed).select(df.columns)
    return flagged_df.filter(is_skewed).select(df.columns), non_skewed_df.repartition(
        num_partitions, key
    )
