"""Repartition once by a key, so all aggregations and windows that include it share one shuffle.

A plain groupBy makes every scan task hold partial aggregates in memory and shuffles on all grouping
columns, so the next step has to shuffle again. Repartitioning first lets rows stream through the
scan tasks and defers aggregation until after the shuffle.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnull, lit

from gridtriage.operators.joins import find_heavy_keys
from gridtriage.operators.reshape import union_by_name

ROWS_PER_TASK = 200_000
HEAVY_KEY_MIN_ROWS = ROWS_PER_TASK // 20


def repartition_with_preaggregation(
    df: DataFrame, key: str, tasks: int, heavy_rows: int = HEAVY_KEY_MIN_ROWS
) -> DataFrame:
    """Repartition by key into `tasks` partitions, adding each row's multiplicity as `copies`.

    Duplicate rows of a heavy key are pre-aggregated into one row before the shuffle, so the other
    columns should have low cardinality. Heavy key detection never affects a row's total `copies`.
    """
    single_copy = lit(1).cast("bigint")
    heavy_keys = find_heavy_keys([df], key, heavy_rows)
    if heavy_keys is None:
        return _repartition_by_key(df, key, tasks).withColumn("copies", single_copy)
    is_heavy = col(key).isin([row[key] for row in heavy_keys.collect()])
    non_skewed_df = df.filter(~is_heavy | isnull(key)).withColumn("copies", single_copy)
    preaggregated_df = (
        df.filter(is_heavy).groupBy(df.columns).agg(count("*").alias("copies"))
    )
    return _repartition_by_key(
        union_by_name([non_skewed_df, preaggregated_df]), key, tasks
    )


def _repartition_by_key(df: DataFrame, key: str, tasks: int) -> DataFrame:
    # A union preserves its inputs' partitioning only if the key has no table qualifier.
    partitioned_df = df.withColumnRenamed(key, "_key").repartition(tasks, "_key")
    return partitioned_df.withColumnRenamed("_key", key)
