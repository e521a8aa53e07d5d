"""Reports on source-to-target table loads, derived from a catalog listing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    zeroifnull,
)

from gridtriage.catalog.partitions import get_latest_partitions, parse_partitions
from gridtriage.functions.months import MONTH, month_columns, month_key, month_ordinal
from gridtriage.operators.graphs import find_nearest_origin
from gridtriage.operators.joins import lookup_join

FEED_KEYS = ("source_table", "target_table")


def compare_partition_counts(catalog: DataFrame, feeds: DataFrame) -> DataFrame:
    """Count both tables' partitions per distinct feed, setting `updated` if the source has more."""
    counts = catalog.groupBy("table_name").agg(count("*").alias("partitions"))
    source_count = zeroifnull("source_partitions")
    target_count = zeroifnull("target_partitions")
    return _join_source_and_target(feeds, counts).select(
        *FEED_KEYS,
        source_count.alias("source_partitions"),
        target_count.alias("target_partitions"),
        (source_count > target_count).alias("updated"),
    )


def target_months(catalog: DataFrame, feeds: DataFrame) -> DataFrame:
    """Return each target's next load month and the spread of its sources' latest months.

    The load month is the latest month across all sources, or year 0, month 0 if none has one.
    """
    latest_df = get_latest_partitions(catalog).select(
        col("table_name").alias("source_table"), *MONTH
    )
    return (
        lookup_join(feeds.select(*FEED_KEYS).distinct(), latest_df, "source_table")
        .groupBy("target_table")
        .agg(
            count("*").alias("source_count"),
            count("file_year").alias("monthly_sources"),
            *month_columns(coalesce(F.max(month_key()), lit(0))),
            (F.max(month_ordinal()) - F.min(month_ordinal())).alias("months_apart"),
        )
    )


def find_unprocessed_months(catalog: DataFrame, feeds: DataFrame) -> DataFrame:
    """Return, for each feed, the months present in the source but missing from the target.

    Targets partitioned by run date have no months to compare and are excluded.
    missed_by_gate flags feeds where comparing partition counts would not detect the missing months.
    """
    # Valid months fall in the years 2000 to 2999, so each collected set has at most 12,000 entries.
    table_stats = (
        parse_partitions(catalog)
        .groupBy("table_name")
        .agg(
            count("*").alias("partitions"),
            collect_set(month_key()).alias("months"),
            F.max("execution_date").alias("run_date"),
        )
    )
    missing_months = array_except("source_months", coalesce("target_months", array()))
    missed_by_gate = col("source_partitions") <= zeroifnull("target_partitions")
    return (
        _join_source_and_target(feeds, table_stats)
        .filter(col("target_run_date").isNull())
        .withColumn("lacking", explode(missing_months))
        .select(
            *FEED_KEYS,
            *month_columns(col("lacking")),
            missed_by_gate.alias("missed_by_gate"),
        )
    )


def find_tables_to_reload(catalog: DataFrame, feeds: DataFrame) -> DataFrame:
    """Return stale targets and all downstream tables, each with its nearest stale target.

    A target is stale if one of its sources has more partitions than it does.
    """
    stale_df = (
        compare_partition_counts(catalog, feeds)
        .filter("updated")
        .select("target_table")
    )
    reachable_df = find_nearest_origin(
        stale_df, feeds.select(*FEED_KEYS).toDF("a", "b")
    )
    return reachable_df.toDF("table_name", "distance", "due_table")


def _join_source_and_target(feeds: DataFrame, table_stats: DataFrame) -> DataFrame:
    """Join `table_stats` to both sides of each distinct feed, with source_ and target_ prefixes."""
    joined_df = feeds.select(*FEED_KEYS).distinct()
    for side in ("source", "target"):
        prefixed_df = table_stats.toDF(
            f"{side}_table", *[f"{side}_{c}" for c in table_stats.columns[1:]]
        )
        joined_df = lookup_join(joined_df, prefixed_df, f"{side}_table")
    return joined_df
