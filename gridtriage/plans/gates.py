"""Scheduler gates that check whether new data has arrived before triggering a run.

Each gate has two forms: a boolean check against live folders or tables, and a report over
listings of any size, with one row per folder, table or table pair and the result in gate_open.
"""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lit,
    to_date,
)

from gridtriage.catalog.feeds import compare_partition_counts
from gridtriage.operators.reshape import explode_variants, union_with_label
from gridtriage.sources.folders import has_entry_for_date
from gridtriage.sources.workspace import checkpoint


def has_new_file(spark: SparkSession, paths: Iterable[str], run_date: date) -> bool:
    """Return whether any folder has an entry whose name contains the run date (yyyy-MM-dd)."""
    return any(has_entry_for_date(spark, path, run_date) for path in paths)


def build_new_file_report(files: DataFrame, run_date: date) -> DataFrame:
    """Count the file names that contain the run date, per folder of a file listing."""
    matches_run_date = col("file_name").contains(run_date.isoformat())
    folder_counts = files.groupBy("folder").agg(
        count("*").alias("file_count"), count_if(matches_run_date).alias("files_today")
    )
    return folder_counts.withColumns(
        {
            "updated": col("files_today") > 0,
            "gate_open": files.filter(matches_run_date).exists(),
        }
    )


def has_fresh_rows(
    spark: SparkSession,
    tables: Sequence[str],
    date_column: str,
    run_date: date,
    max_age_days: int = 0,
) -> bool:
    """Return whether any table's latest `date_column` is at most `max_age_days` old at run date."""
    if not tables:
        return False
    dates_by_table = {table: spark.table(table).select(date_column) for table in tables}
    return (
        build_freshness_report(dates_by_table, [(run_date, max_age_days)])
        .first()
        .gate_open
    )


def build_freshness_report(
    dates_by_table: Mapping[str, DataFrame], checks: Iterable[tuple[date, int]]
) -> DataFrame:
    """Report the age of each table's latest date for each (run date, max age in days) check.

    `dates_by_table` maps each table to a DataFrame with a single date or timestamp column. One job
    scans each table once, regardless of the number of checks. An empty table is not fresh.
    """
    latest_dates = {
        table: df.toDF("day").agg(to_date(F.max("day")).alias("newest_date"))
        for table, df in dates_by_table.items()
    }
    exploded_checks = explode_variants(
        {"run_date": day, "max_age_days": max_age} for day, max_age in checks
    )
    check_window = Window.partitionBy("run_date", "max_age_days")
    return (
        union_with_label(latest_dates, "table_name")
        .select(exploded_checks, "table_name", "newest_date")
        .withColumn("age_days", datediff("run_date", "newest_date"))
        .withColumn(
            "fresh", coalesce(col("age_days") <= col("max_age_days"), lit(False))
        )
        .withColumn("gate_open", bool_or("fresh").over(check_window))
    )


def partition_count(spark: SparkSession, table: str) -> int:
    """Return the table's partition count from the catalog, or 0 if it does not exist yet."""
    if not spark.catalog.tableExists(table):
        return 0
    return len(
        spark.sql("SHOW PARTITIONS IDENTIFIER(:name)", {"name": table}).collect()
    )


def has_new_partition(
    spark: SparkSession, table_pairs: Iterable[tuple[str, str]]
) -> bool:
    """Return whether the source has more partitions than the target in any table pair."""
    return any(
        partition_count(spark, source) > partition_count(spark, target)
        for source, target in table_pairs
    )


def build_new_partition_report(catalog: DataFrame, feeds: DataFrame) -> DataFrame:
    """Report, per distinct feed, whether the catalog lists more source than target partitions."""
    partition_counts = checkpoint(compare_partition_counts(catalog, feeds))
    return partition_counts.withColumn(
        "gate_open", lit(not partition_counts.filter("updated").isEmpty())
    )
