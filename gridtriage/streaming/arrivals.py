"""Streaming jobs over file listings. Their output tables are partitioned by delivery month.

Streaming state grows with the number of folders and days, not with the number of files.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    explode,
    floor,
    hour,
    isnotnull,
    lag,
    lit,
    minute,
    struct,
    to_date,
)
from pyspark.sql.streaming import DataStreamWriter

from gridtriage.functions.months import delivery_month_columns
from gridtriage.functions.text import days_in
from gridtriage.ingest import landing
from gridtriage.sources.tables import PartitionedTable
from gridtriage.sources.workspace import temporary_copies
from gridtriage.streaming.sinks import upsert_totals

SESSION_GAP_MINUTES = 30


def track_first_arrivals(files: DataFrame, table: PartitionedTable) -> DataStreamWriter:
    """Track the first arrival time for each folder and date found in its file names.

    on_time indicates whether a new-file check on that date could have detected the file.
    """
    keys = ["folder", "file_date"]
    first_arrivals_df = (
        files.withColumn("file_date", explode(days_in("file_name")))
        .groupBy(*keys)
        .agg(count("*").alias("file_count"), F.min("modified_at").alias("opened_at"))
        .withColumn("on_time", to_date("opened_at") <= col("file_date"))
        .withColumns(delivery_month_columns(col("file_date")))
    )
    return upsert_totals(first_arrivals_df, table, keys)


def ingest_arrivals(
    files: DataFrame,
    read_lines: Callable[[], DataFrame],
    folder: str,
    columns: Sequence[str],
    table: PartitionedTable,
) -> DataStreamWriter:
    """Append the records of each dated file in `folder` to its month's partition, exactly once.

    `read_lines` is called for every micro-batch, because a DataFrame only sees the files that
    existed when it was created. A file's lines must be readable by the time the file is listed.
    """
    keys = ["file_id", "line_no"]

    def append_new_lines(batch_df: DataFrame, _batch_id: int) -> None:
        # Filtering on the batch's file_id range lets the scans skip most previously ingested data.
        min_file_id, max_file_id, months = batch_df.agg(
            F.min("file_id"),
            F.max("file_id"),
            collect_set(struct(*table.scheme.columns)),
        ).first()
        in_batch_range = col("file_id").between(lit(min_file_id), lit(max_file_id))
        with temporary_copies(table.spark):
            records_df = landing.records(
                batch_df, read_lines().filter(in_batch_range), columns
            ).select(*keys, *columns, *table.scheme.columns)
            if table.exists():
                existing_df = table.read_partitions(*months).filter(in_batch_range)
                records_df = records_df.join(existing_df, keys, "left_anti")
            table.append(records_df.hint("rebalance", *table.scheme.columns))

    deliveries_df = landing.with_delivery_month(landing.deliveries(files, folder))
    return deliveries_df.filter(isnotnull("year")).writeStream.foreachBatch(
        append_new_lines
    )


def track_arrivals(
    files: DataFrame, table: PartitionedTable, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataStreamWriter:
    """Track the first arrival, last arrival and file count per folder, day and time slot.

    A slot is no longer than the session gap, so `sessionize_arrivals` puts all its files in the
    same session. Unlike session windows, slots need no watermark and distribute a high-volume
    folder across many tasks.
    """
    keys = ["folder", "day", "slot"]
    minute_of_day = hour("modified_at") * 60 + minute("modified_at")
    slots_df = (
        files.withColumns(
            {"day": to_date("modified_at"), "slot": floor(minute_of_day / gap_minutes)}
        )
        .groupBy(*keys)
        .agg(
            F.min("modified_at").alias("first_at"),
            F.max("modified_at").alias("last_at"),
            count("*").alias("file_count"),
        )
        .withColumns(delivery_month_columns(col("day")))
    )
    return upsert_totals(slots_df, table, keys)


def sessionize_arrivals(
    slots_df: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES
) -> DataFrame:
    """Merge the slots from `track_arrivals` into per-folder sessions, split on inactivity gaps.

    Each window partition holds at most one row per time slot, regardless of the file count.
    """
    folder_window = Window.partitionBy("folder").orderBy("first_at")
    session_expiry = lag("last_at").over(folder_window) + lit(
        timedelta(minutes=gap_minutes)
    )
    return (
        slots_df.withColumn("follows_quiet", col("first_at") > session_expiry)
        .withColumn("burst", count_if("follows_quiet").over(folder_window))
        .groupBy("folder", "burst")
        .agg(
            F.min("first_at").alias("burst_start"),
            F.max("last_at").alias("burst_end"),
            F.sum("file_count").alias("file_count"),
        )
        .drop("burst")
    )
