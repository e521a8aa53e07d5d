"""Keep level 1 in sync with the raw tables between scoring runs."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import SparkSession

from gridtriage.functions.months import Month
from gridtriage.plans.gates import partition_count
from gridtriage.plans.loads import Load
from gridtriage.plans.scoring_run import LEVEL1_LOADS, LEVELS, run_scoring


class PollResult(NamedTuple):
    """The result of polling one raw table: partition counts before the load and rows written."""

    raw_table: str
    raw_partitions: int
    refined_partitions: int
    gate_open: bool
    rows_written: int


def refresh_if_new_partitions(
    spark: SparkSession, raw_db: str, refined_db: str, run_date: date
) -> list[PollResult]:
    """Run both level-1 loads if either raw table has more partitions than its level-1 table."""
    partition_counts = [
        (
            partition_count(spark, load.sources[0].at(spark, raw_db).identifier),
            partition_count(spark, load.target.at(spark, refined_db).identifier),
        )
        for load in LEVEL1_LOADS
    ]
    gate_open = any(
        raw_count > refined_count for raw_count, refined_count in partition_counts
    )
    outputs = run_scoring(
        spark, raw_db, refined_db, run_date, LEVELS[1] if gate_open else ()
    )
    rows_written = {target: df.count() for target, df in outputs.items()}
    return [
        PollResult(
            load.sources[0].name,
            raw_count,
            refined_count,
            gate_open,
            rows_written.get(load.target, 0),
        )
        for load, (raw_count, refined_count) in zip(LEVEL1_LOADS, partition_counts)
    ]


def backfill_missing_months(
    spark: SparkSession, load: Load, raw_db: str, refined_db: str
) -> list[Month]:
    """Run a level-1 load for every raw month missing from its target and return those months.

    A regular load reads only the latest month, so it misses months that arrive late or are
    superseded between runs. One job writes all missing months; existing months are left unchanged.
    """
    (source,) = load.sources
    raw_table = source.at(spark, raw_db)
    target_table = load.target.at(spark, refined_db)
    missing_months = sorted(
        set(raw_table.partitions()) - set(target_table.partitions())
    )
    if missing_months:
        target_table.overwrite_partitions(
            load.transform(raw_table.read_partitions(*missing_months))
        )
    # An empty raw month would otherwise stay missing and keep the gate open indefinitely.
    for month in set(missing_months) - set(target_table.partitions()):
        target_table.empty_partition(month)
    return missing_months
