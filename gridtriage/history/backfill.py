"""Backfill the score history using the snapshots in effect in each month."""

from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gridtriage.functions.months import MONTH, Month, month_position
from gridtriage.operators.dealing import ROWS_PER_TASK
from gridtriage.operators.reshape import union_by_name
from gridtriage.operators.snapshots import SourceMonths, Sources
from gridtriage.plans.worst_case import (
    SCORE_COLUMNS,
    aggregate_quality_factors,
    build_scoring_inputs,
    compute_worst_case_scores,
)
from gridtriage.sources.tables import PartitionedTable

KEYS = (*MONTH, "equip")
COLUMNS = (*KEYS, *SCORE_COLUMNS, "row_count")


class History(NamedTuple):
    """Worst-case scores, one row per equipment and month, with the months in ascending order.

    A window partitioned by equipment therefore has at most one row per month in each partition.
    """

    scores: DataFrame
    months: list[Month]

    @classmethod
    def read(cls, table: PartitionedTable) -> "History":
        return cls(table.read().select(*COLUMNS), table.partitions())

    def positioned(self) -> DataFrame:
        """Return the scores with a month index, `position`; consecutive months differ by 1."""
        return self.scores.withColumn("position", month_position(self.months))


def compute_score_history(
    sources: Sources, rows_per_task: int = ROWS_PER_TASK
) -> History:
    """Score all rated months in one job, using the latest snapshots as of each month.

    Inputs are repartitioned by equipment so that each task scores about `rows_per_task` rows.
    Snapshots are replicated across the months they cover only after that shuffle. No further
    shuffle is needed, either for scoring or for a window partitioned by equipment.
    """
    source_months = sources.calendar()
    inputs = build_scoring_inputs(
        sources, KEYS, _estimate_task_count(sources, source_months, rows_per_task)
    )
    partitioned = Sources(
        *[inputs.filter(col("source") == name) for name in Sources._fields]
    )
    aligned = partitioned.aligned_to(source_months, source_months.ratings)
    factors = aggregate_quality_factors(union_by_name(aligned), KEYS)
    scores = compute_worst_case_scores(aligned.ratings, factors, KEYS, dealt=True)
    return History(scores.select(*COLUMNS), source_months.ratings)


def backfill(sources: Sources, table: PartitionedTable) -> History:
    """Overwrite the history table, partitioned by month, dropping months no longer rated."""
    table.overwrite_all(compute_score_history(sources).scores.hint("rebalance", *MONTH))
    return History.read(table)


def _estimate_task_count(
    sources: Sources, source_months: SourceMonths, rows_per_task: int
) -> int:
    """Estimate the tasks needed for the snapshots of all rated months, at least one per core."""
    row_counts = Sources(*[df.groupBy(*MONTH).count() for df in sources])
    (total_rows,) = (
        union_by_name(row_counts.aligned_to(source_months, source_months.ratings))
        .agg(F.sum("count"))
        .first()
    )
    cores = sources.ratings.sparkSession.sparkContext.defaultParallelism
    return max(cores, ceil((total_rows or 0) / rows_per_task))
