"""Publish the score history, validity period and current score tables."""

from functools import partial

from gridtriage.history.backfill import backfill
from gridtriage.history.current import merge_monthly_scores
from gridtriage.history.periods import build_validity_periods
from gridtriage.operators.snapshots import Sources
from gridtriage.session import run_concurrently
from gridtriage.sources.schemes import PartitionScheme
from gridtriage.sources.tables import PartitionedTable, WholeTable

HISTORY_TABLE = "criticality_history"
PERIODS_TABLE = "criticality_periods"
CURRENT_TABLE = "current_criticality"


def publish_history(sources: Sources, database: str) -> None:
    """Backfill all months once, then derive periods and current scores from the stored history."""
    spark = sources.ratings.sparkSession
    history = backfill(
        sources, PartitionedTable(spark, database, HISTORY_TABLE, PartitionScheme.MONTH)
    )
    periods_table = WholeTable(spark, database, PERIODS_TABLE)
    current_table = WholeTable(spark, database, CURRENT_TABLE)
    run_concurrently(
        spark,
        [
            partial(periods_table.replace, build_validity_periods(history)),
            partial(merge_monthly_scores, current_table, history.scores),
        ],
    )
