"""Find streaks of consecutive months in the score history (gaps and islands).

Months are consecutive if no scored month lies between them, so a calendar month with no ratings at
all does not break a streak. A scored month in which the equipment is missing does.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, row_number, struct, when

from gridtriage.functions.months import Month, to_month_key, month_key
from gridtriage.history.backfill import History

HIGH_SCORE_THRESHOLD = 3.0


def build_validity_periods(history: History) -> DataFrame:
    """Build SCD Type 2 score periods per equipment, with inclusive yyyyMM valid_from/valid_to."""
    return _find_streaks(history, ["equip", "criticality_score"]).select(
        "equip",
        "valid_from",
        "valid_to",
        "criticality_score",
        "snapshots",
        "is_current",
    )


def get_scores_as_of(periods: DataFrame, month: Month) -> DataFrame:
    """Look up each equipment's score as of a month in the output of `build_validity_periods`."""
    is_valid = lit(to_month_key(month)).between(col("valid_from"), col("valid_to"))
    return periods.filter(is_valid).select("equip", "criticality_score")


def summarize_high_score_streaks(
    history: History, threshold: float = HIGH_SCORE_THRESHOLD
) -> DataFrame:
    """Return the high month count, longest and current streak of equipment that ever scored high."""
    high_history = history._replace(
        scores=history.scores.filter(col("criticality_score") >= threshold)
    )
    longest_then_latest = F.max(struct("snapshots", "valid_from"))
    current_streak_length = when(col("is_current"), col("snapshots")).otherwise(0)
    return (
        _find_streaks(high_history, ["equip"])
        .groupBy("equip")
        .agg(
            F.sum("snapshots").cast("int").alias("high_months"),
            longest_then_latest["snapshots"].alias("longest_run"),
            longest_then_latest["valid_from"].alias("run_start"),
            F.max(current_streak_length).alias("current_run"),
        )
    )


def _find_streaks(history: History, keys: Sequence[str]) -> DataFrame:
    """Return one row per maximal streak of consecutive months with the same keys."""
    # The month position minus the row number is constant within a streak.
    streak_id = col("position") - row_number().over(
        Window.partitionBy(*keys).orderBy("position")
    )
    return (
        history.positioned()
        .withColumn("run", streak_id)
        .groupBy(*keys, "run")
        .agg(
            F.min(month_key()).alias("valid_from"),
            F.max(month_key()).alias("valid_to"),
            count("*").cast("int").alias("snapshots"),
            (F.max("position") == len(history.months)).alias("is_current"),
        )
    )
