"""Analyze score trends across consecutive scored months."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lead,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from gridtriage.functions import scores
from gridtriage.functions.months import MONTH
from gridtriage.functions.scores import FACTORS, WEIGHT_PERCENTAGES, SHORT_NAMES
from gridtriage.history.backfill import History
from gridtriage.operators.reshape import explode_variants


def equipment_window() -> WindowSpec:
    """Return a window over `History.positioned`, partitioned by equipment and ordered by month."""
    return Window.partitionBy("equip").orderBy("position")


def adjacent_month_values(columns: Sequence[str], offset: int) -> Column:
    """Return a struct of the equipment's previous (-1) or next (1) month values; null if absent."""
    adjacent_row = lead(struct("position", *columns), offset).over(equipment_window())
    return when(adjacent_row["position"] == col("position") + offset, adjacent_row)


def compute_score_distribution(history: History) -> DataFrame:
    """Compute the count, mean, median, 90th percentile and maximum of the scores per month.

    Scores are multiples of 0.1, so exact percentiles can be computed from a small histogram.
    """
    score = col("criticality_score")
    scored_count = col("scored")
    month_window = Window.partitionBy(*MONTH)
    histogram = (
        history.scores.groupBy(*MONTH, score)
        .agg(count("*").alias("equipment"), count(score).alias("scored"))
        .withColumns(
            {
                "at_most": F.sum(scored_count).over(month_window.orderBy(score)),
                "in_all": F.sum(scored_count).over(month_window),
            }
        )
    )

    def percentile(percent: int) -> Column:
        return F.min(when(col("at_most") * 100 >= col("in_all") * percent, score))

    return histogram.groupBy(*MONTH).agg(
        F.sum("equipment").alias("equipment_count"),
        F.sum(scored_count).alias("scored_count"),
        try_divide(
            F.sum(scores.score_to_tenths() * scored_count), F.sum(scored_count) * 10
        ).alias("mean_score"),
        percentile(50).alias("median_score"),
        percentile(90).alias("p90_score"),
        F.max(score).alias("max_score"),
    )


def explain_score_changes(history: History) -> DataFrame:
    """Return score changes between consecutive months, with each factor's effect in hundredths.

    `main_driver` is null when no factor changed, which can happen with conflicting ratings.
    """
    previous = col("before")
    effects = {
        SHORT_NAMES[name]: (
            zeroifnull(name).cast("bigint") - zeroifnull(previous[name])
        )
        * weight
        for name, weight in WEIGHT_PERCENTAGES.items()
    }
    max_abs_effect = greatest(*map(F.abs, effects.values()))
    driver_candidates = [
        when(F.abs(effect) == max_abs_effect, name) for name, effect in effects.items()
    ]
    return (
        history.positioned()
        .withColumn(
            "before", adjacent_month_values([*FACTORS, "criticality_score"], -1)
        )
        .filter(previous["criticality_score"] != col("criticality_score"))
        .select(
            "equip",
            *MONTH,
            previous["criticality_score"].alias("old_score"),
            col("criticality_score").alias("new_score"),
            *[effect.alias(f"{name}_effect") for name, effect in effects.items()],
            when(max_abs_effect > 0, coalesce(*driver_candidates)).alias("main_driver"),
        )
    )


def count_band_transitions(history: History) -> DataFrame:
    """Count month-over-month transitions between states: a score band, 'unscored' or 'absent'."""
    state = col("state")
    position = col("position")
    states = (
        history.positioned()
        .withColumn("state", coalesce(scores.band().cast("string"), lit("unscored")))
        .withColumns(
            {
                "before": adjacent_month_values(["state"], -1),
                "after": adjacent_month_values([], 1),
            }
        )
    )
    # Each row emits its incoming transition, plus one to 'absent' if it has no row next month.
    previous_state = when(position > 1, coalesce("before.state", lit("absent")))
    exit_state = when((position < len(history.months)) & col("after").isNull(), state)
    transitions = states.select(
        explode_variants(
            [
                {"from_state": previous_state, "to_state": state},
                {"from_state": exit_state, "to_state": "absent"},
            ]
        )
    ).dropna()
    from_state_total = F.sum("moves").over(Window.partitionBy("from_state"))
    return (
        transitions.groupBy("from_state", "to_state")
        .agg(count("*").alias("moves"))
        .withColumn("move_share", col("moves") / from_state_total)
    )
