"""Sensitivity of the scores to weights, thresholds, rounding errors and missing ratings."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    map_from_arrays,
    max_by,
    when,
    zeroifnull,
)

from gridtriage.functions import scores
from gridtriage.functions.conditions import any_of, concat_matching_labels
from gridtriage.functions.months import month_key
from gridtriage.functions.scores import (
    FACTORS,
    WEIGHT_PERCENTAGES,
    SHORT_NAMES,
    CustomerThresholds,
)
from gridtriage.operators.joins import lookup_join
from gridtriage.operators.reshape import explode_variants
from gridtriage.operators.snapshots import Sources
from gridtriage.plans import worst_case
from gridtriage.sources.workspace import checkpoint

LIMIT_SCENARIOS = {
    "halved": CustomerThresholds(249, 2500),
    "doubled": CustomerThresholds(999, 10000),
}


def rank_with_doubled_weights(scorecard: DataFrame) -> DataFrame:
    """Return the base rank, the rank with each weight doubled, and their spread per equipment.

    Equipment with identical factors has the same rank, so ranks are computed over the few distinct
    factor combinations, weighted by row count. This avoids a global sort of the fleet.
    """
    weightings = {"base_rank": WEIGHT_PERCENTAGES} | {
        f"{SHORT_NAMES[name]}_rank": WEIGHT_PERCENTAGES
        | {name: 2 * WEIGHT_PERCENTAGES[name]}
        for name in FACTORS
    }
    scored_df = checkpoint(
        scorecard.filter(isnotnull("financial"))
        .select("equip", *FACTORS)
        .fillna(0, list(FACTORS))
    )
    factor_cols = {name: col(name) for name in FACTORS}
    exploded_weightings = explode_variants(
        {"weighting": name, "points": scores.points(factor_cols, weights)}
        for name, weights in weightings.items()
    )
    higher_points_window = (
        Window.partitionBy("weighting")
        .orderBy(desc("points"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    ranks_df = (
        scored_df.groupBy(*FACTORS)
        .count()
        .select(*FACTORS, "count", exploded_weightings)
        .withColumn("rank", zeroifnull(F.sum("count").over(higher_points_window)) + 1)
        .groupBy(*FACTORS)
        .agg(
            *[
                F.max(when(col("weighting") == n, col("rank"))).alias(n)
                for n in weightings
            ]
        )
    )
    rank_spread = greatest(*weightings) - least(*weightings)
    return lookup_join(scored_df, ranks_df, FACTORS).select(
        "equip", *weightings, rank_spread.alias("rank_spread")
    )


def score_limit_scenarios(
    sources: Sources, scenarios: Mapping[str, CustomerThresholds] = LIMIT_SCENARIOS
) -> DataFrame:
    """Return equipment whose score changes in each scenario, scoring all scenarios in one pass."""
    latest_sources, latest_ratings = sources.for_run()
    factors_df = worst_case.aggregate_quality_factors(
        worst_case.build_scoring_inputs(latest_sources), other_limits=scenarios
    )
    scored_df = (
        worst_case.build_rating_variants(latest_ratings, factors_df)
        .groupBy("equip")
        .agg(
            worst_case.greatest_score().alias("base_score"),
            array(*map(worst_case.greatest_score, scenarios)).alias("scores"),
        )
    )
    exploded_scenarios = explode(map_from_arrays(lit(list(scenarios)), "scores"))
    return (
        scored_df.select(
            "equip",
            "base_score",
            exploded_scenarios.alias("scenario", "scenario_score"),
        )
        .filter(col("scenario_score") != col("base_score"))
        .select("scenario", "equip", "base_score", "scenario_score")
    )


def compute_exact_scores(level4_df: DataFrame) -> DataFrame:
    """Recompute level-4 scores in exact arithmetic and flag rounding mismatches in `differs`."""
    exact_score = scores.exact_criticality_score()
    differs = coalesce(exact_score * 10 != scores.score_to_tenths(), lit(False))
    return level4_df.select(
        "equip",
        *FACTORS,
        "criticality_score",
        exact_score.alias("exact_score"),
        differs.alias("differs"),
    )


def compute_incomplete_score_ranges(scorecard: DataFrame) -> DataFrame:
    """Return the minimum and maximum possible score for equipment with missing factors."""
    is_missing = {name: col(name).isNull() for name in FACTORS}
    lowest_score, highest_score = (
        scores.criticality_score(
            **{name: coalesce(name, lit(rating)) for name in FACTORS}
        )
        for rating in (scores.LOWEST_RATING, scores.HIGHEST_RATING)
    )
    return scorecard.filter(any_of(is_missing.values())).select(
        "equip",
        concat_matching_labels(is_missing).alias("missing_factors"),
        "criticality_score",
        lowest_score.alias("lowest_score"),
        highest_score.alias("highest_score"),
    )


def score_with_earlier_ratings(
    scorecard: DataFrame, ratings_df: DataFrame
) -> DataFrame:
    """Fill missing weighted ratings with their last known values and rescore the affected rows.

    `ratings_df` must hold the full monthly history. The fill value is the maximum from the latest
    month that has a non-null value.
    """
    rating_names = scores.WEIGHTED_RATINGS

    def last_known_rating(name: str) -> Column:
        month_value_key = month_key().cast("bigint") * 2**32 + col(name)
        return max_by(name, month_value_key).alias(f"last_{name}")

    last_known_df = ratings_df.groupBy("equip").agg(
        *map(last_known_rating, rating_names)
    )
    is_restored = {
        name: isnull(name) & isnotnull(f"last_{name}") for name in rating_names
    }
    restored_score = scores.criticality_score(
        **{name: coalesce(name, f"last_{name}") for name in rating_names}
    )
    return (
        scorecard.join(last_known_df, "equip")
        .filter(any_of(is_restored.values()))
        .select(
            "equip",
            concat_matching_labels(is_restored).alias("restored_ratings"),
            "criticality_score",
            restored_score.alias("restored_score"),
        )
    )
