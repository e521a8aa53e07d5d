"""Criticality aggregated by substation, by voltage and age, and by deciding factor."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    get,
    grouping_id,
    isnotnull,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from gridtriage.functions import scores
from gridtriage.functions.conditions import count_true
from gridtriage.operators.reshape import explode_variants

# Labels for the aggregation levels of the voltage and age cube, indexed by grouping ID.
BREAKDOWNS = ["both", "voltage", "decade", "total"]


def summarize_by_substation(scorecard: DataFrame) -> DataFrame:
    """Aggregate equipment counts, scores, customers and customer-weighted score by substation."""
    weight = when(isnotnull("criticality_score"), col("customers"))
    weighted_score = try_divide(
        F.sum(scores.score_to_tenths() * weight), F.sum(weight) * 10
    )
    return scorecard.groupBy("substation").agg(
        *_count_aggregates(),
        F.max("criticality_score").alias("max_score"),
        _mean_score(),
        zeroifnull(F.sum("customers")).alias("customers"),
        weighted_score.alias("weighted_score"),
    )


def summarize_by_voltage_and_age(scorecard: DataFrame) -> DataFrame:
    """Aggregate scores by voltage and construction decade, with subtotals and a grand total."""
    decade = col("const_yr") - col("const_yr") % 10
    cube_df = (
        scorecard.withColumn("built_decade", decade)
        .cube("voltage_kv", "built_decade")
        .agg(
            grouping_id().cast("int").alias("level"),
            *_count_aggregates(),
            _mean_score(),
            F.max("criticality_score").alias("max_score"),
        )
    )
    return cube_df.select(get(lit(BREAKDOWNS), "level").alias("breakdown"), "*").drop(
        "level"
    )


def count_deciding_factors(factors_df: DataFrame) -> DataFrame:
    """Count how often each factor equals each quality-of-supply score, overall and without ties.

    Takes the output of `aggregate_quality_factors`. Only rated equipment with a non-null score is
    counted.
    """
    score = col("quality_of_supply_score")
    value = col("value")
    match_count = count_true(col(name) == score for name in scores.QUALITY_FACTORS)
    exploded_factors = explode_variants(
        {"factor": n, "value": col(n)} for n in scores.QUALITY_FACTORS
    )
    return (
        factors_df.filter((col("rating_rows") > 0) & score.isNotNull())
        .select(score, match_count.alias("factors_reaching"), exploded_factors)
        .groupBy(score, "factor")
        .agg(
            count("*").alias("equipment_count"),
            count_if(value == score).alias("reaching_count"),
            count_if((value == score) & (col("factors_reaching") == 1)).alias(
                "sole_count"
            ),
            count_if(value.isNull()).alias("missing_count"),
        )
    )


def _count_aggregates() -> list[Column]:
    scored_count = count("criticality_score")
    return [count("*").alias("equipment_count"), scored_count.alias("scored_count")]


def _mean_score() -> Column:
    return (avg(scores.score_to_tenths()) / 10).alias("mean_score")
