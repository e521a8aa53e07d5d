"""Compute one worst-case score per piece of equipment, without join fan-out.

The level joins produce every combination of a piece of equipment's rows across the sources. All
scoring rules are monotonic, so the maximum score over those combinations follows from the maximum
input of each source. This module unions the sources and reduces them in a single aggregation, so
the rows of a hot key (a shared equipment number) are partially aggregated before the shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    lit,
    when,
    zeroifnull,
)

from gridtriage.functions import scores
from gridtriage.functions.conditions import all_of
from gridtriage.functions.scores import CustomerThresholds
from gridtriage.operators.dealing import repartition_with_preaggregation
from gridtriage.operators.reshape import union_by_name, union_with_label
from gridtriage.operators.snapshots import Sources
from gridtriage.plans import levels

EQUIPMENT_KEYS = ("equip",)
SCORE_COLUMNS = (*scores.FACTORS, "criticality_score")
WEIGHTED_QUALITY_COLUMN = "weighed_quality"

# Name of the row count column for each source.
ROW_COUNT_COLUMNS = {
    "register": "register_rows",
    "customers": "customer_rows",
    "survey": "load_rows",
    "ratings": "rating_rows",
}


def build_scoring_inputs(
    sources: Sources,
    keys: Sequence[str] = EQUIPMENT_KEYS,
    num_partitions: int | None = None,
) -> DataFrame:
    """Union all four sources, projected to the scoring columns and labelled by `source`.

    `copies` is the number of input rows that each row represents. With `num_partitions`, rows are
    repartitioned by equipment and the customer count is dropped before the shuffle, leaving only
    customer_impact, so alternative thresholds cannot be applied afterwards.
    """
    customers = levels.with_customer_impact(levels.typed_customers(sources.customers))
    survey = levels.with_survey_scores(levels.typed_survey(sources.survey))
    # Scoring uses only the greater of each pair, so the pair itself is shuffled only if selected.
    survey_score = greatest(*scores.SURVEY_SCORES).alias("survey_score")
    quality_rating = greatest(*scores.QUALITY_RATINGS).alias("quality_rating")
    inputs = {
        "register": sources.register.select(*keys),
        "customers": customers.select(*keys, "sum_of_customers", "customer_impact"),
        "survey": survey.select(*keys, *scores.SURVEY_SCORES, survey_score),
        "ratings": sources.ratings.select(*keys, *scores.RATINGS, quality_rating),
    }

    def with_copies(df: DataFrame) -> DataFrame:
        if num_partitions:
            return repartition_with_preaggregation(
                df.drop("sum_of_customers"), "equip", num_partitions
            )
        return df.withColumn("copies", lit(1))

    return union_with_label(
        {name: with_copies(df) for name, df in inputs.items()}, "source"
    )


def aggregate_quality_factors(
    inputs: DataFrame,
    keys: Sequence[str] = EQUIPMENT_KEYS,
    other_limits: Mapping[str, CustomerThresholds] | None = None,
) -> DataFrame:
    """Aggregate `build_scoring_inputs` output to one row per key, summarizing levels 2 and 3.

    Each row has the `ROW_COUNT_COLUMNS`, the level3_rows that joining the sources would produce,
    and the maximum of each quality factor and of quality_of_supply_score. As in level 2, only
    registered equipment has a customer impact and survey scores. Spark prunes unused columns.

    `WEIGHTED_QUALITY_COLUMN` is the maximum quality score that level 4 would use; it is null for
    keys with no level-3 row. Each entry in `other_limits` adds an equivalent column, computed
    with that entry's thresholds.
    """
    register_rows, customer_rows, survey_rows, rating_rows = map(
        _count_source_rows, ROW_COUNT_COLUMNS
    )
    one = lit(1)
    default_score = lit(scores.DEFAULT_FLAG_SCORE)

    def level2_fanout(feed_rows: Column) -> Column:
        return greatest(register_rows * greatest(feed_rows, one), one)

    def if_registered(score: Column) -> Column:
        return when(register_rows > 0, score)

    def max_supply_score(impact: Column) -> Column:
        return if_registered(F.max(greatest(impact, "survey_score", default_score)))

    standard_impact = col("customer_impact")
    impacts = {WEIGHTED_QUALITY_COLUMN: standard_impact} | {
        name: scores.customer_impact("sum_of_customers", thresholds)
        for name, thresholds in (other_limits or {}).items()
    }
    rating = col("quality_rating")
    # A level-3 row with a null quality score counts as 0, which ranks above a negative rating.
    max_effective_rating = F.max(when(col("source") == "ratings", zeroifnull(rating)))
    agg_exprs = {
        **{
            name: _count_source_rows(source)
            for source, name in ROW_COUNT_COLUMNS.items()
        },
        "level3_rows": rating_rows
        * level2_fanout(customer_rows)
        * level2_fanout(survey_rows),
        "customer_impact": if_registered(F.max(standard_impact)),
        **{
            name: if_registered(coalesce(F.max(name), default_score))
            for name in scores.SURVEY_SCORES
        },
        **{name: F.max(name) for name in scores.QUALITY_RATINGS},
        "quality_of_supply_score": greatest(
            F.max(rating), max_supply_score(standard_impact)
        ),
        **{
            name: when(
                isnotnull(max_effective_rating),
                greatest(max_effective_rating, max_supply_score(impact)),
            )
            for name, impact in impacts.items()
        },
    }
    keyed_df = inputs.filter(isnotnull("equip"))
    return keyed_df.groupBy(*keys).agg(
        *[expr.alias(name) for name, expr in agg_exprs.items()]
    )


def build_rating_variants(
    ratings: DataFrame,
    factors: DataFrame,
    keys: Sequence[str] = EQUIPMENT_KEYS,
    dealt: bool = False,
) -> DataFrame:
    """Return each key's distinct weighted-rating combinations, with `copies` and quality factors.

    The three ratings in a row are scored together, so they cannot be aggregated independently.
    Equipment with no level-3 row has null factors, even if it is registered.

    Set `dealt` when both ratings and factors derive from repartitioned `build_scoring_inputs`
    output. They are then co-partitioned and combined without another shuffle, and the copies of
    one variant may be split across several rows.
    """
    level3_factors = factors.filter(isnotnull(WEIGHTED_QUALITY_COLUMN))
    variant_columns = [*keys, *scores.WEIGHTED_RATINGS]
    if dealt:
        return _left_join_via_window(
            ratings.select(*variant_columns, "copies"), level3_factors, keys
        )
    variants = ratings.groupBy(variant_columns).agg(count("*").alias("copies"))
    return variants.join(level3_factors, list(keys), "left")


def greatest_score(quality: str = WEIGHTED_QUALITY_COLUMN) -> Column:
    """Return the max score over `build_rating_variants` rows, with `quality` as supply quality."""
    return F.max(scores.criticality_score(quality_of_supply_score=col(quality)))


def compute_worst_case_scores(
    ratings: DataFrame,
    factors: DataFrame,
    keys: Sequence[str] = EQUIPMENT_KEYS,
    dealt: bool = False,
) -> DataFrame:
    """Return the maximum of each of `SCORE_COLUMNS` and the level-4 row_count per rated key."""
    return (
        build_rating_variants(ratings, factors, keys, dealt)
        .groupBy(*keys)
        .agg(
            *[F.max(name).alias(name) for name in scores.FACTORS],
            greatest_score().alias("criticality_score"),
            F.sum(col("copies") * greatest("level3_rows", lit(1))).alias("row_count"),
        )
    )


def _left_join_via_window(
    variants: DataFrame, factors: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Emulate a left join with a window, since a join would reshuffle both sides on all keys."""
    key_window = Window.partitionBy("equip", *[key for key in keys if key != "equip"])
    factor_columns = {
        name: F.max(name).over(key_window)
        for name in factors.columns
        if name not in keys
    }
    unioned_df = union_by_name([variants, factors.filter(all_of(map(isnotnull, keys)))])
    return unioned_df.withColumns(factor_columns).filter(isnotnull("copies"))


def _count_source_rows(source: str) -> Column:
    return F.sum(when(col("source") == source, col("copies")).otherwise(0))
