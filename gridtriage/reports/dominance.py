"""Pareto layers that prioritize equipment regardless of how the four factors are weighted.

One profile (vector of factors) dominates another if it is at least as high in every factor and
higher in one. Non-dominated sorting extracts the layers iteratively: each layer is the Pareto front
of the remaining profiles.

Range decomposition avoids a pairwise self-join. As in a Fenwick tree, the region at least as high
as a profile in the first three factors splits into a few query boxes, and each profile belongs to
a few such boxes. A profile is dominated if one of its query boxes contains a profile with a higher
fourth factor, or with an equal fourth factor and a greater factor sum.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_remove,
    bool_or,
    col,
    collect_list,
    desc,
    explode,
    flatten,
    lit,
    pmod,
    posexplode,
    sort_array,
    transform,
    zeroifnull,
)

from gridtriage.functions.scores import FACTORS
from gridtriage.operators.joins import lookup_join
from gridtriage.operators.ordering import with_running_totals
from gridtriage.operators.reshape import union_by_name
from gridtriage.sources.workspace import checkpoint

BOX_DIMENSIONS = len(FACTORS) - 1


def compute_dominance_layers(scorecard: DataFrame) -> DataFrame:
    """Return each equipment's factors and Pareto layer (1 is non-dominated). Nulls count as 0."""
    profile = array(*[zeroifnull(name) for name in FACTORS])
    equipment_df = checkpoint(scorecard.select("equip", *FACTORS)).withColumn(
        "profile", profile
    )
    layers_df = _compute_profile_layers(
        checkpoint(equipment_df.select("profile").distinct())
    )
    return lookup_join(equipment_df, layers_df, "profile", "inner").drop("profile")


def _compute_profile_layers(profiles_df: DataFrame) -> DataFrame:
    remaining_df = checkpoint(_with_boxes(checkpoint(_with_ranks(profiles_df))))
    layers = [remaining_df.limit(0).select("profile", lit(0).alias("layer"))]
    while not remaining_df.isEmpty():
        box_max_df = (
            remaining_df.select(explode("lies_in").alias("box"), "strength")
            .groupBy("box")
            .agg(F.max("strength").alias("strongest"))
        )
        queries_df = remaining_df.select(
            "profile", "strength", explode("at_least_as_high").alias("box")
        )
        dominance_df = (
            lookup_join(queries_df, box_max_df, "box", "inner")
            .groupBy("profile")
            .agg(bool_or(col("strongest") > col("strength")).alias("is_dominated"))
        )
        flagged_df = checkpoint(remaining_df.join(dominance_df, "profile"))
        pareto_front_df = flagged_df.filter(~col("is_dominated"))
        layers.append(
            pareto_front_df.select("profile", lit(len(layers)).alias("layer"))
        )
        remaining_df = flagged_df.filter("is_dominated").drop("is_dominated")
    return union_by_name(layers)


def _with_boxes(ranked_df: DataFrame) -> DataFrame:
    """Return each profile with its comparison key and Fenwick boxes.

    `strength` is the key (last factor, factor sum), `lies_in` lists the boxes that contain the
    profile, and `at_least_as_high` lists its query boxes.
    """
    max_rank = ranked_df.agg(F.max(array_max("ranks"))).first()[0] or 1
    widths = lit([1 << bit for bit in range(max_rank.bit_length())])

    def build_boxes(
        index_fn: Callable[[Column, Column], Column], *prefix: Column
    ) -> Column:
        if len(prefix) == BOX_DIMENSIONS:
            return array(array(*prefix))
        rank = col("ranks")[len(prefix)]
        indices = array_remove(
            array_distinct(transform(widths, lambda w: index_fn(rank, w))), 0
        )
        return flatten(
            transform(indices, lambda index: build_boxes(index_fn, *prefix, index))
        )

    factors = [col("profile")[i].cast("bigint") for i in range(len(FACTORS))]
    return ranked_df.select(
        "profile",
        array(factors[-1], sum(factors)).alias("strength"),
        build_boxes(lambda rank, width: rank + pmod(-rank, width)).alias("lies_in"),
        build_boxes(lambda rank, width: rank - rank % width).alias("at_least_as_high"),
    )


def _with_ranks(profiles_df: DataFrame) -> DataFrame:
    """Add `ranks`: a 1-based rank by descending value for each factor except the last.

    Numbering continues across factors, so sorting a profile's ranks restores the factor order.
    """
    values_df = profiles_df.select(
        "profile",
        posexplode(F.slice("profile", 1, BOX_DIMENSIONS)).alias("axis", "value"),
    )
    ranked_df = with_running_totals(
        values_df.drop("profile").distinct(),
        [col("axis"), desc("value")],
        {"rank": lit(1)},
    )
    ranks = sort_array(collect_list("rank")).alias("ranks")
    return (
        lookup_join(values_df, ranked_df, ["axis", "value"], "inner")
        .groupBy("profile")
        .agg(ranks)
    )
