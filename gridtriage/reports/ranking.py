"""Priority rankings and review samples derived from the scorecard."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc,
    ceil,
    col,
    desc,
    desc_nulls_last,
    isnotnull,
    lit,
    row_number,
    try_divide,
    xxhash64,
)

from gridtriage.operators.ordering import (
    rank_with_running_totals,
    with_group_span,
    with_running_totals,
)

RANKING_COLUMNS = ("equip", "criticality_score", "customers")


def rank_fleet(scorecard: DataFrame) -> DataFrame:
    """Rank all scored equipment by descending priority, with a running total of customers.

    list_position is a unique row number; score_rank is the same for tied scores.
    """
    ranked_df, grand_totals = rank_with_running_totals(
        scorecard.filter(isnotnull("criticality_score")).select(*RANKING_COLUMNS),
        _priority_order(),
        {"list_position": lit(1), "cumulative_customers": col("customers")},
        leading="criticality_score",
    )
    total_customers = lit(grand_totals["cumulative_customers"])
    return ranked_df.select(
        *RANKING_COLUMNS,
        "list_position",
        col("rank").alias("score_rank"),
        "cumulative_customers",
        try_divide("cumulative_customers", total_customers).alias("customer_share"),
    )


def get_top_per_substation(scorecard: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` highest-priority pieces of equipment per substation.

    Spark applies the limit within each task before the shuffle, so even a heavily skewed
    substation shuffles only a few rows per task.
    """
    substation_window = Window.partitionBy("substation").orderBy(*_priority_order())
    return (
        scorecard.filter(isnotnull("substation") & isnotnull("criticality_score"))
        .select(
            "substation",
            row_number().over(substation_window).alias("place"),
            *RANKING_COLUMNS,
        )
        .filter(col("place") <= top_n)
    )


def draw_review_sample(
    scorecard: DataFrame, sampling_interval: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a stratified sample of 1 in `sampling_interval` rows per band, rounded up.

    Rows within a band are equally likely to be selected. They are ordered by a seeded hash of the
    equipment number, so the same data and seed produce the same sample.
    """
    sample_order = [col("band"), xxhash64(lit(seed), "equip"), col("equip")]
    candidates_df = scorecard.select("equip", "band", "criticality_score")
    numbered_df = with_running_totals(candidates_df, sample_order, {"position": lit(1)})
    band_size = col("group_size")
    sample_size = ceil(band_size / sampling_interval)
    return (
        with_group_span(numbered_df, "band", "position")
        .filter(col("position") < col("group_start") + sample_size)
        .select(
            *candidates_df.columns,
            band_size.alias("band_size"),
            (band_size / sample_size).alias("sample_weight"),
        )
    )


def _priority_order() -> list[Column]:
    return [desc("criticality_score"), desc_nulls_last("customers"), asc("equip")]
