"""Predict which equipment is likely to become more critical in the next run."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, isnotnull, lag, lit

from gridtriage.functions.scores import FACTORS, HIGHEST_RATING
from gridtriage.history.backfill import History
from gridtriage.history.trends import adjacent_month_values, equipment_window
from gridtriage.models.linear import with_probability
from gridtriage.sources.workspace import checkpoint


def predict_rise_probabilities(history: History, months_back: int = 0) -> DataFrame:
    """Predict the probability of a score increase for all equipment scored in the as-of month.

    The as-of month is `months_back` scored months before the latest one. For past months, `rose`
    holds the actual outcome. To avoid leakage, the model is trained only on changes that were
    known by the as-of month.
    """
    as_of = len(history.months) - months_back
    position = col("position")
    score = col("criticality_score")
    next_score = adjacent_month_values(["criticality_score"], 1)["criticality_score"]
    label = (next_score > score).alias("rose")
    examples = checkpoint(
        history.positioned()
        .select("equip", position, score, label, _rise_indicators().alias("signs"))
        .filter(score.isNotNull())
    )
    train_df = examples.filter((position < as_of) & isnotnull("rose"))
    return with_probability(
        examples.filter(position == as_of), train_df, "signs", "rose"
    ).select("equip", score, "rose", col("probability").alias("rise_probability"))


def _rise_indicators() -> Column:
    """Build an array of boolean features using only the current and earlier months.

    A score usually rises when a missing or reduced rating recovers, and a factor that is already
    at the maximum rating cannot raise it.
    """
    indicators = []
    for name in FACTORS:
        value = col(name)
        running_max = F.max(name).over(equipment_window())
        indicators += [
            value.isNull() & running_max.isNotNull(),
            value < running_max,
            value >= HIGHEST_RATING,
        ]
    score = col("criticality_score")
    previous_score = lag(score).over(equipment_window())
    indicators += [
        previous_score.isNull(),
        score < previous_score,
        score > previous_score,
    ]
    return array(*[coalesce(indicator, lit(False)) for indicator in indicators])
