"""Audits of missing values and restatements in the engineers' ratings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    equal_null,
    greatest,
    isnotnull,
    last,
    lit,
    max_by,
    min_by,
    when,
)

from gridtriage.functions.conditions import count_true, concat_matching_labels
from gridtriage.functions.months import MONTH, month_ordinal
from gridtriage.functions.scores import RATINGS


def forward_fill_ratings(ratings: DataFrame) -> DataFrame:
    """Return one row per equipment and rated month, with null ratings forward-filled.

    carried_count is the number of filled ratings, and oldest_carry_months is their maximum age.
    """
    cumulative_window = (
        Window.partitionBy("equip")
        .orderBy(*MONTH)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    ordinal = month_ordinal()

    def last_non_null(value: Column) -> Column:
        return last(value, ignorenulls=True).over(cumulative_window)

    filled_df = _aggregate_max_ratings(ratings, "equip", *MONTH).select(
        "equip",
        *MONTH,
        *[last_non_null(col(name)).alias(name) for name in RATINGS],
        *[
            (ordinal - last_non_null(when(isnotnull(c), ordinal))).alias(f"{c}_age")
            for c in RATINGS
        ],
    )
    ages = [col(f"{name}_age") for name in RATINGS]
    return filled_df.select(
        "equip",
        *MONTH,
        *RATINGS,
        count_true(age > 0 for age in ages).alias("carried_count"),
        greatest(*ages, lit(0)).alias("oldest_carry_months"),
    )


def find_restatements(ratings: DataFrame) -> DataFrame:
    """Return the equipment and month pairs that were rated on multiple dates.

    changed_ratings lists the ratings that differ between the first and last version.
    """
    issue_date = col("execution_date")
    has_changed = {
        c: ~equal_null(min_by(c, issue_date), max_by(c, issue_date)) for c in RATINGS
    }
    return (
        _aggregate_max_ratings(ratings, "equip", *MONTH, "execution_date")
        .groupBy("equip", *MONTH)
        .agg(
            count("*").cast("int").alias("versions"),
            F.min(issue_date).alias("first_date"),
            F.max(issue_date).alias("last_date"),
            concat_matching_labels(has_changed).alias("changed_ratings"),
        )
        .filter(col("versions") > 1)
    )


def _aggregate_max_ratings(ratings: DataFrame, *keys: str) -> DataFrame:
    return ratings.groupBy(*keys).agg(*[F.max(name).alias(name) for name in RATINGS])
