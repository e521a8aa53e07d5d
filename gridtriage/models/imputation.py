"""Impute missing inputs that would otherwise weaken or prevent a score.

Like a scoring run, both models read only the latest snapshot of each table.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    expm1,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    log1p,
    when,
)

from gridtriage.functions import nameplate, scores
from gridtriage.functions.text import first_decimal
from gridtriage.models.linear import with_out_of_fold_prediction
from gridtriage.operators.snapshots import get_latest_snapshots
from gridtriage.plans import levels

# Largest customer count that the source data can represent.
MAX_CUSTOMERS = 999_999_999


def impute_financial_ratings(
    ratings: DataFrame, survey: DataFrame, customers: DataFrame
) -> DataFrame:
    """Return the actual (if valid) and predicted financial rating for currently rated equipment.

    The prediction uses the equipment's other ratings, nameplate and customer data, but never its
    own financial rating, so it can also be used to cross-check an existing rating.
    """
    ratings, survey, customers = get_latest_snapshots(ratings, survey, customers)
    customer_features = {
        "log_customers": log1p(scores.parse_customer_count()),
        "log_primary_kv": _log_size(first_decimal("primary_voltage")),
    }
    dataset = (
        ratings.groupBy("equip")
        .agg(
            *[F.max(_valid_rating_or_null(name)).alias(name) for name in scores.RATINGS]
        )
        .join(_build_nameplate_features(survey), "equip", "left")
        .join(_average_by_equipment(customers, customer_features), "equip", "left")
    )
    feature_cols = dataset.drop("equip", "financial").columns
    min_rating = scores.LOWEST_RATING
    max_rating = scores.HIGHEST_RATING
    predictions = with_out_of_fold_prediction(
        dataset, feature_cols, col("financial"), (min_rating + max_rating) / 2
    )
    rating = F.round(_clamp(col("prediction"), min_rating, max_rating)).cast("int")
    return predictions.select("equip", "financial", rating.alias("predicted_financial"))


def estimate_customer_counts(survey: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the latest (if valid) and estimated customer count for currently surveyed equipment.

    The estimate is based on nameplate features. Counts span several orders of magnitude, so the
    model is fitted on a log scale.
    """
    latest_survey, latest_customers = get_latest_snapshots(survey, customers)
    labels = latest_customers.groupBy("equip").agg(
        F.max(scores.parse_customer_count()).alias("customers")
    )
    nameplate_features = _build_nameplate_features(latest_survey)
    dataset = nameplate_features.join(labels, "equip", "left")
    feature_cols = nameplate_features.drop("equip").columns
    predictions = with_out_of_fold_prediction(
        dataset, feature_cols, log1p("customers"), default=0.0
    )
    log_estimate = _clamp(col("prediction"), 0, math.log1p(MAX_CUSTOMERS))
    estimate = F.round(expm1(log_estimate)).cast("bigint")
    return predictions.select(
        "equip",
        "customers",
        estimate.alias("estimated_customers"),
        scores.customer_impact(estimate).alias("estimated_impact"),
    )


def _build_nameplate_features(survey: DataFrame) -> DataFrame:
    features = {
        "log_kva": _log_size(nameplate.parse_rated_kva()),
        "log_high_side_kv": _log_size(first_decimal("high_side_voltage")),
        **scores.survey_scores(),
    }
    return _average_by_equipment(levels.typed_survey(survey), features)


def _average_by_equipment(df: DataFrame, features: dict[str, Column]) -> DataFrame:
    means = [avg(value).alias(name) for name, value in features.items()]
    return df.filter(isnotnull("equip")).groupBy("equip").agg(*means)


def _valid_rating_or_null(rating_col: str) -> Column:
    return when(scores.is_valid_rating(rating_col), col(rating_col))


def _log_size(size: Column) -> Column:
    """Return the logarithm of a kV or kVA value, or null if it is 0 or implausibly large."""
    return when(size < 1e7, log(size))


def _clamp(value: Column, lower: float, upper: float) -> Column:
    return least(greatest(value, lit(lower)), lit(upper))
