"""Scoring rules. Each factor rates the consequence of a failure from 1 (lowest) to 4 (highest)."""

from collections.abc import Mapping
from functools import reduce
from operator import add
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    greatest,
    lit,
    rint,
    when,
    zeroifnull,
)

from gridtriage.functions.text import ColumnOrName, as_column, whole_number


class CustomerThresholds(NamedTuple):
    """Inclusive upper bounds on the customer count for medium (2) and high (3) impact."""

    medium: int
    high: int


DEFAULT_THRESHOLDS = CustomerThresholds(medium=499, high=5000)

# Weight of each factor in the criticality score, in summation order.
WEIGHTS = {
    "safety": 0.25,
    "environmental": 0.15,
    "quality_of_supply_score": 0.3,
    "financial": 0.3,
}
WEIGHT_PERCENTAGES = {factor: round(weight * 100) for factor, weight in WEIGHTS.items()}
FACTORS = tuple(WEIGHTS)
SHORT_NAMES = dict(zip(FACTORS, ("safety", "environmental", "quality", "financial")))

# Survey flag columns are named <level>_<family>. A flag is set when its value equals its level.
FLAG_LEVELS = {"low": 1, "medium": 2, "high": 3, "very_high": 4}
FAMILY_SCORE_COLUMNS = {
    "load_serving": "load_serving_capability_score",
    "regulatory_compliance": "regulatory_compliance_score",
}
DEFAULT_FLAG_SCORE = 1

SURVEY_SCORES = tuple(FAMILY_SCORE_COLUMNS.values())
SUPPLY_SCORES = ("customer_impact", *SURVEY_SCORES)
QUALITY_RATINGS = ("system_restoration", "reputation")
QUALITY_FACTORS = (*SUPPLY_SCORES, *QUALITY_RATINGS)
WEIGHTED_RATINGS = ("safety", "environmental", "financial")
RATINGS = (*QUALITY_RATINGS, *WEIGHTED_RATINGS)
LOWEST_RATING, HIGHEST_RATING = 1, 4


def get_flag_levels(family: str) -> dict[str, int]:
    """Map the family's flag columns to their levels, in ascending order."""
    return {f"{name}_{family}": level for name, level in FLAG_LEVELS.items()}


FLAGS = {
    flag: level
    for family in FAMILY_SCORE_COLUMNS
    for flag, level in get_flag_levels(family).items()
}


def flag_score(family: str) -> Column:
    """Return the lowest level set among the family's numeric flags, or the default if none is."""
    active_levels = [
        when(col(flag) == level, level)
        for flag, level in get_flag_levels(family).items()
    ]
    return coalesce(*active_levels, lit(DEFAULT_FLAG_SCORE))


def survey_scores() -> dict[str, Column]:
    """Return both score expressions for a typed survey row, keyed by output column name."""
    return {
        score_col: flag_score(family)
        for family, score_col in FAMILY_SCORE_COLUMNS.items()
    }


def parse_customer_count(text: ColumnOrName = "sum_of_customers") -> Column:
    """Parse the raw customer count; null unless it is a non-negative integer."""
    count = whole_number(text)
    return when(count >= 0, count)


def customer_impact(
    customer_count: ColumnOrName, thresholds: CustomerThresholds = DEFAULT_THRESHOLDS
) -> Column:
    """Return 1 for zero customers, else 2 plus 1 per threshold exceeded; null for a null count."""
    customer_count = as_column(customer_count)
    exceeded = [(customer_count > threshold).cast("int") for threshold in thresholds]
    return when(customer_count == 0, 1).otherwise(reduce(add, exceeded, 2))


def quality_of_supply() -> Column:
    """Return the highest (worst) of the five quality factors; null only if all are null."""
    return greatest(*QUALITY_FACTORS)


def is_valid_rating(rating: ColumnOrName) -> Column:
    return as_column(rating).between(LOWEST_RATING, HIGHEST_RATING)


def criticality_score(**overrides: Column) -> Column:
    """Compute the weighted sum of the four factors, rounded to one decimal place.

    Keyword arguments override the factor columns of the same name. The sum uses doubles in
    `WEIGHTS` order, so floating-point error determines how ties round: 2, 1, 1, 3 gives 1.8.
    See `exact_criticality_score`.
    """
    factors = _fill_missing_factors(overrides)
    return F.round(
        reduce(add, [factors[name] * weight for name, weight in WEIGHTS.items()]), 1
    )


def exact_criticality_score() -> Column:
    """Compute the weighted score without floating-point error: 2, 1, 1, 3 gives 1.9."""
    hundredths = points(_fill_missing_factors({})).cast("decimal(20,0)")
    return F.round(hundredths / 100, 1).cast("decimal(12,1)")


def points(
    factors: Mapping[str, Column], weights: Mapping[str, int] = WEIGHT_PERCENTAGES
) -> Column:
    """Compute the weighted sum in integer hundredths."""
    return reduce(
        add, [factors[name].cast("bigint") * weight for name, weight in weights.items()]
    )


def band(score: ColumnOrName = "criticality_score") -> Column:
    """Round a score down to its integer band."""
    return floor(score).cast("int")


def score_to_tenths(score: ColumnOrName = "criticality_score") -> Column:
    """Convert a score to integer tenths so that sums do not depend on row order."""
    return rint(as_column(score) * 10).cast("bigint")


def _fill_missing_factors(overrides: Mapping[str, Column]) -> dict[str, Column]:
    """Apply overrides and fill null factors with 0, except financial, where null means no score."""
    factors = {
        name: overrides[name] if name in overrides else col(name) for name in FACTORS
    }
    return {
        name: value if name == "financial" else zeroifnull(value)
        for name, value in factors.items()
    }
