"""Tests for the scoring rules, using boundary values and a plain Python reference."""

from decimal import ROUND_HALF_UP, Decimal
from itertools import product

from gridtriage.functions import scores
from tests.support import evaluate_column

FACTORS_SCHEMA = (
    "safety int, environmental int, quality_of_supply_score int, financial int"
)
FACTOR_COMBINATIONS = list(product([None, 0, 1, 2, 3, 4, 9], repeat=4))


def expected_weighted_score(factors: tuple, numeric_type: type) -> Decimal | None:
    if factors[3] is None:
        return None
    s, e, q, f = (factor or 0 for factor in factors)
    total = (
        s * numeric_type("0.25")
        + e * numeric_type("0.15")
        + q * numeric_type("0.3")
        + f * numeric_type("0.3")
    )
    return Decimal(str(total)).quantize(Decimal("0.1"), ROUND_HALF_UP)


def test_customer_impact_at_threshold_boundaries(spark):
    counts = [None, -1, 0, 1, 499, 500, 5000, 5001]
    impacts = evaluate_column(spark, scores.customer_impact("n"), "n bigint", counts)
    assert impacts == [None, 2, 1, 2, 2, 3, 3, 4]


def test_flag_score_uses_lowest_flag_whose_value_matches_its_level(spark):
    expected = {
        (None, None, None, None): 1,
        (0, 0, 0, 4): 4,
        (1, None, 3, None): 1,
        (None, 2, 3, 4): 2,
        (0, 1, None, None): 1,
        (4, 4, 3, 1): 3,
    }
    schema = ", ".join(f"{flag} int" for flag in scores.get_flag_levels("load_serving"))
    actual = evaluate_column(
        spark, scores.flag_score("load_serving"), schema, list(expected)
    )
    assert actual == list(expected.values())


def test_quality_of_supply_ignores_null_factors(spark):
    schema = ", ".join(f"{name} int" for name in scores.QUALITY_FACTORS)
    rows = [(None,) * 5, (None, None, None, None, 2), (1, 3, None, 10, 9)]
    assert evaluate_column(spark, scores.quality_of_supply(), schema, rows) == [
        None,
        2,
        10,
    ]


def test_criticality_score_matches_known_values(spark):
    expected = {
        (4, 4, 4, 4): 4.0,
        (1, 1, 1, 1): 1.0,
        (1, 1, 1, None): None,
        (None, None, None, 1): 0.3,
        (2, 1, 1, 3): 1.8,
        (None, 1, None, 1): 0.4,
    }
    assert evaluate_column(
        spark, scores.criticality_score(), FACTORS_SCHEMA, list(expected)
    ) == list(expected.values())


def test_criticality_score_matches_rounded_sum_of_doubles(spark):
    decimal_score = scores.criticality_score().cast("decimal(12,1)")
    actual = evaluate_column(spark, decimal_score, FACTORS_SCHEMA, FACTOR_COMBINATIONS)
    assert actual == [
        expected_weighted_score(factors, float) for factors in FACTOR_COMBINATIONS
    ]


def test_exact_criticality_score_matches_rounded_sum_of_decimals(spark):
    actual = evaluate_column(
        spark, scores.exact_criticality_score(), FACTORS_SCHEMA, FACTOR_COMBINATIONS
    )
    assert actual == [
        expected_weighted_score(factors, Decimal) for factors in FACTOR_COMBINATIONS
    ]
