"""Tests for model accuracy on held-out labels, target leakage, and reproducibility."""

import numpy as np
from pyspark.sql.functions import col, when

from gridtriage.functions.months import to_month_key, month_key
from gridtriage.functions.scores import FACTORS
from gridtriage.history.backfill import compute_score_history
from gridtriage.history.sql import PLACED_SCORES
from gridtriage.models import clusters, forecast, imputation, queries
from gridtriage.operators.snapshots import Sources
from gridtriage.session import small_frame
from gridtriage.sources.exports import read_sources
from tests.support import row_multiset, run_sql, get_sample_dir

POINTS_SCHEMA = ", ".join(f"{name} int" for name in ("equip", *FACTORS))


def relative_absolute_error(labels, predictions) -> float:
    return (labels - predictions).abs().mean() / (labels - labels.median()).abs().mean()


def replace_value_for_equipment(df, equip: int, column: str, value):
    return df.withColumn(
        column, when(col("equip") == equip, value).otherwise(col(column))
    )


def test_imputed_financial_ratings_beat_median_baseline(spark):
    result = queries.suggested_financial_ratings(
        spark, get_sample_dir("sf0.01")
    ).toPandas()
    assert result.equip.is_unique and result.predicted_financial.between(1, 4).all()
    assert relative_absolute_error(result.financial, result.predicted_financial) <= 0.8


def test_imputed_financial_rating_has_no_target_leakage(spark, awkward_dir):
    customers_df, survey_df, _, ratings_df = read_sources(spark, awkward_dir)
    baseline_rows = imputation.impute_financial_ratings(
        ratings_df, survey_df, customers_df
    ).collect()
    assert all(1 <= row.predicted_financial <= 4 for row in baseline_rows)
    target_row = next(row for row in baseline_rows if row.financial == 4)
    modified_df = replace_value_for_equipment(
        ratings_df, target_row.equip, "financial", 1
    )
    result_df = imputation.impute_financial_ratings(
        modified_df, survey_df, customers_df
    )
    assert (target_row.equip, 1, target_row.predicted_financial) in row_multiset(
        result_df
    )


def test_estimated_customer_counts_beat_median_baseline(spark):
    result = queries.estimated_customer_counts(
        spark, get_sample_dir("sf0.01")
    ).toPandas()
    estimates = result.estimated_customers
    assert result.equip.is_unique and (estimates >= 0).all()
    assert (
        result.estimated_impact == np.searchsorted([0, 499, 5000], estimates) + 1
    ).all()
    assert (
        relative_absolute_error(np.log1p(result.customers), np.log1p(estimates)) <= 0.85
    )


def test_estimated_customer_count_has_no_target_leakage(spark, awkward_dir):
    customers_df, survey_df, *_ = read_sources(spark, awkward_dir)
    baseline_rows = imputation.estimate_customer_counts(
        survey_df, customers_df
    ).collect()
    assert all(
        row.equip is not None and row.estimated_customers >= 0 for row in baseline_rows
    )
    target_row = next(row for row in baseline_rows if row.customers)
    modified_df = replace_value_for_equipment(
        customers_df, target_row.equip, "sum_of_customers", "0"
    )
    result_df = imputation.estimate_customer_counts(survey_df, modified_df)
    assert (target_row.equip, 0, *target_row[2:]) in row_multiset(result_df)


def test_rise_backtest_auc_beats_random_baseline(spark):
    result = queries.rise_backtest(spark, get_sample_dir("sf0.01")).toPandas()
    assert result.rise_probability.between(0, 1).all()
    labeled = result.dropna()
    labels = labeled.rose.astype(bool)
    ranks = labeled.rise_probability.rank()
    area_under_curve = (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()
    assert area_under_curve >= 0.6


def test_backtest_matches_forecast_made_before_latest_month(spark, awkward_dir):
    backtest_df = queries.rise_backtest(spark, awkward_dir)
    _, expected_outcomes = run_sql(
        f"""WITH placed AS ({PLACED_SCORES})
            SELECT o.equip, o.criticality_score, n.criticality_score > o.criticality_score
            FROM placed o LEFT JOIN placed n ON n.equip = o.equip AND n.place = o.places
            WHERE o.place = o.places - 1 AND o.criticality_score IS NOT NULL""",
        awkward_dir,
    )
    assert row_multiset(backtest_df.drop("rise_probability")) == row_multiset(
        expected_outcomes
    )

    sources = read_sources(spark, awkward_dir)
    cutoff_filter = month_key() <= to_month_key(sources.calendar().ratings[-2])
    prior_history = compute_score_history(
        Sources(*[df.where(cutoff_filter) for df in sources])
    )
    assert row_multiset(
        forecast.predict_rise_probabilities(prior_history).drop("rose")
    ) == row_multiset(backtest_df.drop("rose"))


def test_forecast_covers_all_equipment_scored_in_latest_month(spark):
    data_dir = get_sample_dir("sf0.01")
    result = queries.rise_forecast(spark, data_dir).collect()
    _, expected_scores = run_sql(
        f"""SELECT equip, criticality_score FROM ({PLACED_SCORES})
            WHERE place = places AND criticality_score IS NOT NULL""",
        data_dir,
    )
    assert row_multiset(row[:2] for row in result) == row_multiset(expected_scores)
    probabilities = [row.rise_probability for row in result]
    assert 0 <= min(probabilities) < max(probabilities) <= 1


def test_risk_profiles_are_compact_and_report_distance_to_centroid(spark):
    result = queries.risk_profiles(spark, get_sample_dir("sf0.01")).toPandas()
    points = result[list(FACTORS)]
    assert sorted(result.profile_id.unique()) == [1, 2, 3, 4, 5, 6]
    assert (result.groupby(list(FACTORS)).profile_id.nunique() == 1).all()
    offsets = points - points.groupby(result.profile_id).transform("mean")
    assert np.allclose(result.centre_distance, np.linalg.norm(offsets, axis=1))
    total_sum_of_squares = ((points - points.mean()) ** 2).to_numpy().sum()
    assert (result.centre_distance**2).sum() <= 0.45 * total_sum_of_squares


def test_risk_profiles_are_independent_of_row_order(spark):
    rows = [(n, n % 4, n % 3, n % 7 // 2, 9 if n == 5 else n % 2) for n in range(200)]
    original_df = clusters.cluster_risk_profiles(
        small_frame(spark, rows, POINTS_SCHEMA)
    )
    reversed_df = clusters.cluster_risk_profiles(
        small_frame(spark, rows[::-1], POINTS_SCHEMA).repartition(3)
    )
    assert row_multiset(original_df) == row_multiset(reversed_df)


def test_profile_count_does_not_exceed_distinct_points(spark):
    rows = [(1, 1, 1, 1, 1), (2, 1, 1, 1, 1), (3, 4, 4, 4, 4), (4, None, 2, 2, 2)]
    profiles_df = clusters.cluster_risk_profiles(
        small_frame(spark, rows, POINTS_SCHEMA)
    )
    assert row_multiset(profiles_df.drop(*FACTORS)) == row_multiset(
        [(1, 1, 0.0), (2, 1, 0.0), (3, 2, 0.0)]
    )
