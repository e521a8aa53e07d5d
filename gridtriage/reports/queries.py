"""Report entry points that run against a directory of Parquet exports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gridtriage.plans.preview import preview_scores
from gridtriage.plans.worst_case import aggregate_quality_factors, build_scoring_inputs
from gridtriage.reports import dominance, ranking, sensitivity, summaries
from gridtriage.reports.scorecard import publish_scorecard, scorecard
from gridtriage.sources.exports import EXPORT_DATE, read_export, read_sources
from gridtriage.sources.schemas import RATINGS_TABLE
from gridtriage.sources.workspace import create_scratch_database


def load_scorecard(
    spark: SparkSession, data_dir: str, run_date: date = EXPORT_DATE
) -> DataFrame:
    """Build the scorecard without materializing it, so Spark can prune unused columns."""
    return scorecard(read_sources(spark, data_dir), run_date.year)


def published_scorecard(
    spark: SparkSession,
    data_dir: str,
    run_date: date = EXPORT_DATE,
    database: str | None = None,
) -> DataFrame:
    """Write the scorecard table and return it."""
    database = database or create_scratch_database(spark, "reports")
    return publish_scorecard(read_sources(spark, data_dir), database, run_date)


def fleet_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all scored equipment by priority."""
    return ranking.rank_fleet(load_scorecard(spark, data_dir))


def top_per_substation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most critical pieces of equipment per substation."""
    return ranking.get_top_per_substation(load_scorecard(spark, data_dir))


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic 5% sample of each criticality band for engineering review."""
    return ranking.draw_review_sample(load_scorecard(spark, data_dir))


def substation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate criticality scores and customer counts by substation."""
    return summaries.summarize_by_substation(load_scorecard(spark, data_dir))


def voltage_age_summary(
    spark: SparkSession, data_dir: str, run_date: date = EXPORT_DATE
) -> DataFrame:
    """Aggregate criticality by voltage and construction decade for replacement planning."""
    return summaries.summarize_by_voltage_and_age(
        load_scorecard(spark, data_dir, run_date)
    )


def deciding_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each of the five factors determines the quality-of-supply score."""
    latest_sources = read_sources(spark, data_dir).newest()
    return summaries.count_deciding_factors(
        aggregate_quality_factors(build_scoring_inputs(latest_sources))
    )


def ranks_under_doubled_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how equipment ranks change when each weight is doubled in turn."""
    return sensitivity.rank_with_doubled_weights(load_scorecard(spark, data_dir))


def scores_under_other_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return equipment whose score changes when customer thresholds are halved or doubled."""
    return sensitivity.score_limit_scenarios(read_sources(spark, data_dir))


def exact_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each level-4 score with the same score computed in exact arithmetic."""
    return sensitivity.compute_exact_scores(
        preview_scores(read_sources(spark, data_dir), EXPORT_DATE)
    )


def incomplete_score_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the range of possible scores for equipment with missing ratings."""
    return sensitivity.compute_incomplete_score_ranges(load_scorecard(spark, data_dir))


def scores_with_earlier_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore equipment with missing ratings using the last known values."""
    ratings = read_export(spark, data_dir, RATINGS_TABLE)
    return sensitivity.score_with_earlier_ratings(
        load_scorecard(spark, data_dir), ratings
    )


def dominance_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign equipment to Pareto dominance layers, which are independent of the weights."""
    return dominance.compute_dominance_layers(load_scorecard(spark, data_dir))
