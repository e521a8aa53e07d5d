"""Entry points that run the models on a directory of Parquet exports."""

from pyspark.sql import DataFrame, SparkSession

from gridtriage.history.queries import load_score_history
from gridtriage.models import clusters, forecast, imputation
from gridtriage.reports.queries import load_scorecard
from gridtriage.sources.exports import read_exports
from gridtriage.sources.schemas import CUSTOMER_TABLE, RATINGS_TABLE, SURVEY_TABLE


def suggested_financial_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a financial rating for all currently rated equipment."""
    tables = read_exports(spark, data_dir, RATINGS_TABLE, SURVEY_TABLE, CUSTOMER_TABLE)
    return imputation.impute_financial_ratings(*tables)


def estimated_customer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the customer count for all currently surveyed equipment."""
    tables = read_exports(spark, data_dir, SURVEY_TABLE, CUSTOMER_TABLE)
    return imputation.estimate_customer_counts(*tables)


def rise_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probabilities of a score increase as of one month ago, with actual outcomes."""
    return forecast.predict_rise_probabilities(
        load_score_history(spark, data_dir), months_back=1
    )


def rise_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a score increase for all equipment scored in the latest month."""
    return forecast.predict_rise_probabilities(
        load_score_history(spark, data_dir)
    ).drop("rose")


def risk_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster fully rated equipment into six typical risk profiles."""
    return clusters.cluster_risk_profiles(load_scorecard(spark, data_dir))
