"""Entry points that run the score history and its reports on a folder of Parquet exports."""

from pyspark.sql import DataFrame, SparkSession

from gridtriage.history import periods, restatement, trends
from gridtriage.history.backfill import History, backfill, compute_score_history
from gridtriage.history.publish import HISTORY_TABLE, PERIODS_TABLE
from gridtriage.ingest.queries import read_landing_zone
from gridtriage.plans.queries import import_inputs
from gridtriage.sources.exports import read_sources
from gridtriage.sources.schemes import PartitionScheme
from gridtriage.sources.tables import PartitionedTable, WholeTable
from gridtriage.sources.workspace import create_scratch_database


def load_score_history(spark: SparkSession, data_dir: str) -> History:
    """Return the score history unmaterialized, so that reports benefit from column pruning."""
    return compute_score_history(read_sources(spark, data_dir))


def monthly_scores(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Write the score history, partitioned by month, and return it."""
    database = database or create_scratch_database(spark, "history")
    table = PartitionedTable(spark, database, HISTORY_TABLE, PartitionScheme.MONTH)
    return backfill(read_sources(spark, data_dir), table).scores


def validity_periods(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Write each equipment's score validity periods and return the table."""
    table = WholeTable(
        spark, database or create_scratch_database(spark, "history"), PERIODS_TABLE
    )
    return table.replace(
        periods.build_validity_periods(load_score_history(spark, data_dir))
    )


def high_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each equipment's streaks of high criticality scores."""
    return periods.summarize_high_score_streaks(load_score_history(spark, data_dir))


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fleet-wide score distribution for each month."""
    return trends.compute_score_distribution(load_score_history(spark, data_dir))


def explained_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every month-over-month score change with its contributing factors."""
    return trends.explain_score_changes(load_score_history(spark, data_dir))


def band_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count equipment transitions between criticality bands."""
    return trends.count_band_transitions(load_score_history(spark, data_dir))


def restated_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all CSV supplements into the stored feeds and compare restated with previous scores."""
    databases = import_inputs(spark, data_dir, newest_only=False)
    restated = restatement.restate_history(
        *read_landing_zone(spark, data_dir), *databases
    )
    return restatement.with_previous_scores(
        restated, load_score_history(spark, data_dir)
    )
