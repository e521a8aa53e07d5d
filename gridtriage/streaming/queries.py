"""Run the streaming jobs over all available data in a directory of Parquet exports.

Each job stores its table in `database` and its checkpoint in a directory next to that table.
Calling it again with the same database resumes from the checkpoint. If no database is given, the
job starts from the beginning in a new scratch database.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from gridtriage.ingest.landing import CUSTOMER_FOLDER
from gridtriage.operators.snapshots import get_latest_snapshots
from gridtriage.plans.worst_case import aggregate_quality_factors, build_scoring_inputs
from gridtriage.session import empty_dataframe
from gridtriage.sources import schemas
from gridtriage.sources.exports import read_export, read_sources, stream_export
from gridtriage.sources.schemes import PartitionScheme
from gridtriage.sources.tables import PartitionedTable, Table
from gridtriage.sources.workspace import create_scratch_database
from gridtriage.streaming import arrivals, scores
from gridtriage.streaming.sinks import catch_up


def gate_openings(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Return the first file arrival time for each folder and file date."""
    table = _get_partitioned_table(
        spark, database, "gate_openings", PartitionScheme.DELIVERY_MONTH
    )
    job = arrivals.track_first_arrivals(
        stream_export(spark, data_dir, schemas.LANDING_FILES), table
    )
    return _run_stream_and_read(job, table).drop(*table.scheme.columns)


def ingested_customer_lines(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Incrementally ingest the customer-count files and return all their records."""
    table = _get_partitioned_table(
        spark, database, "customer_lines", PartitionScheme.DELIVERY_MONTH
    )
    files_df = stream_export(spark, data_dir, schemas.LANDING_FILES)
    read_lines = partial(read_export, spark, data_dir, schemas.LANDING_LINES)
    job = arrivals.ingest_arrivals(
        files_df, read_lines, CUSTOMER_FOLDER, schemas.CUSTOMER_COLUMNS, table
    )
    return _run_stream_and_read(job, table)


def delivery_bursts(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Return each folder's arrival sessions, split on gaps of more than 30 minutes."""
    table = _get_partitioned_table(
        spark, database, "arrival_slots", PartitionScheme.DELIVERY_MONTH
    )
    job = arrivals.track_arrivals(
        stream_export(spark, data_dir, schemas.LANDING_FILES), table
    )
    return arrivals.sessionize_arrivals(_run_stream_and_read(job, table))


def current_customer_impact(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Return the customer impact per registered equipment, based on its latest customer count."""
    database = database or create_scratch_database(spark, "stream")
    table = scores.customer_impact_table(spark, database, "live_customer_impact")
    (register_df,) = get_latest_snapshots(
        read_export(spark, data_dir, schemas.REGISTER_TABLE)
    )
    customers_df = stream_export(spark, data_dir, schemas.CUSTOMER_TABLE)
    return _run_stream_and_read(
        scores.upsert_customer_impact(customers_df, register_df, table), table
    )


def current_criticality(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Return the criticality per equipment, based on its latest ratings."""
    database = database or create_scratch_database(spark, "stream")
    table = scores.criticality_table(spark, database, "live_criticality")
    ratings_df = stream_export(spark, data_dir, schemas.RATINGS_TABLE)
    sources_without_ratings = read_sources(spark, data_dir)._replace(
        ratings=empty_dataframe(spark, ratings_df.schema)
    )
    supply_df = aggregate_quality_factors(
        build_scoring_inputs(sources_without_ratings.newest())
    )
    return _run_stream_and_read(
        scores.upsert_criticality(ratings_df, supply_df, table), table
    )


def paired_supply_scores(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Return the supply scores for each equipment and month present in both raw feeds."""
    database = database or create_scratch_database(spark, "stream")
    table = scores.supply_scores_table(spark, database, "live_supply_scores")
    customers_df = stream_export(spark, data_dir, schemas.CUSTOMER_TABLE)
    survey_df = stream_export(spark, data_dir, schemas.SURVEY_TABLE)
    return scores.filter_reported_by_both(
        _run_stream_and_read(
            scores.upsert_supply_scores(customers_df, survey_df, table), table
        )
    )


def _get_partitioned_table(
    spark: SparkSession, database: str | None, name: str, scheme: PartitionScheme
) -> PartitionedTable:
    return PartitionedTable(
        spark, database or create_scratch_database(spark, "stream"), name, scheme
    )


def _run_stream_and_read(job: DataStreamWriter, table: Table) -> DataFrame:
    catch_up(job, f"{table.folder()}_progress")
    return table.read()
