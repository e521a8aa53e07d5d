"""Entry points that run the loads and gates over a folder of Parquet exports.

Loads operate on partitioned catalog tables, so each call first imports the snapshots it needs
into a new pair of raw and refined databases in the shared folder.
"""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from gridtriage.plans import gates, totals
from gridtriage.plans import scoring_run as run
from gridtriage.plans.loads import Load, TableRef, run_load
from gridtriage.plans.preview import preview_scores
from gridtriage.sources import schemas
from gridtriage.sources.exports import (
    EXPORT_DATE,
    import_exports,
    read_export,
    read_sources,
)
from gridtriage.sources.schemes import PartitionScheme
from gridtriage.sources.workspace import create_scratch_database

AGE_LIMITS_DAYS = (0, 2)


def import_inputs(
    spark: SparkSession,
    data_dir: str,
    inputs: Iterable[TableRef] = run.INPUTS,
    newest_only: bool = True,
) -> tuple[str, str]:
    """Import the run's inputs into new databases and return the (raw, refined) database names."""
    databases = create_scratch_database(spark, "raw"), create_scratch_database(
        spark, "refined"
    )
    import_exports(
        spark, data_dir, run.get_input_tables(spark, *databases, inputs), newest_only
    )
    return databases


def criticality_scores(
    spark: SparkSession, data_dir: str, run_date: date = EXPORT_DATE
) -> DataFrame:
    """Run all six loads and return the stored criticality scores."""
    return run.run_scoring(spark, *import_inputs(spark, data_dir), run_date)[
        run.CRITICALITY_L4
    ]


def previewed_scores(
    spark: SparkSession, data_dir: str, run_date: date = EXPORT_DATE
) -> DataFrame:
    """Compute the scores a run would write, directly from the exports and without any tables."""
    return preview_scores(read_sources(spark, data_dir), run_date)


def typed_customers(
    spark: SparkSession, data_dir: str, run_date: date = EXPORT_DATE
) -> DataFrame:
    """Load the latest customer snapshot into level 1 and return the stored rows."""
    return _import_and_run_scoring(
        spark, data_dir, run_date, [run.RAW_CUSTOMERS], [run.CUSTOMERS_L1]
    )


def typed_survey(
    spark: SparkSession, data_dir: str, run_date: date = EXPORT_DATE
) -> DataFrame:
    """Load the latest load-serving and regulatory survey into level 1 and return it."""
    return _import_and_run_scoring(
        spark, data_dir, run_date, [run.RAW_SURVEY], [run.SURVEY_L1]
    )


def registered_customer_impact(
    spark: SparkSession, data_dir: str, run_date: date = EXPORT_DATE
) -> DataFrame:
    """Load the customer feed through level 2 and return the impact of all registered equipment."""
    inputs = [run.RAW_CUSTOMERS, run.REGISTER]
    targets = [run.CUSTOMERS_L1, run.CUSTOMERS_L2]
    return _import_and_run_scoring(spark, data_dir, run_date, inputs, targets)


def registered_survey_scores(
    spark: SparkSession, data_dir: str, run_date: date = EXPORT_DATE
) -> DataFrame:
    """Load the survey feed through level 2 and return both scores for all registered equipment."""
    inputs = [run.RAW_SURVEY, run.REGISTER]
    targets = [run.SURVEY_L1, run.SURVEY_L2]
    return _import_and_run_scoring(spark, data_dir, run_date, inputs, targets)


def quality_of_supply(
    spark: SparkSession, data_dir: str, run_date: date = EXPORT_DATE
) -> DataFrame:
    """Run the loads through level 3 and return the stored quality-of-supply scores."""
    targets = [*run.LEVELS[1], *run.LEVELS[2], run.QUALITY_L3]
    return _import_and_run_scoring(spark, data_dir, run_date, run.INPUTS, targets)


def rated_survey(
    spark: SparkSession, data_dir: str, run_date: date = EXPORT_DATE, runs: int = 2
) -> DataFrame:
    """Run a custom load that joins surveyed sites to safety ratings and return the full table.

    One source is partitioned by month and the other by run date. The load is idempotent: the
    table contains the rows of a single run, however many `runs` there are.
    """

    def join_safety_ratings(survey: DataFrame, ratings: DataFrame) -> DataFrame:
        return survey.join(ratings, "equip").select(
            "equip", "subst", "const_yr", "safety"
        )

    sources = [run.RAW_SURVEY, run.RATINGS_BY_RUN_DATE]
    load = Load(
        sources, join_safety_ratings, TableRef("rated_survey", PartitionScheme.MONTH)
    )
    raw_db = create_scratch_database(spark, "raw")
    refined_db = create_scratch_database(spark, "refined")
    import_exports(
        spark,
        data_dir,
        [source.at(spark, raw_db) for source in sources],
        newest_only=True,
    )
    for _ in range(runs):
        run_load(spark, load, refined_db, run_date, raw_db)
    return load.target.at(spark, refined_db).read()


def newest_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import all months and report the partitions a run would read, with their counts."""
    databases = import_inputs(spark, data_dir, newest_only=False)
    source_refs = [
        *run.RAW_INPUTS,
        run.REGISTER,
        run.RATINGS_BY_MONTH,
        run.RATINGS_BY_RUN_DATE,
    ]
    return totals.count_extracted_partitions(
        run.get_input_tables(spark, *databases, source_refs)
    )


def new_file_gate(
    spark: SparkSession, data_dir: str, run_date: date = EXPORT_DATE
) -> DataFrame:
    """Report which history folders contain a file with the run date in its name."""
    return gates.build_new_file_report(
        read_export(spark, data_dir, schemas.LANDING_FILES), run_date
    )


def fresh_rows_gate(
    spark: SparkSession, data_dir: str, run_date: date = EXPORT_DATE
) -> DataFrame:
    """Report the freshness of the ratings and landing files on the run date and the next day."""
    date_columns = {
        schemas.RATINGS_TABLE: "execution_date",
        schemas.LANDING_FILES: "modified_at",
    }
    dates_by_table = {
        table: read_export(spark, data_dir, table).select(column)
        for table, column in date_columns.items()
    }
    check_dates = (run_date, run_date + timedelta(days=1))
    return gates.build_freshness_report(
        dates_by_table,
        [(day, max_age) for day in check_dates for max_age in AGE_LIMITS_DAYS],
    )


def new_partition_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which data lake tables have fewer partitions than one of their source tables."""
    return gates.build_new_partition_report(
        read_export(spark, data_dir, schemas.PARTITION_CATALOG),
        read_export(spark, data_dir, schemas.TABLE_FEEDS),
    )


def _import_and_run_scoring(
    spark: SparkSession,
    data_dir: str,
    run_date: date,
    inputs: Iterable[TableRef],
    targets: list[TableRef],
) -> DataFrame:
    databases = import_inputs(spark, data_dir, inputs)
    return run.run_scoring(spark, *databases, run_date, targets)[targets[-1]]
