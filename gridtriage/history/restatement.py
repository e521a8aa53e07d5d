"""Merge CSV supplements into the customer and survey feeds, then restate the score history."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gridtriage.history.backfill import COLUMNS, KEYS, History, backfill
from gridtriage.history.publish import HISTORY_TABLE
from gridtriage.ingest.landing import CUSTOMER_FOLDER, SURVEY_FOLDER
from gridtriage.ingest.supplements import merge_deliveries
from gridtriage.plans.scoring_run import RAW_CUSTOMERS, RAW_SURVEY, read_stored_sources
from gridtriage.session import run_concurrently
from gridtriage.sources.schemes import PartitionScheme
from gridtriage.sources.tables import PartitionedTable


def restate_history(
    files: DataFrame, lines: DataFrame, raw_db: str, refined_db: str
) -> History:
    """Merge the landing zone into both raw tables and rescore all months from the merged data.

    A delivery also affects later months that use its snapshot. A survey line must have the same
    field count as its header, because a shifted flag would silently produce a wrong score.
    Every step is idempotent, so an interrupted run can be recovered by rerunning it.
    """
    spark = files.sparkSession
    merge = partial(merge_deliveries, files=files, lines=lines)
    run_concurrently(
        spark,
        [
            partial(merge, RAW_CUSTOMERS.at(spark, raw_db), CUSTOMER_FOLDER),
            partial(
                merge, RAW_SURVEY.at(spark, raw_db), SURVEY_FOLDER, exact_width=True
            ),
        ],
    )
    history_table = PartitionedTable(
        spark, refined_db, HISTORY_TABLE, PartitionScheme.MONTH
    )
    return backfill(read_stored_sources(spark, raw_db, refined_db), history_table)


def with_previous_scores(restated: History, previous: History) -> DataFrame:
    """Return the restated scores with a `previous_score` column and a `changed` flag."""
    previous_scores = previous.scores.select(
        *KEYS, col("criticality_score").alias("previous_score")
    )
    is_changed = ~col("criticality_score").eqNullSafe(col("previous_score"))
    return restated.scores.join(previous_scores, list(KEYS), "left").select(
        *COLUMNS, "previous_score", is_changed.alias("changed")
    )
