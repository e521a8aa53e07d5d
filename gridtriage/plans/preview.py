"""Compute a run's scores as a dry run, without writing to any table."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from gridtriage.functions.scores import SURVEY_SCORES
from gridtriage.operators.snapshots import Sources
from gridtriage.plans import levels
from gridtriage.plans.loads import NO_MONTH
from gridtriage.session import run_concurrently
from gridtriage.sources.schemes import PartitionScheme
from gridtriage.sources.workspace import materialize_as_parquet


def preview_scores(sources: Sources, run_date: date) -> DataFrame:
    """Return the level-4 rows that a run on these sources would write.

    Each level is read twice by the next, so its key and score columns (and no others) are
    materialized in the shared folder.
    """
    latest, latest_run_ratings = sources.for_run()
    # A table write would add these partition columns. Level-2 months do not propagate to level 4.
    month_columns = PartitionScheme.MONTH.literals(NO_MONTH)
    run_date_columns = PartitionScheme.RUN_DATE.literals((run_date,))

    def build_level2(
        score_fn: Callable[..., DataFrame], level1_df: DataFrame, *score_columns: str
    ) -> DataFrame:
        scored_df = score_fn(level1_df, latest.register, run_date).select(
            "equip", *score_columns
        )
        return materialize_as_parquet(scored_df, "level2").withColumns(month_columns)

    customers = levels.typed_customers(latest.customers)
    survey = levels.typed_survey(latest.survey)
    customer_impact_df, survey_scores_df = run_concurrently(
        customers.sparkSession,
        [
            partial(
                build_level2,
                levels.registered_customer_impact,
                customers,
                "customer_impact",
            ),
            partial(
                build_level2, levels.registered_survey_scores, survey, *SURVEY_SCORES
            ),
        ],
    )
    level3_df = levels.quality_of_supply(
        latest.ratings, customer_impact_df, survey_scores_df
    )
    quality_df = materialize_as_parquet(
        level3_df.select("equip", "quality_of_supply_score"), "level3"
    )
    return levels.criticality(
        latest_run_ratings, quality_df.withColumns(run_date_columns)
    ).withColumns(run_date_columns)
