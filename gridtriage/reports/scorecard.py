"""Scorecard with one row per equipment: worst-case score, substation, customers, voltage, age."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtriage.functions import scores
from gridtriage.functions.nameplate import parse_year_built
from gridtriage.functions.text import clean_name, first_decimal
from gridtriage.operators.snapshots import Sources
from gridtriage.plans.worst_case import (
    aggregate_quality_factors,
    build_scoring_inputs,
    compute_worst_case_scores,
)
from gridtriage.sources.tables import WholeTable

SCORECARD_TABLE = "equipment_scorecard"


def publish_scorecard(sources: Sources, database: str, run_date: date) -> DataFrame:
    """Overwrite the scorecard table and return it."""
    table = WholeTable(sources.ratings.sparkSession, database, SCORECARD_TABLE)
    return table.replace(scorecard(sources, run_date.year))


def scorecard(sources: Sources, current_year: int) -> DataFrame:
    """Return the maximum level-4 values for each piece of equipment a run would currently score.

    Substation and nameplate data come from the latest feeds, whether or not the equipment is
    registered. A construction year after `current_year` is treated as a placeholder.
    """
    latest_sources, latest_ratings = sources.for_run()
    scored_df = compute_worst_case_scores(
        latest_ratings, aggregate_quality_factors(build_scoring_inputs(latest_sources))
    )
    customers_df = latest_sources.customers.groupBy("equip").agg(
        F.max(scores.parse_customer_count()).alias("customers"),
        F.min(clean_name("substation")).alias("substation"),
    )
    nameplates_df = latest_sources.survey.groupBy("equip").agg(
        F.max(parse_year_built(current_year)).alias("const_yr"),
        F.max(first_decimal("high_side_voltage")).alias("voltage_kv"),
    )
    return (
        scored_df.drop("row_count")
        .withColumn("band", scores.band())
        .join(customers_df, "equip", "left")
        .join(nameplates_df, "equip", "left")
    )
