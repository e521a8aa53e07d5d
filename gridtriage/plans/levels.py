"""DataFrame transformations for the four levels of the criticality score.

Level 1 casts the raw feeds, level 2 scores them for all registered equipment, level 3 joins those
scores with the engineers' ratings and level 4 computes the weighted score. No level deduplicates:
equipment with several rows in a source gets an output row for each of them.
Use `gridtriage.plans.worst_case` for one row per piece of equipment.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from gridtriage.functions import scores
from gridtriage.functions.months import MONTH
from gridtriage.functions.text import whole_number
from gridtriage.operators.joins import salted_left_join
from gridtriage.sources.schemas import CUSTOMER_COLUMNS, SURVEY_COLUMNS


def typed_customers(raw: DataFrame) -> DataFrame:
    """Level 1: select the customer feed columns and cast the customer count to an integer."""
    return with_typed_count(raw.select(*CUSTOMER_COLUMNS, *MONTH))


def typed_survey(raw: DataFrame) -> DataFrame:
    """Level 1: select the load-serving and regulatory survey columns and cast flags to integers."""
    return with_typed_flags(raw.select(*SURVEY_COLUMNS, *MONTH))


def with_typed_flags(survey: DataFrame) -> DataFrame:
    return survey.withColumns(
        {flag: whole_number(flag, "int") for flag in scores.FLAGS}
    )


def with_typed_count(customers: DataFrame) -> DataFrame:
    return customers.withColumn("sum_of_customers", whole_number("sum_of_customers"))


def with_customer_impact(customers: DataFrame) -> DataFrame:
    return customers.withColumn(
        "customer_impact", scores.customer_impact("sum_of_customers")
    )


def with_survey_scores(survey: DataFrame) -> DataFrame:
    return survey.withColumns(scores.survey_scores())


def registered_customer_impact(
    customers: DataFrame, register: DataFrame, run_date: date
) -> DataFrame:
    """Level 2: compute customer impact for all registered equipment (null without a count)."""
    registered_df = _join_to_register(customers, register)
    return with_customer_impact(registered_df).withColumn(
        "execution_date", lit(run_date)
    )


def registered_survey_scores(
    survey: DataFrame, register: DataFrame, run_date: date
) -> DataFrame:
    """Level 2: compute both survey scores for all registered equipment.

    Equipment missing from the survey has no flags set, so it gets the default scores.
    """
    registered_df = _join_to_register(survey, register)
    return with_survey_scores(registered_df).withColumn("execution_date", lit(run_date))


def quality_of_supply(
    ratings: DataFrame, customers: DataFrame, survey: DataFrame
) -> DataFrame:
    """Level 3: compute quality of supply for all rated equipment, keeping each input's month."""
    ratings_df = _select_with_lineage(
        ratings, ["serial_num", *scores.QUALITY_RATINGS], MONTH, "characteristics"
    )
    customers_df = _select_with_lineage(
        customers, ["customer_impact"], MONTH, "customer"
    )
    survey_df = _select_with_lineage(
        survey, scores.SURVEY_SCORES, MONTH, "load_serving_regulatory"
    )
    return salted_left_join([ratings_df, customers_df, survey_df], "equip").select(
        "equip",
        "serial_num",
        *scores.QUALITY_RATINGS,
        *scores.SUPPLY_SCORES,
        scores.quality_of_supply().alias("quality_of_supply_score"),
        *[
            name
            for df in (ratings_df, customers_df, survey_df)
            for name in df.columns[-len(MONTH) :]
        ],
    )


def criticality(ratings: DataFrame, quality: DataFrame) -> DataFrame:
    """Level 4: compute criticality for all rated equipment, keeping each input's run date."""
    ratings_df = _select_with_lineage(
        ratings, scores.WEIGHTED_RATINGS, ["execution_date"], "sap_characteristics"
    )
    quality_df = _select_with_lineage(
        quality, ["quality_of_supply_score"], ["execution_date"], "quality_of_supply"
    )
    return salted_left_join([ratings_df, quality_df], "equip").select(
        "equip",
        *scores.FACTORS,
        scores.criticality_score().alias("criticality_score"),
        "execution_date_quality_of_supply",
        "execution_date_sap_characteristics",
    )


def _join_to_register(feed: DataFrame, register: DataFrame) -> DataFrame:
    return salted_left_join([register.select("equip"), feed.drop(*MONTH)], "equip")


def _select_with_lineage(
    rows: DataFrame,
    value_columns: Sequence[str],
    lineage_columns: Sequence[str],
    source: str,
) -> DataFrame:
    """Select equip and `value_columns`, then `lineage_columns` aliased as <column>_<source>."""
    aliased_columns = [col(name).alias(f"{name}_{source}") for name in lineage_columns]
    return rows.select("equip", *value_columns, *aliased_columns)
