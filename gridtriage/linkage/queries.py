"""Record linkage jobs that run on a directory of Parquet exports."""

from pyspark.sql import DataFrame, SparkSession

from gridtriage.linkage import serials, substations, unnumbered
from gridtriage.sources.exports import read_exports
from gridtriage.sources.schemas import (
    CUSTOMER_TABLE,
    RATINGS_TABLE,
    REGISTER_TABLE,
    SURVEY_TABLE,
)


def identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group equipment numbers that are linked by shared serial numbers."""
    return serials.build_identity_groups(
        *read_exports(spark, data_dir, SURVEY_TABLE, RATINGS_TABLE)
    )


def substation_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each substation name in the survey to its name in the customer feed."""
    input_dfs = read_exports(spark, data_dir, SURVEY_TABLE, CUSTOMER_TABLE)
    return substations.build_substation_crosswalk(*input_dfs)


def proposed_equipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose equipment numbers for customer and survey rows that lack one."""
    input_dfs = read_exports(
        spark, data_dir, CUSTOMER_TABLE, SURVEY_TABLE, REGISTER_TABLE
    )
    return unnumbered.propose_equipment(*input_dfs)
