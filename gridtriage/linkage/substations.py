"""Map substation names in the survey to those in the customer feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    col,
    concat,
    count,
    count_distinct,
    expr,
    isnotnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from gridtriage.functions.text import clean_name, is_blank
from gridtriage.operators.joins import salted_left_join
from gridtriage.sources.workspace import materialize_as_parquet


def build_substation_crosswalk(
    survey_df: DataFrame, customers_df: DataFrame
) -> DataFrame:
    """Map each survey name to the customer feed name it shares the most equipment with.

    Equipment counts as shared only if it has both names in the same month. `candidates` is the
    number of customer feed names that share any equipment with the survey name.
    """
    in_same_month = col("subst_months").bitwiseAND(col("substation_months")) != 0
    shared_count = count_distinct(when(in_same_month, col("equip")))
    pair_counts_df = (
        build_name_pairs(survey_df, customers_df)
        .groupBy("subst", when(in_same_month, col("substation")).alias("substation"))
        .agg(when(shared_count > 0, shared_count).alias("shared"))
    )
    sort_key = when(isnotnull("shared"), struct(-col("shared"), "substation"))
    return pair_counts_df.groupBy("subst").agg(
        F.min(sort_key)["substation"].alias("substation"),
        zeroifnull(F.max("shared")).alias("shared_equipment"),
        count("substation").alias("candidates"),
    )


def build_name_pairs(survey_df: DataFrame, customers_df: DataFrame) -> DataFrame:
    """Left-join survey names to customer feed names on equipment number and year.

    The join is salted because a collective equipment number appears at every substation, which
    skews the join key.
    """
    join_key = concat(
        col("equip").cast("string"), lit("/"), col("file_year").cast("string")
    )
    survey_names_df, customer_names_df = (
        materialize_as_parquet(names_df.withColumn("equip_year", join_key), "names")
        for names_df in (
            _aggregate_names_by_year(survey_df, "subst"),
            _aggregate_names_by_year(customers_df, "substation"),
        )
    )
    return salted_left_join(
        [survey_names_df, customer_names_df.drop("equip", "file_year")], "equip_year"
    )


def _aggregate_names_by_year(df: DataFrame, column: str) -> DataFrame:
    """Return one row per equip, year and name, with a bitmask of its months in <column>_months.

    Names rarely change, so this usually reduces twelve monthly rows to one before the join.
    """
    return (
        df.filter(~is_blank(column))
        .groupBy("equip", "file_year", clean_name(column).alias(column))
        .agg(bit_or(expr("shiftleft(1L, file_month)")).alias(f"{column}_months"))
    )
