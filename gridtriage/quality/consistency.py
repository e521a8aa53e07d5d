"""Consistency checks between the survey and the other sources for the same equipment."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, regexp_replace, when

from gridtriage.functions.text import clean_name, empty_to_null
from gridtriage.operators.reshape import explode_variants, union_by_name


def find_attribute_mismatches(
    survey: DataFrame, customers: DataFrame, ratings: DataFrame
) -> DataFrame:
    """Find equipment attributes for which the survey and the other sources share no value.

    Expects one snapshot of each source. Values are matched by grouping on them, so a hot key (a
    shared equipment number with thousands of values) causes no join fan-out and is not collected
    in a single task.
    """
    survey_attributes = {
        "substation": clean_name("subst"),
        "voltage": _normalize_voltage("high_side_voltage"),
        "serial": clean_name("serial_num"),
    }
    customer_attributes = {
        "substation": clean_name("substation"),
        "voltage": _normalize_voltage("primary_voltage"),
    }
    rating_attributes = {"serial": clean_name("serial_num")}
    unpivoted_df = union_by_name(
        [
            _unpivot_attributes(survey, survey_attributes, from_survey=True),
            _unpivot_attributes(customers, customer_attributes, from_survey=False),
            _unpivot_attributes(ratings, rating_attributes, from_survey=False),
        ]
    )
    in_survey = col("in_survey")
    in_other = col("in_other")
    value = col("value")
    return (
        unpivoted_df.groupBy("equip", "attribute", "value")
        .agg(
            bool_or("from_survey").alias("in_survey"),
            bool_or(~col("from_survey")).alias("in_other"),
        )
        .groupBy("equip", "attribute")
        .agg(
            F.min(when(in_survey, value)).alias("survey_value"),
            F.min(when(in_other, value)).alias("other_value"),
            bool_or(in_survey & in_other).alias("agree"),
        )
        .filter(~col("agree"))
        .drop("agree")
        .dropna()
    )


def _normalize_voltage(column: str) -> Column:
    return empty_to_null(regexp_replace(clean_name(column), r" *KV\z", ""))


def _unpivot_attributes(
    df: DataFrame, attributes: Mapping[str, Column], from_survey: bool
) -> DataFrame:
    exploded_attributes = explode_variants(
        {"attribute": name, "value": value} for name, value in attributes.items()
    )
    return df.select(
        "equip", exploded_attributes, lit(from_survey).alias("from_survey")
    ).dropna()
