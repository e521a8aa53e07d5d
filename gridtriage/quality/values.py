"""Value-level audits: validation rules, column profiles and conflicting survey flags."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    get,
    greatest,
    isnull,
    length,
    lit,
    posexplode,
    when,
)

from gridtriage.functions import scores
from gridtriage.functions.conditions import any_of, count_true, matching_labels
from gridtriage.functions.months import MONTH
from gridtriage.functions.text import is_blank, is_whole_number, whole_number
from gridtriage.operators.reshape import explode_variants, union_by_name
from gridtriage.sources import schemas
from gridtriage.sources.tables import WholeTable


def is_stray(flag: str, level: int) -> Column:
    """Return true if a raw flag is invalid: neither its own level nor unset (null, blank or 0)."""
    value = col(flag)
    is_canonical = value.isNull() | value.isin("", "0", str(level))
    return ~(
        is_canonical
        | is_blank(value)
        | whole_number(value).isin(0, level).eqNullSafe(True)
    )


def build_source_rules() -> dict[str, dict[str, Column]]:
    """Return each input table's validation rules as a mapping of name to failure condition."""
    null_equip = col("equip").isNull()
    bad_count = ~is_blank("sum_of_customers") & scores.parse_customer_count().isNull()
    bad_flag = any_of(is_stray(flag, level) for flag, level in scores.FLAGS.items())
    bad_rating = any_of(~scores.is_valid_rating(rating) for rating in scores.RATINGS)
    return {
        schemas.CUSTOMER_TABLE: {"null_equip": null_equip, "bad_count": bad_count},
        schemas.SURVEY_TABLE: {"null_equip": null_equip, "bad_flag": bad_flag},
        schemas.RATINGS_TABLE: {"bad_rating": bad_rating},
    }


def check_rules(
    df: DataFrame, rules: Mapping[str, Column], quarantine: WholeTable
) -> DataFrame:
    """Quarantine invalid rows with their broken_rules, and count failures per month and rule."""
    invalid_df = df.filter(any_of(rules.values())).withColumn(
        "broken_rules", matching_labels(rules)
    )
    quarantined_df = quarantine.replace(invalid_df).select(*MONTH, "broken_rules")
    monthly_df = (
        union_by_name([df.select(*MONTH), quarantined_df])
        .groupBy(*MONTH)
        .agg(
            count_if(col("broken_rules").isNull()).alias("rows_checked"),
            *[
                count_if(array_contains("broken_rules", rule)).alias(rule)
                for rule in rules
            ],
        )
    )
    return monthly_df.select(
        *MONTH,
        explode_variants(
            {
                "rule_name": rule,
                "rows_checked": col("rows_checked"),
                "rows_failed": col(rule),
            }
            for rule in rules
        ),
    )


def profile_text_columns(df: DataFrame) -> DataFrame:
    """Return null, blank, numeric and distinct counts and max length per month and string column.

    Values are pre-aggregated, so each distinct value is shuffled once per task and evaluated once.
    """
    text_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    is_null = isnull("value")

    def count_values_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        df.select(*MONTH, posexplode(array(*text_columns)).alias("position", "value"))
        .groupBy(*MONTH, "position", "value")
        .count()
        .groupBy(*MONTH, get(lit(text_columns), "position").alias("column_name"))
        .agg(
            F.sum("count").alias("row_count"),
            count_values_where(is_null).alias("null_count"),
            count_values_where(is_blank("value") & ~is_null).alias("blank_count"),
            count_values_where(is_whole_number("value")).alias("number_count"),
            count("value").alias("distinct_count"),
            F.max(length("value")).alias("max_length"),
        )
    )


def find_flag_conflicts(raw_survey: DataFrame) -> DataFrame:
    """Return diagnostics per survey row and flag family with missing, multiple or invalid flags.

    The lowest level set determines the score, so a set or invalid flag at a higher level means the
    score may be understated.
    """
    flag_levels = scores.get_flag_levels("flag")
    unpivoted_df = raw_survey.select(
        "equip",
        explode_variants(
            {
                "flag_family": family,
                **dict(zip(flag_levels, map(col, scores.get_flag_levels(family)))),
            }
            for family in scores.FAMILY_SCORE_COLUMNS
        ),
    )
    parsed_df = unpivoted_df.select(
        "equip",
        "flag_family",
        *[whole_number(flag).alias(flag) for flag in flag_levels],
        *[
            is_stray(flag, level).alias(f"stray_{level}")
            for flag, level in flag_levels.items()
        ],
    )
    is_set = {level: col(flag) == level for flag, level in flag_levels.items()}
    is_invalid = {level: col(f"stray_{level}") for level in flag_levels.values()}
    max_level = greatest(
        *[when(is_set[level] | is_invalid[level], level) for level in is_set]
    )
    score = scores.flag_score("flag")
    return parsed_df.select(
        "equip",
        "flag_family",
        count_true(is_set.values()).alias("set_flags"),
        count_true(is_invalid.values()).alias("stray_flags"),
        score.alias("score"),
        max_level.alias("highest_marked"),
        coalesce(max_level > score, lit(False)).alias("understated"),
    ).filter((col("set_flags") != 1) | (col("stray_flags") > 0))
