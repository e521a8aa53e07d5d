"""Audits of month-over-month changes in customer counts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count_if,
    equal_null,
    isnotnull,
    lag,
    max_by,
    when,
)

from gridtriage.functions import scores
from gridtriage.functions.months import MONTH, month_key
from gridtriage.functions.text import whole_number
from gridtriage.operators.reshape import union_with_label


def diff_snapshots(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return equipment added, removed or with a changed count between two raw snapshots."""
    is_new = col("is_new")
    count = whole_number("sum_of_customers")
    comparison_df = (
        union_with_label({False: old_df, True: new_df}, "is_new")
        .filter(col("equip").isNotNull())
        .groupBy("equip")
        .agg(
            bool_and(is_new).alias("only_new"),
            bool_and(~is_new).alias("only_old"),
            F.max(when(~is_new, count)).alias("old_customers"),
            F.max(when(is_new, count)).alias("new_customers"),
        )
    )
    change_type = (
        when(col("only_new"), "added")
        .when(col("only_old"), "removed")
        .when(~equal_null("old_customers", "new_customers"), "changed")
    )
    return comparison_df.select(
        "equip",
        change_type.alias("change_type"),
        "old_customers",
        "new_customers",
        scores.customer_impact("old_customers").alias("old_impact"),
        scores.customer_impact("new_customers").alias("new_impact"),
    ).filter(col("change_type").isNotNull())


def find_count_outliers(
    raw_customers: DataFrame, factor: float = 3, min_months: int = 3
) -> DataFrame:
    """Return monthly counts more than `factor` times above or below the equipment's median."""
    equipment_window = Window.partitionBy("equip")
    customers = col("customers")
    median = col("median_customers")
    return (
        _aggregate_monthly_counts(raw_customers)
        .withColumns(
            {
                "median_customers": F.median(customers).over(equipment_window),
                "months_observed": F.count("*").over(equipment_window).cast("int"),
            }
        )
        .filter(col("months_observed") >= min_months)
        .filter((customers > median * factor) | (customers * factor < median))
    )


def find_unstable_impact(raw_customers: DataFrame, min_changes: int = 2) -> DataFrame:
    """Return equipment whose customer impact changed repeatedly, with its min and max counts.

    A narrow range means the count fluctuates around an impact threshold, so negligible changes
    affect the score. A wide range suggests errors in the source data.
    """
    impact = scores.customer_impact("customers")
    previous_impact = lag(impact).over(Window.partitionBy("equip").orderBy(*MONTH))
    return (
        _aggregate_monthly_counts(raw_customers)
        .withColumn("has_changed", impact != previous_impact)
        .groupBy("equip")
        .agg(
            F.count("*").alias("months_observed"),
            count_if("has_changed").alias("impact_changes"),
            F.min("customers").alias("least_customers"),
            F.max("customers").alias("most_customers"),
            max_by(impact, month_key()).alias("latest_impact"),
        )
        .filter(col("impact_changes") >= min_changes)
    )


def _aggregate_monthly_counts(raw_customers: DataFrame) -> DataFrame:
    """Return the maximum valid customer count per equipment and month.

    This limits windows partitioned by equip to one row per month.
    """
    return (
        raw_customers.filter(isnotnull("equip"))
        .groupBy("equip", *MONTH)
        .agg(F.max(scores.parse_customer_count()).alias("customers"))
        .filter(isnotnull("customers"))
    )
