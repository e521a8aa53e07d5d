"""Referential integrity, coverage and churn audits for the equipment register."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    when,
    zeroifnull,
)

from gridtriage.functions.conditions import all_of
from gridtriage.functions.months import (
    MONTH,
    month_key_at_position,
    month_columns,
    month_key,
    month_from_key,
    month_position,
    year_from_key,
)
from gridtriage.operators.reshape import (
    explode_variants,
    union_by_name,
    union_with_label,
)
from gridtriage.operators.snapshots import (
    Sources,
    is_of_month,
    matches_run_date,
    list_months,
    get_latest_months,
    get_latest_run_date,
)
from gridtriage.plans.worst_case import (
    ROW_COUNT_COLUMNS,
    aggregate_quality_factors,
    build_scoring_inputs,
)


def audit_join_fanout(snapshots: Sources) -> DataFrame:
    """Return equipment duplicated in any snapshot, with its level-3 row count after fan-out."""
    counts_df = aggregate_quality_factors(build_scoring_inputs(snapshots))
    has_duplicates = greatest(*ROW_COUNT_COLUMNS.values()) > 1
    return counts_df.filter(has_duplicates).select(
        "equip", *ROW_COUNT_COLUMNS.values(), "level3_rows"
    )


def find_unregistered_equipment(
    snapshots: Mapping[str, DataFrame], register: DataFrame
) -> DataFrame:
    """Return each source's equipment missing from the latest register, with its last month in it.

    `register` must include all months. Rows with a null equipment number are grouped into one
    row per source.
    """
    (latest_month,) = get_latest_months(register)
    source_counts_df = (
        union_with_label(
            {name: df.select("equip") for name, df in snapshots.items()}, "source_table"
        )
        .groupBy("source_table", "equip")
        .agg(F.count("*").alias("row_count"))
    )
    last_month_key = F.max(month_key())
    registration_df = register.groupBy("equip").agg(
        year_from_key(last_month_key).alias("last_year"),
        month_from_key(last_month_key).alias("last_month"),
        bool_or(is_of_month(latest_month)).alias("is_registered"),
    )
    return (
        source_counts_df.join(registration_df, "equip", "left")
        .filter(~col("is_registered").eqNullSafe(True))
        .select(*source_counts_df.columns, "last_year", "last_month")
    )


def reconcile_level2(feeds: Mapping[str, DataFrame], register: DataFrame) -> DataFrame:
    """Reconcile the row count of each feed's snapshot with its row count in level 2.

    Rows with a null or unregistered equipment number are dropped. Duplicates in the register add
    copied_rows, and register rows with no match in the feed add default_rows.
    """
    counts_df = (
        union_with_label({None: register, **feeds}, "source_table")
        .groupBy("equip")
        .agg(
            count_if(isnull("source_table")).alias("in_register"),
            *[count_if(col("source_table") == name).alias(name) for name in feeds],
        )
        .unpivot(["equip", "in_register"], list(feeds), "source_table", "in_feed")
    )
    feed_count = col("in_feed")
    register_count = col("in_register")
    has_key = isnotnull("equip")
    row_counts = {
        "delivered_rows": feed_count,
        "unnumbered_rows": when(~has_key, feed_count),
        "unregistered_rows": when(has_key & (register_count == 0), feed_count),
        "copied_rows": when(register_count > 0, feed_count * (register_count - 1)),
        "default_rows": when(feed_count == 0, register_count),
        "level2_rows": register_count * greatest(feed_count, lit(1)),
    }
    totals = [
        zeroifnull(F.sum(count)).alias(name) for name, count in row_counts.items()
    ]
    return counts_df.groupBy("source_table").agg(*totals)


def find_unscored_equipment(register: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return equipment in one register snapshot that a run does not score, with the `reason`.

    `ratings` must include all months. Level 4 reads only ratings from the latest run date, so even
    a current rating is ignored if it was issued a few days earlier.
    """
    is_latest_run = matches_run_date(get_latest_run_date(ratings))
    status_df = (
        union_by_name(
            [
                register.select("equip"),
                ratings.select("equip", "financial", "execution_date"),
            ]
        )
        .groupBy("equip")
        .agg(
            bool_or(isnull("execution_date")).alias("is_registered"),
            F.max("execution_date").alias("last_rated"),
            count_if(is_latest_run).alias("rows_read"),
            count_if(is_latest_run & isnotnull("financial")).alias("rows_scored"),
        )
    )
    reason = (
        when(isnull("last_rated"), "never_rated")
        .when(col("rows_read") == 0, "not_in_newest_run")
        .otherwise("no_financial_rating")
    )
    unscored_df = status_df.filter(col("is_registered") & (col("rows_scored") == 0))
    return unscored_df.select("equip", reason.alias("reason"), "last_rated")


def coverage(sources: Sources) -> DataFrame:
    """Return each register month's coverage by the source snapshots as of that month."""
    calendar = sources.calendar()
    keys = ["equip", *MONTH]
    inputs = build_scoring_inputs(sources.aligned_to(calendar, calendar.register), keys)
    coverage_conditions = {
        f"with_{source}": col(ROW_COUNT_COLUMNS[source]) > 0
        for source in ("customers", "survey", "ratings")
    }
    coverage_conditions["with_all"] = all_of(coverage_conditions.values())
    return (
        aggregate_quality_factors(inputs, keys)
        .filter(col("register_rows") > 0)
        .groupBy(*MONTH)
        .agg(
            F.count("*").alias("registered"),
            *[
                count_if(condition).alias(name)
                for name, condition in coverage_conditions.items()
            ],
        )
        .withColumn("complete_share", col("with_all") / col("registered"))
    )


def compute_churn(register: DataFrame) -> DataFrame:
    """Count registered, added, returned and removed equipment per register month."""
    (months,) = list_months(register)
    position = col("position")
    prev_position = col("earlier")
    next_position = col("later")
    equipment_window = Window.partitionBy("equip").orderBy("position")
    presence_df = (
        register.select("equip", month_position(months).alias("position"))
        .distinct()
        .withColumn("earlier", lag(position).over(equipment_window))
        .withColumn("later", lead(position).over(equipment_window))
    )
    presence_event = (
        when(prev_position.isNull(), "added")
        .when(prev_position < position - 1, "returned")
        .otherwise("kept")
    )
    removal_event = when(~next_position.eqNullSafe(position + 1), "removed")
    events_df = presence_df.select(
        explode_variants(
            [
                {
                    "month": month_key_at_position(months, position),
                    "event": presence_event,
                },
                {
                    "month": month_key_at_position(months, position + 1),
                    "event": removal_event,
                },
            ]
        )
    ).dropna()
    event = col("event")
    return events_df.groupBy(*month_columns(col("month"))).agg(
        count_if(event != "removed").alias("registered"),
        *[
            count_if(event == name).alias(name)
            for name in ("added", "returned", "removed")
        ],
    )
