"""Entry points that run the data quality audits on a directory of Parquet exports."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gridtriage.operators.reshape import union_with_label
from gridtriage.operators.snapshots import (
    in_month,
    get_last_two_months,
    list_months,
    get_latest_snapshots,
)
from gridtriage.quality import (
    consistency,
    customers,
    deliveries,
    ratings,
    register,
    sketches,
    values,
)
from gridtriage.session import run_concurrently
from gridtriage.sources.exports import read_export, read_sources
from gridtriage.sources.schemas import (
    CUSTOMER_TABLE,
    RATINGS_TABLE,
    REGISTER_TABLE,
    SNAPSHOT_TABLES,
    SURVEY_TABLE,
)
from gridtriage.sources.tables import WholeTable
from gridtriage.sources.workspace import create_scratch_database


def rule_failures(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Quarantine the rows that scoring would drop or misread, and count them by month and rule."""
    database, rules = (
        database or create_scratch_database(spark, "quality"),
        values.build_source_rules(),
    )

    def check_table(table: str) -> DataFrame:
        quarantine = WholeTable(spark, database, f"{table}_quarantine")
        return values.check_rules(
            read_export(spark, data_dir, table), rules[table], quarantine
        )

    failure_dfs = run_concurrently(
        spark, [partial(check_table, table) for table in rules]
    )
    return union_with_label(dict(zip(rules, failure_dfs)), "table_name")


def text_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the string columns of the raw customer and survey feeds by month."""
    feeds = _read_exports_by_name(spark, data_dir, [CUSTOMER_TABLE, SURVEY_TABLE])
    profiles = {name: values.profile_text_columns(df) for name, df in feeds.items()}
    return union_with_label(profiles, "table_name")


def flag_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows of the latest survey with missing, conflicting or invalid flags."""
    return values.find_flag_conflicts(
        *get_latest_snapshots(read_export(spark, data_dir, SURVEY_TABLE))
    )


def delivery_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly metrics that reveal missing, stale or unusually sized snapshots."""
    return deliveries.check_deliveries(
        _read_exports_by_name(spark, data_dir, SNAPSHOT_TABLES)
    )


def fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return equipment whose duplicate rows will cause join fan-out in the next run."""
    return register.audit_join_fanout(read_sources(spark, data_dir).newest())


def unregistered_equipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return equipment in the latest snapshots that is missing from the register."""
    tables = _read_exports_by_name(
        spark, data_dir, [CUSTOMER_TABLE, SURVEY_TABLE, RATINGS_TABLE]
    )
    snapshots = dict(zip(tables, get_latest_snapshots(*tables.values())))
    return register.find_unregistered_equipment(
        snapshots, read_export(spark, data_dir, REGISTER_TABLE)
    )


def level2_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per feed that the next run will drop, duplicate or default in level 2."""
    feeds = _read_exports_by_name(spark, data_dir, [CUSTOMER_TABLE, SURVEY_TABLE])
    *snapshots, register_df = get_latest_snapshots(
        *feeds.values(), read_export(spark, data_dir, REGISTER_TABLE)
    )
    return register.reconcile_level2(dict(zip(feeds, snapshots)), register_df)


def unscored_equipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registered equipment that the next run will not score, with the reason."""
    (register_df,) = get_latest_snapshots(read_export(spark, data_dir, REGISTER_TABLE))
    return register.find_unscored_equipment(
        register_df, read_export(spark, data_dir, RATINGS_TABLE)
    )


def register_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's coverage of the register by month."""
    return register.coverage(read_sources(spark, data_dir))


def register_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count equipment added to, removed from and returning to the register by month."""
    return register.compute_churn(read_export(spark, data_dir, REGISTER_TABLE))


def attribute_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return equipment whose substation, voltage or serial differs across the latest snapshots."""
    tables = _read_exports_by_name(
        spark, data_dir, [SURVEY_TABLE, CUSTOMER_TABLE, RATINGS_TABLE]
    )
    return consistency.find_attribute_mismatches(
        *get_latest_snapshots(*tables.values())
    )


def customer_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the differences between the two latest customer snapshots."""
    df = read_export(spark, data_dir, CUSTOMER_TABLE)
    previous_month, latest_month = get_last_two_months(*list_months(df))
    return customers.diff_snapshots(
        in_month(df, previous_month), in_month(df, latest_month)
    )


def customer_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly customer counts that are far from the equipment's median."""
    return customers.find_count_outliers(read_export(spark, data_dir, CUSTOMER_TABLE))


def unsteady_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return equipment whose customer impact changes repeatedly between months."""
    return customers.find_unstable_impact(read_export(spark, data_dir, CUSTOMER_TABLE))


def carried_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ratings, with nulls forward-filled from the equipment's earlier months."""
    return ratings.forward_fill_ratings(read_export(spark, data_dir, RATINGS_TABLE))


def restated_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly ratings that were issued more than once, listing those that changed."""
    return ratings.find_restatements(read_export(spark, data_dir, RATINGS_TABLE))


def distinct_equipment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each source's distinct equipment count per month, per year and overall."""
    return sketches.distinct_equipment(
        _read_exports_by_name(spark, data_dir, SNAPSHOT_TABLES)
    )


def customer_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly percentiles of customers served, for comparison with the impact thresholds."""
    return sketches.compute_customer_percentiles(
        read_export(spark, data_dir, CUSTOMER_TABLE)
    )


def heavy_customer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return equipment numbers and substation names found in about 1% or more of customer rows."""
    df = read_export(spark, data_dir, CUSTOMER_TABLE)
    return sketches.find_heavy_hitters(df, ["equip", "substation"])


def _read_exports_by_name(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    return {name: read_export(spark, data_dir, name) for name in names}
