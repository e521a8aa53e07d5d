"""Streaming jobs that score customer counts, surveys and ratings.

Without a watermark, Spark's state store would retain every equipment and month indefinitely. These
jobs therefore keep no streaming state: each micro-batch is upserted into the table as a delta, so
small batches stay cheap regardless of fleet size. Static inputs are read once, at job setup.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, greatest, isnotnull, lit, row_number
from pyspark.sql.streaming import DataStreamWriter

from gridtriage.functions import scores
from gridtriage.functions.months import MONTH
from gridtriage.operators.reshape import union_by_name
from gridtriage.plans import levels
from gridtriage.sources.keyed import KeyedTable
from gridtriage.sources.workspace import materialize_as_parquet

VERSION_COLUMNS = (*MONTH, "execution_date")
REPORTED_FLAGS = ("in_customers", "in_survey")
SUPPLY_VALUE_COLUMNS = (*scores.SUPPLY_SCORES, *REPORTED_FLAGS)


def customer_impact_table(spark: SparkSession, database: str, name: str) -> KeyedTable:
    """Return the table of each equipment's customer count and impact for its latest month."""

    def compute_latest_impact(df: DataFrame) -> DataFrame:
        monthly_df = df.groupBy("equip", *MONTH).agg(
            F.sum("row_count").alias("row_count"), F.max("customers").alias("customers")
        )
        impact = scores.customer_impact("customers")
        return _get_latest_per_equipment(monthly_df, MONTH).withColumn(
            "customer_impact", impact
        )

    return KeyedTable(spark, database, name, compute_latest_impact)


def upsert_customer_impact(
    customers_df: DataFrame, register_df: DataFrame, table: KeyedTable
) -> DataStreamWriter:
    """Upsert streamed customer counts for registered equipment into a `customer_impact_table`."""
    registered_df = materialize_as_parquet(
        register_df.select("equip").distinct(), "register"
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(
            table.resolve(batch_df).join(registered_df, "equip", "left_semi"), batch_id
        )

    valid_df = levels.typed_customers(customers_df).filter(isnotnull("equip"))
    counts_df = valid_df.select(
        "equip",
        *MONTH,
        lit(1).alias("row_count"),
        col("sum_of_customers").alias("customers")
    )
    return counts_df.writeStream.foreachBatch(upsert_batch)


def criticality_table(spark: SparkSession, database: str, name: str) -> KeyedTable:
    """Return the table of each equipment's criticality score for its latest ratings version.

    Versions are ordered by month first, so a late restatement of an older month never supersedes
    a newer month.
    """

    def compute_latest_scores(df: DataFrame) -> DataFrame:
        max_factors = [F.max(factor).alias(factor) for factor in scores.FACTORS]
        latest_df = _get_latest_per_equipment(
            df.groupBy("equip", *VERSION_COLUMNS).agg(*max_factors), VERSION_COLUMNS
        )
        return latest_df.withColumn("criticality_score", scores.criticality_score())

    return KeyedTable(spark, database, name, compute_latest_scores)


def upsert_criticality(
    ratings_df: DataFrame, supply_df: DataFrame, table: KeyedTable
) -> DataStreamWriter:
    """Upsert streamed ratings into a `criticality_table`.

    `supply_df` holds the static level-2 scores, with one row per equipment.
    """
    supply_df = materialize_as_parquet(
        supply_df.select("equip", *scores.SUPPLY_SCORES), "supply"
    )
    quality_score = greatest("quality_of_supply_score", *scores.SUPPLY_SCORES)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        rescored_df = (
            table.resolve(batch_df)
            .join(supply_df, "equip", "left")
            .withColumn("quality_of_supply_score", quality_score)
            .withColumn("criticality_score", scores.criticality_score())
        )
        table.upsert(rescored_df.drop(*scores.SUPPLY_SCORES), batch_id)

    scored_df = ratings_df.withColumn(
        "quality_of_supply_score", greatest(*scores.QUALITY_RATINGS)
    )
    return scored_df.select(
        "equip", *VERSION_COLUMNS, *scores.FACTORS
    ).writeStream.foreachBatch(upsert_batch)


def supply_scores_table(spark: SparkSession, database: str, name: str) -> KeyedTable:
    """Return the table of maximum supply scores and feed presence flags per equipment and month."""

    def aggregate_max_values(df: DataFrame) -> DataFrame:
        return df.groupBy("equip", *MONTH).agg(
            *[F.max(c).alias(c) for c in SUPPLY_VALUE_COLUMNS]
        )

    return KeyedTable(spark, database, name, aggregate_max_values)


def upsert_supply_scores(
    customers_df: DataFrame, survey_df: DataFrame, table: KeyedTable
) -> DataStreamWriter:
    """Upsert the customer and survey streams into a `supply_scores_table`.

    The feeds are unioned and aggregated rather than joined. This avoids join fan-out when many
    rows share an equipment ID, and lets either feed run far ahead of the other.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(table.resolve(batch_df), batch_id)

    feeds = [
        levels.with_customer_impact(levels.typed_customers(customers_df)),
        levels.with_survey_scores(levels.typed_survey(survey_df)),
    ]
    combined_df = union_by_name(
        feed.withColumn(flag, lit(True)) for feed, flag in zip(feeds, REPORTED_FLAGS)
    )
    valid_df = combined_df.filter(isnotnull("equip")).select(
        "equip", *MONTH, *SUPPLY_VALUE_COLUMNS
    )
    return valid_df.writeStream.foreachBatch(upsert_batch)


def filter_reported_by_both(supply_scores_df: DataFrame) -> DataFrame:
    """Filter the output of `upsert_supply_scores` to the rows reported by both feeds."""
    return supply_scores_df.dropna(subset=REPORTED_FLAGS).select(
        "equip", *MONTH, *scores.SUPPLY_SCORES
    )


def _get_latest_per_equipment(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    window = Window.partitionBy("equip").orderBy(*map(desc, order_by))
    ranked_df = df.withColumn("_age", row_number().over(window))
    return ranked_df.filter(col("_age") == 1).drop("_age")
