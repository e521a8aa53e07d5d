"""Maintain one current row per equipment from monthly scores that may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, min_by

from gridtriage.functions.months import MONTH, month_key
from gridtriage.operators.reshape import union_with_label
from gridtriage.sources.tables import WholeTable

CURRENT_COLUMNS = (*MONTH, "quality_of_supply_score", "criticality_score")
FIRST_SEEN_COLUMNS = ("first_year", "first_month")


def merge_monthly_scores(table: WholeTable, scores: DataFrame) -> DataFrame:
    """Upsert any months of the score history into the table and return it.

    Every column is a min or max aggregate over all months merged so far, so the merge is idempotent
    and a late-arriving month never overwrites a newer score. If an equipment's latest month is
    redelivered with different values, they replace the stored ones.
    """
    incoming = scores.select(
        "equip",
        *CURRENT_COLUMNS,
        *[col(column).alias(name) for column, name in zip(MONTH, FIRST_SEEN_COLUMNS)],
        col("criticality_score").alias("peak_score"),
    )
    combined = union_with_label(
        {0: table.read_or_empty(incoming.schema), 1: incoming}, "arrival"
    )
    month_then_arrival = month_key() * 2 + col("arrival")
    merged = combined.groupBy("equip").agg(
        *[max_by(name, month_then_arrival).alias(name) for name in CURRENT_COLUMNS],
        *[
            min_by(name, month_key(*FIRST_SEEN_COLUMNS)).alias(name)
            for name in FIRST_SEEN_COLUMNS
        ],
        F.max("peak_score").alias("peak_score"),
    )
    latest_month_key = combined.agg(F.max(month_key())).scalar()
    return table.replace(merged.withColumn("active", month_key() == latest_month_key))
