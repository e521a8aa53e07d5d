"""Freshness and volume checks for each source's monthly snapshots."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, last, lit, when

from gridtriage.functions.months import MONTH, month_ordinal
from gridtriage.operators.counts import count_equipment
from gridtriage.operators.reshape import union_with_label


def check_deliveries(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's size, staleness and growth for every month present in any table.

    lag_months is the age of the snapshot that a run in that month would use. volume_ratio is the
    row count divided by that of the table's previous snapshot.
    """
    # Label rows with the table's index rather than its name to reduce shuffle size.
    indexed_dfs = {
        i: df.select(*MONTH, "equip") for i, df in enumerate(tables.values())
    }
    counts_df = count_equipment(union_with_label(indexed_dfs, "own"), ["own", *MONTH])
    table_names = lit(list(tables))

    def sum_for_table(count_column: str) -> Column:
        is_same_table = table_names[col("own")] == col("table_name")
        return F.sum(when(is_same_table, col(count_column)).otherwise(0)).alias(
            count_column
        )

    table_months_df = (
        counts_df.withColumn("table_name", explode(table_names))
        .groupBy("table_name", *MONTH)
        .agg(sum_for_table("row_count"), sum_for_table("equipment_count"))
    )

    def last_delivered(value: Column, end: int) -> Column:
        window = Window.partitionBy("table_name").orderBy(*MONTH)
        delivered_value = when(col("row_count") > 0, value)
        return last(delivered_value, True).over(
            window.rowsBetween(Window.unboundedPreceding, end)
        )

    return table_months_df.withColumns(
        {
            "lag_months": month_ordinal() - last_delivered(month_ordinal(), end=0),
            "volume_ratio": col("row_count") / last_delivered(col("row_count"), end=-1),
        }
    )
