"""Tests for repartitioning by a single key in one shuffle."""

from pyspark.sql.functions import col, lit, nullif, when

from gridtriage.operators.dealing import repartition_with_preaggregation
from tests.support import row_multiset, largest_task_share


def test_hot_key_causes_no_partition_skew_or_row_loss(spark):
    row_id = col("id")
    key = when(row_id % 5 == 0, -1).when(row_id % 101 != 0, row_id)
    df = spark.range(20_000).select(
        key.alias("key"), nullif(row_id % 3, lit(0)).alias("v")
    )
    repartitioned_df = repartition_with_preaggregation(
        df, "key", tasks=20, heavy_rows=500
    )
    assert largest_task_share(repartitioned_df) < 0.1
    assert row_multiset(
        repartitioned_df.groupBy("key", "v").sum("copies")
    ) == row_multiset(df.groupBy("key", "v").count())
