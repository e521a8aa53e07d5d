"""Approximate statistics that scan the sources once and shuffle only fixed-size sketches."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    call_function,
    col,
    count,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    spark_partition_id,
    zeroifnull,
)

from gridtriage.functions.months import MONTH
from gridtriage.functions.scores import parse_customer_count
from gridtriage.operators.reshape import (
    explode_variants,
    union_by_name,
    union_with_label,
)

# 2^14 registers give a standard error of 0.8%.
HLL_LOG_REGISTERS = 14
# The relative rank error of each percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000
PERCENTILES = (10, 25, 50, 75, 90, 99)
# Per-task frequent-items sketches are merged into this many groups before the final merge.
MERGE_GROUPS = 256


def distinct_equipment(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count and estimated distinct equipment by month, year and overall.

    HyperLogLog sketches are built once per month, then unioned for the yearly and overall totals.
    """
    aggregations = [
        count("*").alias("row_count"),
        hll_sketch_agg("equip", HLL_LOG_REGISTERS).alias("sketch"),
    ]
    sketches_by_table = {
        name: df.groupBy(*MONTH).agg(*aggregations) for name, df in tables.items()
    }
    monthly_df = union_with_label(sketches_by_table, "table_name")
    # Include every table name so that empty tables still get an overall total row.
    table_names_df = monthly_df.sparkSession.tvf.explode(lit(list(tables))).toDF(
        "table_name"
    )
    return (
        union_by_name([monthly_df, table_names_df])
        .groupingSets(
            [("table_name", *MONTH), ("table_name", "file_year"), ("table_name",)],
            "table_name",
            *MONTH,
        )
        .agg(
            zeroifnull(F.sum("row_count")).alias("row_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("equipment_estimate"),
            (grouping("file_year") == 1).alias("is_history"),
        )
        .filter((col("row_count") > 0) | col("is_history"))
        .drop("is_history")
    )


def compute_customer_percentiles(
    raw_customers: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Return approximate percentiles of the valid customer counts per month."""
    quantiles = [percentile / 100 for percentile in percentiles]
    monthly_df = (
        raw_customers.select(*MONTH, parse_customer_count().alias("customers"))
        .groupBy(*MONTH)
        .agg(
            count("customers").alias("value_count"),
            percentile_approx("customers", quantiles, PERCENTILE_ACCURACY).alias(
                "customers"
            ),
        )
        .withColumn("pct", lit(list(percentiles)))
    )
    return monthly_df.select(
        *MONTH, "value_count", inline(arrays_zip("pct", "customers"))
    ).select(*MONTH, "pct", "value_count", "customers")


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Return each column's values that occur in approximately `min_share` or more of all rows.

    The estimation error is under a quarter of `min_share` and the reporting threshold is three
    quarters of it, so every value reaching `min_share` is returned and none below half of it is.
    """
    threshold = 0.75 * min_share
    # A frequent-items sketch that tracks n items has an error below 3.5 / n of the row count.
    max_items_tracked = lit(math.ceil(3.5 / (min_share - threshold)))
    top_k = lit(math.ceil(2 / min_share))
    keys = explode_variants(
        {"key_column": c, "key_value": col(c).cast("string")} for c in columns
    )
    sketch = call_function(
        "approx_top_k_accumulate", col("key_value"), max_items_tracked
    )
    merged_sketch = call_function(
        "approx_top_k_combine", col("sketch"), max_items_tracked
    )
    return (
        df.select(keys)
        .groupBy("key_column", spark_partition_id() % MERGE_GROUPS)
        .agg(sketch.alias("sketch"), count("*").alias("all_rows"))
        .groupBy("key_column")
        .agg(
            call_function("approx_top_k_estimate", merged_sketch, top_k).alias(
                "heaviest"
            ),
            F.sum("all_rows").alias("all_rows"),
        )
        .select(
            "key_column",
            "all_rows",
            inline("heaviest").alias("key_value", "estimated_rows"),
        )
        .filter(
            isnotnull("key_value")
            & (col("estimated_rows") >= col("all_rows") * threshold)
        )
        .drop("all_rows")
    )
