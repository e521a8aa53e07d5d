"""Joins that handle skewed join keys.

Adaptive query execution (AQE) splits skewed join partitions, but not in the cases covered here: on
the nullable side of an outer join or in a chain of joins on one key (`salted_left_join`), and when
the other side is the direct output of an aggregation (`lookup_join`).
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)

from gridtriage.operators.reshape import union_with_label
from gridtriage.session import small_frame

ROWS_PER_SALT_BUCKET = 50_000
SAMPLES_PER_SALT_BUCKET = 50
MAX_SALT_BUCKETS = 100_000
MAX_SALTED_KEYS = 10_000


def salted_left_join(
    dfs: Sequence[DataFrame],
    key: str,
    rows_per_slice: int = ROWS_PER_SALT_BUCKET,
    hint: str | None = None,
) -> DataFrame:
    """Left-join the first DataFrame to each of the others, salting heavy keys across many tasks.

    On a side where a key is heavy, its rows are split into salt buckets, and the matching rows on
    the other sides are replicated to each bucket. Every side is shuffled once. Heavy key detection
    affects only partitioning, never the result. `hint` is a join strategy hint for the right sides.
    """

    def left_join(left: DataFrame, right: DataFrame, keys: Sequence[str] = (key,)):
        return left.join(right.hint(hint) if hint else right, list(keys), "left")

    heavy_keys = find_heavy_keys(dfs, key, rows_per_slice)
    if heavy_keys is None:
        return reduce(left_join, dfs)

    salt_cols = [f"_slice_{side}" for side in range(len(dfs))]
    joined, *right_dfs = (
        _assign_salt_buckets(
            _with_salt_seed(df).join(heavy_keys, key, "left"), salt_cols, own_salt_col
        )
        for df, own_salt_col in zip(dfs, salt_cols)
    )
    for side, right in enumerate(right_dfs, 1):
        flagged_right = right.drop("_slices").withColumn("_matched", lit(True))
        joined = (
            left_join(joined, flagged_right, [key, *salt_cols])
            # A key that is heavy on this side has matches, so an empty bucket must not add a row.
            .filter(col("_matched") | (col("_slices")[side] == 1)).drop("_matched")
        )
    return joined.drop("_slices", *salt_cols)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed DataFrame to an aggregate with one row per key.

    By default, Spark would reuse the aggregate's partitioning for the join, which prevents skew
    splitting. Rebalancing the aggregate first lets AQE broadcast it if it turns out to be small,
    or otherwise split the skewed partitions of `df`.
    """
    return df.join(
        lookup_df.hint("rebalance"), keys if isinstance(keys, str) else list(keys), how
    )


def find_heavy_keys(
    dfs: Sequence[DataFrame], key: str, rows_per_slice: int
) -> DataFrame | None:
    """Return the keys that need more than one salt bucket, or None if there are none.

    `_slices` holds the bucket count for each side. Row counts are estimated from a sample of the
    key columns, so the shuffle is minimal. Keeping only the `MAX_SALTED_KEYS` heaviest keys bounds
    the broadcast size; any other key holds at most about 0.01% of the rows and is joined unsalted.
    """
    fraction = min(1.0, SAMPLES_PER_SALT_BUCKET / rows_per_slice)
    samples = {
        side: df.select(key).sample(fraction, seed=0) for side, df in enumerate(dfs)
    }
    bucket_estimates = [
        count_if(col("side") == side) / (fraction * rows_per_slice) for side in samples
    ]
    bucket_counts = [
        least(floor(estimate) + 1, lit(MAX_SALT_BUCKETS))
        for estimate in bucket_estimates
    ]
    heavy_keys = (
        union_with_label(samples, "side")
        .dropna()
        .groupBy(key)
        .agg(array(*bucket_counts).alias("_slices"))
        .filter(array_max("_slices") > 1)
        .orderBy(array_max("_slices").desc())
        .limit(MAX_SALTED_KEYS)
    )
    collected_keys = heavy_keys.collect()
    if not collected_keys:
        return None
    return broadcast(
        small_frame(heavy_keys.sparkSession, collected_keys, heavy_keys.schema)
    )


def _with_salt_seed(df: DataFrame) -> DataFrame:
    """Add a salt seed (`_lot`) that differs for duplicate rows and is stable on task retry."""
    try:
        metadata = df.metadataColumn("_metadata")
        return df.withColumn(
            "_lot", xxhash64(metadata["file_path"], metadata["row_index"])
        )
    except AnalysisException:
        # Computed rows have no file position and their order is nondeterministic, so sort first.
        hashable_cols = [
            col(c).cast("string") if "map<" in dtype else c for c, dtype in df.dtypes
        ]
        sorted_df = df.sortWithinPartitions(xxhash64(*hashable_cols))
        return sorted_df.withColumn("_lot", xxhash64(monotonically_increasing_id()))


def _assign_salt_buckets(
    df: DataFrame, salt_cols: Sequence[str], own_salt_col: str
) -> DataFrame:
    """Assign each row to one bucket of its own side and replicate it to all other sides' buckets."""
    df = df.withColumn("_slices", coalesce("_slices", lit([1] * len(salt_cols))))
    for side, salt_col in enumerate(salt_cols):
        num_buckets = col("_slices")[side]
        all_buckets = explode(sequence(lit(0), num_buckets - 1))
        df = df.withColumn(
            salt_col,
            pmod("_lot", num_buckets) if salt_col == own_salt_col else all_buckets,
        )
    return df.drop("_lot")
