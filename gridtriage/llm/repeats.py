"""Find duplicate keys and number the rows that share them, even under heavy key skew."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from gridtriage.llm.bloom import BlockedBloomFilter
from gridtriage.operators.reshape import union_by_name
from gridtriage.sources.workspace import materialize_as_parquet


def find_duplicate_key_hashes(
    df: DataFrame, keys: list[str], threshold: int = 1
) -> DataFrame:
    """Return the `xxhash64` of each key found in more than `threshold` rows, including null keys."""
    counts_df = df.groupBy(xxhash64(*keys).alias("hashed")).count()
    return counts_df.filter(col("count") > threshold).select("hashed")


def with_copy_numbers(df: DataFrame, keys: list[str]) -> DataFrame:
    """Materialize `df` with a unique `row` ID and a zero-based `copy` number within each key.

    The keys must not be null. Each partition numbers its own rows, and only one row per key and
    partition is shuffled to compute the offsets, so a hot key is never sent to a single task.
    """
    id_columns = {"task": spark_partition_id(), "row": monotonically_increasing_id()}
    indexed_df = materialize_as_parquet(
        df.sortWithinPartitions(keys).withColumns(id_columns), "numbered"
    )
    if find_duplicate_key_hashes(indexed_df, keys).isEmpty():
        return indexed_df.withColumn("copy", lit(0).cast("bigint")).drop("task")

    group_keys = [*keys, "task"]
    running_count = F.sum("rows").over(Window.partitionBy(*keys).orderBy("task"))
    offsets_df = materialize_as_parquet(
        indexed_df.groupBy(group_keys)
        .agg(count("*").alias("rows"), F.max("row").alias("last_row"))
        .withColumn("last_copy", running_count - 1)
        .filter("last_copy > 0")
        .select(*group_keys, (col("last_row") - col("last_copy")).alias("origin")),
        "origins",
    )
    copy_number = zeroifnull(col("row") - col("origin"))
    return indexed_df.join(offsets_df, group_keys, "left").select(
        *df.columns, "row", copy_number.alias("copy")
    )


def with_copy_numbers_for_candidates(
    df: DataFrame, keys: list[str], key_hash: Column, candidate_hashes_df: DataFrame
) -> DataFrame:
    """Add the `copy` column of `with_copy_numbers` to candidate rows only.

    Intended for wide rows of which few need a number. A row is a candidate if its `key_hash`, which
    must be determined by the keys, passes a Bloom filter built from `candidate_hashes_df`. All
    other rows get null and are neither materialized nor shuffled.
    """
    if candidate_hashes_df.isEmpty():
        return df.withColumn("copy", lit(None).cast("bigint"))
    is_candidate = BlockedBloomFilter.of(candidate_hashes_df).might_contain(key_hash)
    numbered_df = with_copy_numbers(df.filter(is_candidate), keys).drop("row")
    return union_by_name([df.filter(~is_candidate), numbered_df])
