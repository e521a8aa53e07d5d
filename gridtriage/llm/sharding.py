"""Assign documents to shards using jump consistent hashing.

A key's shard depends only on the key and the number of shards, with no hash ring or lookup
table. Going from n to n + 1 shards moves one row in n + 1, and only into the new shard (Lamping
and Veach, "A fast, minimal memory, consistent hash algorithm", 2014).
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    isnull,
    lit,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from gridtriage.llm.repeats import (
    with_copy_numbers_for_candidates,
    find_duplicate_key_hashes,
)
from gridtriage.sources.tables import quoted

# The multiplier of the linear congruential generator in the published algorithm.
JUMP_MULTIPLIER = 2862933555777941757

MAX_NEIGHBOURS = 100


def jump_hash(keys: np.ndarray, shard_count: int) -> np.ndarray:
    """Return the shard of each 64-bit key: its last pseudo-random jump that stays in range."""
    shards = np.zeros(len(keys), np.int32)
    active_indices = np.arange(len(keys))
    state = keys.view(np.uint64)
    while len(active_indices):
        state = state * np.uint64(JUMP_MULTIPLIER) + np.uint64(1)
        next_shards = (shards[active_indices] + 1) * (2.0**31 / ((state >> 33) + 1))
        in_range = next_shards < shard_count
        active_indices = active_indices[in_range]
        state = state[in_range]
        shards[active_indices] = next_shards[in_range]
    return shards


def shard_for_key(key: Column, shard_count: int) -> Column:
    """Return the zero-based shard for a key of any type. Null is treated like any other key."""
    if shard_count < 1:
        raise ValueError("There must be at least one shard")

    @arrow_udf("int")
    def jump_hash_udf(hashes: pa.Array) -> pa.Array:
        return pa.array(jump_hash(hashes.to_numpy(), shard_count))

    return jump_hash_udf(xxhash64(key))


def assign_shards(
    docs: DataFrame,
    shard_count: int,
    key: str = "doc_id",
    most_neighbours: int = MAX_NEIGHBOURS,
) -> DataFrame:
    """Return `docs` with the `shard` and `slot` columns added or replaced.

    Rows with the same `key`, including null, share a shard. Slots number a shard's rows from 0
    without gaps, in a pseudo-random order of their IDs that is independent of input partitioning.
    Up to `most_neighbours` rows with the same ID, or a null ID, get adjacent slots ordered by a
    hash of their text, which may be null or empty. Larger groups are spread across the shard, even
    if their rows are identical. Empty input returns an empty DataFrame.

    Each shard is split into contiguous ranges of its sort order, one per task, so neither the shard
    count nor a hot key or ID limits parallelism. Range sizes are computed from keys and IDs alone,
    and the full rows are shuffled once. Rows with hot IDs are materialized and numbered first.
    """
    shuffle_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shard = shard_for_key(col(key), shard_count)
    ranges_per_shard = ceil(shuffle_partitions / shard_count)
    data_columns = [
        quoted(c) for c in docs.columns if c.lower() not in ("shard", "slot")
    ]
    sharded_df = docs.select(
        struct(*data_columns).alias("document"),
        shard.alias("shard"),
        xxhash64("doc_id", "text").alias("tie_break"),
    )
    hot_id_hashes_df = find_duplicate_key_hashes(docs, ["doc_id"], most_neighbours)
    numbered_df = with_copy_numbers_for_candidates(
        sharded_df,
        ["shard", "tie_break"],
        xxhash64("document.doc_id"),
        hot_id_hashes_df,
    )
    sort_key = when(isnull("copy"), _lot("document.doc_id")).otherwise(
        _lot("tie_break", "copy")
    )
    range_id = col("shard") * ranges_per_shard + shiftright(
        col("lot") * ranges_per_shard, 32
    )
    with_ranges_df = numbered_df.withColumn("lot", sort_key).withColumn(
        "stretch", range_id.cast("int")
    )

    cumulative_window = Window.partitionBy("shard").orderBy("stretch")
    first_slot = (F.sum("count").over(cumulative_window) - col("count")).alias(
        "first_slot"
    )
    range_offsets_df = (
        with_ranges_df.groupBy("shard", "stretch").count().select("stretch", first_slot)
    )
    range_window = Window.partitionBy("shard", "stretch").orderBy("lot", "tie_break")
    return (
        with_ranges_df.repartitionById(shard_count * ranges_per_shard, "stretch")
        .join(broadcast(range_offsets_df), "stretch", "left")
        .withColumn("slot", col("first_slot") + row_number().over(range_window) - 1)
        .select("document.*", "shard", "slot")
    )


def write_shards(
    docs: DataFrame,
    shard_count: int,
    folder: str,
    key: str = "doc_id",
    most_neighbours: int = MAX_NEIGHBOURS,
) -> DataFrame:
    """Write the output of `assign_shards` to a new folder as shard=<n>/*.parquet and read it back.

    Each file holds consecutive slots, and the files of a shard sort by name in slot order.
    """
    sharded_df = assign_shards(docs, shard_count, key, most_neighbours)
    sharded_df.write.partitionBy("shard").parquet(folder)
    return docs.sparkSession.read.schema(sharded_df.schema).parquet(folder)


def find_rows_to_reshard(
    sharded_df: DataFrame, new_shard_count: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that must move when shards are added, with their new shard in grown_shard."""
    resharded_df = sharded_df.withColumn(
        "grown_shard", shard_for_key(col(key), new_shard_count)
    )
    return resharded_df.filter(col("grown_shard") != col("shard"))


def _lot(*columns: str) -> Column:
    """Return a 32-bit pseudo-random sort key that orders rows within a shard."""
    return shiftrightunsigned(xxhash64(lit("slot"), *columns), 32)
