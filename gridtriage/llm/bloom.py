"""A blocked Bloom filter over 64-bit hashes, and a join that uses it to avoid shuffling most rows.

A key sets one bit in each word of one 64-byte block, so a probe touches a single cache line
(Putze, Sanders and Singler, "Cache-, hash- and space-efficient Bloom filters", 2007).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, bit_or, xxhash64

from gridtriage.llm.texts import to_list_array, mix_hashes
from gridtriage.operators.joins import salted_left_join
from gridtriage.sources.workspace import materialize_as_parquet

WORDS_PER_BLOCK = 8
BLOCK_BYTES = 8 * WORDS_PER_BLOCK
BYTES_PER_KEY = 2
MAX_FILTER_BYTES = 64 << 20


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A broadcast Bloom filter with no false negatives and a false positive rate of about 0.1%."""

    blocks: Broadcast

    @classmethod
    def of(
        cls, hashes_df: DataFrame, most_bytes: int = MAX_FILTER_BYTES
    ) -> "BlockedBloomFilter":
        """Build a filter from a single-column DataFrame of non-null 64-bit hashes.

        `most_bytes` caps the filter size that is collected and broadcast. Too many keys for that
        size raise the false positive rate, which slows the exact join but does not affect results.
        """
        size_bytes = min(hashes_df.count() * BYTES_PER_KEY, most_bytes)
        block_count = max(ceil(size_bytes / BLOCK_BYTES), 1)
        word_cols = [f"word_{word}" for word in range(WORDS_PER_BLOCK)]

        def compute_bit_masks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                block_indices, patterns = _block_and_pattern(
                    batch[0].to_numpy(), block_count
                )
                masks = [
                    _bit_mask(patterns, word).view(np.int64)
                    for word in range(WORDS_PER_BLOCK)
                ]
                yield pa.record_batch([block_indices, *masks], ["block", *word_cols])

        populated_blocks = (
            hashes_df.mapInArrow(
                compute_bit_masks,
                ", ".join(f"{c} bigint" for c in ["block", *word_cols]),
            )
            .groupBy("block")
            .agg(*[bit_or(c).alias(c) for c in word_cols])
            .toArrow()
        )
        blocks = np.zeros((block_count, WORDS_PER_BLOCK), np.int64)
        blocks[populated_blocks["block"].to_numpy()] = np.column_stack(
            [populated_blocks[c] for c in word_cols]
        )
        return cls(
            hashes_df.sparkSession.sparkContext.broadcast(blocks.view(np.uint64))
        )

    def false_hit_rate(self) -> float:
        """Return the expected false positive rate."""
        return float(
            (np.bitwise_count(self.blocks.value) / np.float32(64)).prod(axis=1).mean()
        )

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the sorted indices of hashes that may be in the filter. For use inside a task."""
        blocks = self.blocks.value
        block_indices, patterns = _block_and_pattern(hashes, len(blocks))
        candidates = np.flatnonzero(
            blocks[block_indices, 0] & _bit_mask(patterns, 0) != 0
        )
        for word in range(1, WORDS_PER_BLOCK):
            candidates = candidates[
                blocks[block_indices[candidates], word]
                & _bit_mask(patterns[candidates], word)
                != 0
            ]
        return candidates

    def might_contain(self, hash_col: Column) -> Column:
        """Return a boolean column indicating whether the hash may be in the filter."""

        @arrow_udf("boolean")
        def probe(hashes: pa.Array) -> pa.Array:
            return self._flags(hashes)

        return probe(hash_col)

    def might_contain_each(self, hash_array_col: Column) -> Column:
        """Apply `might_contain` to each element of an array of hashes."""

        @arrow_udf("array<boolean>")
        def probe_each(hash_lists: pa.Array) -> pa.Array:
            row_indices = np.repeat(
                np.arange(len(hash_lists)), pc.list_value_length(hash_lists)
            )
            return to_list_array(
                self._flags(hash_lists.flatten()), row_indices, len(hash_lists)
            )

        return probe_each(hash_array_col)

    def _flags(self, hashes: pa.Array) -> pa.Array:
        flags = np.zeros(len(hashes), bool)
        flags[self.passing(hashes.to_numpy())] = True
        return pa.array(flags)


def bloom_split_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    most_bytes: int = MAX_FILTER_BYTES,
) -> tuple[DataFrame, DataFrame]:
    """Left-join wide rows to a materialized lookup table that matches few of them.

    Returns two DataFrames. The first holds rows that definitely have no match; they are never
    shuffled. The second holds all other rows with the columns of `lookup_df`, which are null for
    false positives. If the lookup table is so large that most rows would pass the Bloom filter
    anyway, all rows go to the second DataFrame.
    """
    bloom_filter = BlockedBloomFilter.of(
        lookup_df.select(xxhash64(join_key)), most_bytes
    )
    if bloom_filter.false_hit_rate() > 0.5:
        return df.limit(0), salted_left_join([df, lookup_df], join_key)
    might_match = bloom_filter.might_contain(xxhash64(join_key))
    candidates_df = materialize_as_parquet(df.filter(might_match), "possible_hits")
    return df.filter(~might_match), salted_left_join(
        [candidates_df, lookup_df], join_key
    )


def _block_and_pattern(
    hashes: np.ndarray, block_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each hash's block index and a 64-bit pattern that selects one bit per block word."""
    unsigned_hashes = hashes.view(np.uint64)
    block_indices = (unsigned_hashes >> 32) * np.uint64(block_count) >> 32
    return block_indices.view(np.int64), mix_hashes(unsigned_hashes)


def _bit_mask(patterns: np.ndarray, word: int) -> np.ndarray:
    return np.uint64(1) << (patterns >> (6 * word) & 63)
