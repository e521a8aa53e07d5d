"""Tests for duplicate key detection and skew-resistant row numbering within each key."""

from collections import Counter

import pytest

from gridtriage.llm.repeats import find_duplicate_key_hashes, with_copy_numbers
from gridtriage.session import small_frame
from tests.support import row_multiset, largest_task_share


def test_finds_keys_above_count_threshold_including_null(spark):
    df = small_frame(spark, [(key,) for key in [1, 2, 2, None, None, None]], "key int")
    assert [
        find_duplicate_key_hashes(df, ["key"], limit).count() for limit in (1, 2, 3)
    ] == [2, 1, 0]


@pytest.mark.parametrize("keys", [[], [1, 2, 3], [1, 2, 2, 3] + [4, 5, 4] * 20])
def test_duplicates_are_numbered_from_zero_across_partitions(spark, keys):
    df = small_frame(spark, [(key,) for key in keys], "key int").repartition(3)
    numbered = with_copy_numbers(df, ["key"]).collect()
    expected = [
        (key, copy) for key, count in Counter(keys).items() for copy in range(count)
    ]
    assert row_multiset((row.key, row.copy) for row in numbered) == row_multiset(
        expected
    )
    assert len({row.row for row in numbered}) == len(keys)


def test_hot_key_numbering_is_distributed_across_tasks(spark, as_if_large):
    df = spark.range(0, 32_000, numPartitions=32).selectExpr("0 AS key")
    assert largest_task_share(with_copy_numbers(df, ["key"]).filter("copy >= 0")) < 0.2
