"""Tests for source mixing: token targets vs. exact fractions, block packing and scheduling."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle, groupby
from random import Random

import pytest

from gridtriage.llm import queries
from gridtriage.llm.mixing import mix_documents, plan_mixture
from gridtriage.session import small_frame
from gridtriage.sources.workspace import materialize_as_parquet
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    make_edge_case_documents,
    write_tables,
)
from tests.support import row_multiset, get_final_plan, get_sample_dir

WEIGHTS_SCHEMA = "source string, weight double"


def size(text: str | None) -> int:
    return len((text or "").encode().split())


def expected_allocations(sizes: dict, weights: dict, budget: Fraction) -> dict:
    shares = {
        source: budget * weight / sum(weights.values())
        for source, weight in weights.items()
    }
    capped = {
        source: 2 * sizes[source]
        for source in weights
        if shares[source] > 2 * sizes[source]
    }
    uncapped = {
        source: weight for source, weight in weights.items() if source not in capped
    }
    return (
        capped | expected_allocations(sizes, uncapped, budget - sum(capped.values()))
        if capped
        else shares
    )


def assert_meets_targets(mixed, input_rows):
    expected = [(doc_id, size(text), source) for doc_id, text, source in input_rows]
    assert row_multiset(
        (row.doc_id, row.size, row.source) for row in mixed
    ) == row_multiset(expected)
    sizes, sampled_tokens = Counter(), Counter()
    for row in mixed:
        sizes[row.source] += row.size
        sampled_tokens[row.source] += row.taken
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = expected_allocations(
        sizes,
        dict(zip(sorted_sources, cycle([5, 2, 1]))),
        Fraction(3, 2) * sizes.total(),
    )
    for row in mixed:
        assert row.source_size == sizes[row.source] and 0 <= row.taken <= 2 * row.size
        assert row.target == pytest.approx(float(targets[row.source]), rel=1e-12)
        assert abs(sampled_tokens[row.source] - row.target) <= 0.5
        assert (row.first_slot is None) == (row.taken == 0)


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    rng = Random(0)
    return [(n, "w " * rng.randint(0, 60), rng.choice("aaabcd")) for n in range(1_500)]


def test_job_meets_targets_on_sample_data(spark):
    sf_dir = get_sample_dir("sf0.01")
    docs = queries.read_table(spark, sf_dir, "documents").select(
        "doc_id", "text", "source"
    )
    assert_meets_targets(
        queries.source_mixture(spark, sf_dir).collect(), docs.collect()
    )


@pytest.mark.parametrize("wanted", ["true", "doc_id IN (3, 4, 5)", "false"])
def test_handles_edge_case_rows_empty_texts_and_empty_input(spark, tmp_path, wanted):
    docs = make_edge_case_documents(spark).filter(wanted)
    mixed = queries.source_mixture(
        spark, write_tables(tmp_path, documents=docs)
    ).collect()
    assert_meets_targets(mixed, [row[:3] for row in docs.collect()])
    assert len(mixed) in (len(EDGE_CASE_DOCUMENTS), 3, 0)


def test_blocks_are_fixed_size_and_every_schedule_prefix_matches_weights(spark, corpus):
    weights = small_frame(
        spark, [("a", 0.5), ("b", 0.3), ("c", 0.2), ("c", 0.1)], WEIGHTS_SCHEMA
    )

    def collect_spans(docs):
        spans = plan_mixture(docs, weights, block_tokens=16).spans.drop("row")
        return sorted(spans.collect(), key=lambda span: (span.slot, span.position))

    spans = collect_spans(documents(spark, corpus))
    assert collect_spans(documents(spark, corpus[::-1], partitions=7)) == spans

    block_counts = Counter()
    partial_blocks = Counter()
    consumed = defaultdict(int)
    for (_, source), block in groupby(spans, lambda span: (span.slot, span.source)):
        offset = 0
        for span in block:
            assert (span.position, span.token_start) == (
                offset,
                consumed[span.doc_id, span.epoch],
            )
            offset += span.token_count
            consumed[span.doc_id, span.epoch] += span.token_count
        partial_blocks[source] += offset != 16
        block_counts[source] += 1
        assert all(
            abs(block_counts[s] - w * block_counts.total()) < 5
            for s, w in zip("abc", (0.5, 0.3, 0.2))
        )
    assert len({span.slot for span in spans}) == block_counts.total() > 2_048
    assert set(block_counts) == set("abc") and max(partial_blocks.values()) <= 1
    assert (
        sum(num_tokens != size(corpus[n][1]) for (n, _), num_tokens in consumed.items())
        <= 3
    )
    first_epoch, second_epoch = (
        [n for n, e in consumed if e == k and corpus[n][2] == "b"] for k in (0, 1)
    )
    assert (
        second_epoch
        and first_epoch != sorted(first_epoch)
        and second_epoch != first_epoch[: len(second_epoch)]
    )


def test_duplicate_rows_are_spread_evenly_across_slots(spark):
    rows = [(0, "the same")] * 1_000 + [(n, f"text {n}") for n in range(1, 1_001)]
    weights = small_frame(spark, [("web", 1.0)], WEIGHTS_SCHEMA)
    mixed = plan_mixture(documents(spark, rows), weights, block_tokens=500).taken()
    counts_by_slot = row_multiset(mixed.filter("doc_id = 0").select("first_slot"))
    assert list(counts_by_slot.values()) == pytest.approx([125] * 8, abs=30)


def test_mix_documents_approximates_targets_without_truncating_documents(spark, corpus):
    weights = small_frame(
        spark, [("a", 1.0), ("b", 1.0), ("c", 9.0), ("d", None)], WEIGHTS_SCHEMA
    )
    mixed = row_multiset(
        mix_documents(documents(spark, corpus), weights, total_share=0.8)
    )
    assert set(mixed) <= set(corpus) and set(mixed.values()) == {1, 2}

    def count_tokens(rows, source: str) -> int:
        return sum(size(text) for _, text, row_source in rows if row_source == source)

    remaining_budget = 0.8 * sum(
        count_tokens(corpus, source) for source in "abcd"
    ) - 2 * count_tokens(corpus, "c")
    expected = [
        remaining_budget / 2,
        remaining_budget / 2,
        2 * count_tokens(corpus, "c"),
        0,
    ]
    assert [count_tokens(mixed.elements(), s) for s in "abcd"] == pytest.approx(
        expected, abs=31
    )


@pytest.mark.parametrize("most_broadcast_bytes", [0, 1_000])
def test_row_repeat_counts_match_mixture_plan(spark, corpus, most_broadcast_bytes):
    docs = documents(
        spark, [*corpus, *[(None, "a b c", "b")] * 700, (7, " ", "a"), (8, "x", None)]
    )
    weights = small_frame(
        spark, [("a", 2.0), ("b", 1.6), ("c", 9.0), (None, 1.0)], WEIGHTS_SCHEMA
    )
    planned = plan_mixture(docs, weights, seed=5).taken().filter("size > 0").collect()
    repeat_counts = [(row, int(row.taken / row.size + 0.5)) for row in planned]
    assert {count for row, count in repeat_counts if row.doc_id is None} == {1, 2}

    mixed = mix_documents(
        docs, weights, seed=5, most_broadcast_bytes=most_broadcast_bytes
    )
    expected = [
        (row.doc_id, row.size, row.source)
        for row, count in repeat_counts
        for _ in range(count)
    ]
    assert row_multiset(
        (n, size(text), source) for n, text, source in mixed.collect()
    ) == row_multiset(expected)


def test_mixing_does_not_shuffle_text_column(spark, corpus, as_if_large):
    docs = materialize_as_parquet(documents(spark, corpus), "test")
    plan = get_final_plan(
        mix_documents(
            docs, small_frame(spark, [("a", 1.0), ("b", 1.0)], WEIGHTS_SCHEMA)
        )
    )
    assert plan.count("Exchange") == plan.count("BroadcastExchange") == 1
