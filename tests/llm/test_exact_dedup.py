"""Tests for exact deduplication, comparing the tree merge with a reference group-by."""

from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from gridtriage.llm import exact_dedup, queries, sql
from gridtriage.llm.exact_dedup import (
    ENTRY,
    DigestCollisionError,
    drop_exact_duplicates,
    find_exact_duplicates,
    merge_sorted_runs,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_matches_sql,
    documents,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.support import row_multiset, get_sample_dir


def expected_exact_duplicates(rows, pick):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[(text or "").encode().lower()].append(doc_id)
    for text, ids in groups.items():
        canonical_id = pick((n for n in ids if n is not None), default=None)
        yield from (
            (n, canonical_id, len(ids), n == canonical_id, sha256(text).hexdigest())
            for n in ids
        )


def test_job_matches_reference_sql(spark):
    sf_dir = get_sample_dir("sf0.01")
    assert_matches_sql(
        queries.exact_copies(spark, sf_dir), sql.EXACT_COPIES, sf_dir, "documents"
    )


@pytest.mark.parametrize("keep, pick", [("smallest", min), ("largest", max)])
def test_handles_edge_case_rows(spark, keep, pick):
    result = find_exact_duplicates(make_edge_case_documents(spark), keep)
    assert row_multiset(result) == row_multiset(
        expected_exact_duplicates(EDGE_CASE_DOCUMENTS, pick)
    )


@pytest.mark.parametrize("keep, pick", [("smallest", min), ("largest", max)])
def test_dedup_keeps_one_unmodified_row_per_text(spark, keep, pick):
    rows = [*EDGE_CASE_DOCUMENTS, (20, "Same id", "web"), (20, "SAME ID", "web")]
    docs = with_conflicting_columns(documents(spark, rows))
    deduped_df = drop_exact_duplicates(docs, keep)
    deduped_rows = deduped_df.collect()
    assert deduped_df.dtypes == docs.dtypes and set(row_multiset(deduped_rows)) <= set(
        row_multiset(docs)
    )
    expected = {
        (n, n, 1, True, digest)
        for _, n, *_, digest in expected_exact_duplicates(rows, pick)
    }
    assert row_multiset(expected_exact_duplicates(deduped_rows, pick)) == row_multiset(
        expected
    )


def test_empty_input(spark):
    assert drop_exact_duplicates(documents(spark, [])).collect() == []
    assert find_exact_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize("fan_in", [2, 3])
def test_multilevel_merge_finds_duplicates_with_ascii_only_case_folding(spark, fan_in):
    texts = ["HOT" if n % 3 == 0 else f"Text {n % 700}" for n in range(3_000)] + [
        "É",
        "é",
        "hot",
    ]
    rows = list(enumerate(texts))
    result = find_exact_duplicates(documents(spark, rows, partitions=11), fan_in=fan_in)
    assert row_multiset(result) == row_multiset(expected_exact_duplicates(rows, min))


def test_equal_digests_with_different_secondary_hashes_are_not_merged():
    sig_a = b"d" * 32 + b"1" * 16
    sig_b = b"d" * 32 + b"2" * 16
    runs = [
        np.array([(sig_a, 7, 2), (sig_b, 1, 1)], ENTRY),
        np.array([(sig_a, 4, 1)], ENTRY),
    ]
    assert merge_sorted_runs(runs).tolist() == [(sig_a, 4, 3), (sig_b, 1, 1)]


def test_full_signature_collision_raises(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "signature", lambda text: bytes(48))
    with pytest.raises(DigestCollisionError):
        find_exact_duplicates(documents(spark, [(1, "one"), (2, "other")]))
