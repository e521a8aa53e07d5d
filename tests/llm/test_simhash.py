"""Tests for SimHash fingerprints and pivot-based near-duplicate search against brute force."""

import re
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import xxhash64
from xxhash import xxh64

from gridtriage.llm import queries
from gridtriage.llm.pivots import Pivots, find_near_duplicate_edges, spanning_forest
from gridtriage.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_near_duplicates,
)
from gridtriage.session import small_frame
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    components,
    documents,
    make_edge_case_documents,
    write_sample_with_near_duplicates,
    write_tables,
)
from tests.support import row_multiset, evaluate_column


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, 1)) if words]
    hashes = [
        xxh64(" ".join(shingle).encode(), seed=42).intdigest() for shingle in shingles
    ]
    bit_counts = [
        column.count("1") for column in zip(*(f"{value:064b}" for value in hashes))
    ]
    return int("0" + "".join("01"[2 * count > len(hashes)] for count in bit_counts), 2)


def brute_force_near_duplicates(rows):
    simhashes = [(doc_id, reference_simhash(text)) for doc_id, text, *_ in rows]
    clusters = components(
        {bits for _, bits in simhashes}, lambda a, b: (a ^ b).bit_count() <= 2
    )
    for doc_id, bits in simhashes:
        ids = [
            other_id
            for other_id, other_bits in simhashes
            if other_bits in clusters[bits]
        ]
        yield doc_id, f"{bits:016x}", min(set(ids) - {None}, default=None), len(ids)


def generate_clustered_fingerprints(seed: int, count: int) -> list[int]:
    """Generate fingerprints by repeatedly flipping one to four bits of an earlier one."""
    rng = Random(seed)
    values = [0, 2**64 - 1, rng.getrandbits(64)]
    while len(values) < count:
        flips = rng.sample(range(64), rng.randint(1, 4))
        values.append(
            rng.choice(values[: rng.choice([3, count])]) ^ sum(1 << b for b in flips)
        )
    return np.array(sorted(set(values)), np.uint64).view(np.int64).tolist()


def test_job_matches_brute_force_on_sample(spark, tmp_path):
    input_dir = write_sample_with_near_duplicates(spark, tmp_path)
    expected = list(
        brute_force_near_duplicates(
            queries.read_table(spark, input_dir, "documents").collect()
        )
    )
    assert len({row[1] for row in expected}) > len({row[2] for row in expected})
    assert row_multiset(queries.near_copies(spark, input_dir)) == row_multiset(expected)


def test_job_matches_brute_force_on_edge_cases(spark, tmp_path):
    input_dir = write_tables(tmp_path, documents=make_edge_case_documents(spark))
    assert row_multiset(queries.near_copies(spark, input_dir)) == row_multiset(
        brute_force_near_duplicates(EDGE_CASE_DOCUMENTS)
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_keeps_one_row_per_cluster_when_min_id_is_duplicated_or_null(spark):
    rows = [
        (1, "a b"),
        (1, "A  b"),
        (2, "a b"),
        (None, "c"),
        (None, "C"),
        (None, "d"),
        (1, "e"),
    ]
    deduplicated = drop_near_duplicates(documents(spark, rows)).collect()
    assert row_multiset(
        (row.doc_id, row.text[0].lower()) for row in deduplicated
    ) == row_multiset([(1, "a"), (None, "c"), (None, "d"), (1, "e")])


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    assert evaluate_column(spark, xxhash64("t"), "t string", ["é b"]) == [
        fingerprint("é\tB".encode())
    ]


@pytest.mark.parametrize(
    "max_distance, most_per_cell", [(0, 99), (1, 99), (2, 999), (2, 24), (3, 60)]
)
def test_connected_components_match_brute_force(spark, max_distance, most_per_cell):
    nodes = generate_clustered_fingerprints(max_distance, 900)
    fingerprints_df = small_frame(
        spark, [(node,) for node in nodes], "fingerprint bigint"
    )
    edges = set(
        row_multiset(
            find_near_duplicate_edges(fingerprints_df, max_distance, most_per_cell)
        )
    )

    def is_within_distance(a: int, b: int) -> bool:
        return ((a ^ b) % 2**64).bit_count() <= max_distance

    actual = components(nodes, lambda a, b: (a, b) in edges or (b, a) in edges)
    assert actual == components(nodes, is_within_distance)


def test_random_fingerprints_rarely_share_a_cell_and_fail_the_pivot_filter():
    fingerprints = np.random.default_rng(1).integers(
        1 << 64, size=100_000, dtype=np.uint64
    )
    pivots = Pivots.draw(max_distance=2, seed=0)
    pivot_table = pivots.table(fingerprints)
    cells = pivots.cells(pivot_table, np.zeros(len(pivot_table), np.int64))
    assert len(np.unique(cells)) > 0.999 * cells.size
    assert np.abs(pivot_table[1:] - pivot_table[:-1]).max(axis=1).min() > 2


def test_spanning_forest_roots_shuffled_chain_at_min_node():
    chain = np.random.default_rng(0).permutation(1_000)
    nodes, roots = spanning_forest(chain[:-1], chain[1:])
    assert nodes.tolist() == list(range(1, 1_000)) and not roots.any()
