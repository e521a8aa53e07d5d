"""Find 64-bit fingerprints within a small Hamming distance, using pivot-based filtering.

A fingerprint's row in the pivot table holds its Hamming distance to every pivot. By the triangle
inequality, two fingerprints within r bits differ by at most r in every column, so a pair whose
maximum difference is larger is pruned. The remaining candidates are verified by exact distance.

The table also provides the blocking keys. Besides the random global pivots there is a base pivot
and r + 2 pivot families, each of which differs from the base only within its own disjoint bit mask.
Two fingerprints within r bits agree on the masked bits of at least two families, so their distances
to those families' pivots, minus the distance to the base, are equal. These offsets are hashed into
one cell ID per pair of families, and only rows in the same cell are compared. Oversized cells are
recursively split with new pivots until all are within the size limit, which loses no edges.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, lit

from gridtriage.llm.texts import mix_hashes
from gridtriage.operators.joins import salted_left_join
from gridtriage.operators.reshape import union_by_name
from gridtriage.sources.workspace import materialize_as_parquet

GLOBAL_PIVOT_COUNT = 15
PIVOTS_PER_FAMILY = 12
MAX_CELL_SIZE = 1024
ROWS_PER_SWEEP = 1 << 15


@dataclass(frozen=True)
class Pivots:
    """Pivot fingerprints, ordered as the base pivot, each pivot family, then the global pivots."""

    fingerprints: np.ndarray
    family_count: int

    @classmethod
    def draw(cls, max_distance: int, seed: int) -> "Pivots":
        rng = np.random.default_rng(seed)
        random_uint64 = partial(rng.integers, 1 << 64, dtype=np.uint64)
        bits = np.uint64(1) << rng.permutation(64).astype(np.uint64)
        masks = [
            np.bitwise_or.reduce(group)
            for group in np.array_split(bits, max_distance + 2)
        ]
        base = random_uint64(size=1)
        families = [
            base ^ (random_uint64(size=PIVOTS_PER_FAMILY) & mask) for mask in masks
        ]
        return cls(
            np.concatenate([base, *families, random_uint64(size=GLOBAL_PIVOT_COUNT)]),
            len(masks),
        )

    def table(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the Hamming distance matrix: one row per fingerprint, one column per pivot."""
        differing_bits = fingerprints.view(np.uint64)[:, None] ^ self.fingerprints
        return np.bitwise_count(differing_bits).view(np.int8)

    def cells(self, distances: np.ndarray, parent_cells: np.ndarray) -> np.ndarray:
        """Return each row's child cell IDs within its parent cell, one per pair of families."""
        offsets = (distances[:, 1:] - distances[:, :1]).view(np.uint8).T
        family_hashes = []
        for family in range(self.family_count):
            family_hash = mix_hashes(
                parent_cells.view(np.uint64) + np.uint64(family + 1)
            )
            for offset in offsets[family * PIVOTS_PER_FAMILY :][:PIVOTS_PER_FAMILY]:
                family_hash = mix_hashes(family_hash + offset)
            family_hashes.append(family_hash)
        return np.column_stack([a ^ b for a, b in combinations(family_hashes, 2)]).view(
            np.int64
        )


def find_near_duplicate_edges(
    fingerprints_df: DataFrame, max_distance: int, max_cell_size: int = MAX_CELL_SIZE
) -> DataFrame:
    """Return edges (a, b) with the same connected components as all pairs within `max_distance`.

    `fingerprints_df` must have a unique, non-null fingerprint column. Each task reduces its
    verified pairs to a spanning forest, so there are at most as many edges as cell assignments.
    `max_cell_size` bounds the work per row and does not affect connectivity.
    """
    if not 0 <= max_distance <= 8:
        raise ValueError("max_distance must be from 0 to 8")
    pending_df = fingerprints_df.select(
        "fingerprint", lit(0).cast("bigint").alias("cell")
    )
    small_cell_dfs = []
    for depth in count():
        assigned_df = materialize_as_parquet(
            _assign_cells(pending_df, Pivots.draw(max_distance, depth)), "cells"
        )
        cell_sizes_df = materialize_as_parquet(
            assigned_df.groupBy("cell").count().filter("count > 1"), "cell_sizes"
        )
        with_sizes_df = salted_left_join([assigned_df, cell_sizes_df], "cell")
        small_cell_dfs.append(with_sizes_df.filter(col("count") <= max_cell_size))
        if cell_sizes_df.filter(col("count") > max_cell_size).isEmpty():
            break
        pending_df = with_sizes_df.filter(col("count") > max_cell_size)

    # A pivot table row is eight times the size of its fingerprint, so recompute it after the shuffle.
    pivots = Pivots.draw(max_distance, seed=0)

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for members, cell_ids in _iter_cell_batches(batch["members"]):
                pairs = find_close_pairs(
                    members, cell_ids, pivots.table(members), max_distance
                )
                yield pa.record_batch(list(spanning_forest(*pairs)), ["a", "b"])

    cells_df = (
        union_by_name(small_cell_dfs)
        .groupBy("cell")
        .agg(collect_list("fingerprint").alias("members"))
    )
    return cells_df.mapInArrow(find_edges, "a bigint, b bigint")


def find_close_pairs(
    fingerprints: np.ndarray,
    cell_ids: np.ndarray,
    distances: np.ndarray,
    max_distance: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fingerprint pairs that share a cell and are within `max_distance` bits.

    Rows are sorted by cell and distance to the first pivot. Each row is compared with the following
    rows of its cell until the difference in that distance exceeds `max_distance`.
    """
    order = np.lexsort((distances[:, 0], cell_ids))
    fingerprints = fingerprints[order]
    cell_ids = cell_ids[order]
    distances = distances[order]
    pairs = [np.empty((2, 0), np.int64)]
    left = np.arange(len(order))
    for offset in count(1):
        left = left[left + offset < len(order)]
        in_range = distances[left + offset, 0] - distances[left, 0] <= max_distance
        left = left[in_range & (cell_ids[left] == cell_ids[left + offset])]
        if not len(left):
            return tuple(np.hstack(pairs))
        candidates = left[
            np.abs(distances[left] - distances[left + offset]).max(axis=1)
            <= max_distance
        ]
        pair = fingerprints[np.stack([candidates, candidates + offset])]
        pairs.append(
            pair[
                :, np.bitwise_count((pair[0] ^ pair[1]).view(np.uint64)) <= max_distance
            ]
        )


def spanning_forest(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an edge from each non-root node to its root, the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    root = np.arange(len(nodes))
    edges = endpoints.reshape(2, -1)
    while edges.size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        edges = root[edges]
        edges = edges[:, edges[0] != edges[1]]
    non_roots = np.flatnonzero(root != np.arange(len(nodes)))
    return nodes[non_roots], nodes[root[non_roots]]


def _assign_cells(df: DataFrame, pivots: Pivots) -> DataFrame:
    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = batch["fingerprint"].to_numpy()
            cell_ids = pivots.cells(
                pivots.table(fingerprints), batch["cell"].to_numpy()
            )
            yield pa.record_batch(
                {
                    "fingerprint": fingerprints.repeat(cell_ids.shape[1]),
                    "cell": cell_ids.ravel(),
                }
            )

    return df.select("fingerprint", "cell").mapInArrow(
        assign_batches, "fingerprint bigint, cell bigint"
    )


def _iter_cell_batches(cells: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (members, cell indices) in batches of about `ROWS_PER_SWEEP`, never splitting a cell."""
    sizes = pc.list_value_length(cells).to_numpy()
    start_offsets = np.cumsum(sizes) - sizes
    split_points = start_offsets[1:][np.diff(start_offsets // ROWS_PER_SWEEP) > 0]
    members = cells.flatten().to_numpy()
    cell_indices = np.repeat(np.arange(len(cells)), sizes)
    return zip(np.split(members, split_points), np.split(cell_indices, split_points))
