"""Find exact duplicates by merging sorted runs of digests up a forest of binomial trees.

Each input partition is a leaf that sorts its text signatures into runs. At each level, `fan_in`
adjacent subtrees exchange runs: each splits its run into `fan_in` digest ranges, and one node per
range merges the runs it receives. The number of ranges grows as the number of subtrees shrinks, so
each node handles at most about one leaf's worth of entries and there is no single root. Every
merge keeps one entry per distinct text, which prevents skew: even a text that makes up a third of
the corpus occupies only one entry per run.

A signature is the SHA-256 digest followed by two verification fields: the text length and an
independent 64-bit hash. At every level, entries are merged only if their full signatures match.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from hashlib import sha256
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bitwise_not,
    coalesce,
    col,
    concat_ws,
    lit,
    lower,
    nullif,
    spark_partition_id,
    substring,
    xxhash64,
)
from xxhash import xxh3_64_digest

from gridtriage.llm.bloom import BlockedBloomFilter
from gridtriage.llm.documents import apply_decisions
from gridtriage.llm.texts import pieces, is_run_start, text_or_empty
from gridtriage.operators.joins import salted_left_join
from gridtriage.sources.workspace import materialize_as_parquet

FAN_IN = 8

SIGNATURE_BYTES = 48
ENTRY = np.dtype(
    [("signature", f"S{SIGNATURE_BYTES}"), ("smallest", "<i8"), ("copies", "<i8")]
)
RUNS = "subtree bigint, digest_range bigint, run binary"
NO_IDENTIFIER = np.iinfo(np.int64).max

Normaliser = Callable[[pa.Array], pa.Array]


class DigestCollisionError(RuntimeError):
    """Raised when two different texts have the same digest, length and 64-bit hash."""


def find_exact_duplicates(
    docs: DataFrame,
    keep: Literal["smallest", "largest"] = "smallest",
    normalise: Normaliser = pc.ascii_lower,
    fan_in: int = FAN_IN,
    compare_texts: bool = True,
) -> DataFrame:
    """Return (doc_id, keep_id, group_size, kept, text_sha256) per row of `docs` (doc_id, text).

    Texts are duplicates if they are identical after `normalise` (ASCII lowercasing by default);
    null is treated as the empty string. `keep` selects the smallest or largest ID in each group.
    Identical rows all count towards group_size and get the same result. A row with a null ID is
    kept only if every ID in its group is null. Other columns are ignored, and empty input produces
    empty output.

    If `compare_texts` is true, duplicates are re-read and compared byte for byte. A hash collision
    then raises `DigestCollisionError` instead of reporting different texts as duplicates.
    """
    if keep not in ("smallest", "largest") or fan_in < 2:
        raise ValueError("keep must be 'smallest' or 'largest', and fan_in at least 2")

    def invert_if_largest(id_column: Column) -> Column:
        return bitwise_not(id_column) if keep == "largest" else id_column

    signatures = materialize_as_parquet(
        _compute_signatures(docs, normalise, with_text=False).withColumn(
            "leaf", spark_partition_id()
        ),
        "signatures",
    )
    sort_key = coalesce(invert_if_largest(col("doc_id")), lit(NO_IDENTIFIER))
    leaves = signatures.select("leaf", "signature", sort_key.alias("identifier"))
    duplicate_groups = materialize_as_parquet(_tree_merge(leaves, fan_in), "copies")

    keep_id = coalesce(
        invert_if_largest(nullif("smallest", lit(NO_IDENTIFIER))), "doc_id"
    )
    results = salted_left_join(
        [signatures.drop("leaf"), duplicate_groups], "signature"
    ).select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("copies", lit(1)).alias("group_size"),
        keep_id.eqNullSafe(col("doc_id")).alias("kept"),
        lower(F.hex(substring("signature", 1, sha256().digest_size))).alias(
            "text_sha256"
        ),
    )
    if compare_texts:
        results = materialize_as_parquet(results, "verdicts")
        _check_digest_collisions(docs, results.filter(col("group_size") > 1), normalise)
    return results


def drop_exact_duplicates(
    docs: DataFrame,
    keep: Literal["smallest", "largest"] = "smallest",
    normalise: Normaliser = pc.ascii_lower,
) -> DataFrame:
    """Deduplicate `docs` using `find_exact_duplicates`, preserving all columns.

    Exactly one row per group remains, even if rows are identical or the kept ID is shared or null.
    """

    @arrow_udf("string")
    def compute_digests(batch: pa.Array) -> pa.Array:
        texts = normalise(batch).cast(pa.binary())
        return pa.array(
            [sha256(text.as_py()).hexdigest() for text in texts], pa.string()
        )

    def build_key(digest: Column) -> Column:
        return concat_ws(":", "doc_id", digest).alias("document_key")

    duplicates = find_exact_duplicates(docs, keep, normalise).filter(
        col("group_size") > 1
    )
    decisions = duplicates.select(
        build_key(col("text_sha256")), col("kept").alias("stays")
    )
    return apply_decisions(docs, decisions, build_key(compute_digests(text_or_empty())))


def signature(text: bytes) -> bytes:
    """Return the SHA-256 digest followed by the length and XXH3 hash used to verify matches."""
    return sha256(text).digest() + len(text).to_bytes(8, "big") + xxh3_64_digest(text)


def merge_sorted_runs(runs: Sequence[np.ndarray]) -> np.ndarray:
    """Merge sorted runs, keeping the smallest identifier and total copy count per signature."""
    entries = np.concatenate(runs)
    # The stable sort is a merge sort that takes advantage of the presorted runs.
    entries = entries[np.argsort(entries["signature"], kind="stable")]
    group_starts = np.flatnonzero(is_run_start(entries["signature"]))
    merged = entries[group_starts]
    merged["smallest"] = np.minimum.reduceat(entries["smallest"], group_starts)
    merged["copies"] = np.add.reduceat(entries["copies"], group_starts)
    return merged


def _compute_signatures(
    docs: DataFrame, normalise: Normaliser, with_text: bool
) -> DataFrame:
    column_types = {"doc_id": "bigint", "signature": "binary"}
    if with_text:
        column_types["text"] = "binary"

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = normalise(batch["text"]).cast(pa.binary())
            signatures = [
                signature(t)
                for chunk in pieces(texts)
                for t in texts[chunk].to_pylist()
            ]
            arrays = [batch["doc_id"], pa.array(signatures, pa.binary()), texts]
            yield pa.record_batch(dict(zip(column_types, arrays)))

    return docs.select(
        col("doc_id").cast("bigint"), text_or_empty().alias("text")
    ).mapInArrow(hash_batches, ", ".join(map(" ".join, column_types.items())))


def _tree_merge(leaves: DataFrame, fan_in: int) -> DataFrame:
    """Return (signature, smallest, copies) for signatures that occur more than once."""
    leaf_count = (leaves.agg(F.max("leaf")).first()[0] or 0) + 1
    runs = leaves.mapInArrow(partial(_sort_leaves, fan_in=fan_in), RUNS)
    range_count = fan_in
    while range_count < leaf_count:
        range_count *= fan_in
        runs = _merge_level(runs, fan_in, range_count)
    return runs.groupBy("digest_range").applyInArrow(
        _extract_duplicate_entries, "signature binary, smallest bigint, copies bigint"
    )


def _sort_leaves(
    batches: Iterator[pa.RecordBatch], fan_in: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        entries = np.ones(len(batch), ENTRY)
        entries["signature"] = batch["signature"].to_pylist()
        entries["smallest"] = batch["identifier"].to_numpy()
        leaves = batch["leaf"].to_numpy()
        for leaf in np.unique(leaves).tolist():
            yield _split_run_by_digest_range(
                merge_sorted_runs([entries[leaves == leaf]]), leaf // fan_in, fan_in
            )


def _merge_level(runs: DataFrame, fan_in: int, next_range_count: int) -> DataFrame:
    def merge_and_split(received: pa.Table) -> pa.Table:
        parent = received["subtree"][0].as_py() // fan_in
        return pa.table(
            _split_run_by_digest_range(
                _merge_received_runs(received), parent, next_range_count
            )
        )

    return runs.groupBy("subtree", "digest_range").applyInArrow(merge_and_split, RUNS)


def _extract_duplicate_entries(received: pa.Table) -> pa.Table:
    entries = _merge_received_runs(received)
    duplicates = entries[entries["copies"] > 1]
    signatures = duplicates["signature"].view(f"V{SIGNATURE_BYTES}").tolist()
    columns = [
        pa.array(signatures, pa.binary()),
        duplicates["smallest"],
        duplicates["copies"],
    ]
    return pa.table(columns, list(ENTRY.names))


def _merge_received_runs(received: pa.Table) -> np.ndarray:
    return merge_sorted_runs(
        [np.frombuffer(run, ENTRY) for run in received["run"].to_pylist()]
    )


def _split_run_by_digest_range(
    run: np.ndarray, subtree: int, range_count: int
) -> pa.RecordBatch:
    """Split a run into `range_count` equal-width digest ranges, one row per non-empty range."""
    digest_prefixes = np.frombuffer(
        run["signature"].astype("S4").tobytes(), ">u4"
    ).astype(np.int64)
    range_ids = digest_prefixes * range_count >> 32
    range_starts = np.flatnonzero(is_run_start(range_ids))
    parts = [part.tobytes() for part in np.split(run, range_starts[1:])]
    return pa.record_batch(
        {
            "subtree": [subtree] * len(parts),
            "digest_range": range_ids[range_starts],
            "run": parts,
        }
    )


def _check_digest_collisions(
    docs: DataFrame, duplicates: DataFrame, normalise: Normaliser
) -> None:
    hashed_id = xxhash64(col("doc_id").cast("bigint"))
    is_candidate = BlockedBloomFilter.of(duplicates.select(hashed_id)).might_contain(
        hashed_id
    )
    texts = (
        _compute_signatures(docs.filter(is_candidate), normalise, with_text=True)
        .drop("doc_id")
        .distinct()
    )
    if collision := texts.groupBy("signature").count().filter("count > 1").first():
        raise DigestCollisionError(
            f"Different texts have the signature {collision.signature.hex()}"
        )
