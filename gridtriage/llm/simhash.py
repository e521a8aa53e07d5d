"""Detect near-duplicates with SimHash (Charikar, "Similarity estimation techniques", 2002).

Fingerprints are deduplicated before the similarity search, so a text may have any number of exact
duplicates. `gridtriage.llm.pivots` finds the fingerprints within a small Hamming distance.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, isnull, lit, struct
from xxhash import xxh64_intdigest

from gridtriage.llm.documents import apply_decisions, document_key
from gridtriage.llm.pivots import find_near_duplicate_edges
from gridtriage.llm.texts import utf8_bytes
from gridtriage.operators.graphs import connected_components
from gridtriage.operators.joins import salted_left_join
from gridtriage.sources.workspace import materialize_as_parquet

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
# Matches the seed of Spark's xxhash64, so shingle hashes can be reproduced in SQL.
HASH_SEED = 42


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed 64-bit SimHash, with each bit set if over half of the shingle hashes set it.

    Text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than `shingle_words`
    words forms a single shingle, and a text with no words returns 0.
    """
    words = text.lower().split()
    shifted_words = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the `fingerprint` of each full text, or 0 for null."""

    @arrow_udf("bigint")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return fingerprint_udf(utf8_bytes(text))


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Assign each row of `docs` to a connected component of near-duplicates.

    Returns doc_id, document_key, fingerprint, component_id, component_size and kept.

    Fingerprints are connected if they differ in at most `max_distance` bits. component_id is the
    smallest doc_id in the component, and is null only if all its IDs are null. That document is
    kept; if several texts share its ID, `document_key` breaks the tie. Null, empty and blank texts
    have fingerprint 0 and are matched like any other. Duplicate rows all count towards
    component_size and get the same kept value. Other columns are ignored, and empty input returns
    an empty DataFrame.
    """
    fingerprint_col = simhash(col("text"), shingle_words).alias("fingerprint")
    fingerprints_df = materialize_as_parquet(
        docs.select("doc_id", document_key(), fingerprint_col), "fingerprints"
    )
    components_df = materialize_as_parquet(
        _find_duplicate_components(fingerprints_df, max_distance), "components"
    )
    return salted_left_join([fingerprints_df, components_df], "fingerprint").select(
        *fingerprints_df.columns,
        coalesce("first.doc_id", "doc_id").alias("component_id"),
        coalesce("size", lit(1)).alias("component_size"),
        (coalesce("first.document_key", "document_key") == col("document_key")).alias(
            "kept"
        ),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the kept document of each `find_near_duplicates` component, with all its columns.

    Exactly one row per component remains, even if rows are duplicated or the smallest ID is shared
    or null.
    """
    duplicates_df = find_near_duplicates(docs, shingle_words, max_distance).filter(
        "component_size > 1"
    )
    return apply_decisions(
        docs, duplicates_df.select("document_key", col("kept").alias("stays"))
    )


def _find_duplicate_components(
    fingerprints_df: DataFrame, max_distance: int
) -> DataFrame:
    """Map each fingerprint in a multi-row component to that component's `first` document and `size`."""
    sort_key = struct(isnull("doc_id").alias("lacks_id"), "doc_id", "document_key")
    aggregations = F.min("first").alias("first"), F.sum("size").alias("size")
    singletons_df = fingerprints_df.select(
        "fingerprint", sort_key.alias("first"), lit(1).alias("size")
    )
    distinct_df = materialize_as_parquet(
        singletons_df.groupBy("fingerprint").agg(*aggregations), "distinct_fingerprints"
    )

    roots_df = connected_components(
        find_near_duplicate_edges(distinct_df, max_distance)
    ).toDF("fingerprint", "root")
    members_df = materialize_as_parquet(
        distinct_df.join(roots_df, "fingerprint", "left")
        .filter(col("root").isNotNull() | (col("size") > 1))
        .withColumn("root", coalesce("root", "fingerprint")),
        "members",
    )
    component_stats_df = members_df.groupBy("root").agg(*aggregations).hint("rebalance")
    return salted_left_join(
        [members_df.select("fingerprint", "root"), component_stats_df], "root"
    )
