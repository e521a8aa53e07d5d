"""Detect benchmark items in a corpus, even if their sentences are reordered or interleaved.

Tokens are lowercased alphanumeric runs, and a seed is the hash of an n-gram of `min_match` tokens.
A single corpus scan reduces each document to an excerpt: the tokens covered by seeds that pass a
Bloom filter of the benchmark's seeds. No tile can fall outside this excerpt. A join on seeds finds
candidate document-item pairs with enough seeds in common, and greedy string tiling then measures
how much of the item the document covers. Raw text is never shuffled, and the benchmark can be of
any size.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    isnotnull,
    lit,
    monotonically_increasing_id,
    row_number,
    size,
    struct,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridtriage.llm.bloom import BlockedBloomFilter
from gridtriage.llm.documents import apply_decisions, document_key
from gridtriage.llm.texts import (
    Characters,
    SpanHasher,
    to_list_array,
    chunk_batches,
    find_true_runs,
    text_or_empty,
)
from gridtriage.llm.tiling import IndexedText
from gridtriage.operators.joins import lookup_join, salted_left_join
from gridtriage.sources.workspace import materialize_as_parquet

MIN_MATCH = 4
THRESHOLD = 0.5

# Seeds above this benchmark frequency (e.g. from a question template) are considered common.
COMMON_SEED_COUNT = 8
# Approximate number of tokens per batch of candidate items compared against a document.
TOKENS_PER_PORTION = 1 << 16

LEAKS = (
    "row bigint, doc_id bigint, item_id bigint, coverage double, "
    "tiles array<struct<start: bigint, end: bigint, item_token: bigint, tokens: bigint>>"
)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return (doc_id, item_id, coverage, tiles) for pairs with coverage of at least `threshold`.

    `benchmark` requires item_id and text. coverage is the fraction of the item's tokens that fall
    in tiles of at least `min_match` tokens. Each tile holds its character offsets in the document
    (zero-based, end exclusive), the index of its first token in the item and its token count.
    """
    return _find_excerpts_and_leaks(docs, benchmark, min_match, threshold)[1].drop(
        "row"
    )


def compute_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return doc_id, document_key, contaminated, leaked_items and the top leak per row of `docs`.

    item_id, coverage and tiles describe the `find_leaks` match with the highest coverage and are
    null for clean documents. Ties are broken by smallest item_id, nulls first. Texts and items with
    fewer than `min_match` tokens, including null and empty ones, never match. An empty benchmark
    leaves every document clean. Duplicate items count once. Each row of `docs` is evaluated on its
    own text, even if its ID is null or duplicated. Other columns are ignored, and empty input
    produces empty output.
    """
    excerpts, leaks = _find_excerpts_and_leaks(docs, benchmark, min_match, threshold)
    top_leak = F.min(struct(-col("coverage"), "item_id", "coverage", "tiles")).alias(
        "worst"
    )
    leak_stats = leaks.groupBy("row").agg(count("*").alias("leaked_items"), top_leak)
    return excerpts.join(leak_stats, "row", "left").select(
        "doc_id",
        "document_key",
        isnotnull("leaked_items").alias("contaminated"),
        zeroifnull("leaked_items").alias("leaked_items"),
        "worst.item_id",
        "worst.coverage",
        "worst.tiles",
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    min_match: int = MIN_MATCH,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Drop the rows of `docs` flagged by `compute_contamination`, preserving all columns."""
    contaminated = compute_contamination(docs, benchmark, min_match, threshold).where(
        "contaminated"
    )
    return apply_decisions(
        docs, contaminated.select("document_key", lit(False).alias("stays"))
    )


@dataclass(frozen=True)
class _Tokens:
    """Tokens and seeds for a batch of texts. Seeds never cross a text boundary."""

    hashes: np.ndarray
    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    seeds: np.ndarray
    seed_starts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, min_match: int) -> "_Tokens":
        characters = Characters.of(texts, after=" ")
        folded_chars = characters.folded()
        starts, ends = find_true_runs(folded_chars != 0)
        hashes = SpanHasher(folded_chars).hashes(starts, ends)
        text_indices = characters.text_at(starts)
        end_text_indices = text_indices[min_match - 1 :]
        seed_starts = np.flatnonzero(
            end_text_indices == text_indices[: len(end_text_indices)]
        )
        seeds = (
            SpanHasher(hashes)
            .hashes(seed_starts, seed_starts + min_match)
            .view(np.int64)
        )
        offsets = characters.bounds[text_indices]
        return cls(
            hashes.view(np.int64),
            text_indices,
            starts - offsets,
            ends - offsets,
            seeds,
            seed_starts,
        )


def _find_excerpts_and_leaks(
    docs: DataFrame, benchmark: DataFrame, min_match: int, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Return the per-document excerpts and the leaks, which can be joined on `row`."""
    if min_match < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "min_match must be positive, and threshold above 0 and at most 1"
        )
    items = _with_row_id(_tokenise_items(benchmark, min_match), "item")
    seed_filter = BlockedBloomFilter.of(items.select(explode("seeds")))
    excerpts = _with_row_id(_extract_excerpts(docs, seed_filter, min_match), "row")

    document_seeds = excerpts.select(
        "row", explode(array_distinct("seeds")).alias("seed")
    )
    item_seeds = materialize_as_parquet(
        _build_item_seeds(items, min_match, threshold), "item_seeds"
    )
    candidates = materialize_as_parquet(
        salted_left_join([document_seeds, item_seeds], "seed")
        .groupBy("row", "item", "needed")
        .count()
        .where(col("count") >= col("needed"))
        .select("row", "item"),
        "candidates",
    )
    candidate_batches = _batch_candidate_items(candidates, items).join(
        excerpts.where(size("seeds") > 0).drop("seeds", "document_key"), "row"
    )
    return excerpts, _tile_candidates(candidate_batches, min_match).where(
        col("coverage") >= threshold
    )


def _with_row_id(rows: DataFrame, name: str) -> DataFrame:
    """Add a unique surrogate key in column `name` and materialize the result."""
    return materialize_as_parquet(
        rows.withColumn(name, monotonically_increasing_id()), name
    )


def _tokenise_items(benchmark: DataFrame, min_match: int) -> DataFrame:
    def tokenise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches):
            tokens = _Tokens.of(batch["text"], min_match)
            yield pa.record_batch(
                {
                    "item_id": batch["item_id"],
                    "tokens": to_list_array(tokens.hashes, tokens.texts, len(batch)),
                    "seeds": to_list_array(
                        tokens.seeds, tokens.texts[tokens.seed_starts], len(batch)
                    ),
                }
            )

    return (
        benchmark.select(col("item_id").cast("bigint"), text_or_empty().alias("text"))
        .mapInArrow(
            tokenise_batches,
            "item_id bigint, tokens array<bigint>, seeds array<bigint>",
        )
        .distinct()
    )


def _build_item_seeds(items: DataFrame, min_match: int, threshold: float) -> DataFrame:
    """Return (item, seed, needed); reaching the threshold requires `needed` matching seeds.

    A seed covers at most `min_match` tokens. An item that requires n matches can exclude up to
    n - 1 common seeds from the join, lowering its required count by the number excluded. This
    prevents a join blowup on phrases shared by thousands of items and documents, without
    introducing false negatives.
    """
    # The epsilon keeps floating-point error from rounding a product such as 0.28 * 25 up past 7.
    min_shared_seeds = ceil(threshold * size("tokens") / min_match - 1e-9).alias(
        "needed"
    )
    seeds = items.select("item", min_shared_seeds, explode("seeds").alias("seed"))
    item_window = Window.partitionBy("item")
    rank = row_number().over(item_window.orderBy(desc("count"), "seed"))
    return (
        lookup_join(seeds, seeds.groupBy("seed").count(), "seed")
        .withColumn(
            "left_out", (col("count") > COMMON_SEED_COUNT) & (rank < col("needed"))
        )
        .withColumn("needed", col("needed") - count_if("left_out").over(item_window))
        .where(~col("left_out"))
        .select("item", "seed", "needed")
    )


def _extract_excerpts(
    docs: DataFrame, seed_filter: BlockedBloomFilter, min_match: int
) -> DataFrame:
    """Return each document's Bloom filter hits and the tokens they cover; null marks a gap."""

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches):
            tokens = _Tokens.of(batch["text"], min_match)
            hits = seed_filter.passing(tokens.seeds)
            hit_starts = tokens.seed_starts[hits]
            is_covered = np.zeros(len(tokens.hashes), bool)
            is_covered[hit_starts[:, None] + np.arange(min_match)] = True
            indices = np.flatnonzero(is_covered | np.roll(is_covered, 1))
            token_columns = {
                "tokens": pa.array(tokens.hashes[indices], mask=~is_covered[indices]),
                "starts": tokens.starts[indices],
                "ends": tokens.ends[indices],
            }
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "document_key": batch["document_key"],
                    "seeds": to_list_array(
                        tokens.seeds[hits], tokens.texts[hit_starts], len(batch)
                    ),
                    **{
                        k: to_list_array(v, tokens.texts[indices], len(batch))
                        for k, v in token_columns.items()
                    },
                }
            )

    array_fields_ddl = ", ".join(
        f"{name} array<bigint>" for name in ("seeds", "tokens", "starts", "ends")
    )
    return docs.select(
        col("doc_id").cast("bigint"), document_key(), text_or_empty().alias("text")
    ).mapInArrow(
        extract_batches, f"doc_id bigint, document_key string, {array_fields_ddl}"
    )


def _batch_candidate_items(candidates: DataFrame, items: DataFrame) -> DataFrame:
    """Batch candidates as (row, items) to avoid copying a document once per matching item."""
    cumulative_tokens = F.sum(size("tokens")).over(
        Window.partitionBy("row").orderBy("item")
    )
    return (
        salted_left_join([candidates, items.drop("seeds")], "item")
        .withColumn("portion", floor(cumulative_tokens / TOKENS_PER_PORTION))
        .groupBy("row", "portion")
        .agg(collect_list(struct("item_id", "tokens")).alias("items"))
        .drop("portion")
    )


def _tile_candidates(candidates: DataFrame, min_match: int) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(LEAKS))

    def compute_coverage(candidate: pa.StructScalar) -> Iterator[dict]:
        document_ids = {name: candidate[name].as_py() for name in ("row", "doc_id")}
        starts, ends = (
            candidate[name].values.to_numpy() for name in ("starts", "ends")
        )
        # Fill gaps with 0, the hash of an empty token, which never occurs in an item.
        excerpt = IndexedText(
            candidate["tokens"].values.fill_null(0).to_numpy(), min_match
        )
        for item in candidate["items"].as_py():
            tiles = excerpt.tiles(item["tokens"])
            yield document_ids | {
                "item_id": item["item_id"],
                "coverage": sum(tile.length for tile in tiles) / len(item["tokens"]),
                "tiles": sorted(
                    (starts[doc_pos], ends[doc_pos + n - 1], item_pos, n)
                    for item_pos, doc_pos, n in tiles
                ),
            }

    def tile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # Tiles use ten times as much memory as Python objects, so process small chunks.
            for chunk in pa.table(batch).to_batches(max_chunksize=64):
                leaks = [
                    leak
                    for candidate in chunk.to_struct_array()
                    for leak in compute_coverage(candidate)
                ]
                yield pa.RecordBatch.from_pylist(leaks, schema)

    return candidates.mapInArrow(tile_batches, LEAKS)
