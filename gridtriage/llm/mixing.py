"""Mix sources to target weights using a low-discrepancy schedule of fixed-size token blocks.

Each source becomes a stream of documents, reshuffled every epoch and split into equal-size blocks
until its token target is reached. The schedule maps each slot's van der Corput point through the
sources' cumulative weights, so any contiguous range of slots approximates the target proportions.
A source's n-th slot is then joined to its n-th block.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import inf

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    concat,
    conv,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    lpad,
    octet_length,
    regexp_count,
    reverse,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from gridtriage.functions.text import ColumnOrName
from gridtriage.llm.repeats import with_copy_numbers_for_candidates, with_copy_numbers
from gridtriage.operators.joins import salted_left_join
from gridtriage.operators.ordering import with_running_totals
from gridtriage.sources.workspace import materialize_as_parquet

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BLOCK_TOKENS = 2048

# Cumulative sums use 2**BUCKET_BITS buckets so that no single task processes an entire source.
BUCKET_BITS = 12
# The range join of points to cumulative weights is binned into cells of 2**CELL_BITS blocks.
CELL_BITS = 10

IDENTITY_COLUMNS = ["lot", "key"]
SPAN_COLUMNS = (
    "slot source position row doc_id size epoch lot token_start token_count".split()
)

MAX_BROADCAST_BYTES = 8 << 20
ROW_OVERHEAD_BYTES = 64


@dataclass(frozen=True)
class MixturePlan:
    """A data mixture plan. Both DataFrames reference input rows by `row`.

    documents: row, doc_id, source, size, source_size and target, plus lot (a hash of ID and text)
    and copy (a zero-based index among identical rows).
    spans: the `SPAN_COLUMNS`. Order by slot and position for the mixed stream, or by epoch and lot
    for a single source's stream. Every block is full except possibly the last of each source.
    """

    documents: DataFrame
    spans: DataFrame

    def taken(self) -> DataFrame:
        """Return `documents` with `taken`, the number of tokens sampled across all epochs.

        first_slot is the first slot that contains the document, or null if it is never sampled.
        """
        usage = self.spans.groupBy("row").agg(
            F.sum("token_count").alias("taken"), F.min("slot").alias("first_slot")
        )
        docs_with_usage = self.documents.join(usage, "row", "left")
        return docs_with_usage.fillna(0, "taken").drop("row", "lot", "copy")


def word_count(text: ColumnOrName = "text") -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return zeroifnull(regexp_count(text, lit(WORD_PATTERN))).cast("bigint")


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return (source, weight), cycling through `weights` in source name order, nulls last."""
    ranked = with_running_totals(
        docs.select("source").distinct(), [asc_nulls_last("source")], {"rank": lit(1)}
    )
    weight = get(lit(list(weights)), ((col("rank") - 1) % len(weights)).cast("int"))
    return ranked.select("source", weight.alias("weight"))


def plan_mixture(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_epochs: float = 2.0,
    size: Column | None = None,
    block_tokens: int = BLOCK_TOKENS,
    seed: int = 0,
) -> MixturePlan:
    """Plan a mixture of `docs` (doc_id, text, source) according to `weights` (source, weight).

    A token budget of `total_share` times the corpus size is allocated to sources by weight. Each
    target is capped at `max_epochs` times the source's size, and the excess is redistributed to the
    other sources. Targets are met to the nearest token. `size` is a document's token count and
    defaults to its word count.

    A null source is treated as a regular source. Sources without a positive weight are not sampled,
    and a source with multiple weights uses the maximum. Null and empty texts are not sampled.
    Duplicate rows and rows with a null ID count as separate documents. Other columns are ignored,
    and empty input produces empty output. The result is deterministic for a given `seed`,
    regardless of input partitioning.
    """
    if total_share < 0 or max_epochs <= 0 or block_tokens < 1:
        raise ValueError(
            "max_epochs and block_tokens must be positive, total_share not negative"
        )
    size = (
        zeroifnull(word_count() if size is None else size).cast("bigint").alias("size")
    )
    doc_sizes = with_copy_numbers(
        docs.select("doc_id", "source", size, *_identity_columns()), IDENTITY_COLUMNS
    )
    sources = _compute_source_targets(doc_sizes, weights, total_share, max_epochs)
    documents = salted_left_join([doc_sizes, sources], "key")

    spans = _split_into_blocks(documents, block_tokens, seed).join(
        _build_block_schedule(sources, block_tokens), ["key", "block"]
    )
    return MixturePlan(documents.drop("key", "tokens"), spans.select(SPAN_COLUMNS))


def mix_documents(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
    most_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return each row of `docs` as many times as `plan_mixture` samples it, with all columns.

    Texts are never truncated: the document that crosses a source's token target is included if the
    plan uses at least half of it.

    The scheduled blocks cover a prefix of each source's stream, and a row's sort keys in that
    stream can be computed from the row itself. Rows therefore only need to be joined to their
    source's cutoff. No text is shuffled unless the cutoff table exceeds `most_broadcast_bytes` or
    the input contains duplicate rows.
    """
    plan = plan_mixture(docs, weights, total_share, max_epochs, seed=seed)
    cutoffs = materialize_as_parquet(
        plan.spans.filter("2 * (token_start + token_count) >= size")
        .groupBy(_source_key().alias("key"))
        .agg(F.max(struct("epoch", "lot")).alias("last")),
        "last_copies",
    )
    non_blank_docs = docs.filter(col("text").rlike(WORD_PATTERN)).select(
        *_identity_columns(), struct("*").alias("doc")
    )
    duplicate_hashes = plan.documents.filter("copy = 1").select("lot")
    numbered_docs = with_copy_numbers_for_candidates(
        non_blank_docs, IDENTITY_COLUMNS, col("lot"), duplicate_hashes
    ).fillna(0, "copy")

    estimated_bytes = cutoffs.agg(
        F.sum(octet_length("key") + ROW_OVERHEAD_BYTES)
    ).first()[0]
    if (estimated_bytes or 0) <= most_broadcast_bytes:
        docs_with_cutoff = numbered_docs.join(broadcast(cutoffs), "key", "left")
    else:
        docs_with_cutoff = salted_left_join([numbered_docs, cutoffs], "key")
    return (
        docs_with_cutoff.withColumn("epoch", explode(sequence(lit(0), "last.epoch")))
        .filter(struct("epoch", _epoch_sort_key(seed).alias("lot")) <= col("last"))
        .select("doc.*")
    )


def _identity_columns() -> list[Column]:
    """Return expressions for `IDENTITY_COLUMNS`, which identify a row by ID, text and source."""
    return [xxhash64("doc_id", "text").alias("lot"), _source_key().alias("key")]


def _epoch_sort_key(seed: int) -> Column:
    """Return the pseudorandom sort key for a source's documents within an epoch."""
    return xxhash64(lit(seed), "epoch", "lot", "copy")


def _source_key() -> Column:
    """Encode the source as a non-null join key."""
    return coalesce(concat(lit("="), col("source").cast("string")), lit(""))


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, total_share: float, max_epochs: float
) -> DataFrame:
    """Return (key, source_size, target, tokens) per source; tokens is the rounded target."""
    source_weights = weights.groupBy(_source_key().alias("key")).agg(
        F.max("weight").alias("weight")
    )
    sources = materialize_as_parquet(
        doc_sizes.groupBy("key")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "key", "left")
        .withColumn("weight", greatest(col("weight").cast("double"), lit(0.0))),
        "sources",
    )
    weight = col("weight")
    cap = col("source_size") * float(max_epochs)

    # Water-filling: redistributing the excess can cap more sources, so iterate until convergence.
    tokens_per_weight = 0.0
    while tokens_per_weight < inf:
        is_capped = (weight > 0) & (cap <= weight * tokens_per_weight)
        remaining_budget, uncapped_weight = sources.agg(
            F.sum("source_size") * total_share
            - F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_tokens_per_weight = (
            remaining_budget / uncapped_weight if uncapped_weight else inf
        )
        if next_tokens_per_weight <= tokens_per_weight:
            break
        tokens_per_weight = next_tokens_per_weight

    target = when(weight > 0, least(cap, weight * tokens_per_weight)).otherwise(0.0)
    tokens = least(floor(target + 0.5), floor(cap))
    return sources.select(
        "key", "source_size", target.alias("target"), tokens.alias("tokens")
    )


def _build_block_schedule(sources: DataFrame, block_tokens: int) -> DataFrame:
    """Return (slot, key, block), assigning a source and one of its blocks to each slot.

    Sources are weighted by block count. The slot count is a power of two, so the points are evenly
    spaced and every source gets a slot for each of its blocks. Surplus slots stay empty.
    """
    blocks = ceil(col("tokens") / block_tokens).alias("blocks")
    source_blocks = sources.filter("tokens > 0").select(
        "key", blocks, xxhash64("key").alias("lot")
    )
    block_count = source_blocks.agg(F.sum("blocks")).first()[0] or 0
    source_ranges = _with_cumulative_offset(
        source_blocks, [], _leading_bits("lot"), ["lot", "key"], "blocks", "low"
    )
    low = col("low")
    high = col("low") + col("blocks") - 1
    cells = sequence(shiftright(low, CELL_BITS), shiftright(high, CELL_BITS))

    slot_bits = max((block_count - 1).bit_length(), 1)
    bit_reversed_slot = conv(reverse(lpad(F.bin("slot"), slot_bits, "0")), 2, 10).cast(
        "decimal(18, 0)"
    )
    point = call_function("div", bit_reversed_slot * block_count, lit(1 << slot_bits))
    slots = (
        sources.sparkSession.range(1 << slot_bits)
        .toDF("slot")
        .withColumn("point", point)
        .withColumn("cell", shiftright("point", CELL_BITS))
        .join(source_ranges.withColumn("cell", explode(cells)), "cell")
        .filter(col("point").between(low, high))
        .select("slot", "key", lit(1).alias("one"))
    )
    bucket = shiftright("slot", max(slot_bits - BUCKET_BITS, slot_bits // 2))
    return _with_cumulative_offset(
        slots, ["key"], bucket, ["slot"], "one", "block"
    ).drop("one")


def _split_into_blocks(documents: DataFrame, block_tokens: int, seed: int) -> DataFrame:
    """Split documents at the block boundaries of their source's stream, one row per span."""
    epochs = sequence(lit(0), ceil(col("tokens") / col("source_size")) - 1)
    epoch_docs = (
        documents.filter("size > 0 AND tokens > 0")
        .withColumn("epoch", explode(epochs))
        .withColumn("lot", _epoch_sort_key(seed))
    )
    docs_with_offset = _with_cumulative_offset(
        epoch_docs,
        ["key", "epoch"],
        _leading_bits("lot"),
        ["lot", "doc_id", "row"],
        "size",
        "earlier",
    )
    start = col("epoch") * col("source_size") + col("earlier")
    end = least(start + col("size"), "tokens")
    overlapping_blocks = sequence(
        floor(start / block_tokens), floor((end - 1) / block_tokens)
    )
    block_start = col("block") * block_tokens
    span_start = greatest(start, block_start)
    span_end = least(end, block_start + block_tokens)
    return (
        docs_with_offset.filter(start < col("tokens"))
        .withColumn("block", explode(overlapping_blocks))
        .withColumns(
            {
                "position": span_start - block_start,
                "token_start": span_start - start,
                "token_count": span_end - span_start,
            }
        )
    )


def _leading_bits(hash_column: str) -> Column:
    return shiftright(hash_column, 64 - BUCKET_BITS)


def _with_cumulative_offset(
    df: DataFrame,
    group_by: list[str],
    bucket: Column,
    order_by: list[str],
    value_column: str,
    output_column: str,
) -> DataFrame:
    """Add `output_column`, the exclusive prefix sum of `value_column` within each group.

    `bucket` must be non-decreasing in `order_by` order. Only a group's bucket totals, rather than
    all its rows, are processed in a single task.
    """
    df = df.withColumn("stretch", bucket)
    bucket_keys = [*group_by, "stretch"]

    def exclusive_sum(partition_columns: list[str], sort_columns: list[str]) -> Column:
        window = Window.partitionBy(*partition_columns).orderBy(*sort_columns)
        return F.sum(value_column).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col(value_column)

    totals = df.groupBy(bucket_keys).agg(F.sum(value_column).alias(value_column))
    joined = df.join(
        totals.select(
            *bucket_keys, exclusive_sum(group_by, ["stretch"]).alias(output_column)
        ),
        bucket_keys,
    )
    return joined.withColumn(
        output_column, col(output_column) + exclusive_sum(bucket_keys, order_by)
    ).drop("stretch")
