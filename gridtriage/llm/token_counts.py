"""Count the tokens in each document, running BPE only once per distinct pre-token.

The first pass builds the lexicon: every distinct pre-token in the corpus with its subword count.
The second pass joins each document's pre-token frequencies to the lexicon and sums the products,
so per-document token IDs are never materialized. Frequent pre-tokens would skew that join, so they
are broadcast, up to a size limit, and joined map-side. Only rare pre-tokens are shuffled.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    floor,
    inline,
    log2,
    monotonically_increasing_id,
    octet_length,
    zeroifnull,
)
from tokenizers import Tokenizer

from gridtriage.llm.pretokens import PreTokenizer
from gridtriage.llm.texts import (
    to_list_array,
    chunk_batches,
    is_run_start,
    text_or_empty,
)
from gridtriage.operators.joins import salted_left_join
from gridtriage.sources.workspace import materialize_as_parquet

MAX_BROADCAST_BYTES = 8 << 20
ENTRY_OVERHEAD_BYTES = 8

# Bytes of text pre-tokenized at a time, and partial counts a task buffers before aggregating them.
CHUNK_BYTES = 2 << 20
MAX_PENDING_COUNTS = 1 << 19


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str | Path,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return (doc_id, n_bytes, n_tokens) for each row of `docs`, matching the `tokenizers` library.

    `tokenizer_file` is the JSON definition of a byte-level BPE tokenizer and is only needed on the
    driver. No special tokens are added, and no padding or truncation is applied. A special token
    that appears in a text counts as one token. Null and empty texts have 0 bytes and 0 tokens. Rows
    are counted independently, even with null or duplicate IDs. Other columns are ignored, and empty
    input gives empty output. `max_broadcast_bytes` affects only the join strategy, not the result.
    """
    pre_tokenizer = PreTokenizer(tokenizer_file)
    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    lexicon = materialize_as_parquet(
        _with_subword_counts(_count_pre_tokens(texts, pre_tokenizer), tokenizer_file),
        "lexicon",
    )
    frequent_lexicon = docs.sparkSession.sparkContext.broadcast(
        _select_frequent_pre_tokens(lexicon, max_broadcast_bytes)
    )

    partial_counts = _count_frequent_pieces(texts, pre_tokenizer, frequent_lexicon)
    partial_counts = materialize_as_parquet(
        partial_counts.withColumn("row", monotonically_increasing_id()), "frequencies"
    )
    rare_counts = (
        salted_left_join(
            [partial_counts.select("row", inline("rare")), lexicon.drop("occurrences")],
            "pre_token",
        )
        .groupBy("row")
        .agg(F.sum(col("frequency") * col("pieces")).alias("rare_pieces"))
    )
    n_tokens = col("frequent_pieces") + zeroifnull("rare_pieces")
    return partial_counts.join(rare_counts, "row", "left").select(
        "doc_id", "n_bytes", n_tokens.alias("n_tokens")
    )


def _count_pre_tokens(texts: DataFrame, pre_tokenizer: PreTokenizer) -> DataFrame:
    """Return (pre_token, occurrences) aggregated over all texts."""

    def merge_counts(counts: list[pa.StructArray]) -> list[pa.RecordBatch]:
        table = pa.Table.from_struct_array(pa.chunked_array(counts))
        sums = table.group_by("values", use_threads=False).aggregate(
            [("counts", "sum")]
        )
        return sums.rename_columns(["pre_token", "occurrences"]).to_batches()

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in chunk_batches(batches, piece_bytes=CHUNK_BYTES):
            pending.append(pc.value_counts(pre_tokenizer.split(batch["text"])[0]))
            if sum(map(len, pending)) > MAX_PENDING_COUNTS:
                yield from merge_counts(pending)
                pending.clear()
        if pending:
            yield from merge_counts(pending)

    return (
        texts.select("text")
        .mapInArrow(count_partition, "pre_token string, occurrences bigint")
        .groupBy("pre_token")
        .agg(F.sum("occurrences").alias("occurrences"))
    )


def _with_subword_counts(
    pre_tokens: DataFrame, tokenizer_file: str | Path
) -> DataFrame:
    sc = pre_tokens.sparkSession.sparkContext
    tokenizer = Tokenizer.from_file(str(tokenizer_file))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer_bc = sc.broadcast(tokenizer)

    @arrow_udf("int")
    def count_subwords(batch: pa.Array) -> pa.Array:
        encoded = (
            tokenizer_bc.value.encode(t, add_special_tokens=False)
            for t in batch.to_pylist()
        )
        return pa.array(list(map(len, encoded)), pa.int32())

    return pre_tokens.withColumn("pieces", count_subwords("pre_token"))


def _select_frequent_pre_tokens(lexicon: DataFrame, budget_bytes: int) -> pa.Table:
    """Collect the (pre_token, pieces) with the most occurrences per byte, up to `budget_bytes`."""
    entry_bytes = octet_length("pre_token") + ENTRY_OVERHEAD_BYTES
    # Each grade is a log-scale bin (four per power of two), so there are a few hundred at most.
    binned = lexicon.withColumn(
        "grade", floor(4 * log2(col("occurrences") / entry_bytes))
    )
    selected_bins = []
    for bin_id, bin_bytes in sorted(
        binned.groupBy("grade").agg(F.sum(entry_bytes)).collect()
    )[::-1]:
        budget_bytes -= bin_bytes
        if budget_bytes < 0:
            break
        selected_bins.append(bin_id)
    return (
        binned.filter(col("grade").isin(selected_bins))
        .select("pre_token", "pieces")
        .toArrow()
    )


def _count_frequent_pieces(
    texts: DataFrame, pre_tokenizer: PreTokenizer, frequent_lexicon: Broadcast
) -> DataFrame:
    """Return each text's subword count for frequent pre-tokens and frequencies of `rare` ones."""

    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        pre_tokens, row_indices = pre_tokenizer.split(batch["text"])
        encoded = pre_tokens.dictionary_encode()
        packed_keys = np.sort(row_indices << 32 | encoded.indices.to_numpy())
        run_starts = np.flatnonzero(is_run_start(packed_keys))
        text_idx, dict_idx = np.divmod(packed_keys[run_starts], 1 << 32)
        frequency = np.diff(run_starts, append=len(packed_keys))

        lexicon_idx = pc.index_in(
            encoded.dictionary, frequent_lexicon.value["pre_token"]
        )
        subword_counts = (
            frequent_lexicon.value["pieces"]
            .take(lexicon_idx)
            .fill_null(0)
            .to_numpy()[dict_idx]
        )
        frequent_counts = np.bincount(text_idx, frequency * subword_counts, len(batch))
        rare_idx = np.flatnonzero(subword_counts == 0)
        rare_entries = pa.StructArray.from_arrays(
            [encoded.dictionary.take(dict_idx[rare_idx]), frequency[rare_idx]],
            ["pre_token", "frequency"],
        )
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                "frequent_pieces": frequent_counts.astype(np.int64),
                "rare": to_list_array(rare_entries, text_idx[rare_idx], len(batch)),
            }
        )

    return texts.mapInArrow(
        lambda batches: map(
            count_batch, chunk_batches(batches, piece_bytes=CHUNK_BYTES)
        ),
        "doc_id bigint, n_bytes bigint, frequent_pieces bigint, "
        "rare array<struct<pre_token: string, frequency: bigint>>",
    )
