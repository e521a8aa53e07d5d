"""Run the corpus operators with their production settings over a folder of Parquet tables.

The folder contains documents (doc_id, text, source, ...), pages (page_id, url, html), labels
(doc_id, quality, toxic) and benchmark (item_id, text), each as <table>.parquet.
"""

import os
from datetime import datetime, timezone
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    get,
    length,
    lit,
    lower,
    lpad,
    sha2,
    when,
)

from gridtriage.llm import (
    captures,
    decontamination,
    mixing,
    quality,
    sharding,
    urls,
    warc,
)
from gridtriage.llm.exact_dedup import find_exact_duplicates
from gridtriage.llm.labels import is_held_out, predict_labels
from gridtriage.llm.simhash import find_near_duplicates
from gridtriage.llm.texts import utf8_bytes
from gridtriage.llm.token_counts import count_tokens
from gridtriage.llm.toxicity import train_toxicity
from gridtriage.session import small_frame
from gridtriage.sources.workspace import new_scratch_path

# Pages have no capture timestamp. A fixed value keeps the archives reproducible.
CAPTURED_AT = datetime(2024, 1, 1, tzinfo=timezone.utc)
SHARD_COUNT = 16
TOXICITY_THRESHOLD = 0.7
TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
# Source weights (assigned round-robin), relative mixture size, and maximum epochs per source.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_EPOCHS = 2
# Each URL rule matches a host and a path prefix.
URL_RULES = [
    ("org/", urls.ALLOW),
    ("example.org/es/", urls.BLOCK),
    ("example.org/en/1", urls.BLOCK),
    ("com/fr/", urls.ALLOW),
    ("com/de/", urls.BLOCK),
]


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training split of the labels, excluding the held-out third."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def train_quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    documents_df = read_table(spark, data_dir, "documents")
    return quality.train_quality(documents_df, read_training_labels(spark, data_dir))


def archived_pages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the pages as WARC archives, read them back and return one row per capture."""
    folder = folder or new_scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), folder, CAPTURED_AT)
    records_df = warc.read_records(spark, folder).select(
        "record_id",
        "record_type",
        "concurrent_to",
        "refers_to",
        "target_uri",
        "fields",
        length("payload").cast("bigint").alias("payload_bytes"),
        when(col("record_type") == "response", sha2("payload", 256)).alias(
            "payload_digest"
        ),
    )

    def get_page_id(metadata_col: str) -> Column:
        return captures.get_metadata_field(col(metadata_col), "page-id").cast("bigint")

    payload_record = coalesce("original.response", "response")
    return captures.resolve_revisits(captures.assemble_captures(records_df)).select(
        get_page_id("metadata").alias("page_id"),
        payload_record["payload_bytes"].alias("payload_bytes"),
        payload_record["payload_digest"].alias("payload_digest"),
        "response.record_type",
        get_page_id("original.metadata").alias("refers_to"),
        get("requests", 0)["target_uri"].alias("requested_url"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark the largest ID in each group as kept."""
    return find_exact_duplicates(
        read_table(spark, data_dir, "documents"), keep="largest"
    )


def sharded_documents(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the documents as shards and return a manifest, with each row's shard if one is added."""
    folder = folder or new_scratch_path(spark, "shards")
    sharded_df = sharding.write_shards(
        read_table(spark, data_dir, "documents"), SHARD_COUNT, folder
    )
    manifest_df = sharded_df.select(
        "doc_id",
        (length(utf8_bytes()).cast("bigint") + 1).alias("size"),
        crc32(utf8_bytes()).alias("text_crc32"),
        lit("key").alias("law"),
        "shard",
        "slot",
    )
    return manifest_df.withColumn(
        "grown_shard", sharding.shard_for_key(col("doc_id"), SHARD_COUNT + 1)
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on two thirds of the labels and score every document."""
    documents_df = read_table(spark, data_dir, "documents")
    model = train_toxicity(documents_df, read_training_labels(spark, data_dir))
    return predict_labels(documents_df, model.score(), TOXICITY_THRESHOLD)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains at least half of a benchmark item, and where."""
    documents_df, benchmark_df = (
        read_table(spark, data_dir, t) for t in ("documents", "benchmark")
    )
    return decontamination.compute_contamination(documents_df, benchmark_df).drop(
        "document_key"
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context length.

    `tokenizer_dir` defaults to the TOKENIZER_DIR environment variable.
    """
    tokenizer_file = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    counts_df = count_tokens(read_table(spark, data_dir, "documents"), tokenizer_file)
    return counts_df.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on two thirds of the labels and score every document."""
    score = train_quality_model(spark, data_dir).score()
    return predict_labels(
        read_table(spark, data_dir, "documents"), score, quality.THRESHOLD
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate component."""
    return find_near_duplicates(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
        "component_size",
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and first slot in a weighted source mixture."""
    documents_df = read_table(spark, data_dir, "documents")
    weights = mixing.assign_round_robin_weights(documents_df, SOURCE_WEIGHTS)
    mixture = mixing.plan_mixture(documents_df, weights, MIX_SHARE, MAX_EPOCHS)
    return mixture.taken().select(
        "doc_id", "size", "source_size", "target", "taken", "source", "first_slot"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, and report the matching rule."""
    rules_df = small_frame(spark, URL_RULES, "rule string, verdict string")
    return urls.classify_urls(read_table(spark, data_dir, "pages"), rules_df)
