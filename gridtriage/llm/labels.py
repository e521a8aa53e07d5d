"""Shared text classifier utilities: holdout split, training data sampling and prediction."""

import zlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, crc32, xxhash64

from gridtriage.functions.text import ColumnOrName
from gridtriage.llm.texts import pieces, text_or_empty

TextBatchFunction = Callable[[pa.Array], np.ndarray]
"""Maps a batch of non-null texts to one scalar or vector per text."""


def is_held_out() -> Column:
    """Return true for IDs in the deterministic one-third test split, and false for null IDs."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_column: str, most_rows: int
) -> DataFrame:
    """Return (doc_id, text, label) for up to `most_rows` documents whose `label_column` is 0 or 1.

    Sampling is by ID hash, so it is deterministic. The row limit also bounds the size of the
    broadcast used to avoid shuffling the corpus. Duplicate IDs are collapsed to one row with the
    maximum label and the minimum text.
    """
    sampled_labels = (
        labels.select("doc_id", col(label_column).cast("int").alias("label"))
        .filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(most_rows)
    )
    return (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min(text_or_empty()).alias("text"))
    )


def build_training_matrix(
    sample: DataFrame, feature_fn: TextBatchFunction, num_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the feature matrix and labels of a size-limited sample, ordered by doc_id.

    Features are computed on the executors, so no text is collected to the driver. The vectors are
    compressed for transfer because n-gram features are sparse.
    """

    @arrow_udf("binary")
    def encode_features(texts: pa.Array) -> pa.Array:
        feature_chunks = (
            feature_fn(texts[chunk]).astype("<f4") for chunk in pieces(texts)
        )
        rows = (row.tobytes() for features in feature_chunks for row in features)
        return pa.array(
            [zlib.compress(row, zlib.Z_BEST_SPEED) for row in rows], pa.binary()
        )

    table = sample.select(
        "doc_id", "label", encode_features("text").alias("features")
    ).toArrow()
    sort_indices = np.argsort(table["doc_id"].to_numpy())
    matrix = np.empty((len(table), num_features), np.float32)
    for row_index, row in zip(np.argsort(sort_indices), table["features"]):
        matrix[row_index] = np.frombuffer(zlib.decompress(row.as_py()), "<f4")
    return matrix, table["label"].to_numpy()[sort_indices]


def score_column(score_fn: TextBatchFunction, text: ColumnOrName) -> Column:
    """Apply `score_fn` to each full text, treating null as the empty string."""

    @arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate([[], *(score_fn(texts[chunk]) for chunk in pieces(texts))])
        )

    return score_texts(text_or_empty(text))


def predict_labels(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    """Return (doc_id, held_out, score, predicted) per row; predicted is 1 if score >= `threshold`.

    Each row is scored independently, even if its ID is null or duplicated. Other columns are
    ignored, and empty input produces empty output.
    """
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a numerically stable form that avoids overflow."""
    return np.exp(-np.logaddexp(0, -logits))
