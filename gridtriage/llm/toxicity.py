"""Score toxicity with a linear model on character n-grams scaled by naive Bayes log-count ratios.

The scaling weakens regularisation for discriminative n-grams, so a rare one can get a large weight
from few examples (Wang and Manning, "Baselines and bigrams", 2012). N-grams may include a word's
boundaries but never span words. Counts saturate relative to the text length, so a single
incidental match contributes less in a long text than in a sentence.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, log, when

from gridtriage.functions.text import ColumnOrName
from gridtriage.llm.labels import (
    sample_labelled_documents,
    score_column,
    sigmoid,
    build_training_matrix,
)
from gridtriage.llm.texts import Characters, chunk_batches, is_run_start
from gridtriage.session import small_frame
from gridtriage.sources.workspace import materialize_as_parquet

NGRAM_LENGTHS = (3, 5, 7)
MAX_TRAINING_ROWS = 20_000
FEATURE_COUNT = 1024
L2_PENALTY = 0.2

BUCKET_BITS = 22
# A prime near 2**32 divided by the golden ratio, for multiplicative hashing.
HASH_MULTIPLIER = 0x9E3779B1
# An n-gram reaches half saturation at a count of HALF_COUNT + text length / CHARACTERS_PER_COUNT.
HALF_COUNT, CHARACTERS_PER_COUNT = 0.5, 1000
# Values are summed as fixed-point integers so that the result is independent of summation order.
FIXED_POINT_SCALE = 1000

MODEL_SCHEMA = (
    "buckets array<bigint>, lengths array<int>, ratios array<double>, weights array<double>, "
    "intercept double"
)


class Vocabulary:
    """The hashed n-grams that a model uses as features."""

    def __init__(self, buckets: np.ndarray, lengths: Sequence[int]):
        self.buckets = buckets
        self.lengths = tuple(lengths)
        self._feature_at = np.full(
            1 << BUCKET_BITS, -1, np.min_scalar_type(-len(buckets) - 1)
        )
        self._feature_at[buckets] = np.arange(len(buckets))

    def __reduce__(self):
        """Pickle only the buckets and lengths; the large lookup table is rebuilt on load."""
        return Vocabulary, (self.buckets, self.lengths)

    def occurrences(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (text index, feature index, value) arrays for the features found in each text."""
        return _extract_ngram_features(texts, self.lengths, self._feature_at)

    def matrix(self, texts: pa.Array) -> np.ndarray:
        text_idx, feature_idx, values = self.occurrences(texts)
        matrix = np.zeros((len(texts), len(self.buckets)), np.float32)
        matrix[text_idx, feature_idx] = values
        return matrix


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model in which each feature adds value * log-count ratio * weight to the logit."""

    vocabulary: Vocabulary
    ratios: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, text: ColumnOrName = "text") -> Column:
        """Score text from 0 (clean) to 1 (toxic). Null and empty texts get sigmoid(intercept)."""
        return score_column(self.score_texts, text)

    def score_texts(self, texts: pa.Array) -> np.ndarray:
        text_idx, feature_idx, values = self.vocabulary.occurrences(texts)
        weighted_sums = np.bincount(
            text_idx, values * (self.ratios * self.weights)[feature_idx], len(texts)
        )
        return sigmoid(self.intercept + weighted_sums)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    most_rows: int = MAX_TRAINING_ROWS,
    feature_count: int = FEATURE_COUNT,
    lengths: Sequence[int] = NGRAM_LENGTHS,
) -> ToxicityModel:
    """Train a model on up to `most_rows` documents labelled 0 or 1 in `labels` (doc_id, `label`).

    Spark counts the sample's n-grams by class and selects the `feature_count` most discriminative.
    Only their values are collected to the driver, at most 4 * most_rows * feature_count bytes.
    Class weights are balanced. Rows with a null ID or label are ignored, and duplicate IDs count
    once. If there are no labelled documents, every text scores 0.5.
    """
    if min(lengths) < 3:
        raise ValueError("N-grams must have at least three characters")
    sample = materialize_as_parquet(
        sample_labelled_documents(docs, labels, label, most_rows), "labelled"
    )
    top_ngrams = _select_top_ngrams(
        materialize_as_parquet(_count_ngrams_by_class(sample, lengths), "ngrams"),
        feature_count,
    )
    vocabulary = Vocabulary(top_ngrams["bucket"].to_numpy(), lengths)
    ratios = top_ngrams["ratio"].to_numpy()

    features, is_toxic = build_training_matrix(sample, vocabulary.matrix, len(ratios))
    features *= ratios
    intercept, *weights = _fit_logistic_regression(features, is_toxic)
    return ToxicityModel(vocabulary, ratios, np.array(weights), float(intercept))


def save_toxicity(spark: SparkSession, model: ToxicityModel, folder: str) -> None:
    """Save the model to a new folder as a single Parquet row."""
    arrays = (
        model.vocabulary.buckets,
        model.vocabulary.lengths,
        model.ratios,
        model.weights,
    )
    small_frame(spark, [(*arrays, model.intercept)], MODEL_SCHEMA).write.parquet(folder)


def load_toxicity(spark: SparkSession, folder: str) -> ToxicityModel:
    """Load a model saved by `save_toxicity`. Its scores are identical to the original's."""
    row = spark.read.parquet(folder).first()
    vocabulary = Vocabulary(np.array(row.buckets, np.int64), row.lengths)
    ratios = np.array(row.ratios)
    weights = np.array(row.weights)
    return ToxicityModel(vocabulary, ratios, weights, row.intercept)


def _extract_ngram_features(
    texts: pa.Array, lengths: Sequence[int], bucket_to_feature: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (text index, bucket, saturated count) arrays for the hashed n-grams in each text.

    If given, `bucket_to_feature` maps buckets to feature indices; negative indices are dropped.
    """
    characters = Characters.of(texts, before=" ", after=" ")
    code_points = characters.folded()
    in_word = code_points != 0
    hashes = np.ones(len(code_points) + 1, np.uint32)
    is_valid = np.ones(len(code_points) + 1, bool)
    key_arrays = []
    for length in range(1, max(lengths) + 1):
        hashes = (hashes[:-1] + code_points[length - 1 :]) * np.uint32(HASH_MULTIPLIER)
        is_valid = (
            is_valid[:-1] & in_word[length - 2 : -1] if length > 2 else is_valid[:-1]
        )
        if length in lengths:
            starts = np.flatnonzero(is_valid)
            features = hashes[starts] >> (32 - BUCKET_BITS)
            if bucket_to_feature is not None:
                features = bucket_to_feature.take(features)
                in_vocab_idx = np.flatnonzero(features >= 0)
                starts = starts[in_vocab_idx]
                features = features[in_vocab_idx]
            key_arrays.append(characters.text_at(starts) << BUCKET_BITS | features)

    packed_keys = np.sort(np.concatenate(key_arrays))
    run_starts = np.flatnonzero(is_run_start(packed_keys))
    text_idx, feature_idx = np.divmod(packed_keys[run_starts], 1 << BUCKET_BITS)
    counts = np.diff(run_starts, append=len(packed_keys))
    half_saturation = HALF_COUNT + np.diff(characters.bounds) / CHARACTERS_PER_COUNT
    return text_idx, feature_idx, counts / (counts + half_saturation[text_idx])


def _count_ngrams_by_class(sample: DataFrame, lengths: Sequence[int]) -> DataFrame:
    """Return (bucket, clean, toxic): n-gram values summed by class, times `FIXED_POINT_SCALE`."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((1 << BUCKET_BITS, 2), np.int64)
        for batch in chunk_batches(batches):
            text_idx, buckets, values = _extract_ngram_features(batch["text"], lengths)
            flat_idx = 2 * buckets + batch["label"].to_numpy()[text_idx]
            np.add.at(
                sums.ravel(),
                flat_idx,
                np.ceil(FIXED_POINT_SCALE * values).astype(np.int64),
            )
        seen = np.flatnonzero(sums[:, 0] | sums[:, 1])
        yield pa.record_batch(
            {"bucket": seen, "clean": sums[seen, 0], "toxic": sums[seen, 1]}
        )

    return (
        sample.mapInArrow(count_partition, "bucket bigint, clean bigint, toxic bigint")
        .groupBy("bucket")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    )


def _select_top_ngrams(counts: DataFrame, feature_count: int) -> pa.Table:
    """Collect (bucket, ratio) for the n-grams with the highest likelihood-ratio statistic."""
    classes = ("toxic", "clean")
    totals = counts.agg(*[greatest(F.sum(name), lit(1)) for name in classes]).first()
    ngram_total = col("toxic") + col("clean")
    statistic, log_probs = lit(0.0), []
    for name, total in zip(classes, totals):
        count, prior = col(name), total / sum(totals)
        statistic += when(
            count > 0, count * log(count / (ngram_total * prior))
        ).otherwise(0)
        # Smooth in proportion to the class prior so that every log ratio shrinks towards 0.
        log_probs.append(log((count + 2 * FIXED_POINT_SCALE * prior) / total))
    top_ngrams = counts.orderBy(statistic.desc(), "bucket").limit(feature_count)
    return top_ngrams.select(
        "bucket", (log_probs[0] - log_probs[1]).alias("ratio")
    ).toArrow()


def _fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the L2-regularised intercept and weights using Newton's method with backtracking."""
    design = np.column_stack([np.ones(len(labels), np.float32), features])
    sample_weights = (len(labels) / 2 / np.bincount(labels)[labels]).astype(np.float32)

    def logits(weights: np.ndarray) -> np.ndarray:
        return design @ weights.astype(np.float32)

    def loss(weights: np.ndarray) -> float:
        log_losses = np.logaddexp(0, logits(weights) * (1.0 - 2 * labels))
        return sample_weights @ log_losses + L2_PENALTY / 2 * weights @ weights

    weights = np.zeros(design.shape[1])
    while True:
        probs = sigmoid(logits(weights))
        gradient = (sample_weights * (probs - labels)).astype(
            np.float32
        ) @ design + L2_PENALTY * weights
        row_scales = np.sqrt(sample_weights * probs * (1 - probs))[:, None]
        scaled_blocks = map(
            np.multiply, np.array_split(design, 16), np.array_split(row_scales, 16)
        )
        hessian = sum(
            (block.T @ block for block in scaled_blocks),
            L2_PENALTY * np.eye(len(weights)),
        )
        step = np.linalg.solve(hessian, gradient)
        previous_loss = loss(weights)
        while (new_loss := loss(weights - step)) > previous_loss:
            step /= 2
        weights -= step
        if new_loss >= 0.999 * previous_loss:
            return weights
