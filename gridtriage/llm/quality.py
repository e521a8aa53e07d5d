"""Score text quality with an additive model over statistical features that need no vocabulary."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from gridtriage.functions.text import ColumnOrName
from gridtriage.llm.additive import PAIR_COUNT, AdditiveModel, Term, fit_additive_model
from gridtriage.llm.labels import (
    sample_labelled_documents,
    score_column,
    build_training_matrix,
)
from gridtriage.llm.texts import Characters, SpanHasher, find_true_runs, is_run_start
from gridtriage.session import small_frame

MAX_TRAINING_ROWS = 30_000
THRESHOLD = 0.5

# Sentence-ending punctuation, and the other punctuation found in ordinary prose.
SENTENCE_TERMINATORS = ".?!…。？！"
OTHER_PUNCTUATION = ",;:'\"()-–—‘’“”«»¿¡、，"

FEATURES = (
    "words",
    "word_length",
    "words_per_line",
    "upper_case_share",
    "digit_share",
    "symbol_share",
    "sentence_ends_per_word",
    "punctuation_per_word",
    "words_without_letter_share",
    "short_word_share",
    "distinct_word_share",
    "commonest_word_share",
    "doubled_word_share",
    "distinct_phrase_share",
    "distinct_line_share",
    "finished_line_share",
)
SHORT_WORD_LENGTH = 3
PHRASE_WORDS = 3

MODEL_SCHEMA = (
    "intercept double, terms array<struct<"
    "features: array<string>, cuts: array<array<double>>, log_odds: array<double>>>"
)


@dataclass(frozen=True)
class QualityModel:
    additive: AdditiveModel

    def score(self, text: ColumnOrName = "text") -> Column:
        """Return a score from 0 to 1; higher is better. Null and empty texts have all-zero features."""
        return score_column(
            lambda texts: self.additive.chances(text_features(texts)), text
        )

    def explain(self, text: str) -> dict[str, float]:
        """Return the log-odds contribution of each feature and feature pair, in ascending order."""
        contributions = self.additive.contributions(text_features(pa.array([text])))[
            0
        ].tolist()
        term_names = [
            " & ".join(FEATURES[f] for f in term.features)
            for term in self.additive.terms
        ]
        return dict(sorted(zip(term_names, contributions), key=lambda item: item[1]))


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    most_rows: int = MAX_TRAINING_ROWS,
    pair_count: int = PAIR_COUNT,
) -> QualityModel:
    """Train on at most `most_rows` documents labelled 0 or 1 in `labels` (doc_id, `label`).

    Only the sample's `FEATURES` are collected to the driver. Rows with a null ID or label are
    ignored, and duplicate IDs count once. With no labelled documents, every text scores 0.5.
    """
    sample_df = sample_labelled_documents(docs, labels, label, most_rows)
    features, targets = build_training_matrix(sample_df, text_features, len(FEATURES))
    return QualityModel(fit_additive_model(features, targets, pair_count))


def save_quality(spark: SparkSession, model: QualityModel, folder: str) -> None:
    """Save the model to a new folder as one Parquet row, storing each term's features by name."""
    terms = [
        {
            "features": [FEATURES[feature] for feature in term.features],
            "cuts": list(term.cuts),
            "log_odds": term.table.ravel(),
        }
        for term in model.additive.terms
    ]
    small_frame(spark, [(model.additive.intercept, terms)], MODEL_SCHEMA).write.parquet(
        folder
    )


def load_quality(spark: SparkSession, folder: str) -> QualityModel:
    """Load a model saved by `save_quality`. It produces exactly the same scores as the original."""
    model_row = spark.read.parquet(folder).first()
    terms = []
    for feature_names, bin_edges, log_odds in model_row.terms:
        table = np.reshape(log_odds, [len(edges) + 1 for edges in bin_edges])
        terms.append(
            Term(
                tuple(map(FEATURES.index, feature_names)),
                tuple(map(np.array, bin_edges)),
                table,
            )
        )
    return QualityModel(AdditiveModel(model_row.intercept, tuple(terms)))


def keep_good(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter `docs` to the rows that score at least `threshold`, preserving all columns.

    The score depends only on the text, so IDs may be null or duplicated. No shuffle is needed.
    """
    return docs.filter(model.score(col("text")) >= threshold)


def text_features(texts: pa.Array) -> np.ndarray:
    """Compute one row of `FEATURES` per text.

    Words are separated by whitespace. A ratio with a zero denominator is 0.
    """
    characters = Characters.of(texts, after="\n")
    is_space = characters.mapped(np.strings.isspace)
    is_letter = characters.mapped(np.strings.isalpha)

    def count_per_text(positions: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(positions, characters.bounds))

    def count_true(mask: np.ndarray) -> np.ndarray:
        return count_per_text(np.flatnonzero(mask))

    def is_any_of(chars: str) -> np.ndarray:
        code_points = [ord(char) for char in chars]
        return characters.mapped(
            lambda alphabet: np.isin(alphabet.view(np.uint32), code_points)
        )

    is_terminator = is_any_of(SENTENCE_TERMINATORS)
    non_spaces = np.diff(characters.bounds) - count_true(is_space)
    non_letters = count_true(~(is_letter | is_space))
    digits = count_true(characters.mapped(np.strings.isdigit))
    sentence_ends = count_true(is_terminator)
    punctuation = count_true(is_any_of(OTHER_PUNCTUATION))

    starts, ends = find_true_runs(~is_space)
    words = count_per_text(starts)
    text_indices = characters.text_at(starts)
    word_hashes = SpanHasher(characters.points).hashes(starts, ends)
    distinct_words, max_word_frequency = _distinct_and_max_counts(
        word_hashes, text_indices, len(texts)
    )
    repeats_previous = ~(is_run_start(word_hashes) | is_run_start(text_indices))
    has_letter = np.logical_or.reduceat(is_letter, starts)

    word_span_hasher = SpanHasher(word_hashes)
    ngram_starts = np.flatnonzero(
        text_indices[PHRASE_WORDS - 1 :] == text_indices[: 1 - PHRASE_WORDS]
    )
    ngram_hashes = word_span_hasher.hashes(ngram_starts, ngram_starts + PHRASE_WORDS)
    distinct_ngrams, _ = _distinct_and_max_counts(
        ngram_hashes, text_indices[ngram_starts], len(texts)
    )

    line_breaks = np.unique(
        np.searchsorted(starts, np.flatnonzero(characters.points == ord("\n")))
    )
    line_ends = line_breaks[line_breaks > 0]
    line_starts = line_ends - np.diff(line_ends, prepend=0)
    line_hashes = word_span_hasher.hashes(line_starts, line_ends)
    distinct_lines, _ = _distinct_and_max_counts(
        line_hashes, text_indices[line_starts], len(texts)
    )
    last_in_line = ends[line_ends - 1] - 1
    lines = count_per_text(last_in_line)

    ratios = {
        "words": (words, 1),
        "word_length": (non_spaces, words),
        "words_per_line": (words, lines),
        "upper_case_share": (
            count_true(characters.mapped(np.strings.isupper)),
            non_spaces - non_letters,
        ),
        "digit_share": (digits, non_spaces),
        "symbol_share": (
            non_letters - digits - sentence_ends - punctuation,
            non_spaces,
        ),
        "sentence_ends_per_word": (sentence_ends, words),
        "punctuation_per_word": (punctuation, words),
        "words_without_letter_share": (count_per_text(starts[~has_letter]), words),
        "short_word_share": (
            count_per_text(starts[ends - starts <= SHORT_WORD_LENGTH]),
            words,
        ),
        "distinct_word_share": (distinct_words, words),
        "commonest_word_share": (max_word_frequency, words),
        "doubled_word_share": (count_per_text(starts[repeats_previous]), words),
        "distinct_phrase_share": (
            distinct_ngrams,
            count_per_text(starts[ngram_starts]),
        ),
        "distinct_line_share": (distinct_lines, lines),
        "finished_line_share": (
            count_per_text(last_in_line[is_terminator[last_in_line]]),
            lines,
        ),
    }
    columns = [
        numerator / np.maximum(denominator, 1)
        for numerator, denominator in map(ratios.get, FEATURES)
    ]
    return np.column_stack(columns).astype(np.float32)


def _distinct_and_max_counts(
    hashes: np.ndarray, texts: np.ndarray, text_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct hash count and the frequency of its most common hash."""
    text_bits = text_count.bit_length()
    keys = np.sort(texts.view(np.uint64) << (64 - text_bits) | hashes >> text_bits)
    run_starts = np.flatnonzero(is_run_start(keys))
    text_indices = (keys[run_starts] >> (64 - text_bits)).view(np.int64)
    max_counts = np.zeros(text_count, np.int64)
    np.maximum.at(max_counts, text_indices, np.diff(run_starts, append=len(keys)))
    return np.bincount(text_indices, minlength=text_count), max_counts
