"""Tests for the toxicity and quality classifiers: held-out metrics, features and edge cases."""

import re
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from gridtriage.llm import quality, queries, toxicity
from gridtriage.llm.additive import fit_additive_model
from gridtriage.llm.labels import is_held_out, sample_labelled_documents, predict_labels
from gridtriage.llm.quality import FEATURES, text_features, train_quality
from gridtriage.llm.toxicity import BUCKET_BITS, Vocabulary, train_toxicity
from gridtriage.session import small_frame
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    make_edge_case_documents,
    generate_text,
    write_tables,
)
from tests.support import row_multiset, get_sample_dir

LABEL_SCHEMA = "doc_id bigint, quality int, toxic int"
CLASSIFIER_QUERIES = {
    "toxic": queries.toxicity_scores,
    "quality": queries.quality_scores,
}


@pytest.mark.parametrize("label, least_recall", [("toxic", 0.9), ("quality", 0.97)])
def test_held_out_recall_and_precision_for_both_classes(spark, label, least_recall):
    sf_dir = get_sample_dir("sf0.1")
    scored = CLASSIFIER_QUERIES[label](spark, sf_dir).join(
        queries.read_table(spark, sf_dir, "labels"), "doc_id"
    )
    confusion_matrix = row_multiset(
        scored.filter("held_out").select(label, "predicted")
    )
    for cls in (0, 1):
        tp = confusion_matrix[cls, cls]
        fn = confusion_matrix[cls, 1 - cls]
        assert tp / (tp + fn) >= least_recall
        assert tp / (tp + confusion_matrix[1 - cls, cls]) >= 0.95


@pytest.mark.parametrize("label", CLASSIFIER_QUERIES)
def test_scores_are_independent_of_held_out_labels_sources_and_partitioning(
    spark, tmp_path, label
):
    sf_dir = get_sample_dir("sf0.001")
    docs, labels = (
        queries.read_table(spark, sf_dir, table) for table in ("documents", "labels")
    )
    modified_dir = write_tables(
        tmp_path,
        documents=docs.withColumns({"source": lit("x"), "lang": lit("x")}).repartition(
            3
        ),
        labels=labels.withColumn(label, F.abs(col(label) - is_held_out().cast("int"))),
    )
    scored = CLASSIFIER_QUERIES[label](spark, sf_dir).collect()
    assert row_multiset(CLASSIFIER_QUERIES[label](spark, modified_dir)) == row_multiset(
        scored
    )
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 3 == 1) for row in scored
    )


@pytest.mark.parametrize("train", [train_toxicity, train_quality])
@pytest.mark.parametrize(
    "labels",
    [
        [],
        [(1, 1, 1), (6, 1, 1)],
        [(3, 0, 0), (4, 1, 1)],
        [
            (1, 1, 0),
            (1, 0, 1),
            (2, None, None),
            (None, 1, 1),
            (7, 0, 0),
            (8, 1, 0),
            (99, 0, 5),
        ],
    ],
    ids=["none", "one class", "empty texts", "odd"],
)
def test_edge_case_documents_and_labels_produce_valid_scores(spark, train, labels):
    docs = make_edge_case_documents(spark)
    model = train(docs, small_frame(spark, labels, LABEL_SCHEMA))
    scored = predict_labels(docs, model.score(), 0.5).collect()
    assert Counter(row.doc_id for row in scored) == Counter(
        row[0] for row in EDGE_CASE_DOCUMENTS
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scored
    )
    score_by_id = {row.doc_id: row.score for row in scored}
    assert score_by_id[3] == score_by_id[4] and score_by_id[1] == score_by_id[2]
    assert labels or set(score_by_id.values()) == {0.5}
    assert predict_labels(docs.filter("doc_id = 0"), model.score(), 0.5).collect() == []


@pytest.mark.parametrize("label_count", [0, 1_000])
@pytest.mark.parametrize(
    "train, save, load",
    [
        (train_toxicity, toxicity.save_toxicity, toxicity.load_toxicity),
        (train_quality, quality.save_quality, quality.load_quality),
    ],
    ids=["toxicity", "quality"],
)
def test_save_load_round_trip_preserves_scores(
    spark, tmp_path, train, save, load, label_count
):
    sf_dir = get_sample_dir("sf0.001")
    model_path = str(tmp_path / "model")
    docs, labels = (
        queries.read_table(spark, sf_dir, table) for table in ("documents", "labels")
    )
    model = train(docs, labels.limit(label_count))
    save(spark, model, model_path)
    scores = docs.select(model.score(), load(spark, model_path).score()).collect()
    assert all(trained == loaded for trained, loaded in scores)


def test_training_sample_respects_row_limit_with_duplicate_ids(spark):
    docs = documents(spark, [(n % 20, f"text {n}") for n in range(200)])
    labels = small_frame(spark, [(n, 1, 1) for n in range(20)] * 2, LABEL_SCHEMA)
    assert sample_labelled_documents(docs, labels, "toxic", most_rows=5).count() == 5


def test_ngram_values_match_reference_implementation():
    texts = ["Ab, ab-AB abcdefgh", "", "é", "x " * 500]
    full_vocabulary = Vocabulary(np.arange(1 << BUCKET_BITS), lengths=(3, 5))
    text_indices, _, values = full_vocabulary.occurrences(pa.array(texts))
    for index, text in enumerate(texts):
        words = [f" {word} " for word in re.findall(r"[^\W_]+", text.lower())]
        ngrams = Counter(
            w[i : i + n] for w in words for n in (3, 5) for i in range(len(w) - n + 1)
        )
        expected = [n / (n + 0.5 + (len(text) + 2) / 1000) for n in ngrams.values()]
        assert sorted(values[text_indices == index]) == pytest.approx(sorted(expected))


def test_detects_learned_toxic_term_case_insensitively_and_at_end_of_text(spark):
    # 'zorblat' is a synthetic toxic term.
    docs = documents(
        spark,
        [(n, generate_text(n, 40) + " zorblat" * (n % 4 == 0)) for n in range(200)],
    )
    labels = small_frame(
        spark, [(n, 1, int(n % 4 == 0)) for n in range(200)], LABEL_SCHEMA
    )
    model = train_toxicity(docs, labels)
    short_text = generate_text(500, 40)
    long_text = generate_text(501, 20_000)
    texts = [
        short_text,
        short_text + " ZORBLAT!",
        long_text,
        long_text + " zorblat" * 500,
    ]
    assert (model.score_texts(pa.array(texts)) >= 0.7).tolist() == [
        False,
        True,
        False,
        True,
    ]
    _, features, _ = model.vocabulary.occurrences(pa.array(["zorblat"]))
    assert len(features) and (model.ratios[features] > 2).all()


def test_text_features_match_hand_computed_values():
    texts = ["", "Go go go 42 ##.\n\nGo go go 42 ##.\r\nyes, no", " \n", "a"]
    empty, example, blank, _ = (
        dict(zip(FEATURES, row)) for row in text_features(pa.array(texts))
    )
    assert set(empty.values()) == set(blank.values()) == {0}
    assert example == pytest.approx(
        {
            "words": 12,
            "word_length": 28 / 12,
            "words_per_line": 4,
            "upper_case_share": 2 / 17,
            "digit_share": 4 / 28,
            "symbol_share": 4 / 28,
            "sentence_ends_per_word": 2 / 12,
            "punctuation_per_word": 1 / 12,
            "words_without_letter_share": 4 / 12,
            "short_word_share": 11 / 12,
            "distinct_word_share": 6 / 12,
            "commonest_word_share": 4 / 12,
            "doubled_word_share": 2 / 12,
            "distinct_phrase_share": 7 / 10,
            "distinct_line_share": 2 / 3,
            "finished_line_share": 2 / 3,
        }
    )
    assert not text_features(pa.array([""])).any()


def test_pairwise_term_learns_xor_interaction():
    features = np.random.default_rng(0).normal(size=(4_000, 5))
    labels = ((features[:, 1] > 0) ^ (features[:, 3] > 0.2)).astype(int)

    def fit_and_evaluate(pair_count: int):
        model = fit_additive_model(features[:3_000], labels[:3_000], pair_count)
        return (
            model,
            ((model.chances(features[3_000:]) >= 0.5) == labels[3_000:]).mean(),
        )

    model, accuracy = fit_and_evaluate(pair_count=1)
    assert model.terms[-1].features == (1, 3) and accuracy > 0.95
    assert fit_and_evaluate(pair_count=0)[1] < 0.65


def test_explain_returns_sorted_feature_contributions(spark):
    contributions = queries.train_quality_model(
        spark, get_sample_dir("sf0.01")
    ).explain("spam " * 300)
    assert (
        set(FEATURES) < set(contributions) and contributions["doubled_word_share"] < 0
    )
    assert list(contributions.values()) == sorted(contributions.values())
