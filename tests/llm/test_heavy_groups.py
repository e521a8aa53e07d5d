"""Skew tests for join and group-by operators: one text, source or host covers half the rows."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from gridtriage.llm import queries
from gridtriage.llm.simhash import drop_near_duplicates
from gridtriage.llm.urls import classify_urls
from gridtriage.session import small_frame
from tests.llm.support import generate_text, write_tables
from tests.support import row_multiset

ROWS, HALF = 160_000, 80_000
DUPLICATED_TEXT = generate_text(0, 18)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Write tables whose even rows share a hot key, large enough to be split across tasks."""
    id_col = col("id")
    df = spark.range(0, ROWS, numPartitions=4)

    def make_skewed_column(hot_value: str, default_col):
        return when(id_col % 2 == 0, hot_value).otherwise(default_col.cast("string"))

    text = make_skewed_column(DUPLICATED_TEXT, id_col)
    source = make_skewed_column("heavy", id_col % 5)
    url = make_skewed_column("http://heavy.example.org/es/", id_col)
    return write_tables(
        tmp_path_factory.mktemp("heavy"),
        documents=df.select(id_col, text, source).toDF("doc_id", "text", "source"),
        pages=df.select(id_col, url, text).toDF("page_id", "url", "html"),
        benchmark=small_frame(
            spark, [(1, DUPLICATED_TEXT)], "item_id bigint, text string"
        ),
    )


def test_exact_dedup_with_skewed_text(spark, folder):
    counts = queries.exact_copies(spark, folder).groupBy("group_size", "kept").count()
    assert set(row_multiset(counts)) == {
        (1, True, HALF),
        (HALF, True, 1),
        (HALF, False, HALF - 1),
    }


def test_near_dedup_with_skewed_text(spark, folder):
    deduped_df = drop_near_duplicates(queries.read_table(spark, folder, "documents"))
    assert deduped_df.agg(count("*"), F.sum("doc_id")).first() == (HALF + 1, HALF**2)


def test_contamination_with_skewed_text(spark, folder):
    result = queries.benchmark_contamination(spark, folder)
    assert set(row_multiset(result.groupBy(col("doc_id") % 2, "coverage").count())) == {
        (0, 1.0, HALF),
        (1, None, HALF),
    }


def test_mixture_with_skewed_source(spark, folder):
    mixed = queries.source_mixture(spark, folder)
    source_totals = (
        mixed.groupBy("source", "target").agg(F.sum("taken"), count("*")).collect()
    )
    assert all(abs(sampled - target) <= 0.5 for _, target, sampled, _ in source_totals)
    assert sum(row_count for *_, row_count in source_totals) == ROWS


def test_revisit_records_with_skewed_payload(spark, folder):
    counts = (
        queries.archived_pages(spark, folder)
        .groupBy("record_type", "refers_to")
        .count()
    )
    assert set(row_multiset(counts)) == {
        ("response", None, HALF + 1),
        ("revisit", 0, HALF - 1),
    }


def test_archiving_deduplicates_heavily_repeated_capture(spark, folder, tmp_path):
    skewed_id = col("page_id") * (col("page_id") % 2)
    pages = queries.read_table(spark, folder, "pages").withColumn("page_id", skewed_id)
    result = queries.archived_pages(spark, write_tables(tmp_path, pages=pages))
    assert result.agg(count("*"), F.sum("page_id")).first() == (HALF + 1, HALF**2)


def test_url_classification_with_skewed_host_and_no_broadcast(spark, folder):
    rules = small_frame(spark, queries.URL_RULES, "rule string, verdict string")
    classified = classify_urls(
        queries.read_table(spark, folder, "pages"), rules, most_broadcast_bytes=0
    )
    assert set(row_multiset(classified.groupBy("rule").count())) == {
        ("example.org/es/", HALF),
        (None, HALF),
    }
