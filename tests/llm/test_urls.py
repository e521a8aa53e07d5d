"""Tests for URL rule matching against brute force, and for the underlying Bloom filter."""

import re
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import xxhash64

from gridtriage.llm import queries, sql
from gridtriage.llm.bloom import BlockedBloomFilter, bloom_split_join
from gridtriage.llm.urls import classify_urls, filter_allowed_pages
from gridtriage.session import small_frame
from tests.llm.support import (
    PAGE_SCHEMA,
    assert_matches_sql,
    with_conflicting_columns,
    write_tables,
)
from tests.support import row_multiset, get_final_plan, get_sample_dir

RULES_SCHEMA = "rule string, verdict string"
# Synthetic test URLs.
HOSTS = [
    "org",
    "Example.ORG",
    "a.b.example.org",
    "badexample.org",
    "example.org:80",
    "É.com",
    "",
]
PATHS = [
    "",
    "/",
    "/es",
    "/es/1",
    "/ES/",
    "/en/148?x=/es/",
    "/de/#top",
    "?next=http://x.com/de/",
]
URLS = [f"https://{host}{path}" for host, path in product(HOSTS, PATHS)]
URLS += [None, "", "example.org/es/", "://x.com/de/\n"]
URLS += ["http://" + "a." * 5_000 + "com/de/" * 5_000]


def brute_force_rule_match(url: str | None, rules: dict[str, str]) -> tuple:
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
    matches = [(0, "allow", None)]
    for rule, verdict in rules.items():
        domain, slash, path_prefix = rule.partition("/")
        if f".{host}".endswith(f".{domain}") and path.startswith(slash + path_prefix):
            matches.append((len(rule), verdict, rule))
    _, verdict, rule = max(matches)
    return host, path, rule, verdict


def test_job_matches_reference_sql(spark, tmp_path):
    pages_df = small_frame(
        spark, [(n, url, None) for n, url in enumerate(URLS)], PAGE_SCHEMA
    )
    for input_dir in (get_sample_dir("sf0.01"), write_tables(tmp_path, pages=pages_df)):
        assert_matches_sql(
            queries.url_verdicts(spark, input_dir), sql.URL_VERDICTS, input_dir, "pages"
        )


@pytest.mark.parametrize(
    "most_bytes, join", [(10**6, "BroadcastHash"), (1, "ShuffledHash")]
)
def test_large_rule_set_is_exact_even_with_saturated_bloom_filter(
    spark, most_bytes, join
):
    rules = dict(queries.URL_RULES) | {
        f"site{n}.example/{n}": "block" for n in range(2_000)
    }
    rules |= {"b.example.org": "allow", "example.org/e": "block", "org:80/": "block"}
    malformed_rules = [
        ("HTTP://COM/de/?x", "allow"),
        (None, "block"),
        ("/es/", "block"),
        ("org", None),
    ]
    rows = [(n % 7 or None, url, None) for n, url in enumerate(URLS)] * 2
    classified_df = classify_urls(
        with_conflicting_columns(small_frame(spark, rows, PAGE_SCHEMA)),
        small_frame(spark, [*rules.items(), *malformed_rules], RULES_SCHEMA),
        most_filter_bytes=most_bytes,
        most_broadcast_bytes=most_bytes,
    )
    assert row_multiset(classified_df) == row_multiset(
        (n, *brute_force_rule_match(url, rules)) for n, url, _ in rows
    )
    assert join in get_final_plan(classified_df)


def test_rules_of_varying_length_match_only_their_hosts(spark):
    rules = {
        f"{'w.' * (n % 3)}site{n}.example/{'a' * n}": "block" for n in range(0, 200, 2)
    }
    urls = [f"http://w.site{n}.example/{'a' * 100}" for n in range(200)]
    pages_df = small_frame(
        spark, [(n, url, None) for n, url in enumerate(urls)], PAGE_SCHEMA
    )
    classified_df = classify_urls(
        pages_df, small_frame(spark, list(rules.items()), RULES_SCHEMA)
    )
    assert row_multiset(classified_df) == row_multiset(
        (n, *brute_force_rule_match(url, rules)) for n, url in enumerate(urls)
    )


@pytest.mark.parametrize("default", ["allow", "block"])
def test_filter_returns_allowed_pages_unchanged(spark, default):
    def is_allowed(url: str | None) -> bool:
        *_, rule, verdict = brute_force_rule_match(url, dict(queries.URL_RULES))
        return (verdict if rule else default) == "allow"

    rows = [(n % 7 or None, url, f"<p>{n}") for n, url in enumerate(URLS)] * 2
    pages_df = with_conflicting_columns(small_frame(spark, rows, PAGE_SCHEMA))
    rules_df = small_frame(spark, queries.URL_RULES, RULES_SCHEMA)
    expected = [page for page in pages_df.collect() if is_allowed(page.url)]
    assert 0 < len(expected) < len(rows)
    assert row_multiset(
        filter_allowed_pages(pages_df, rules_df, default)
    ) == row_multiset(expected)
    assert filter_allowed_pages(pages_df.limit(0), rules_df, default).collect() == []


def test_handles_empty_rules_or_pages(spark):
    pages_df = small_frame(spark, [(1, "http://a.org/", None)], PAGE_SCHEMA)
    classified_df = classify_urls(
        pages_df, small_frame(spark, [], RULES_SCHEMA), default="block"
    )
    assert row_multiset(classified_df) == row_multiset(
        [(1, "a.org", "/", None, "block")]
    )
    assert (
        classify_urls(
            pages_df.limit(0), small_frame(spark, queries.URL_RULES, RULES_SCHEMA)
        ).collect()
        == []
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes_df = spark.range(220_000).select("id", xxhash64("id").alias("hash"))
    bloom_filter = BlockedBloomFilter.of(hashes_df.filter("id < 20000").select("hash"))
    hit_indices = bloom_filter.passing(hashes_df.toArrow()["hash"].to_numpy())
    assert np.array_equal(hit_indices[:20_000], np.arange(20_000))
    assert len(hit_indices) - 20_000 < 0.002 * 200_000
    assert len(hit_indices) - 20_000 == pytest.approx(
        bloom_filter.false_hit_rate() * 200_000, rel=0.3
    )
    assert (
        BlockedBloomFilter.of(
            hashes_df.select("hash"), most_bytes=640
        ).blocks.value.nbytes
        == 640
    )


@pytest.mark.parametrize(
    "most_bytes, least_spared", [(10**6, 7_900), (1_500, 6_000), (64, 0)]
)
def test_bloom_split_join_matches_left_join_at_any_filter_size(
    spark, most_bytes, least_spared
):
    left_df = spark.range(10_000)
    right_df = spark.range(0, 10_000, 5).selectExpr("id", "-id AS value")
    bypassed_df, joined_df = bloom_split_join(left_df, right_df, "id", most_bytes)
    assert bypassed_df.count() >= least_spared
    assert row_multiset(joined_df.unionByName(bypassed_df, True)) == row_multiset(
        left_df.join(right_df, "id", "left")
    )
