"""Classify URLs against a list of allow and block rules that may be too large to broadcast.

A rule is a canonical URL such as `example.org/forum/`. It matches URLs on its host or any subdomain
whose path starts with the rule's path. Each URL is expanded into a few candidate join keys, a
blocked Bloom filter discards nearly all keys that have no rule, and an exact hash join with the
rules removes the false positives. A Bloom filter on hosts is applied first, so path prefixes (one
per distinct rule path length) are only generated for URLs whose host may have a rule.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    bool_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    isnull,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from gridtriage.llm.bloom import MAX_FILTER_BYTES, BlockedBloomFilter, bloom_split_join
from gridtriage.llm.texts import text_or_empty
from gridtriage.operators.joins import salted_left_join
from gridtriage.operators.reshape import union_by_name
from gridtriage.sources.workspace import materialize_as_parquet

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
SCHEME_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*://"

MAX_BROADCAST_BYTES = 8 << 20
ROW_OVERHEAD_BYTES = 64


def parse_canonical_url(url: Column) -> dict[str, Column]:
    """Extract the ASCII-lowercased `host` and the `path`; both empty if null or missing '://'."""
    host, path = (
        regexp_extract(text_or_empty(url), HOST_AND_PATH_PATTERN, n) for n in (1, 2)
    )
    return {"host": translate(host, ascii_uppercase, ascii_lowercase), "path": path}


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    most_filter_bytes: int = MAX_FILTER_BYTES,
    most_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return (page_id, host, path, rule, verdict) for each row of `pages` (page_id, url).

    `rules` has the columns rule and verdict. The longest matching rule applies, and block takes
    precedence in a tie. If no rule matches, rule is null and the verdict is `default`; this covers
    null, empty and malformed URLs and an empty rule list. Rules may be duplicated or include a
    scheme. Rules with no host or a verdict other than allow or block are ignored, as are all other
    columns. Rows are classified independently, even with null or duplicate IDs, and empty input
    gives empty output.
    """
    rules = materialize_as_parquet(_canonicalize_rules(rules), "rules")
    rule_stats = rules.agg(
        sort_array(collect_set("labels")).alias("label_counts"),
        sort_array(collect_set("path_length")).alias("path_lengths"),
        zeroifnull(F.sum(octet_length("rule") + ROW_OVERHEAD_BYTES)).alias("bytes"),
    ).first()
    host_filter, url_filter = (
        BlockedBloomFilter.of(rules.select(xxhash64(column)), most_filter_bytes)
        for column in ("host", "rule")
    )
    parsed_urls = (
        pages.select("page_id", "url", monotonically_increasing_id().alias("row"))
        .withColumns(parse_canonical_url(col("url")))
        .drop("url")
    )
    host_misses, host_hits = _split_by_filter_match(
        parsed_urls, "domains", _candidate_domains(rule_stats.label_counts), host_filter
    )
    path_misses, path_hits = _split_by_filter_match(
        host_hits,
        "possible_hits",
        _candidate_url_prefixes(rule_stats.path_lengths),
        url_filter,
    )

    candidates = path_hits.withColumn("rule", explode("possible_hits")).drop(
        "possible_hits"
    )
    verdicts = rules.select("rule", "verdict")
    if rule_stats.bytes <= most_broadcast_bytes:
        joined = candidates.join(broadcast(verdicts), "rule", "left")
    else:
        joined = salted_left_join([candidates, verdicts], "rule", hint="shuffle_hash")
    precedence = when(
        col("verdict").isNotNull(), struct(length("rule"), "verdict", "rule")
    )
    best_matches = joined.groupBy("row", "page_id", "host", "path").agg(
        F.max(precedence).alias("best")
    )
    return union_by_name([best_matches, host_misses, path_misses]).select(
        "page_id",
        "host",
        "path",
        "best.rule",
        coalesce("best.verdict", lit(default)).alias("verdict"),
    )


def filter_allowed_pages(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return the rows of `pages` that `classify_urls` allows, keeping duplicates and all columns.

    Only blocked pages and false positives from a Bloom filter of the blocked URLs are shuffled.
    """
    blocked = (
        classify_urls(pages, rules, default)
        .filter(col("verdict") == BLOCK)
        .select(concat("host", "path").alias("address"), "verdict")
        .distinct()
    )
    join_key = concat(*parse_canonical_url(col("url")).values()).alias("address")
    keyed_pages = pages.select(join_key, struct("*").alias("page"))
    unmatched, joined = bloom_split_join(
        keyed_pages, materialize_as_parquet(blocked, "blocked"), "address"
    )
    return union_by_name([unmatched, joined.filter(isnull("verdict"))]).select("page.*")


def _canonicalize_rules(rules: DataFrame) -> DataFrame:
    rule_url = concat(lit("://"), regexp_replace("rule", SCHEME_PATTERN, ""))
    return (
        rules.select("rule", "verdict")
        .withColumns(parse_canonical_url(rule_url))
        .filter((col("host") != "") & col("verdict").isin(ALLOW, BLOCK))
        .groupBy("host", "path")
        .agg(bool_or(col("verdict") == BLOCK).alias("blocks"))
        .select(
            "host",
            concat("host", "path").alias("rule"),
            when(col("blocks"), BLOCK).otherwise(ALLOW).alias("verdict"),
            size(split("host", r"\.")).alias("labels"),
            length("path").alias("path_length"),
        )
    )


def _candidate_domains(label_counts: list[int]) -> Column:
    """Return the distinct host suffixes for the DNS label counts that occur in the rules."""
    domains = transform(
        lit(label_counts).cast("array<int>"),
        lambda n_labels: call_function("substring_index", "host", lit("."), -n_labels),
    )
    return array_distinct(domains)


def _candidate_url_prefixes(path_lengths: list[int]) -> Column:
    """Concatenate each candidate domain with each path prefix whose length occurs in the rules."""
    lengths = F.filter(
        lit(path_lengths).cast("array<int>"), lambda n: n <= length("path")
    )
    return flatten(
        transform(
            "domains",
            lambda domain: transform(
                lengths, lambda n: concat(domain, left("path", n))
            ),
        )
    )


def _split_by_filter_match(
    df: DataFrame, output_col: str, keys: Column, bloom_filter: BlockedBloomFilter
) -> tuple[DataFrame, DataFrame]:
    """Split rows into Bloom filter (misses, hits), storing the `keys` that pass in `output_col`."""
    hit_mask = bloom_filter.might_contain_each(
        transform(output_col, lambda key: xxhash64(key))
    )
    hit_keys = array_compact(
        zip_with(hit_mask, output_col, lambda hit, key: when(hit, key))
    )
    probed = materialize_as_parquet(
        df.withColumn(output_col, keys).withColumn(output_col, hit_keys), output_col
    )
    return probed.filter(size(output_col) == 0), probed.filter(size(output_col) > 0)
