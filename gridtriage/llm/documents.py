"""Filter documents using an operator's keep/drop decisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, concat_ws, struct, xxhash64

from gridtriage.llm.bloom import bloom_split_join
from gridtriage.operators.reshape import union_by_name
from gridtriage.sources.workspace import materialize_as_parquet


def document_key() -> Column:
    """Return a non-null key that distinguishes documents even with null or duplicate IDs."""
    return concat_ws(":", "doc_id", xxhash64("text")).alias("document_key")


def apply_decisions(
    docs: DataFrame, decisions: DataFrame, key: Column | None = None
) -> DataFrame:
    """Filter `docs` by `decisions` (document_key, stays), preserving all columns.

    Documents without a decision pass through and, except for Bloom filter false positives, are not
    shuffled. Documents with a decision are deduplicated to one row if `stays` is true and dropped
    otherwise. `key` overrides the default `document_key` expression.
    """
    unique_decisions = materialize_as_parquet(
        decisions.groupBy("document_key").agg(bool_or("stays").alias("stays")),
        "decisions",
    )
    key = document_key() if key is None else key.alias("document_key")
    keyed_docs = docs.select(key, struct("*").alias("document"))
    unmatched, joined = bloom_split_join(keyed_docs, unique_decisions, "document_key")
    false_positives = joined.filter(col("stays").isNull())
    retained = joined.filter("stays").dropDuplicates(["document_key"])
    return union_by_name([unmatched, false_positives, retained]).select("document.*")
