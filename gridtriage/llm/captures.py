"""Assemble WARC records into one nested row per capture.

A crawler stores each fetch as a response or revisit record plus request and metadata records,
linked by WARC-Concurrent-To. The reference can point in either direction and the records can be in
different files, so they are joined on record IDs rather than matched by position.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    get,
    isnotnull,
    lit,
    struct,
    transform,
    try_element_at,
    when,
)

from gridtriage.llm.repeats import find_duplicate_key_hashes
from gridtriage.operators.joins import salted_left_join
from gridtriage.operators.reshape import union_by_name
from gridtriage.sources.workspace import materialize_as_parquet

RESPONSE_TYPES = ("response", "revisit")
COMPANION_COLUMNS = {"request": "requests", "metadata": "metadata"}
# Join key prefixes: a request or metadata record either has an ID (IS) or references it (NAMES).
IS, NAMES = "is", "names"


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return (capture_id, response, requests, metadata) for each response or revisit record.

    `records` requires record_id, record_type and concurrent_to. response is a struct of all input
    columns; requests and metadata are possibly empty arrays of the same struct, sorted by
    record_id. Every input column is shuffled, so drop unneeded ones first, especially payloads.

    A request or metadata record belongs to a capture if either references the other, or if it
    references a record that this capture and no other references. Unmatched records, records of
    other types and records with a null ID are dropped. Records are deduplicated by record_id.
    Empty input produces empty output.
    """
    deduplicated = _deduplicate_records(
        records.filter(isnotnull("record_id")).select(
            "record_id", "record_type", "concurrent_to", struct("*").alias("record")
        )
    )
    is_response = col("record_type").isin(*RESPONSE_TYPES)
    responses = deduplicated.filter(is_response).withColumn(
        "capture_id", col("record_id")
    )
    companions = deduplicated.filter(col("record_type").isin(*COMPANION_COLUMNS))

    reference_keys = transform(
        coalesce("concurrent_to", array()), lambda ref_id: _link_key(NAMES, ref_id)
    )
    join_key = explode(
        array_append(reference_keys, _link_key(IS, col("record_id")))
    ).alias("link")
    record_columns = ["record_id", "record_type", "record"]
    matched = salted_left_join(
        [companions.select(join_key, *record_columns), _build_capture_links(responses)],
        "link",
    ).filter(isnotnull("capture_id"))

    return (
        union_by_name(
            df.select("capture_id", *record_columns) for df in (responses, matched)
        )
        .repartition("capture_id")
        .dropDuplicates(["capture_id", "record_id"])
        .groupBy("capture_id")
        .agg(
            get(_collect_records_by_type(*RESPONSE_TYPES), 0).alias("response"),
            *[
                _collect_records_by_type(record_type).alias(column)
                for record_type, column in COMPANION_COLUMNS.items()
            ],
        )
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Add `original`, a struct of all columns of the capture that a revisit refers to.

    It is null for responses and for revisits whose original is not in `captures`. The assembled
    records must include refers_to. Any number of revisits can refer to the same original.
    """
    materialized = materialize_as_parquet(captures, "captures")
    is_revisit = col("response.record_type").eqNullSafe("revisit")
    revisits = materialized.filter(is_revisit).withColumn(
        "wanted", col("response.refers_to")
    )
    responses = materialized.filter(~is_revisit)
    originals = responses.select(
        col("capture_id").alias("wanted"),
        struct(*materialized.columns).alias("original"),
    )
    return union_by_name(
        [responses, salted_left_join([revisits, originals], "wanted").drop("wanted")]
    )


def get_metadata_field(metadata: Column, name: str) -> Column:
    """Return the first non-null value of field `name` in a capture's metadata records."""
    values = transform(
        metadata, lambda record: try_element_at(record["fields"], lit(name))
    )
    return get(array_compact(values), 0)


def _deduplicate_records(records: DataFrame) -> DataFrame:
    """Materialize one row per record_id so that duplicates do not fan out in the join."""
    materialized = materialize_as_parquet(records, "records")
    if find_duplicate_key_hashes(materialized, ["record_id"]).isEmpty():
        return materialized
    return materialize_as_parquet(
        materialized.dropDuplicates(["record_id"]), "distinct_records"
    )


def _link_key(relation: str, record_id: Column) -> Column:
    return concat(lit(f"{relation} "), record_id)


def _build_capture_links(responses: DataFrame) -> DataFrame:
    """Return (link, capture_id), mapping record join keys to their captures.

    An IS key matches at most one record and a NAMES key at most two captures. This avoids a
    many-to-many join blowup, even when all records reference the same ID.
    """
    references = responses.select(
        "capture_id", explode("concurrent_to").alias("record_id")
    )
    exclusive_references = (
        references.groupBy("record_id")
        .agg(F.min("capture_id").alias("capture_id"), F.max("capture_id").alias("last"))
        .filter(col("capture_id") == col("last"))
    )
    return union_by_name(
        df.select(_link_key(relation, col("record_id")).alias("link"), "capture_id")
        for relation, df in [
            (NAMES, responses),
            (IS, references),
            (NAMES, exclusive_references),
        ]
    )


def _collect_records_by_type(*record_types: str) -> Column:
    records = collect_list(when(col("record_type").isin(*record_types), col("record")))
    return array_sort(
        records, lambda a, b: when(a["record_id"] < b["record_id"], -1).otherwise(1)
    )
