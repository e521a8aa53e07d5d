"""Ingest a folder of CSV files into one monthly partition of an external Parquet table."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    min_by,
    mode,
    monotonically_increasing_id,
)

from gridtriage.functions.csv_fields import (
    column_positions,
    normalize_header_names,
    deduplicate_column_names,
    header_names,
    extract_columns,
    split_fields,
)
from gridtriage.functions.text import is_blank
from gridtriage.operators.reshape import union_by_name
from gridtriage.sources.schemes import PartitionScheme
from gridtriage.sources.tables import PartitionedTable
from gridtriage.sources.workspace import temporary_copies, materialize_as_parquet

# Spark adds a default open cost of 4 MB per file when packing files into tasks. Files under 1/32 of
# that size can be coalesced by a factor of 32 without exceeding a task's usual input size.
COALESCE_FACTOR = 32
SMALL_FILE_BYTES = 4 * 2**20 // COALESCE_FACTOR


def ingest_csv(
    spark: SparkSession,
    database: str,
    table: str,
    input_path: str,
    year: int,
    month: int,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Overwrite one monthly partition with the rows of CSV files and return that partition.

    The database and the table, at <database>.db/<table>, are created if missing. If `columns` is
    omitted, an existing table keeps its schema and a new table takes its columns from the most
    common header, with their original spelling.
    """
    target = PartitionedTable(spark, database, table, PartitionScheme.DELIVERY_MONTH)
    if columns is None and target.exists():
        columns = target.read().drop(*target.scheme.columns).columns
    with temporary_copies(spark):
        target.overwrite_partition(
            read_csv_files(spark, input_path, columns), (year, month)
        )
    return target.read_partitions((year, month))


def read_csv_files(
    spark: SparkSession, path: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read the data lines of a CSV file, folder or glob pattern, with every column as a string.

    Spark's CSV reader applies one file's header to all files by position, silently swapping values
    when a file has a different column order. Instead, fields are parsed by position and then
    resolved by name against their own file's header, ignoring case and surrounding spaces.
    Lines are parsed as in a landing zone, and only empty or all-space lines are skipped.

    The files are scanned once. Lines are joined to their header per input split, so a large file is
    spread across tasks, and they are never sorted. Small files are coalesced into fewer tasks.
    """
    raw_lines = (
        spark.read.text(path)
        .filter(~is_blank("value"))
        .select(
            "_metadata.file_path",
            col("_metadata.file_block_start").alias("split"),
            "_metadata.file_size",
            "value",
        )
    )
    coalesced = _coalesce_small_files(raw_lines).drop("file_size")
    lines = materialize_as_parquet(
        coalesced.withColumn("line", monotonically_increasing_id()), "lines"
    )
    splits = materialize_as_parquet(
        lines.groupBy("file_path", "split").agg(F.min("line").alias("line")), "splits"
    )
    first_lines = splits.groupBy("file_path").agg(min_by("line", "split").alias("line"))
    headers = lines.join(first_lines, "line", "left_semi").drop("split")
    splits_with_headers = materialize_as_parquet(
        splits.drop("line").join(headers, "file_path"), "headers"
    )

    columns = columns or _most_common_header_names(
        splits_with_headers.drop("split").distinct(), path
    )
    layouts = splits_with_headers.withColumn(
        "names", normalize_header_names("value")
    ).select(
        "file_path",
        "split",
        col("line").alias("header_line"),
        column_positions("names", columns).alias("positions"),
    )
    return (
        lines.join(layouts, ["file_path", "split"])
        .filter(col("line") != col("header_line"))
        .withColumn("fields", split_fields("value"))
        .select(extract_columns(col("fields"), col("positions"), columns))
    )


def _coalesce_small_files(lines: DataFrame) -> DataFrame:
    """Coalesce small files into fewer partitions, preserving line order within each split."""
    is_small = col("file_size") < SMALL_FILE_BYTES
    small_file_lines = lines.filter(is_small)
    cores = lines.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        cores, ceil(small_file_lines.rdd.getNumPartitions() / COALESCE_FACTOR)
    )
    return union_by_name(
        [lines.filter(~is_small), small_file_lines.coalesce(num_partitions)]
    )


def _most_common_header_names(headers: DataFrame, path: str) -> list[str]:
    layouts = headers.groupBy(normalize_header_names("value").alias("layout")).agg(
        count("*").alias("files"), mode("value", deterministic=True).alias("header")
    )
    most_common = (
        layouts.orderBy(desc("files"), "layout").select(header_names("header")).first()
    )
    if most_common is None:
        raise ValueError(f"No CSV header found in {path}")
    return deduplicate_column_names(most_common[0])
