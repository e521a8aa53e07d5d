"""Per-table partition reports, derived from a catalog listing."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    get,
    posexplode,
    sort_array,
)

from gridtriage.functions.months import (
    ordinal_to_date,
    month_columns,
    month_key,
    month_ordinal,
)
from gridtriage.functions.partition_names import (
    parse_year_month,
    extract_year_month,
    extract_run_date,
)
from gridtriage.functions.text import calendar_day
from gridtriage.operators.reshape import union_with_label
from gridtriage.sources.tables import PartitionedTable


def list_partitions(tables: Iterable[PartitionedTable]) -> DataFrame:
    """Build a catalog listing of live tables, flagging the latest partitions, which loads read."""
    return union_with_label(
        {table.name: _list_table_partitions(table) for table in tables}, "table_name"
    )


def parse_partitions(catalog: DataFrame) -> DataFrame:
    """Parse file_year, file_month and execution_date from the spec; null if missing or invalid."""
    spec = col("partition_spec")
    return (
        catalog.withColumns(
            {"_month": extract_year_month(spec), "_run_date": extract_run_date(spec)}
        )
        .withColumns(parse_year_month("_month"))
        .withColumn("execution_date", calendar_day(col("_run_date")))
        .drop("_month", "_run_date")
    )


def get_latest_partitions(catalog: DataFrame) -> DataFrame:
    """Return each table's latest month and run date, and its count of unparseable specs."""
    is_unparseable = col("file_year").isNull() & col("execution_date").isNull()
    return (
        parse_partitions(catalog)
        .groupBy("table_name")
        .agg(
            count("*").alias("partition_count"),
            count_if(is_unparseable).alias("unreadable_count"),
            *month_columns(F.max(month_key())),
            F.max("execution_date").alias("execution_date"),
        )
    )


def month_gaps(catalog: DataFrame) -> DataFrame:
    """Return the ranges of missing calendar months between each table's first and last month."""
    # Valid months fall in the years 2000 to 2999, so each collected set has at most 12,000 entries.
    months = (
        parse_partitions(catalog)
        .groupBy("table_name")
        .agg(sort_array(collect_set(month_ordinal())).alias("months"))
        .select("table_name", "months", posexplode("months").alias("index", "ordinal"))
    )
    ordinal = col("ordinal")
    next_ordinal = get("months", col("index") + 1)
    return months.filter(next_ordinal - ordinal > 1).select(
        "table_name",
        ordinal_to_date(ordinal + 1).alias("gap_start"),
        ordinal_to_date(next_ordinal - 1).alias("gap_end"),
        (next_ordinal - ordinal - 1).alias("months_missing"),
    )


def _list_table_partitions(table: PartitionedTable) -> DataFrame:
    listing = table.listing()
    partitions = {spec: table.scheme.parse(spec) for (spec,) in listing.collect()}
    latest = max(filter(None, partitions.values()), default=())
    latest_specs = [
        spec for spec, partition in partitions.items() if partition == latest
    ]
    return listing.withColumn("is_newest", col("partition_spec").isin(latest_specs))
