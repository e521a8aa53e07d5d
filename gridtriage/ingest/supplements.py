"""Upsert late-arriving rows from CSV supplements into their monthly partitions."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnotnull, isnull, lit, struct, when

from gridtriage.functions.months import MONTH, Month
from gridtriage.functions.text import equipment_number
from gridtriage.ingest import landing
from gridtriage.operators.joins import lookup_join
from gridtriage.operators.reshape import union_by_name
from gridtriage.plans import levels
from gridtriage.session import run_concurrently
from gridtriage.sources.merges import merge_into
from gridtriage.sources.schemas import CUSTOMER_COLUMNS, CUSTOMER_TABLE, TEXT_COLUMNS
from gridtriage.sources.tables import PartitionedTable
from gridtriage.sources.workspace import temporary_copies, materialize_as_parquet

KEPT = "kept"
REPLACED = "replaced"
INSERTED = "inserted"
MERGED_COLUMNS = (
    "equip",
    *TEXT_COLUMNS[CUSTOMER_TABLE],
    "customer_impact",
    "origin",
    "file_id",
)
QUARANTINE_COLUMNS = ("file_id", "file_name", "line_no", "line_text")


def to_merged_schema(raw_customers_df: DataFrame) -> DataFrame:
    """Convert raw customer snapshots to the schema of the merge target table."""
    provenance_cols = {"origin": lit(KEPT), "file_id": lit(None).cast("bigint")}
    return _add_customer_impact(raw_customers_df.withColumns(provenance_cols)).select(
        *MERGED_COLUMNS, *MONTH
    )


def merge_supplements(
    table: PartitionedTable,
    month: Month,
    files: DataFrame,
    lines: DataFrame,
    folder: str = landing.CUSTOMER_FOLDER,
) -> DataFrame:
    """Upsert the folder's supplements for a month into the table and return that partition.

    For each equipment number, the rows from the latest file containing it replace all its existing
    rows. Rows without a valid equipment number go to the same partition of <table>_quarantine.
    The merge is idempotent, including the `origin` column.
    """
    supplement_files_df = landing.filter_files_by_month(
        landing.deliveries(files, folder), month
    )
    records_df = landing.records(supplement_files_df, lines, CUSTOMER_COLUMNS)
    staged_df = materialize_as_parquet(
        records_df.withColumn("equip", equipment_number("equip")), "supplements"
    )
    valid_df = staged_df.filter(isnotnull("equip"))
    rejected_df = staged_df.filter(isnull("equip")).select(*QUARANTINE_COLUMNS)

    def upsert(existing_df: DataFrame) -> DataFrame:
        latest_files_df = _select_latest_files(valid_df, existing_df)
        unchanged_df = lookup_join(existing_df, latest_files_df, "equip", "left_anti")
        updates_df = _add_customer_impact(
            lookup_join(valid_df, latest_files_df, ["equip", "file_id"], "inner")
        )
        merged_df = union_by_name([unchanged_df, updates_df]).select(*MERGED_COLUMNS)
        return merged_df.withColumns(table.scheme.literals(month))

    quarantine_table = table.partitioned_companion("quarantine")
    run_concurrently(
        table.spark,
        [
            partial(merge_into, table, [month], upsert),
            partial(quarantine_table.overwrite_partition, rejected_df, month),
        ],
    )
    return table.read_partitions(month).select(*MERGED_COLUMNS)


def merge_deliveries(
    table: PartitionedTable,
    folder: str,
    files: DataFrame,
    lines: DataFrame,
    exact_width: bool = False,
) -> list[Month]:
    """Upsert all dated files in a folder into a raw table and return the affected months.

    For each month and equipment number, the valid rows from the latest file that has any replace
    all existing rows. Rows with no equipment number or no existing partition for their month go to
    <table>_quarantine with a `reason`. If `exact_width` is set, lines whose field count differs
    from their header's are quarantined too. The merge is idempotent.
    """
    columns = table.read().drop(*MONTH).columns
    merge_keys = ["equip", *MONTH]
    dated_files_df = landing.with_delivery_month(
        landing.deliveries(files, folder)
    ).dropna(subset="year")
    dated_files_df = dated_files_df.withColumns(
        {f"file_{c}": col(c).cast("int") for c in ("year", "month")}
    )
    rejection_reason = (
        when(lit(exact_width) & (col("surplus_fields") != 0), "wrong number of fields")
        .when(isnull("equip"), "no equipment number")
        .when(~table.scheme.selects(table.partitions()), "month not stored")
    )
    with temporary_copies(table.spark):
        records_df = landing.records(dated_files_df, lines, columns)
        parsed_df = records_df.withColumn("equip", equipment_number("equip"))
        staged_df = materialize_as_parquet(
            parsed_df.withColumn("reason", rejection_reason), "deliveries"
        )
        rejected_df = staged_df.filter(isnotnull("reason")).select(
            *QUARANTINE_COLUMNS, "reason"
        )
        table.companion("quarantine").replace(rejected_df)

        valid_df = staged_df.filter(isnull("reason"))
        latest_file_id = F.max(struct("modified_at", "file_id"))["file_id"].alias(
            "file_id"
        )
        latest_files_df = materialize_as_parquet(
            valid_df.groupBy(merge_keys).agg(latest_file_id), "latest_files"
        )
        updates_df = valid_df.join(
            latest_files_df, [*merge_keys, "file_id"], "left_semi"
        ).select(*columns, *MONTH)
        affected_months = table.scheme.partitions_in(latest_files_df)
        merge_into(
            table,
            affected_months,
            lambda df: union_by_name(
                [df.join(latest_files_df, merge_keys, "anti"), updates_df]
            ),
        )
    return affected_months


def _select_latest_files(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the latest file_id for each incoming equip and the origin to assign to its rows."""
    snapshot_keys_df = existing_df.filter(col("origin") != INSERTED).select("equip")
    is_from_snapshot = col("file_id").isNull()
    return (
        union_by_name(
            [incoming_df.select("equip", "modified_at", "file_id"), snapshot_keys_df]
        )
        .groupBy("equip")
        .agg(
            F.max(struct("modified_at", "file_id"))["file_id"].alias("file_id"),
            when(bool_or(is_from_snapshot), REPLACED)
            .otherwise(INSERTED)
            .alias("origin"),
        )
        .filter(col("file_id").isNotNull())
    )


def _add_customer_impact(customers_df: DataFrame) -> DataFrame:
    return levels.with_customer_impact(levels.with_typed_count(customers_df))
