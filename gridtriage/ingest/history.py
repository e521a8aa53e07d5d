"""Ingest a full history folder, partitioning each file by the month in its name."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gridtriage.ingest import landing
from gridtriage.session import run_concurrently
from gridtriage.sources.tables import PartitionedTable


def ingest_history(
    files: DataFrame,
    lines: DataFrame,
    folder: str,
    columns: Sequence[str],
    table: PartitionedTable,
) -> DataFrame:
    """Write the folder's deliveries to a table partitioned by delivery month and return it.

    Lines whose field count differs from their header's go to <table>_quarantine, and files with no
    date in their name are listed in <table>_skipped. A rerun overwrites all three tables.
    """
    delivered_files = landing.with_delivery_month(landing.deliveries(files, folder))
    has_date = col("year").isNotNull()
    matches_header = col("surplus_fields") == 0
    records = landing.records(delivered_files.filter(has_date), lines, columns)

    valid_records = records.filter(matches_header).select(*columns, "year", "month")
    malformed_records = records.filter(~matches_header).select(
        "file_id", "file_name", "line_no", "line_text", "surplus_fields"
    )
    skipped_files = delivered_files.filter(~has_date).select(*files.columns)
    run_concurrently(
        table.spark,
        [
            partial(
                table.overwrite_all, valid_records.hint("rebalance", "year", "month")
            ),
            partial(table.companion("quarantine").replace, malformed_records),
            partial(table.companion("skipped").replace, skipped_files),
        ],
    )
    return table.read()
