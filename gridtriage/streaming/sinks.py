"""Helpers for writing micro-batches to tables and running a stream over all available data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from gridtriage.session import cached
from gridtriage.sources.merges import upsert
from gridtriage.sources.tables import PartitionedTable


def upsert_totals(
    aggregated_df: DataFrame, table: PartitionedTable, keys: Sequence[str]
) -> DataStreamWriter:
    """Upsert the updated rows of a streaming aggregation into the table."""

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        # Cache the batch: the upsert reads it more than once, but the aggregation state must be
        # updated only once.
        with cached(batch_df):
            upsert(table, batch_df, keys)

    return aggregated_df.writeStream.outputMode("update").foreachBatch(upsert_batch)


def catch_up(writer: DataStreamWriter, checkpoint_dir: str) -> None:
    """Process all data that has arrived since the last run with this checkpoint, then stop."""
    writer = writer.option("checkpointLocation", checkpoint_dir).trigger(
        availableNow=True
    )
    writer.start().awaitTermination()
