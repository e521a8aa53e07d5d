"""Merge-on-read table with one row per key. Upsert cost scales with batch size, not table size."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from gridtriage.sources.schemes import Partition, PartitionScheme
from gridtriage.sources.tables import PartitionedTable, Table, WholeTable

LAST_BATCH_KEY = "last_batch"
# Compact once the deltas reach this fraction of the base row count, or this number of batches.
COMPACT_AT_SHARE, COMPACT_AT_COUNT = 0.5, 200


@dataclass(frozen=True)
class KeyedTable(Table):
    """A logical table stored as <name>_base and <name>_deltas, which are merged on `read`.

    `resolve` reduces its input to one row per key, and must return the same result whether or not
    some rows were already reduced. Each batch is stored under its batch ID and the base records
    the last ID it includes. Every batch is therefore applied exactly once, so `resolve` can safely
    use counts and sums.
    """

    resolve: Callable[[DataFrame], DataFrame]

    @property
    def base(self) -> WholeTable:
        return self.companion("base")

    @property
    def deltas(self) -> PartitionedTable:
        return PartitionedTable(
            self.spark, self.database, f"{self.name}_deltas", PartitionScheme.BATCH
        )

    def exists(self) -> bool:
        return self.base.exists()

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        base_df = self.base.read().drop(LAST_BATCH_KEY)
        pending_batches = self._pending()
        if not pending_batches:
            return base_df
        return self.resolve(
            base_df.unionByName(
                self.deltas.read_partitions(*pending_batches).drop("batch")
            )
        )

    def upsert(self, resolved_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch that has one row per key. Batch IDs must be consecutive, starting at 0.

        Replaying the last batch, as happens when a stream restarts, is a no-op.
        """
        (last_batch_id,) = max(self._pending(), default=(self._last_in_base(),))
        if last_batch_id not in (None, batch_id - 1, batch_id):
            raise RuntimeError(
                f"Table {self} was not written with this stream's checkpoint"
            )
        if last_batch_id == batch_id:
            return
        if last_batch_id in (None, -1):
            self._rebase(resolved_df, batch_id)
            return
        self.deltas.overwrite_partition(resolved_df, (batch_id,))
        pending_batches = self._pending()
        delta_ratio = (
            self.deltas.read_partitions(*pending_batches).count()
            / self.base.read().count()
        )
        if delta_ratio >= COMPACT_AT_SHARE or len(pending_batches) >= COMPACT_AT_COUNT:
            self.compact()

    def compact(self) -> None:
        """Merge the deltas into the base, so that reads only need to scan the base table."""
        if pending_batches := self._pending():
            self._rebase(self.read(), *pending_batches[-1])
        self.deltas.drop_partitions(self.deltas.partitions())

    def _rebase(self, df: DataFrame, batch_id: int) -> None:
        self.base.replace(df.withColumn(LAST_BATCH_KEY, lit(batch_id).cast("bigint")))

    def _last_in_base(self) -> int | None:
        """Return the base's last batch ID: -1 before any batch, None if all batches were empty."""
        row = (
            self.base.read().select(LAST_BATCH_KEY).first() if self.exists() else (-1,)
        )
        return row[0] if row else None

    def _pending(self) -> list[Partition]:
        batches = self.deltas.partitions()
        last_compacted = (self._last_in_base(),) if batches else ()
        return [batch for batch in batches if batch > last_compacted]
