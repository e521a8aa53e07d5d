"""Generic ETL load: read each source's latest partition, transform, overwrite one partition."""

import hashlib
import logging
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, year

from gridtriage.operators.snapshots import get_latest_run_date
from gridtriage.sources.schemes import VALID_YEARS, Partition, PartitionScheme
from gridtriage.sources.tables import NoPartitionError, PartitionedTable

log = logging.getLogger(__name__)

# Placeholder month written when no source is partitioned by month.
NO_MONTH = (0, 0)
# Table property that stores the last load's fingerprint, or marks that load as unfinished.
LAST_LOAD_PROPERTY = "gridtriage.last_load"
UNFINISHED_STATUS = "unfinished"


class UnfinishedLoadError(RuntimeError):
    """Raised when a source table may be partially written because its last load did not finish."""

    def __init__(self, table: str):
        super().__init__(
            f"The last load of table {table} did not finish; run it again first"
        )


class TableRef(NamedTuple):
    """A table name and the partition scheme that a load uses to read or write it."""

    name: str
    scheme: PartitionScheme

    def at(self, spark: SparkSession, database: str) -> PartitionedTable:
        return PartitionedTable(spark, database, self.name, self.scheme)


@dataclass(frozen=True)
class Load:
    """A load definition. `transform` receives one DataFrame per source, in `sources` order."""

    sources: Sequence[TableRef]
    transform: Callable[..., DataFrame]
    target: TableRef


class Extract(NamedTuple):
    """The latest partition of a source table."""

    rows: DataFrame
    scheme: PartitionScheme
    partition: Partition


def extract_latest_partition(table: PartitionedTable, strict: bool = False) -> Extract:
    """Look up the table's latest partition in the catalog and read only that partition.

    A table partitioned only by month can still be read by run date if it has an execution_date
    column; finding the latest date then requires a scan of that column.
    """
    if table.get_property(LAST_LOAD_PROPERTY) == UNFINISHED_STATUS:
        raise UnfinishedLoadError(str(table))
    try:
        partition = table.newest_partition(strict)
    except NoPartitionError:
        use_date_column = (
            table.scheme is PartitionScheme.RUN_DATE
            and table.exists()
            and not table.partitions()
        )
        is_valid_year = year("execution_date").between(VALID_YEARS[0], VALID_YEARS[-1])
        date_filter = is_valid_year if strict else lit(True)
        run_date = (
            get_latest_run_date(table.read().filter(date_filter))
            if use_date_column
            else None
        )
        if run_date is None:
            raise
        partition = (run_date,)
    return Extract(table.read_partitions(partition), table.scheme, partition)


def resolve_target_partition(
    scheme: PartitionScheme, extracts: Iterable[Extract], run_date: date
) -> Partition:
    """Return the run date, the latest month of the monthly sources, or both, per `scheme`."""
    if scheme is PartitionScheme.RUN_DATE:
        return (run_date,)
    months = (
        extract.partition[:2]
        for extract in extracts
        if extract.scheme is not PartitionScheme.RUN_DATE
    )
    latest_month = max(months, default=NO_MONTH)
    return (
        (*latest_month, run_date)
        if scheme is PartitionScheme.MONTH_AND_RUN_DATE
        else latest_month
    )


def run_load(
    spark: SparkSession,
    load: Load,
    refined_db: str,
    run_date: date,
    raw_db: str | None = None,
    resume: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Run one load and return the stored rows of the target partition.

    Sources are read from `raw_db` if given and from `refined_db` otherwise. The target is always
    in `refined_db`. Raises `NoPartitionError` if a source has no partitions, and
    `UnfinishedLoadError` if a source's own last load did not finish.

    With `resume`, the write is skipped if the target's last load finished, had the same run date
    and read exactly the same files.

    An invalid partition, such as year 9999 or month 13, always triggers a warning. With `strict`
    it is also skipped; otherwise the highest partition is read, even if it is invalid.
    """
    sources = [source.at(spark, raw_db or refined_db) for source in load.sources]
    extracts = [extract_latest_partition(source, strict) for source in sources]
    partition = resolve_target_partition(load.target.scheme, extracts, run_date)
    target = load.target.at(spark, refined_db)
    fingerprint = _compute_load_fingerprint(extracts, run_date)
    if resume and target.get_property(LAST_LOAD_PROPERTY) == fingerprint:
        log.info(
            "Keeping %s %s, which is complete", target, target.scheme.clause(partition)
        )
    else:
        log.info("Loading %s %s", target, target.scheme.clause(partition))
        if target.exists():
            target.set_property(LAST_LOAD_PROPERTY, UNFINISHED_STATUS)
        target.overwrite_partition(
            load.transform(*[extract.rows for extract in extracts]), partition
        )
        target.set_property(LAST_LOAD_PROPERTY, fingerprint)
    return target.read_partitions(partition)


def _compute_load_fingerprint(extracts: Iterable[Extract], run_date: date) -> str:
    """Return the run date and a hash of the load's input partitions and file names."""
    inputs = [
        (extract.partition, sorted(extract.rows.inputFiles())) for extract in extracts
    ]
    return f"{run_date} {hashlib.sha256(repr(inputs).encode()).hexdigest()}"
