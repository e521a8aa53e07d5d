"""External Parquet tables in the session's catalog, stored at <database>.db/<table>.

Every table type is created on first write and assumes a single writer. A write that fails while
its rows are being computed leaves the table unchanged.
"""

import json
import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gridtriage.session import empty_dataframe
from gridtriage.sources.folders import create_folder_if_missing
from gridtriage.sources.schemes import Partition, PartitionScheme, parse_partition_spec

log = logging.getLogger(__name__)


class NoPartitionError(LookupError):
    """Raised when a required table has no partition to read."""

    def __init__(self, table: str, description: str = "partition"):
        super().__init__(f"Table {table} has no {description} to read")


def create_database(
    spark: SparkSession, database: str, parent_dir: str | None = None
) -> None:
    """Create the database if missing, as <database>.db under `parent_dir` or the warehouse."""
    location = (
        f" LOCATION {_quote_sql_string(f'{parent_dir}/{database}.db')}"
        if parent_dir
        else ""
    )
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(database)}{location}")


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


@dataclass(frozen=True)
class Table:
    """Base class for catalog tables. Instantiating it does not create the table."""

    spark: SparkSession
    database: str
    name: str

    def __str__(self) -> str:
        return f"{self.database}.{self.name}"

    @property
    def identifier(self) -> str:
        return f"{quoted(self.database)}.{quoted(self.name)}"

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.identifier)

    def read(self) -> DataFrame:
        """Refresh and read the table, so that writes from other sessions are visible."""
        self.spark.catalog.refreshTable(self.identifier)
        return self.spark.table(self.identifier)

    def read_or_empty(self, schema: StructType) -> DataFrame:
        return self.read() if self.exists() else empty_dataframe(self.spark, schema)

    def companion(self, suffix: str) -> "WholeTable":
        """Return the unpartitioned table <name>_<suffix> in the same database."""
        return WholeTable(self.spark, self.database, f"{self.name}_{suffix}")

    def get_property(self, key: str) -> str | None:
        """Return a table property, or None if it is unset or the table does not exist."""
        if not self.exists():
            return None
        return dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self.identifier}").collect()
        ).get(key)

    def set_property(self, key: str, value: str) -> None:
        self._alter(
            f"SET TBLPROPERTIES ({_quote_sql_string(key)} = {_quote_sql_string(value)})"
        )

    def unset_property(self, key: str) -> None:
        self._alter(f"UNSET TBLPROPERTIES IF EXISTS ({_quote_sql_string(key)})")

    def folder(self) -> str:
        """Return the table's current or future storage path, creating its database if missing."""
        create_database(self.spark, self.database)
        return f"{self.spark.catalog.getDatabase(quoted(self.database)).locationUri}/{self.name}"

    def _alter(self, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.identifier} {clause}")

    def _create(
        self, schema: StructType, location: str, partition_by: Sequence[str] = ()
    ) -> None:
        partitioning = (
            f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.identifier} ({schema.toNullable().toDDL()}) "
            f"USING PARQUET {partitioning} LOCATION {_quote_sql_string(location)}"
        )

    def _insert(self, mode: str, df: DataFrame, clause: str = "") -> None:
        statement = f"INSERT {mode} TABLE {self.identifier} {clause} BY NAME SELECT * FROM {{rows}}"
        df.sparkSession.sql(statement, rows=df)
        self.spark.catalog.refreshTable(self.identifier)

    def _require_same_columns(self, df: DataFrame) -> None:
        actual = {name.lower() for name in df.columns}
        expected = {name.lower() for name in self.spark.table(self.identifier).columns}
        if actual != expected:
            raise ValueError(
                f"Rows do not fit table {self}: missing {sorted(expected - actual)}, "
                f"unknown {sorted(actual - expected)}"
            )


@dataclass(frozen=True)
class PartitionedTable(Table):
    """A table partitioned by month or run date, read and overwritten by partition."""

    scheme: PartitionScheme

    def partitioned_companion(self, suffix: str) -> "PartitionedTable":
        """Return the table <name>_<suffix> with the same database and partition scheme."""
        return PartitionedTable(
            self.spark, self.database, f"{self.name}_{suffix}", self.scheme
        )

    def listing(self) -> DataFrame:
        """List the partitions in a partition_spec column, using only catalog metadata."""
        return self.spark.sql(f"SHOW PARTITIONS {self.identifier}").toDF(
            "partition_spec"
        )

    def partitions(self) -> list[Partition]:
        """Return the registered partitions, oldest first; empty if the table does not exist."""
        return sorted(set(map(self.scheme.parse, self._specs())) - {None})

    def respelled_partitions(self) -> set[Partition]:
        """Return the partitions that have at least one non-canonical spec, such as 'month=09'."""
        return set(
            map(self.scheme.parse, filter(self.scheme.is_respelled, self._specs()))
        )

    def loadable_partitions(self, strict: bool = False) -> list[Partition]:
        """Return `partitions`, warning about each invalid one. If `strict`, exclude those."""
        partitions = self.partitions()
        for invalid_partition in filter(self.scheme.is_stray, partitions):
            log.warning(
                "Table %s has the stray %s", self, self.scheme.clause(invalid_partition)
            )
        return [p for p in partitions if not (strict and self.scheme.is_stray(p))]

    def newest_partition(self, strict: bool = False) -> Partition:
        """Return the latest of the `loadable_partitions`."""
        partitions = self.loadable_partitions(strict)
        if not partitions:
            raise NoPartitionError(
                str(self), "valid partition" if strict else "partition"
            )
        return partitions[-1]

    def read_partitions(self, *partitions: Partition) -> DataFrame:
        return self.read().filter(self.scheme.selects(partitions))

    def files(self, *partitions: Partition) -> set[str]:
        """Return the partitions' data file paths. Every write produces new file names."""
        return (
            set(self.read_partitions(*partitions).inputFiles())
            if self.exists()
            else set()
        )

    def create(self, schema: StructType) -> None:
        """Create the database and table if missing, recovering partitions already in storage."""
        if self.exists():
            return
        folder = self.folder()
        is_new = create_folder_if_missing(self.spark, folder)
        self._create(schema, folder, self.scheme.columns)
        if not is_new:
            self.spark.catalog.recoverPartitions(self.identifier)

    def overwrite_partition(self, df: DataFrame, partition: Partition) -> None:
        """Overwrite one partition with `df`. An empty DataFrame truncates the partition.

        Columns are matched by name. `partition` overrides any partition values in `df`.
        """
        # A static overwrite clears the partition before the new rows are written, so a failure
        # would lose data. A dynamic overwrite keeps the old files until it commits, but also
        # keeps them when the input is empty.
        old_files = self.files(partition)
        self.overwrite_partitions(df.withColumns(self.scheme.literals(partition)))
        if self.files(partition) == old_files:
            self.empty_partition(partition)

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Dynamically overwrite only the partitions present in `df`, in a single job.

        After the write, non-canonical specs of those partitions are dropped. If the job is
        interrupted between the two steps, rerunning it drops them.
        """
        self._accept(df)
        non_canonical = self.respelled_partitions()
        old_files = self.files(*non_canonical) if non_canonical else set()
        self._insert("OVERWRITE", df, "WITH ('partitionOverwriteMode' = 'dynamic')")
        if non_canonical:
            new_files = self.files(*non_canonical) - old_files
            self._drop_other_spellings(set(map(self.scheme.parse, new_files)))

    def overwrite_all(self, df: DataFrame) -> None:
        """Overwrite the whole table with `df`, dropping partitions that receive no rows."""
        existing = self.partitions()
        old_files = self.files(*existing)
        self.overwrite_partitions(df)
        if existing:
            rewritten = set(map(self.scheme.parse, self.files(*existing) - old_files))
            self.drop_partitions(set(existing) - rewritten)

    def empty_partition(self, partition: Partition) -> None:
        """Truncate the partition, leaving it registered under its canonical spec only."""
        self._clear(self.spark, self.scheme.clause(partition))
        self._drop_other_spellings({partition})

    def drop_partitions(self, partitions: Collection[Partition]) -> None:
        """Drop the partitions and their data, under both canonical and non-canonical specs."""
        self._drop(
            [spec for spec in self._specs() if self.scheme.parse(spec) in partitions]
        )

    def append(self, df: DataFrame) -> None:
        self._accept(df)
        self._insert("INTO", df)

    def _accept(self, df: DataFrame) -> None:
        self.create(df.schema)
        self._require_same_columns(df)

    def _specs(self) -> list[str]:
        return [spec for (spec,) in self.listing().collect()] if self.exists() else []

    def _clear(self, session: SparkSession, clause: str) -> None:
        schema = self.spark.table(self.identifier).drop(*self.scheme.columns).schema
        self._insert("OVERWRITE", empty_dataframe(session, schema), clause)

    def _drop_other_spellings(self, partitions: Collection[Partition]) -> None:
        non_canonical_specs = filter(self.scheme.is_respelled, self._specs())
        self._drop(
            [
                spec
                for spec in non_canonical_specs
                if self.scheme.parse(spec) in partitions
            ]
        )

    def _drop(self, specs: Sequence[str]) -> None:
        if not specs:
            return
        # By default Spark casts '09' to 9, which would target the wrong partition directory.
        session = self.spark.newSession()
        session.conf.set("spark.sql.legacy.skipTypeValidationOnAlterPartition", "true")
        clauses = [
            f"PARTITION ({', '.join(f'{k} = {_quote_sql_string(v)}' for k, v in parse_partition_spec(spec).items())})"
            for spec in specs
        ]
        # Truncate first: external tables keep the files of dropped partitions, so a later
        # partition recovery would bring the rows back.
        if self.spark.catalog.getTable(self.identifier).tableType == "EXTERNAL":
            for clause in clauses:
                self._clear(session, clause)
        session.sql(
            f"ALTER TABLE {self.identifier} DROP IF EXISTS {', '.join(clauses)}"
        )
        self.spark.catalog.refreshTable(self.identifier)


@dataclass(frozen=True)
class AppendOnlyTable(Table):
    """An unpartitioned, append-only table with additive schema evolution."""

    def append(self, df: DataFrame) -> None:
        """Append `df`, adding any new columns to the table. They are null for existing rows."""
        if self.exists():
            existing_columns = {
                name.lower() for name in self.spark.table(self.identifier).columns
            }
            new_columns = StructType(
                [
                    field
                    for field in df.schema
                    if field.name.lower() not in existing_columns
                ]
            )
            if new_columns.fields:
                self._alter(f"ADD COLUMNS ({new_columns.toNullable().toDDL()})")
        else:
            create_folder_if_missing(self.spark, folder := self.folder())
            self._create(df.schema, folder)
        self._insert("INTO", df)


@dataclass(frozen=True)
class WholeTable(Table):
    """An unpartitioned table that is replaced atomically with a blue/green swap.

    New data is written to the inactive directory before the catalog location is switched to it.
    The new data can therefore be derived from the old, and an interruption at any point leaves
    one complete, readable version.
    """

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace the table's contents with `df` and return the stored table."""
        folder = self.folder()
        blue_path = f"{folder}/blue"
        green_path = f"{folder}/green"
        if self.exists():
            self._require_same_columns(df)
            inactive_path = (
                green_path if self._location().endswith("/blue") else blue_path
            )
            df.write.mode("overwrite").parquet(inactive_path)
            self._alter(f"SET LOCATION {_quote_sql_string(inactive_path)}")
        else:
            df.write.mode("overwrite").parquet(blue_path)
            self._create(df.schema, blue_path)
        return self.read()

    def _location(self) -> str:
        (description,) = self.spark.sql(
            f"DESCRIBE EXTENDED {self.identifier} AS JSON"
        ).first()
        return unquote(json.loads(description)["location"]).rstrip("/")


def _quote_sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
