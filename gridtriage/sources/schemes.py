"""Table partition schemes, with helpers for partition specs and partition filters."""

from collections.abc import Iterable
from datetime import date
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, expr, lit

Partition = tuple[int | date, ...]
"""Partition column values, such as (2022, 9). Tuples sort chronologically."""

VALUE_PARSERS = {"bigint": int, "int": int, "smallint": int, "date": date.fromisoformat}
VALID_YEARS = range(2000, 3000)
VALID_MONTHS = range(1, 13)


class PartitionScheme(Enum):
    """A table's partition columns and their data types."""

    MONTH = {"file_year": "int", "file_month": "int"}
    RUN_DATE = {"execution_date": "date"}
    MONTH_AND_RUN_DATE = {
        "file_year": "int",
        "file_month": "int",
        "execution_date": "date",
    }
    DELIVERY_MONTH = {"year": "smallint", "month": "smallint"}
    BATCH = {"batch": "bigint"}

    @property
    def columns(self) -> list[str]:
        return list(self.value)

    def parse(self, spec: str) -> Partition | None:
        """Parse a partition spec or path; return None for a default or malformed partition."""
        values = parse_partition_spec(spec)
        try:
            return tuple(
                VALUE_PARSERS[dtype](values[name]) for name, dtype in self.value.items()
            )
        except (KeyError, ValueError):
            return None

    def is_respelled(self, spec: str) -> bool:
        """Return whether the spec is non-canonical, e.g. 'month=09' rather than 'month=9'."""
        values = parse_partition_spec(spec)
        return any(
            values[name] != str(v)
            for name, v in zip(self.columns, self.parse(spec) or ())
        )

    def is_stray(self, partition: Partition) -> bool:
        """Return whether the partition has a year outside 2000-2999 or a month outside 1-12."""
        return any(
            (name.endswith("date") and value.year not in VALID_YEARS)
            or (name.endswith("year") and value not in VALID_YEARS)
            or (name.endswith("month") and value not in VALID_MONTHS)
            for name, value in zip(self.columns, partition, strict=True)
        )

    def spec(self) -> Column:
        """The name of the row's partition, such as 'file_year=2022/file_month=9'."""
        return concat_ws(
            "/", *[concat_ws("=", lit(name), name) for name in self.columns]
        )

    def literals(self, partition: Partition) -> dict[str, Column]:
        """Return the partition values as typed literals, keyed by column name."""
        typed_values = zip(self.value.items(), partition, strict=True)
        return {name: lit(value).cast(dtype) for (name, dtype), value in typed_values}

    def clause(self, partition: Partition) -> str:
        """Return the SQL PARTITION clause for the partition."""
        return f"PARTITION ({', '.join(self._equalities(partition))})"

    def selects(self, partitions: Iterable[Partition]) -> Column:
        """Build a filter for these partitions, using literals to enable partition pruning."""
        conditions = [
            " AND ".join(self._equalities(partition)) for partition in partitions
        ]
        return expr(" OR ".join(conditions) or "false")

    def partitions_in(self, df: DataFrame) -> list[Partition]:
        """Return the distinct partitions in `df`, collecting only one tuple per month or day."""
        return sorted(
            tuple(row) for row in df.select(self.columns).distinct().collect()
        )

    def _equalities(self, partition: Partition) -> list[str]:
        return [
            (
                f"{name} = DATE '{value}'"
                if isinstance(value, date)
                else f"{name} = {value:d}"
            )
            for name, value in zip(self.columns, partition, strict=True)
        ]


def parse_partition_spec(spec: str) -> dict[str, str]:
    """Parse a partition spec into raw string values, keyed by lowercase column name."""
    segments = (segment.partition("=") for segment in spec.split("/"))
    return {name.lower(): value for name, separator, value in segments if separator}
