"""Select snapshots from DataFrames that hold one full snapshot per month.

The number of months does not depend on fleet size, so they are collected once and used as literals.
This enables partition and row group pruning, and aligns tables without a join.
"""

from bisect import bisect_right
from collections.abc import Callable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, map_from_arrays, try_element_at

from gridtriage.functions.conditions import any_of
from gridtriage.functions.months import (
    MONTH,
    Month,
    to_month_key,
    month_columns,
    month_key,
)
from gridtriage.operators.reshape import union_with_label


def list_months(*tables: DataFrame) -> list[list[Month]]:
    """List the months of each table in ascending order, using a single job."""
    key_dfs = {
        i: df.select(month_key().alias("key")).distinct() for i, df in enumerate(tables)
    }
    months_by_table = [[] for _ in tables]
    for i, key in sorted(union_with_label(key_dfs, "at").collect()):
        months_by_table[i].append(_month(key))
    return months_by_table


def get_latest_months(*tables: DataFrame) -> list[Month | None]:
    """Return the latest month of each table (None if it is empty), using a single job."""
    return [
        _month(key)
        for key in _collect_max_values(*[df.select(month_key()) for df in tables])
    ]


def get_latest_run_date(rows: DataFrame) -> date | None:
    (run_date,) = _collect_max_values(rows.select("execution_date"))
    return run_date


def get_last_two_months(months: Sequence[Month]) -> tuple[Month | None, Month | None]:
    """Return (previous, latest) from the sorted months, padding with None if there are too few."""
    *_, previous, latest = None, None, *months
    return previous, latest


def is_of_month(month: Month | None) -> Column:
    """Build a predicate for rows in the given month. None matches no rows."""
    if month is None:
        return lit(False)
    return (col("file_year") == month[0]) & (col("file_month") == month[1])


def matches_run_date(run_date: date | None) -> Column:
    """Build a predicate for rows with this execution date, in any month. None matches no rows."""
    return col("execution_date") == lit(run_date)


def in_month(rows: DataFrame, month: Month | None) -> DataFrame:
    return rows.filter(is_of_month(month))


def get_latest_snapshots(*tables: DataFrame) -> list[DataFrame]:
    """Filter each table to its own latest month."""
    return list(map(in_month, tables, get_latest_months(*tables)))


def get_month_as_of(months: Sequence[Month], as_of: Month | None) -> Month | None:
    """Return the latest of the sorted months on or before `as_of`, or None if there is none."""
    position = bisect_right(months, as_of) if as_of else 0
    return months[position - 1] if position else None


def get_snapshots_as_of(
    rows: DataFrame, months: Sequence[Month], target_months: Sequence[Month]
) -> DataFrame:
    """Return the latest snapshot as of each target month, relabelled with that month."""
    targets_by_snapshot: dict[Month, list[int]] = {}
    for target in target_months:
        if month := get_month_as_of(months, target):
            targets_by_snapshot.setdefault(month, []).append(to_month_key(target))
    if not targets_by_snapshot:
        return in_month(rows, None)
    target_map = map_from_arrays(
        lit([to_month_key(month) for month in targets_by_snapshot]),
        lit(list(targets_by_snapshot.values())),
    )
    target_key = explode(try_element_at(target_map, month_key()))
    snapshots_df = rows.filter(any_of(map(is_of_month, targets_by_snapshot)))
    exploded_df = snapshots_df.withColumn("_target", target_key).drop(*MONTH)
    return exploded_df.select("*", *month_columns(col("_target"))).drop("_target")


class SourceMonths(NamedTuple):
    """The available months for each table in `Sources`, in ascending order."""

    customers: list[Month]
    survey: list[Month]
    register: list[Month]
    ratings: list[Month]


class Sources(NamedTuple):
    """The four raw input tables used for scoring."""

    customers: DataFrame
    survey: DataFrame
    register: DataFrame
    ratings: DataFrame

    def newest(self) -> "Sources":
        """Filter each table to its own latest month."""
        return Sources(*get_latest_snapshots(*self))

    def for_run(self) -> tuple["Sources", DataFrame]:
        """Return the latest snapshots for levels 1 to 3 and the last issued ratings for level 4."""
        *month_keys, run_date = _collect_max_values(
            *[df.select(month_key()) for df in self],
            self.ratings.select("execution_date"),
        )
        latest = Sources(
            *[in_month(df, _month(key)) for df, key in zip(self, month_keys)]
        )
        return latest, self.ratings.filter(matches_run_date(run_date))

    def calendar(self) -> SourceMonths:
        return SourceMonths(*list_months(*self))

    def as_of(self, calendar: SourceMonths, month: Month | None) -> "Sources":
        """Return each table's latest snapshot as of the given month."""
        return self._each(
            calendar,
            lambda rows, months: in_month(rows, get_month_as_of(months, month)),
        )

    def aligned_to(
        self, calendar: SourceMonths, target_months: Sequence[Month]
    ) -> "Sources":
        """Return the latest snapshots as of each target month, relabelled with that month."""
        return self._each(
            calendar,
            lambda rows, months: (
                rows
                if months == target_months
                else get_snapshots_as_of(rows, months, target_months)
            ),
        )

    def _each(
        self,
        calendar: SourceMonths,
        transform: Callable[[DataFrame, list[Month]], DataFrame],
    ) -> "Sources":
        return Sources(*map(transform, self, calendar))


class CatalogedSources(Sources):
    """Sources whose months, and optionally last run date, are known without a table scan."""

    _calendar: SourceMonths
    _last_run: date | None

    @classmethod
    def of(
        cls,
        tables: Sequence[DataFrame],
        calendar: SourceMonths,
        last_run_date: date | None,
    ) -> Sources:
        sources = cls(*tables)
        sources._calendar, sources._last_run = calendar, last_run_date
        return sources

    def calendar(self) -> SourceMonths:
        return self._calendar

    def newest(self) -> Sources:
        return self._each(
            self._calendar,
            lambda rows, months: in_month(rows, max(months, default=None)),
        )

    def for_run(self) -> tuple[Sources, DataFrame]:
        last_run_date = self._last_run or get_latest_run_date(self.ratings)
        return self.newest(), self.ratings.filter(matches_run_date(last_run_date))

    def _replace(self, **tables: DataFrame) -> Sources:
        return Sources(*self)._replace(**tables)


def _collect_max_values(*dfs: DataFrame) -> list:
    """Collect the maximum value of each single-column DataFrame."""
    max_dfs = [df.toDF("value").agg(F.max("value")) for df in dfs]
    # The values may differ in type, so each gets its own column after the label column.
    combined_df = union_with_label(
        {i: df.toDF(f"max_{i}") for i, df in enumerate(max_dfs)}, "at"
    )
    return [values[i] for i, *values in sorted(combined_df.collect())]


def _month(key: int | None) -> Month | None:
    return None if key is None else divmod(key, 100)
