"""Arithmetic on the (file_year, file_month) pair that names a monthly snapshot."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, floor, get, lit, make_date

Month = tuple[int, int]

MONTH = ("file_year", "file_month")


def to_month_key(month: Month) -> int:
    """Convert a (year, month) pair to a sortable yyyyMM integer, e.g. 202209."""
    year, month_of_year = month
    return year * 100 + month_of_year


def month_key(year: str = "file_year", month: str = "file_month") -> Column:
    """Return the row's month as a yyyyMM key, matching `to_month_key`."""
    return col(year) * 100 + col(month)


def year_from_key(key: Column) -> Column:
    return floor(key / 100).cast("int")


def month_from_key(key: Column) -> Column:
    return key % 100


def month_columns(key: Column) -> list[Column]:
    """Split a month key into file_year and file_month columns."""
    return [
        year_from_key(key).alias("file_year"),
        month_from_key(key).alias("file_month"),
    ]


def month_ordinal() -> Column:
    """Return the number of months since year 0, so that differences are in calendar months."""
    return col("file_year") * 12 + col("file_month") - 1


def ordinal_to_date(ordinal: Column) -> Column:
    """Convert a `month_ordinal` to the first day of that month."""
    return make_date(floor(ordinal / 12), ordinal % 12 + 1, lit(1))


def delivery_month_columns(date_col: Column) -> dict[str, Column]:
    """Return the year and month partition columns for delivered files."""
    return {
        "year": F.year(date_col).cast("smallint"),
        "month": F.month(date_col).cast("smallint"),
    }


def month_position(months: Sequence[Month]) -> Column:
    """Return the 1-based position of the row's month in the sorted `months`.

    Consecutive snapshots get consecutive positions even if calendar months are missing in between.
    """
    return array_position(_month_keys_array(months), month_key()).cast("int")


def month_key_at_position(months: Sequence[Month], position: Column) -> Column:
    """Return the month key at a `month_position`, or null if it is past the latest month."""
    return get(_month_keys_array(months), position - 1)


def _month_keys_array(months: Sequence[Month]) -> Column:
    return lit([to_month_key(month) for month in months]).cast("array<int>")
