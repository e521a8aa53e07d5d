"""Read months and run dates out of partition names such as 'ZONE=e/FILE_YEAR=2022/FILE_MONTH=9'.

Case and zero padding do not matter, and other keys may come before or after. Finding a value and
reading it are separate steps, so that a caller can have each pattern matched only once per row.
"""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, substring, substring_index, when

from gridtriage.functions.text import DATE_PATTERN, ColumnOrName, empty_to_null

MONTH_PATTERN = r"(?i)(?:\A|/)FILE_YEAR=(2[0-9]{3}/FILE_MONTH=[0-9]{1,2})(?:/|\z)"
RUN_DATE_PATTERN = rf"(?i)(?:\A|/)EXECUTION_DATE=({DATE_PATTERN})(?:/|\z)"


def extract_run_date(spec: ColumnOrName) -> Column:
    """Extract the first run date as a string, e.g. '2022-11-05'; null if absent."""
    return empty_to_null(regexp_extract(spec, RUN_DATE_PATTERN, 1))


def extract_year_month(spec: ColumnOrName) -> Column:
    """Extract the first year and month as a string, e.g. '2022/FILE_MONTH=9'; null if absent."""
    return empty_to_null(regexp_extract(spec, MONTH_PATTERN, 1))


def parse_year_month(year_month: ColumnOrName) -> dict[str, Column]:
    """Parse the output of `extract_year_month` into file_year and file_month.

    Both are null unless the month is between 1 and 12.
    """
    year = substring(year_month, 1, 4).cast("int")
    month = substring_index(year_month, "=", -1).cast("int")
    is_valid_month = month.between(1, 12)
    return {
        "file_year": when(is_valid_month, year),
        "file_month": when(is_valid_month, month),
    }
