"""Parse the free-text nameplate fields in the survey and ratings data."""

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, replace, when

from gridtriage.functions.text import clean_name, first_decimal, whole_number

MIN_YEAR_BUILT = 1880


def parse_year_built(current_year: int) -> Column:
    """Parse const_yr as an integer; null for placeholders such as 0 and 9999."""
    year = whole_number("const_yr", "int")
    return when(year.between(MIN_YEAR_BUILT, current_year), year)


def parse_rated_kva() -> Column:
    """Parse the base kVA rating, e.g. 10000 from '10,000' and 7500 from '7500/9375'."""
    return first_decimal(replace("base_nameplate_kva", lit(",")))


def clean_serial_number() -> Column:
    """Normalize serial_num; null for placeholders such as 'UNKNOWN' and '000000'."""
    return when(col("serial_num").rlike("[1-9]"), clean_name("serial_num"))
