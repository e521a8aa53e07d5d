"""Parse numbers, names and dates from raw text. Invalid input returns null instead of raising."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    col,
    lit,
    nullif,
    octet_length,
    regexp_extract_all,
    regexp_substr,
    substring_index,
    transform,
    trim,
    upper,
    when,
)

ColumnOrName = Column | str

WHOLE_NUMBER_PATTERN = r"\A *-?[0-9]{1,9}([.]0+)? *\z"
EQUIPMENT_NUMBER_PATTERN = r"\A *[0-9]{1,18} *\z"
DECIMAL_PATTERN = r"[0-9]+([.][0-9]+)?"
DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def is_blank(text: ColumnOrName) -> Column:
    """Return true if the text is null, empty or contains only spaces."""
    return coalesce(trim(text), lit("")) == ""


def is_whole_number(text: ColumnOrName) -> Column:
    text = as_column(text)
    # Fast path: most raw values are empty or a single digit, so skip the regex for those.
    return when(octet_length(text) > 1, text.rlike(WHOLE_NUMBER_PATTERN)).otherwise(
        text.between("0", "9")
    )


def whole_number(text: ColumnOrName, as_type: str = "bigint") -> Column:
    """Parse an integer such as '812', ' 812 ' or '812.0'; null for '1,204', '12.5' or 'N/A'."""
    return when(is_whole_number(text), substring_index(text, ".", 1).try_cast(as_type))


def equipment_number(text: ColumnOrName) -> Column:
    """Parse an equipment number of up to 18 digits, allowing only surrounding spaces."""
    text = as_column(text)
    return when(text.rlike(EQUIPMENT_NUMBER_PATTERN), text.try_cast("bigint"))


def first_decimal(text: ColumnOrName) -> Column:
    """Extract the first number in the text, e.g. 34.5 from '34.5 kV' and 115 from '115/69'."""
    return regexp_substr(text, lit(DECIMAL_PATTERN)).cast("double")


def empty_to_null(text: Column) -> Column:
    return nullif(text, lit(""))


def clean_name(text: ColumnOrName) -> Column:
    """Trim and uppercase the text; null if it is blank."""
    return upper(empty_to_null(trim(text)))


def calendar_day(iso_text: Column) -> Column:
    """Parse a yyyy-MM-dd string as a date; null if it is not a valid calendar date."""
    return when(~iso_text.startswith("0000"), iso_text.try_cast("date"))


def first_day_in(text: ColumnOrName) -> Column:
    """Parse the first yyyy-MM-dd match in the text as a date; null if absent or invalid."""
    return calendar_day(regexp_substr(text, lit(DATE_PATTERN)))


def days_in(text: ColumnOrName) -> Column:
    """Return an array of the distinct valid yyyy-MM-dd dates in the text."""
    date_strings = regexp_extract_all(text, lit(DATE_PATTERN), 0)
    return array_distinct(array_compact(transform(date_strings, calendar_day)))
