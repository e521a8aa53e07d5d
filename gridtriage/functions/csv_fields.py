"""Parse CSV lines stored in a string column and look up fields by header name.

`from_csv` requires one schema for all lines and cannot distinguish missing fields from empty ones,
whereas each source file has its own header and needs its field count validated.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_position,
    concat,
    get,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    replace,
    size,
    split,
    substring,
    transform,
    trim,
    when,
)

from gridtriage.functions.text import ColumnOrName, as_column, empty_to_null

# Possessive quantifiers prevent a stack overflow in the regex engine on very long fields.
QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
FIELD_PATTERN = rf"({QUOTED_FIELD_PATTERN}|[^,]*+),"


def split_fields(line: ColumnOrName) -> Column:
    """Split a line into an array of fields. Quoted fields escape inner quotes by doubling them."""
    line = as_column(line)
    unquoted = transform(_split_raw_fields(line), _unquote)
    return when(line.contains('"'), unquoted).otherwise(split(line, ","))


def field_count(line: ColumnOrName) -> Column:
    """Count the fields that `split_fields` would return, without the cost of fully parsing them."""
    line = as_column(line)
    comma_count = octet_length(line) - octet_length(replace(line, lit(",")))
    return when(line.contains('"'), size(_split_raw_fields(line))).otherwise(
        comma_count + 1
    )


def header_names(header: ColumnOrName) -> Column:
    """Return an array of trimmed header names. Empty names get a positional default, e.g. '_c2'."""
    return transform(
        split_fields(header),
        lambda name, position: when(trim(name) != "", trim(name)).otherwise(
            concat(lit("_c"), position.cast("string"))
        ),
    )


def normalize_header_names(header: ColumnOrName) -> Column:
    """Return `header_names` in lowercase for case-insensitive matching."""
    return header_names(lower(header))


def deduplicate_column_names(names: Sequence[str]) -> list[str]:
    """Deduplicate names case-insensitively, keeping first occurrences in their original order."""
    unique_names = {}
    for name in names:
        unique_names.setdefault(name.lower(), name)
    return list(unique_names.values())


def column_positions(header_col: str, columns: Sequence[str]) -> Column:
    """Return an array of each column's first 1-based position in the header, or 0 if absent.

    `header_col` is the name of a column produced by `normalize_header_names`.
    """
    return array(
        *[array_position(header_col, name.lower()).cast("int") for name in columns]
    )


def extract_columns(
    fields: Column, positions: Column, columns: Sequence[str]
) -> list[Column]:
    """Extract the fields at `column_positions` as named columns; null if missing or empty."""
    return [
        empty_to_null(get(fields, positions[index] - 1)).alias(name)
        for index, name in enumerate(columns)
    ]


def _split_raw_fields(line: Column) -> Column:
    return regexp_extract_all(concat(line, lit(",")), lit(FIELD_PATTERN), 1)


def _unquote(field: Column) -> Column:
    content = substring(field, 2, length(field) - 2)
    is_quoted = field.rlike(rf"\A{QUOTED_FIELD_PATTERN}\z")
    return when(is_quoted, replace(content, lit('""'), lit('"'))).otherwise(field)
