"""Combine row-level boolean conditions. A null condition does not count as a match."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import add, and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, concat_ws, when


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions)


def count_true(conditions: Iterable[Column]) -> Column:
    return reduce(add, [when(condition, 1).otherwise(0) for condition in conditions])


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in input order."""
    return array_compact(
        array(*[when(condition, label) for label, condition in conditions.items()])
    )


def concat_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated labels whose condition is true, or an empty string if none is."""
    return concat_ws(
        ",", *[when(condition, label) for label, condition in conditions.items()]
    )
