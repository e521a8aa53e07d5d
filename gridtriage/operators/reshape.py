"""Union DataFrames and unpivot columns into rows."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, lit, struct


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(dfs: Mapping[object, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames by column name, adding each one's mapping key as `label_col`."""
    return union_by_name(
        df.select(lit(key).alias(label_col), "*") for key, df in dfs.items()
    )


def explode_variants(variants: Iterable[Mapping[str, object]]) -> Column:
    """Build a select expression that emits one row per variant, with its columns or literals."""
    structs = [
        struct(*[lit(value).alias(name) for name, value in variant.items()])
        for variant in variants
    ]
    return inline(array(*structs))
