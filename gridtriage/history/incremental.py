"""Update stored scores incrementally by rescoring only the equipment whose inputs changed.

Each score is stored with the aggregated inputs it was computed from. Only the snapshots currently
in effect need to be read, and late, restated or deleted rows are detected like any other change.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    isnotnull,
    sort_array,
    struct,
    transform,
    when,
)

from gridtriage.functions import scores
from gridtriage.functions.months import MONTH, Month
from gridtriage.operators.snapshots import Sources
from gridtriage.plans.worst_case import (
    SCORE_COLUMNS,
    WEIGHTED_QUALITY_COLUMN,
    aggregate_quality_factors,
    build_rating_variants,
    build_scoring_inputs,
)
from gridtriage.sources.schemes import PartitionScheme
from gridtriage.sources.tables import WholeTable
from gridtriage.sources.workspace import materialize_as_parquet

SCORES_TABLE = "monthly_criticality"


def rescore(table: WholeTable, sources: Sources) -> DataFrame:
    """Update the table to the scores of the latest rated month and return the changes.

    The result has one row per equip whose values changed, with its change_type, its `old` and `new`
    values as structs, and its new `inputs`. A rerun on the same data returns no rows.
    """
    source_months = sources.calendar()
    latest_month = max(source_months.ratings, default=None)
    current = aggregate_score_inputs(sources.as_of(source_months, latest_month))
    stored = table.read_or_empty(_compute_scores(current).schema)

    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "insert").when(new.isNull(), "delete").otherwise("update")
    )
    rescored = materialize_as_parquet(
        find_changed_inputs(stored, current)
        .withColumn("new", when(isnotnull("inputs"), struct(*_score_columns())))
        .withColumn("change_type", change_type),
        "changes",
    )
    apply_changes(table, rescored, latest_month)
    return rescored.filter(~old.eqNullSafe(new))


def run_full_scoring(
    table: WholeTable, sources: Sources, month: Month | None
) -> DataFrame:
    """Overwrite the table with the scores of all equipment rated in the given month."""
    snapshots = sources.as_of(sources.calendar(), month)
    return _write_scores(
        table, _compute_scores(aggregate_score_inputs(snapshots)), month
    )


def aggregate_score_inputs(snapshots: Sources) -> DataFrame:
    """Collect the distinct factor sets that determine each rated equip's score into `inputs`.

    Customer counts drift every month but only their impact is kept, and duplicate rows are ignored.
    This keeps the array small even for an equipment number shared by many rows.
    """
    variants = build_rating_variants(
        snapshots.ratings, aggregate_quality_factors(build_scoring_inputs(snapshots))
    )
    factors = collect_list(struct(*scores.FACTORS, WEIGHTED_QUALITY_COLUMN))
    return variants.groupBy("equip").agg(sort_array(factors).alias("inputs"))


def find_changed_inputs(stored: DataFrame, current: DataFrame) -> DataFrame:
    """Return (equip, old, inputs) where `aggregate_score_inputs` differs from the stored inputs."""
    old = struct(*SCORE_COLUMNS).alias("old")
    previous = stored.select("equip", old, col("inputs").alias("was"))
    joined = previous.join(current, "equip", "full")
    return joined.filter(~col("was").eqNullSafe(col("inputs"))).drop("was")


def apply_changes(
    table: WholeTable, changes: DataFrame, month: Month | None
) -> DataFrame:
    """Apply a month's inserts, updates and deletes idempotently and return the table."""
    upserts = changes.filter(col("change_type") != "delete").select(
        "equip", "new.*", "inputs"
    )
    unchanged = table.read_or_empty(upserts.schema).join(changes, "equip", "left_anti")
    return _write_scores(table, unchanged.drop(*MONTH).unionByName(upserts), month)


def build_change_report(changes: DataFrame) -> DataFrame:
    """Project the output of `rescore` to the change type and the old and new criticality scores."""
    return changes.select(
        "equip",
        "change_type",
        col("old.criticality_score").alias("old_score"),
        col("new.criticality_score").alias("new_score"),
    )


def _compute_scores(score_inputs: DataFrame) -> DataFrame:
    return score_inputs.select("equip", *_score_columns(), "inputs")


def _score_columns() -> list[Column]:
    """Return expressions for `SCORE_COLUMNS`, each the maximum over the row's `inputs`."""

    def compute_criticality(factors: Column) -> Column:
        ratings = {name: factors[name] for name in scores.WEIGHTED_RATINGS}
        return scores.criticality_score(
            **ratings, quality_of_supply_score=factors[WEIGHTED_QUALITY_COLUMN]
        )

    inputs = col("inputs")
    score_arrays = [
        *(inputs[name] for name in scores.FACTORS),
        transform(inputs, compute_criticality),
    ]
    return [
        array_max(values).alias(name)
        for values, name in zip(score_arrays, SCORE_COLUMNS)
    ]


def _write_scores(table: WholeTable, df: DataFrame, month: Month | None) -> DataFrame:
    """Overwrite the table, storing the month on every row so scores and month update together."""
    return table.replace(
        df.withColumns(PartitionScheme.MONTH.literals(month or (None, None)))
    )
