"""The six-load pipeline from the raw snapshots to the stored criticality score.

Every load overwrites one partition and reads only fully written partitions, so an interrupted run
can be recovered by rerunning it. Use `resume` to skip the loads that already completed.
"""

from collections.abc import Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gridtriage.operators.snapshots import SourceMonths, CatalogedSources, Sources
from gridtriage.plans import levels
from gridtriage.plans.loads import Load, TableRef, run_load
from gridtriage.session import run_concurrently
from gridtriage.sources import schemas
from gridtriage.sources.schemes import PartitionScheme
from gridtriage.sources.tables import PartitionedTable

# Inputs in the raw database.
RAW_CUSTOMERS = TableRef(schemas.CUSTOMER_TABLE, PartitionScheme.MONTH)
RAW_SURVEY = TableRef(schemas.SURVEY_TABLE, PartitionScheme.MONTH)

# Inputs in the refined database, loaded upstream. Level 3 reads ratings by month, level 4 by date.
REGISTER = TableRef(schemas.REGISTER_TABLE, PartitionScheme.MONTH)
RATINGS = TableRef(schemas.RATINGS_TABLE, PartitionScheme.MONTH_AND_RUN_DATE)
RATINGS_BY_MONTH = TableRef(schemas.RATINGS_TABLE, PartitionScheme.MONTH)
RATINGS_BY_RUN_DATE = TableRef(schemas.RATINGS_TABLE, PartitionScheme.RUN_DATE)

# Outputs written to the refined database.
CUSTOMERS_L1 = TableRef("dim_customer_count_l1", PartitionScheme.MONTH)
SURVEY_L1 = TableRef("dim_load_serving_regulatory_compliance_l1", PartitionScheme.MONTH)
CUSTOMERS_L2 = TableRef("fact_customer_count_l2", PartitionScheme.MONTH)
SURVEY_L2 = TableRef(
    "fact_load_serving_regulatory_compliance_l2", PartitionScheme.MONTH
)
QUALITY_L3 = TableRef("fact_quality_of_supply_l3", PartitionScheme.RUN_DATE)
CRITICALITY_L4 = TableRef("fact_criticality_l4", PartitionScheme.RUN_DATE)

RAW_INPUTS = (RAW_CUSTOMERS, RAW_SURVEY)
INPUTS = (*RAW_INPUTS, REGISTER, RATINGS)
LEVELS = {
    1: (CUSTOMERS_L1, SURVEY_L1),
    2: (CUSTOMERS_L2, SURVEY_L2),
    3: (QUALITY_L3,),
    4: (CRITICALITY_L4,),
}
TARGETS = tuple(target for level in LEVELS.values() for target in level)

LEVEL1_LOADS = (
    Load([RAW_CUSTOMERS], levels.typed_customers, CUSTOMERS_L1),
    Load([RAW_SURVEY], levels.typed_survey, SURVEY_L1),
)


def build_scoring_loads(run_date: date) -> dict[TableRef, Load]:
    """Return the six loads, keyed by target table."""
    customer_impact = partial(levels.registered_customer_impact, run_date=run_date)
    survey_scores = partial(levels.registered_survey_scores, run_date=run_date)
    loads = [
        *LEVEL1_LOADS,
        Load([CUSTOMERS_L1, REGISTER], customer_impact, CUSTOMERS_L2),
        Load([SURVEY_L1, REGISTER], survey_scores, SURVEY_L2),
        Load(
            [RATINGS_BY_MONTH, CUSTOMERS_L2, SURVEY_L2],
            levels.quality_of_supply,
            QUALITY_L3,
        ),
        Load([RATINGS_BY_RUN_DATE, QUALITY_L3], levels.criticality, CRITICALITY_L4),
    ]
    return {load.target: load for load in loads}


def get_input_tables(
    spark: SparkSession,
    raw_db: str,
    refined_db: str,
    inputs: Iterable[TableRef] = INPUTS,
) -> list[PartitionedTable]:
    """Resolve each input to its table in the raw or refined database."""
    return [
        ref.at(spark, raw_db if ref in RAW_INPUTS else refined_db) for ref in inputs
    ]


def read_stored_sources(
    spark: SparkSession, raw_db: str, refined_db: str, strict: bool = False
) -> Sources:
    """Read all months of a run's inputs for the reports, audits and score history.

    As in a load, months and run dates come from the catalog, so selecting a snapshot does not
    open any files. `strict` excludes invalid partitions.
    """
    tables = get_input_tables(
        spark, raw_db, refined_db, [*RAW_INPUTS, REGISTER, RATINGS_BY_MONTH]
    )
    source_months = SourceMonths(
        *[table.loadable_partitions(strict) for table in tables]
    )
    run_dates = RATINGS_BY_RUN_DATE.at(spark, refined_db).loadable_partitions(strict)
    dfs = [
        table.read_partitions(*months) if strict else table.read()
        for table, months in zip(tables, source_months)
    ]
    return CatalogedSources.of(dfs, source_months, *max(run_dates, default=[None]))


def run_scoring(
    spark: SparkSession,
    raw_db: str,
    refined_db: str,
    run_date: date,
    targets: Iterable[TableRef] = TARGETS,
    resume: bool = False,
    strict: bool = False,
) -> dict[TableRef, DataFrame]:
    """Run the loads for `targets` level by level and return each target's stored partition.

    Loads within a level are independent and run concurrently. See `run_load` for `resume` and
    `strict`.
    """
    loads = build_scoring_loads(run_date)
    requested_targets = set(targets)
    outputs = {}
    for level, tables in LEVELS.items():
        level_targets = [table for table in tables if table in requested_targets]
        source_db = raw_db if level == 1 else None
        jobs = [
            partial(
                run_load,
                spark,
                loads[table],
                refined_db,
                run_date,
                source_db,
                resume,
                strict,
            )
            for table in level_targets
        ]
        outputs.update(zip(level_targets, run_concurrently(spark, jobs)))
    return outputs
