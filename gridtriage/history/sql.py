"""DuckDB reference queries over the input tables for the score history and its reports."""

from gridtriage.functions.sql import (
    FACTORS,
    MONTH_KEY,
    each,
    customer_impact,
    snapshot_as_of,
    parse_number,
    score,
)
from gridtriage.ingest.sql import CUSTOMER_COLUMNS, SURVEY_COLUMNS, merge_deliveries_sql
from gridtriage.plans.sql import QUALITY, SURVEY_SCORES, typed_survey

_KEYS = "file_year, file_month, equip"


def _as_of_rated_months(table: str) -> str:
    return snapshot_as_of(table, "fact_characteristics_l2")


def _monthly_scores_sql(customers: str, survey: str) -> str:
    return f"""
    WITH served AS (
        SELECT {_KEYS}, {customer_impact(parse_number("sum_of_customers"))} AS customer_impact
        FROM {_as_of_rated_months("dim_characteristics_l1")}
        LEFT JOIN {_as_of_rated_months(customers)} USING ({_KEYS})
    ), surveyed AS (
        SELECT {_KEYS}, {SURVEY_SCORES}
        FROM {_as_of_rated_months("dim_characteristics_l1")}
        LEFT JOIN ({typed_survey(_as_of_rated_months(survey))}) USING ({_KEYS})
    ), quality AS (
        SELECT {_KEYS}, {QUALITY} AS quality_of_supply_score
        FROM fact_characteristics_l2
        LEFT JOIN served USING ({_KEYS}) LEFT JOIN surveyed USING ({_KEYS})
    )
    SELECT {_KEYS}, {each("max(@) AS @", [*FACTORS, "criticality_score"])}, count(*) AS row_count
    FROM (
        SELECT *, {score()} AS criticality_score
        FROM fact_characteristics_l2 LEFT JOIN quality USING ({_KEYS})
    )
    GROUP BY {_KEYS}
    """


MONTHLY_SCORES = _monthly_scores_sql(
    "customer_count", "load_serving_regulatory_compliance"
)

_SCORES_WITH_DELIVERIES = _monthly_scores_sql(
    merge_deliveries_sql("customer_count", "history/customer_count", CUSTOMER_COLUMNS),
    merge_deliveries_sql(
        "load_serving_regulatory_compliance",
        "history/load_serving",
        SURVEY_COLUMNS,
        "fits",
    ),
)
RESTATED_SCORES = f"""
SELECT restated.*, previous.criticality_score AS previous_score,
       restated.criticality_score IS DISTINCT FROM previous_score AS changed
FROM ({_SCORES_WITH_DELIVERIES}) restated JOIN ({MONTHLY_SCORES}) previous USING ({_KEYS})
"""

# The score history with each month's key, its rank (`place`) and the total month count (`places`).
PLACED_SCORES = f"""
SELECT *, max(place) OVER () AS places
FROM (
    SELECT *, {MONTH_KEY} AS month_key, dense_rank() OVER (ORDER BY file_year, file_month) AS place
    FROM ({MONTHLY_SCORES})
)
"""


def _streaks_sql(value: str) -> str:
    return f"""
    WITH marked AS (
        SELECT *, {value} AS held,
               lag(place) OVER own IS DISTINCT FROM place - 1
               OR lag({value}) OVER own IS DISTINCT FROM ({value}) AS starts
        FROM ({PLACED_SCORES}) WINDOW own AS (PARTITION BY equip ORDER BY place)
    )
    SELECT equip, min(month_key) AS valid_from, max(month_key) AS valid_to, held,
           CAST(count(*) AS INTEGER) AS snapshots, bool_or(place = places) AS is_current
    FROM (SELECT *, count_if(starts) OVER (PARTITION BY equip ORDER BY place) AS run FROM marked)
    GROUP BY equip, run, held
    """


VALIDITY_PERIODS = f"""
SELECT * RENAME (held AS criticality_score) FROM ({_streaks_sql("criticality_score")})
"""

HIGH_RUNS = f"""
SELECT equip, CAST(sum(snapshots) AS INTEGER) AS high_months, max(snapshots) AS longest_run,
       last(valid_from ORDER BY snapshots, valid_from) AS run_start,
       coalesce(max(snapshots) FILTER (WHERE is_current), 0) AS current_run
FROM ({_streaks_sql("criticality_score >= 3")}) WHERE held GROUP BY equip
"""

SCORE_DISTRIBUTION = f"""
SELECT * EXCLUDE (ordered), ordered[(scored_count + 1) // 2] AS median_score,
       ordered[(9 * scored_count + 9) // 10] AS p90_score, ordered[scored_count] AS max_score
FROM (
    SELECT file_year, file_month, count(*) AS equipment_count,
           count(criticality_score) AS scored_count, avg(criticality_score) AS mean_score,
           list(criticality_score ORDER BY criticality_score NULLS LAST) AS ordered
    FROM ({MONTHLY_SCORES}) GROUP BY file_year, file_month
)
"""

_EFFECTS = [
    "safety_effect",
    "environmental_effect",
    "quality_effect",
    "financial_effect",
]
_EFFECT_COLUMNS = ", ".join(
    f"CAST(coalesce(n.{factor}, 0) - coalesce(o.{factor}, 0) AS BIGINT) * {weight} AS {effect}"
    for factor, weight, effect in zip(FACTORS, (25, 15, 30, 30), _EFFECTS)
)
EXPLAINED_CHANGES = f"""
WITH placed AS ({PLACED_SCORES}), changes AS (
    SELECT n.equip, n.file_year, n.file_month,
           o.criticality_score AS old_score, n.criticality_score AS new_score, {_EFFECT_COLUMNS},
           [{each("abs(@)", _EFFECTS)}] AS sizes
    FROM placed o JOIN placed n ON n.equip = o.equip AND n.place = o.place + 1
    WHERE o.criticality_score <> n.criticality_score
)
SELECT * EXCLUDE (sizes),
       ['safety', 'environmental', 'quality', 'financial']
           [list_position(sizes, nullif(list_max(sizes), 0))] AS main_driver
FROM changes
"""

BAND_TRANSITIONS = f"""
WITH states AS (
    SELECT equip, place, places,
           coalesce(CAST(CAST(floor(criticality_score) AS INTEGER) AS VARCHAR), 'unscored') AS state
    FROM ({PLACED_SCORES})
)
SELECT *, moves / sum(moves) OVER (PARTITION BY from_state) AS move_share
FROM (
    SELECT coalesce(o.state, 'absent') AS from_state, coalesce(n.state, 'absent') AS to_state,
           count(*) AS moves
    FROM (SELECT * FROM states WHERE place < places) o
    FULL JOIN (SELECT * FROM states WHERE place > 1) n
        ON n.equip = o.equip AND n.place = o.place + 1
    GROUP BY ALL
)
"""
