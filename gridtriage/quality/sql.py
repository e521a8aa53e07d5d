"""DuckDB reference queries over the input tables for the exact (non-approximate) audits."""

from gridtriage.functions.sql import (
    FAMILIES,
    FLAGS,
    LEVELS,
    MONTH_KEY,
    MONTH_ORDINAL,
    RATINGS,
    SNAPSHOT_TABLES,
    clean,
    each,
    is_not_blank,
    customer_impact,
    snapshot_as_of,
    newest,
    parse_number,
    parse_customer_count,
)
from gridtriage.plans.sql import (
    CRITICALITY_SCORES,
    QUALITY_OF_SUPPLY,
    REGISTERED_CUSTOMER_IMPACT,
    REGISTERED_SURVEY_SCORES,
)

CUSTOMERS, SURVEY, REGISTER, RATED = SNAPSHOT_TABLES

_BAD_FLAG = " OR ".join(
    f"({is_not_blank(flag)} AND coalesce({parse_number(flag)}, -1) NOT IN (0, {level}))"
    for flag, level in FLAGS.items()
)
_RULES = [
    (CUSTOMERS, "null_equip", "equip IS NULL"),
    (
        CUSTOMERS,
        "bad_count",
        f"{is_not_blank('sum_of_customers')} AND {parse_customer_count()} IS NULL",
    ),
    (SURVEY, "null_equip", "equip IS NULL"),
    (SURVEY, "bad_flag", _BAD_FLAG),
    (RATED, "bad_rating", each("@ NOT IN (1, 2, 3, 4)", RATINGS, " OR ")),
]
RULE_FAILURES = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, file_year, file_month, '{rule}' AS rule_name,
           count(*) AS rows_checked, count(*) FILTER (WHERE {failure_condition}) AS rows_failed
    FROM {table} GROUP BY file_year, file_month
    """ for table, rule, failure_condition in _RULES)

TEXT_COLUMN_PROFILE = each(
    f"""
    SELECT '@' AS table_name, file_year, file_month, column_name, count(*) AS row_count,
           count(*) - count(cell) AS null_count,
           count(*) FILTER (WHERE trim(cell, ' ') = '') AS blank_count,
           count({parse_number("cell")}) AS number_count, count(DISTINCT cell) AS distinct_count,
           CAST(max(length(cell)) AS INTEGER) AS max_length
    FROM @ UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (COLUMNS(* EXCLUDE (equip, file_year, file_month)))
    )
    GROUP BY file_year, file_month, column_name
    """,
    [CUSTOMERS, SURVEY],
    " UNION ALL ",
)

_FLAG_CELLS = each(
    f"""
    SELECT row_id, equip, '@' AS flag_family, unnest([1, 2, 3, 4]) AS flag_level,
           unnest([{", ".join(f"{level}_@" for level in LEVELS)}]) AS mark
    FROM numbered
    """,
    FAMILIES,
    " UNION ALL ",
)
FLAG_CONFLICTS = f"""
WITH numbered AS (SELECT *, row_number() OVER () AS row_id FROM {newest(SURVEY)}),
marks AS (
    SELECT *, coalesce({parse_number("mark")} = flag_level, false) AS is_set,
           NOT is_set AND {is_not_blank("mark")} AND {parse_number("mark")} IS DISTINCT FROM 0 AS is_stray
    FROM ({_FLAG_CELLS})
)
SELECT equip, flag_family,
       CAST(count(*) FILTER (WHERE is_set) AS INTEGER) AS set_flags,
       CAST(count(*) FILTER (WHERE is_stray) AS INTEGER) AS stray_flags,
       coalesce(min(flag_level) FILTER (WHERE is_set), 1) AS score,
       max(flag_level) FILTER (WHERE is_set OR is_stray) AS highest_marked,
       coalesce(highest_marked > score, false) AS understated
FROM marks GROUP BY row_id, equip, flag_family HAVING set_flags <> 1 OR stray_flags > 0
"""

_ALL_ROWS = each(
    "SELECT '@' AS table_name, equip, file_year, file_month FROM @",
    SNAPSHOT_TABLES,
    " UNION ALL ",
)
_NEWEST_ROWS = f"""
SELECT * FROM ({_ALL_ROWS}) QUALIFY {MONTH_KEY} = max({MONTH_KEY}) OVER (PARTITION BY table_name)
"""

DELIVERY_CHECK = f"""
WITH sizes AS (
    SELECT table_name, {MONTH_ORDINAL} AS ordinal, count(*) AS n, count(DISTINCT equip) AS pieces
    FROM ({_ALL_ROWS}) GROUP BY ALL
), grid AS (
    SELECT unnest({list(SNAPSHOT_TABLES)}) AS table_name, *, {MONTH_ORDINAL} AS ordinal
    FROM (SELECT DISTINCT file_year, file_month FROM ({_ALL_ROWS}))
)
SELECT g.table_name, file_year, file_month,
       coalesce(own.n, 0) AS row_count, coalesce(own.pieces, 0) AS equipment_count,
       g.ordinal - used.ordinal AS lag_months, coalesce(own.n, 0) / earlier.n AS volume_ratio
FROM grid g
LEFT JOIN sizes own ON own.table_name = g.table_name AND own.ordinal = g.ordinal
ASOF LEFT JOIN sizes used ON used.table_name = g.table_name AND used.ordinal <= g.ordinal
ASOF LEFT JOIN sizes earlier ON earlier.table_name = g.table_name AND earlier.ordinal < g.ordinal
"""

FANOUT_AUDIT = f"""
SELECT *, (SELECT count(*) FROM ({QUALITY_OF_SUPPLY}) q WHERE q.equip = c.equip) AS level3_rows
FROM (
    SELECT equip,
           count(*) FILTER (WHERE table_name = '{REGISTER}') AS register_rows,
           count(*) FILTER (WHERE table_name = '{CUSTOMERS}') AS customer_rows,
           count(*) FILTER (WHERE table_name = '{SURVEY}') AS load_rows,
           count(*) FILTER (WHERE table_name = '{RATED}') AS rating_rows
    FROM ({_NEWEST_ROWS}) WHERE equip IS NOT NULL
    GROUP BY equip HAVING count(*) > count(DISTINCT table_name)
) c
"""

UNREGISTERED_EQUIPMENT = f"""
SELECT table_name AS source_table, equip, count(*) AS row_count,
       last_held // 100 AS last_year, last_held % 100 AS last_month
FROM ({_NEWEST_ROWS})
ANTI JOIN {newest(REGISTER)} USING (equip)
LEFT JOIN (SELECT equip, max({MONTH_KEY}) AS last_held FROM {REGISTER} GROUP BY equip) USING (equip)
GROUP BY table_name, equip, last_held
"""

LEVEL2_RECONCILIATION = " UNION ALL ".join(
    f"""
    SELECT '{feed}' AS source_table, count(*) AS delivered_rows,
           count(*) - count(equip) AS unnumbered_rows,
           count(equip) - count(copies) AS unregistered_rows,
           CAST(coalesce(sum(copies - 1), 0) AS BIGINT) AS copied_rows,
           (SELECT count(*) FROM {newest(REGISTER)} ANTI JOIN {newest(feed)} USING (equip))
               AS default_rows,
           (SELECT count(*) FROM ({level2_query})) AS level2_rows
    FROM {newest(feed)}
    LEFT JOIN (SELECT equip, count(*) AS copies FROM {newest(REGISTER)} GROUP BY equip)
        USING (equip)
    """
    for feed, level2_query in [
        (CUSTOMERS, REGISTERED_CUSTOMER_IMPACT),
        (SURVEY, REGISTERED_SURVEY_SCORES),
    ]
)

UNSCORED_EQUIPMENT = f"""
WITH level4 AS ({CRITICALITY_SCORES})
SELECT equip,
       CASE WHEN equip IN (SELECT equip FROM level4) THEN 'no_financial_rating'
            WHEN last_rated IS NULL THEN 'never_rated' ELSE 'not_in_newest_run' END AS reason,
       last_rated
FROM (SELECT DISTINCT equip FROM {newest(REGISTER)})
ANTI JOIN (SELECT equip FROM level4 WHERE criticality_score IS NOT NULL) USING (equip)
LEFT JOIN (SELECT equip, max(execution_date) AS last_rated FROM {RATED} GROUP BY equip)
    USING (equip)
"""


def _is_covered_by(table: str) -> str:
    return f"""EXISTS (
        SELECT 1 FROM {snapshot_as_of(table, REGISTER)} s
        WHERE s.equip = r.equip AND s.file_year = r.file_year AND s.file_month = r.file_month
    )"""


REGISTER_COVERAGE = f"""
SELECT file_year, file_month, count(*) AS registered,
       count(*) FILTER (WHERE served) AS with_customers,
       count(*) FILTER (WHERE surveyed) AS with_survey,
       count(*) FILTER (WHERE rated) AS with_ratings,
       count(*) FILTER (WHERE served AND surveyed AND rated) AS with_all,
       with_all / registered AS complete_share
FROM (
    SELECT *, {_is_covered_by(CUSTOMERS)} AS served, {_is_covered_by(SURVEY)} AS surveyed,
           {_is_covered_by(RATED)} AS rated
    FROM (SELECT DISTINCT * FROM {REGISTER}) r
)
GROUP BY file_year, file_month
"""

REGISTER_CHURN = f"""
WITH held AS (
    SELECT DISTINCT *, dense_rank() OVER (ORDER BY file_year, file_month) AS place FROM {REGISTER}
), counted AS (
    SELECT file_year, file_month, count(*) AS registered,
           count(*) FILTER (WHERE earlier IS NULL) AS added,
           count(*) FILTER (WHERE earlier <> place - 1) AS returned
    FROM (SELECT *, lag(place) OVER (PARTITION BY equip ORDER BY place) AS earlier FROM held)
    GROUP BY file_year, file_month
)
SELECT *, lag(registered, 1, 0) OVER (ORDER BY file_year, file_month)
          + added + returned - registered AS removed
FROM counted
"""


def _normalize_voltage(text: str) -> str:
    return f"nullif(trim(regexp_replace({clean(text)}, 'KV$', ''), ' '), '')"


def _values_by_equipment(table: str, value: str) -> str:
    return f"""(
        SELECT equip, list({value}) AS stated FROM {newest(table)}
        WHERE {value} IS NOT NULL GROUP BY equip
    )"""


ATTRIBUTE_MISMATCHES = " UNION ALL ".join(
    f"""
    SELECT equip, '{attribute}' AS "attribute",
           list_min(s.stated) AS survey_value, list_min(o.stated) AS other_value
    FROM {_values_by_equipment(SURVEY, survey_expr)} s
    JOIN {_values_by_equipment(other_table, other_expr)} o USING (equip)
    WHERE NOT list_has_any(s.stated, o.stated)
    """
    for attribute, survey_expr, other_table, other_expr in [
        ("substation", clean("subst"), CUSTOMERS, clean("substation")),
        (
            "voltage",
            _normalize_voltage("high_side_voltage"),
            CUSTOMERS,
            _normalize_voltage("primary_voltage"),
        ),
        ("serial", clean("serial_num"), RATED, clean("serial_num")),
    ]
)

CUSTOMER_CHANGES = f"""
WITH counts AS (
    SELECT equip, max({parse_number("sum_of_customers")}) AS n,
           dense_rank() OVER (ORDER BY file_year DESC, file_month DESC) AS age
    FROM {CUSTOMERS} GROUP BY equip, file_year, file_month QUALIFY equip IS NOT NULL
)
SELECT equip,
       CASE WHEN o.age IS NULL THEN 'added' WHEN w.age IS NULL THEN 'removed' ELSE 'changed' END
           AS change_type,
       o.n AS old_customers, w.n AS new_customers,
       {customer_impact("o.n")} AS old_impact, {customer_impact("w.n")} AS new_impact
FROM (SELECT * FROM counts WHERE age = 2) o
FULL JOIN (SELECT * FROM counts WHERE age = 1) w USING (equip)
WHERE o.age IS NULL OR w.age IS NULL OR o.n IS DISTINCT FROM w.n
"""

_MONTHLY_COUNTS = f"""
SELECT equip, file_year, file_month, max({parse_customer_count()}) AS customers
FROM {CUSTOMERS} WHERE equip IS NOT NULL GROUP BY ALL HAVING customers IS NOT NULL
"""

UNSTEADY_IMPACT = f"""
SELECT equip, len(impacts) AS months_observed,
       len([i FOR i IN range(1, len(impacts)) IF impacts[i] <> impacts[i + 1]]) AS impact_changes,
       least_customers, most_customers, impacts[-1] AS latest_impact
FROM (
    SELECT equip, list({customer_impact("customers")} ORDER BY file_year, file_month) AS impacts,
           min(customers) AS least_customers, max(customers) AS most_customers
    FROM ({_MONTHLY_COUNTS}) GROUP BY equip
)
WHERE impact_changes >= 2
"""

CUSTOMER_OUTLIERS = f"""
WITH monthly AS ({_MONTHLY_COUNTS})
SELECT * FROM monthly JOIN (
    SELECT equip, CAST(median(customers) AS DOUBLE) AS median_customers,
           CAST(count(*) AS INTEGER) AS months_observed
    FROM monthly GROUP BY equip HAVING count(*) >= 3
) USING (equip)
WHERE customers > 3 * median_customers OR 3 * customers < median_customers
"""

_GREATEST_RATINGS = each("max(@) AS @", RATINGS)

CARRIED_RATINGS = f"""
WITH monthly AS (
    SELECT equip, file_year, file_month, {MONTH_ORDINAL} AS ordinal, {_GREATEST_RATINGS}
    FROM {RATED} GROUP BY equip, file_year, file_month
), known AS (
    SELECT m.equip, m.file_year, m.file_month,
           {each("arg_max(e.@, e.ordinal) FILTER (WHERE e.@ IS NOT NULL) AS @", RATINGS)},
           [{each("min(m.ordinal - e.ordinal) FILTER (WHERE e.@ IS NOT NULL)", RATINGS)}] AS ages
    FROM monthly m JOIN monthly e ON e.equip = m.equip AND e.ordinal <= m.ordinal
    GROUP BY m.equip, m.file_year, m.file_month
)
SELECT * EXCLUDE (ages), CAST(len([a FOR a IN ages IF a > 0]) AS INTEGER) AS carried_count,
       coalesce(list_max(ages), 0) AS oldest_carry_months
FROM known
"""

RESTATED_RATINGS = f"""
WITH issued AS (
    SELECT equip, file_year, file_month, execution_date, {_GREATEST_RATINGS}
    FROM {RATED} GROUP BY ALL
), listed AS (
    SELECT equip, file_year, file_month, list(issued ORDER BY execution_date) AS v
    FROM issued GROUP BY ALL HAVING count(*) > 1
)
SELECT equip, file_year, file_month, CAST(len(v) AS INTEGER) AS versions,
       v[1].execution_date AS first_date, v[-1].execution_date AS last_date,
       concat_ws(',', {each("CASE WHEN v[1].@ IS DISTINCT FROM v[-1].@ THEN '@' END", RATINGS)})
           AS changed_ratings
FROM listed
"""
