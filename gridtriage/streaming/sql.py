"""DuckDB reference queries for the streaming jobs' output once all input has been processed."""

from gridtriage.functions.sql import (
    DATE_PATTERN,
    MONTH_KEY,
    RATINGS,
    each,
    customer_impact,
    newest,
    parse_number,
    score,
)
from gridtriage.ingest.sql import (
    CUSTOMER_COLUMNS,
    CUSTOMER_RECORDS,
    DELIVERY_DAY,
    DELIVERY_MONTH,
)
from gridtriage.plans.sql import (
    QUALITY,
    REGISTERED_CUSTOMER_IMPACT,
    REGISTERED_SURVEY_SCORES,
    SURVEY_SCORES,
    typed_survey,
)

GATE_OPENINGS = f"""
SELECT folder, TRY_CAST(written AS DATE) AS file_date, count(DISTINCT file_id) AS file_count,
       min(modified_at) AS opened_at, CAST(opened_at AS DATE) <= file_date AS on_time
FROM (SELECT *, unnest(regexp_extract_all(file_name, '{DATE_PATTERN}')) AS written FROM landing_files)
WHERE file_date IS NOT NULL GROUP BY folder, file_date
"""

INGESTED_CUSTOMER_LINES = f"""
SELECT file_id, line_no, {each("@", CUSTOMER_COLUMNS)}, {DELIVERY_MONTH}
FROM ({CUSTOMER_RECORDS}) WHERE {DELIVERY_DAY} IS NOT NULL
"""

DELIVERY_BURSTS = """
WITH gaps AS (
    SELECT *, modified_at - lag(modified_at) OVER (PARTITION BY folder ORDER BY modified_at) AS gap
    FROM landing_files
), numbered AS (
    SELECT *, count(*) FILTER (WHERE gap > INTERVAL 30 MINUTE)
                  OVER (PARTITION BY folder ORDER BY modified_at) AS burst
    FROM gaps
)
SELECT folder, min(modified_at) AS burst_start, max(modified_at) AS burst_end,
       count(*) AS file_count
FROM numbered GROUP BY folder, burst
"""

CURRENT_CUSTOMER_IMPACT = f"""
SELECT equip, file_year, file_month, count(*) AS row_count,
       max({parse_number("sum_of_customers")}) AS customers, {customer_impact("customers")} AS customer_impact
FROM customer_count WHERE equip IN (SELECT equip FROM {newest("dim_characteristics_l1")})
GROUP BY equip, file_year, file_month
QUALIFY {MONTH_KEY} = max({MONTH_KEY}) OVER (PARTITION BY equip)
"""

CURRENT_CRITICALITY = f"""
WITH latest AS (
    SELECT equip, file_year, file_month, execution_date, {each("max(@) AS @", RATINGS)}
    FROM fact_characteristics_l2 GROUP BY equip, file_year, file_month, execution_date
    QUALIFY row_number() OVER (
        PARTITION BY equip ORDER BY file_year DESC, file_month DESC, execution_date DESC
    ) = 1
)
SELECT *, {score()} AS criticality_score
FROM (
    SELECT l.equip, l.file_year, l.file_month, l.execution_date, safety, environmental,
           max({QUALITY}) AS quality_of_supply_score, financial
    FROM latest l
    LEFT JOIN ({REGISTERED_CUSTOMER_IMPACT}) c ON c.equip = l.equip
    LEFT JOIN ({REGISTERED_SURVEY_SCORES}) s ON s.equip = l.equip
    GROUP BY ALL
)
"""

PAIRED_SUPPLY_SCORES = f"""
SELECT equip, file_year, file_month,
       max({customer_impact(parse_number("sum_of_customers"))}) AS customer_impact,
       {each("max(@) AS @", ["load_serving_capability_score", "regulatory_compliance_score"])}
FROM customer_count
JOIN (SELECT *, {SURVEY_SCORES} FROM ({typed_survey("load_serving_regulatory_compliance")}))
USING (equip, file_year, file_month)
GROUP BY equip, file_year, file_month
"""
