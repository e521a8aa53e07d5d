"""DuckDB reference queries that reproduce the load and gate outputs from the input tables."""

from gridtriage.catalog.sql import FEED_PARTITION_COUNTS
from gridtriage.functions.sql import (
    FLAGS,
    MONTH_KEY,
    SNAPSHOT_TABLES,
    each,
    flag_score,
    customer_impact,
    newest,
    parse_number,
    score,
)

RUN_DATE = "DATE '2022-11-07'"
BY_MONTH = "'file_year=' || file_year || '/file_month=' || file_month"
BY_DATE = "'execution_date=' || execution_date"
SURVEY_SCORES = f"""
    {flag_score("load_serving")} AS load_serving_capability_score,
    {flag_score("regulatory_compliance")} AS regulatory_compliance_score
"""
QUALITY = """greatest(customer_impact, load_serving_capability_score, regulatory_compliance_score,
                      system_restoration, reputation)"""
NEWEST_RATING_RUN = """
SELECT * FROM fact_characteristics_l2
WHERE execution_date = (SELECT max(execution_date) FROM fact_characteristics_l2)
"""


def typed_survey(rows: str) -> str:
    return f"SELECT * REPLACE ({each(parse_number('@', 'INTEGER') + ' AS @', FLAGS)}) FROM {rows}"


def _run_date_columns(feed_table: str) -> str:
    latest_month = f"""greatest((SELECT max({MONTH_KEY}) FROM {feed_table}),
                         (SELECT max({MONTH_KEY}) FROM dim_characteristics_l1))"""
    return f"{RUN_DATE} AS execution_date, {latest_month} // 100 AS file_year, {latest_month} % 100 AS file_month"


TYPED_CUSTOMERS = f"""
SELECT substation, equip, asset_dx, primary_voltage, secondary_voltage,
       {parse_number("sum_of_customers")} AS sum_of_customers, file_year, file_month
FROM {newest("customer_count")}
"""

TYPED_SURVEY = typed_survey(newest("load_serving_regulatory_compliance"))

REGISTERED_SURVEY_SCORES = f"""
SELECT r.equip, s.* EXCLUDE (equip, file_year, file_month), {SURVEY_SCORES},
       {_run_date_columns("load_serving_regulatory_compliance")}
FROM {newest("dim_characteristics_l1")} r LEFT JOIN ({TYPED_SURVEY}) s ON s.equip = r.equip
"""


def registered_customer_impact(*thresholds: int) -> str:
    return f"""
    SELECT r.equip, c.* EXCLUDE (equip, file_year, file_month),
           {customer_impact("sum_of_customers", *thresholds)} AS customer_impact, {_run_date_columns("customer_count")}
    FROM {newest("dim_characteristics_l1")} r LEFT JOIN ({TYPED_CUSTOMERS}) c ON c.equip = r.equip
    """


def quality_of_supply(*thresholds: int) -> str:
    return f"""
    SELECT r.equip, r.serial_num, system_restoration, reputation, customer_impact,
           load_serving_capability_score, regulatory_compliance_score,
           {QUALITY} AS quality_of_supply_score,
           r.file_year AS file_year_characteristics, r.file_month AS file_month_characteristics,
           c.file_year AS file_year_customer, c.file_month AS file_month_customer,
           s.file_year AS file_year_load_serving_regulatory,
           s.file_month AS file_month_load_serving_regulatory,
           {RUN_DATE} AS execution_date
    FROM {newest("fact_characteristics_l2")} r
    LEFT JOIN ({registered_customer_impact(*thresholds)}) c ON c.equip = r.equip
    LEFT JOIN ({REGISTERED_SURVEY_SCORES}) s ON s.equip = r.equip
    """


def criticality_scores(*thresholds: int) -> str:
    return f"""
    SELECT r.equip, safety, environmental, quality_of_supply_score, financial,
           {score()} AS criticality_score,
           q.execution_date AS execution_date_quality_of_supply,
           r.execution_date AS execution_date_sap_characteristics,
           {RUN_DATE} AS execution_date
    FROM ({NEWEST_RATING_RUN}) r LEFT JOIN ({quality_of_supply(*thresholds)}) q ON q.equip = r.equip
    """


def partition_counts(*table_queries: tuple[str, str, str]) -> str:
    """Build a control totals query from (table name, partition spec expression, query) tuples."""
    return " UNION ALL ".join(f"""
        SELECT '{table}' AS table_name, {spec_expr} AS partition_spec, count(*) AS row_count,
               count(DISTINCT equip) AS equipment_count
        FROM ({query}) GROUP BY partition_spec
        """ for table, spec_expr, query in table_queries)


REGISTERED_CUSTOMER_IMPACT = registered_customer_impact()
QUALITY_OF_SUPPLY = quality_of_supply()
CRITICALITY_SCORES = criticality_scores()
PREVIEWED_SCORES = CRITICALITY_SCORES

NEWEST_EXTRACTS = partition_counts(
    *[(table, BY_MONTH, newest(table)) for table in SNAPSHOT_TABLES],
    ("fact_characteristics_l2", BY_DATE, NEWEST_RATING_RUN),
)

RATED_SURVEY = f"""
SELECT equip, subst, const_yr, safety, s.file_year, s.file_month
FROM {newest("load_serving_regulatory_compliance")} s JOIN ({NEWEST_RATING_RUN}) USING (equip)
"""

NEW_FILE_GATE = """
SELECT *, files_today > 0 AS updated, bool_or(files_today > 0) OVER () AS gate_open
FROM (
    SELECT folder, count(*) AS file_count,
           count(*) FILTER (WHERE contains(file_name, '2022-11-07')) AS files_today
    FROM landing_files GROUP BY folder
)
"""

FRESH_ROWS_GATE = f"""
WITH newest AS (
    SELECT 'fact_characteristics_l2' AS table_name, max(execution_date) AS newest_date
    FROM fact_characteristics_l2
    UNION ALL
    SELECT 'landing_files', max(CAST(modified_at AS DATE)) FROM landing_files
), checked AS (
    SELECT run_date, unnest([0, 2]) AS max_age_days, table_name, newest_date,
           CAST(run_date - newest_date AS INTEGER) AS age_days
    FROM (SELECT *, unnest([{RUN_DATE}, {RUN_DATE} + 1]) AS run_date FROM newest)
)
SELECT *, bool_or(fresh) OVER (PARTITION BY run_date, max_age_days) AS gate_open
FROM (SELECT *, coalesce(age_days <= max_age_days, false) AS fresh FROM checked)
"""

NEW_PARTITION_GATE = f"""
SELECT *, bool_or(updated) OVER () AS gate_open FROM ({FEED_PARTITION_COUNTS})
"""
