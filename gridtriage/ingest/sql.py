"""DuckDB reference queries that compute the ingestion jobs' results from the input tables."""

from gridtriage.functions.sql import (
    DATE_PATTERN,
    FLAGS,
    each,
    is_not_blank,
    customer_impact,
    parse_number,
)

CUSTOMER_COLUMNS = (
    "substation",
    "equip",
    "asset_dx",
    "primary_voltage",
    "secondary_voltage",
    "sum_of_customers",
)
SURVEY_COLUMNS = (
    "equip",
    "serial_num",
    "subst",
    "bank_dx",
    "high_side_voltage",
    "base_nameplate_kva",
    "const_yr",
    *FLAGS,
)
DELIVERY_DAY = f"TRY_CAST(regexp_extract(file_name, '{DATE_PATTERN}') AS DATE)"
DELIVERY_MONTH = f"""CAST(year({DELIVERY_DAY}) AS SMALLINT) AS "year",
                     CAST(month({DELIVERY_DAY}) AS SMALLINT) AS "month" """

SPLIT_LINES = f"""
WITH split AS (
    SELECT file_id, line_no, [
        CASE WHEN regexp_full_match(f, '"([^"]|"")*"') THEN replace(f[2:-2], '""', '"') ELSE f END
        FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS fields
    FROM landing_lines WHERE {is_not_blank("line_text")}
)
SELECT *, first(fields) OVER in_file AS header, row_number() OVER in_file > 1 AS is_data
FROM split WINDOW in_file AS (PARTITION BY file_id ORDER BY line_no)
"""
LOWER_NAMES = "[lower(trim(n, ' ')) FOR n IN header]"


def delivered_records_sql(folder: str, columns) -> str:
    select_exprs = each(
        f"nullif(fields[list_position({LOWER_NAMES}, '@')], '') AS @", columns
    )
    return f"""
    SELECT file_id, file_name, modified_at, line_no, len(fields) = len(header) AS fits, {select_exprs}
    FROM landing_files JOIN ({SPLIT_LINES}) USING (file_id)
    WHERE is_data AND folder = '{folder}' AND ends_with(file_name, '.csv')
      AND file_name[1] NOT IN ('_', '.')
    """


CUSTOMER_RECORDS = delivered_records_sql("history/customer_count", CUSTOMER_COLUMNS)
SUPPLEMENT_RECORDS = (
    f"SELECT * FROM ({CUSTOMER_RECORDS}) WHERE contains(file_name, '2022-09-')"
)

COLUMN_DEFINITIONS = f"""
WITH defined AS (
    SELECT folder, modified_at, array_to_string(list_transform(header,
        lambda n, i: coalesce(nullif(trim(n, ' '), ''), '_c' || (i - 1)) || ' string'), ', ')
        AS column_ddl
    FROM landing_files JOIN ({SPLIT_LINES}) USING (file_id) WHERE NOT is_data
)
SELECT folder, column_ddl, count(*) AS file_count,
       min(modified_at) AS first_seen, max(modified_at) AS last_seen,
       row_number() OVER (PARTITION BY folder ORDER BY count(*) DESC, column_ddl) = 1 AS is_usual
FROM defined GROUP BY folder, column_ddl
"""

DELIVERY_VALIDATION = f"""
WITH per_file AS (
    SELECT file_id, coalesce(any_value({LOWER_NAMES}), []) AS given,
           CASE folder WHEN 'history/customer_count' THEN {list(CUSTOMER_COLUMNS)}
                       ELSE {list(SURVEY_COLUMNS)} END AS expected,
           count(*) FILTER (WHERE is_data) AS data_lines,
           count(*) FILTER (WHERE len(fields) < len(header)) AS short_lines,
           count(*) FILTER (WHERE len(fields) > len(header)) AS long_lines
    FROM landing_files LEFT JOIN ({SPLIT_LINES}) USING (file_id)
    WHERE folder IN ('history/customer_count', 'history/load_serving')
    GROUP BY file_id, folder
)
SELECT file_id,
       CAST(len([n FOR n IN expected IF NOT list_contains(given, n)]) AS INTEGER)
           AS missing_columns,
       CAST(len(list_filter(given,
           lambda n, i: NOT list_contains(expected, n) OR list_position(given, n) < i)) AS INTEGER)
           AS extra_columns,
       data_lines, short_lines, long_lines,
       data_lines > 0 AND missing_columns + short_lines + long_lines = 0 AS is_valid
FROM per_file
"""

SURVEY_HISTORY = f"""
SELECT {each("@", SURVEY_COLUMNS)}, {DELIVERY_MONTH}
FROM ({delivered_records_sql("history/load_serving", SURVEY_COLUMNS)})
WHERE fits AND {DELIVERY_DAY} IS NOT NULL
"""

SUPPLEMENTED_CUSTOMERS = f"""
WITH snapshot AS (
    SELECT * FROM customer_count WHERE file_year = 2022 AND file_month = 9
), numbered AS (
    SELECT * REPLACE (CAST(equip AS BIGINT) AS equip) FROM ({SUPPLEMENT_RECORDS})
    WHERE regexp_full_match(trim(equip, ' '), '[0-9]{{1,18}}')
), latest AS (
    SELECT * FROM numbered
    QUALIFY rank() OVER (PARTITION BY equip ORDER BY modified_at DESC, file_id DESC) = 1
), merged AS (
    SELECT *, 'kept' AS origin FROM snapshot ANTI JOIN latest USING (equip)
    UNION ALL BY NAME
    SELECT *, CASE WHEN equip IN (SELECT equip FROM snapshot) THEN 'replaced' ELSE 'inserted' END
        AS origin
    FROM latest
)
SELECT equip, substation, asset_dx, primary_voltage, secondary_voltage,
       {parse_number("merged.sum_of_customers")} AS sum_of_customers,
       {customer_impact(parse_number("merged.sum_of_customers"))} AS customer_impact, origin, file_id
FROM merged
"""

DELIVERED_COLUMNS = f"""
WITH delivered AS (
    SELECT *, list_transform(header,
        lambda n, i: coalesce(nullif(trim(n, ' '), ''), '_c' || (i - 1))) AS names,
        count(*) FILTER (WHERE is_data) OVER (PARTITION BY folder) AS row_count
    FROM landing_files JOIN ({SPLIT_LINES}) USING (file_id)
    WHERE folder IN ('history/customer_count', 'history/load_serving')
      AND ends_with(file_name, '.csv') AND file_name[1] NOT IN ('_', '.')
), cells AS (
    SELECT *, unnest(names) AS spelled, generate_subscripts(names, 1) AS place FROM delivered
), named AS (
    SELECT folder, min((modified_at, file_id, place, spelled)) AS first_use,
           count(DISTINCT file_id) AS file_count, any_value(row_count) AS row_count,
           count(nullif(fields[place], '')) FILTER (WHERE is_data) AS value_count
    FROM cells WHERE place = list_position([lower(n) FOR n IN names], lower(spelled))
    GROUP BY folder, lower(spelled)
)
SELECT folder, first_use[4] AS column_name,
       CAST(rank() OVER (PARTITION BY folder ORDER BY first_use) AS INTEGER) AS column_position,
       first_use[2] AS first_file_id, file_count, row_count, value_count
FROM named
"""


def merge_deliveries_sql(
    table: str, folder: str, columns, condition: str = "true"
) -> str:
    """Build a subquery of the raw table with the folder's valid records upserted.

    Only records that satisfy `condition` are merged.
    """
    merge_keys = "equip, file_year, file_month"
    return f"""(
    WITH dated AS (
        SELECT * REPLACE (CAST(equip AS BIGINT) AS equip),
               year({DELIVERY_DAY}) AS file_year, month({DELIVERY_DAY}) AS file_month
        FROM ({delivered_records_sql(folder, columns)})
        WHERE regexp_full_match(trim(equip, ' '), '[0-9]{{1,18}}') AND {condition}
    ), latest AS (
        SELECT {each("@", columns)}, file_year, file_month
        FROM dated SEMI JOIN {table} USING (file_year, file_month)
        QUALIFY rank() OVER (PARTITION BY {merge_keys} ORDER BY modified_at DESC, file_id DESC) = 1
    )
    SELECT * FROM {table} ANTI JOIN latest USING ({merge_keys}) UNION ALL BY NAME SELECT * FROM latest
    )"""
