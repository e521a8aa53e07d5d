"""DuckDB reference queries that compute the expected partition reports from the input tables."""

from gridtriage.functions.sql import (
    DATE_PATTERN,
    MONTH_KEY,
    MONTH_ORDINAL,
    SNAPSHOT_TABLES,
    each,
)

SOURCE_PARTITIONS = each(
    f"""
    SELECT DISTINCT '@' AS table_name,
           'file_year=' || file_year || '/file_month=' || file_month AS partition_spec,
           {MONTH_KEY} = max({MONTH_KEY}) OVER () AS is_newest
    FROM @
    """,
    SNAPSHOT_TABLES,
    " UNION ALL ",
)

PARSED_PARTITIONS = f"""
WITH found AS (
    SELECT table_name, partition_spec, '/' || lower(partition_spec) || '/' AS enclosed,
           regexp_extract(enclosed, '/file_year=(2[0-9]{{3}})/file_month=([0-9]{{1,2}})/',
                          ['y', 'm']) AS written,
           TRY_CAST(written['m'] AS INTEGER) BETWEEN 1 AND 12 AS is_month
    FROM partition_catalog
)
SELECT table_name, partition_spec,
       CASE WHEN is_month THEN TRY_CAST(written.y AS INTEGER) END AS file_year,
       CASE WHEN is_month THEN TRY_CAST(written.m AS INTEGER) END AS file_month,
       TRY_CAST(regexp_extract(enclosed, '/execution_date=({DATE_PATTERN})/', 1) AS DATE) AS execution_date
FROM found
"""

NEWEST_PARTITIONS = f"""
SELECT table_name, count(*) AS partition_count,
       count(*) FILTER (WHERE file_year IS NULL AND execution_date IS NULL) AS unreadable_count,
       max({MONTH_KEY}) // 100 AS file_year, max({MONTH_KEY}) % 100 AS file_month,
       max(execution_date) AS execution_date
FROM ({PARSED_PARTITIONS}) GROUP BY table_name
"""

MONTH_GAPS = f"""
WITH months AS (
    SELECT DISTINCT table_name, make_date(file_year, file_month, 1) AS first_day
    FROM ({PARSED_PARTITIONS}) WHERE file_year IS NOT NULL
), steps AS (
    SELECT *, lag(first_day) OVER (PARTITION BY table_name ORDER BY first_day) AS earlier
    FROM months
)
SELECT table_name, CAST(earlier + INTERVAL 1 MONTH AS DATE) AS gap_start,
       CAST(first_day - INTERVAL 1 MONTH AS DATE) AS gap_end,
       CAST(datediff('month', earlier, first_day) - 1 AS INTEGER) AS months_missing
FROM steps WHERE datediff('month', earlier, first_day) > 1
"""

FEED_PARTITION_COUNTS = """
SELECT *, source_partitions > target_partitions AS updated
FROM (
    SELECT source_table, target_table,
           (SELECT count(*) FROM partition_catalog WHERE table_name = source_table)
               AS source_partitions,
           (SELECT count(*) FROM partition_catalog WHERE table_name = target_table)
               AS target_partitions
    FROM (SELECT DISTINCT * FROM table_feeds)
)
"""

TARGET_MONTHS = f"""
SELECT target_table, count(*) AS source_count, count(file_year) AS monthly_sources,
       coalesce(max({MONTH_KEY}), 0) // 100 AS file_year,
       coalesce(max({MONTH_KEY}), 0) % 100 AS file_month,
       max({MONTH_ORDINAL}) - min({MONTH_ORDINAL}) AS months_apart
FROM (SELECT DISTINCT * FROM table_feeds)
LEFT JOIN ({NEWEST_PARTITIONS}) ON table_name = source_table
GROUP BY target_table
"""

UNPROCESSED_MONTHS = f"""
WITH parsed AS ({PARSED_PARTITIONS})
SELECT DISTINCT source_table, target_table, s.file_year, s.file_month,
       NOT updated AS missed_by_gate
FROM ({FEED_PARTITION_COUNTS}) JOIN parsed s ON s.table_name = source_table
WHERE s.file_year IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM parsed t
    WHERE t.table_name = target_table AND (
        t.execution_date IS NOT NULL OR t.file_year = s.file_year AND t.file_month = s.file_month
    )
)
"""

TABLES_TO_RELOAD = f"""
WITH RECURSIVE walks(table_name, distance, due_table, visited) AS (
    SELECT target_table, 0, target_table, [target_table]
    FROM ({FEED_PARTITION_COUNTS}) WHERE updated
    UNION
    SELECT target_table, distance + 1, due_table, list_append(visited, target_table)
    FROM walks JOIN table_feeds ON source_table = table_name
    WHERE NOT list_contains(visited, target_table)
)
SELECT table_name, distance, due_table FROM walks
QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY distance, due_table) = 1
"""
