"""DuckDB reference queries that compute the exact linkage jobs' results from the input tables."""

from gridtriage.functions.sql import clean

IDENTITY_GROUPS = f"""
WITH RECURSIVE carried AS (
    SELECT DISTINCT equip,
           CASE WHEN regexp_matches(serial_num, '[1-9]') THEN {clean("serial_num")} END AS serial
    FROM (
        SELECT equip, serial_num FROM load_serving_regulatory_compliance
        UNION ALL SELECT equip, serial_num FROM fact_characteristics_l2
    ) WHERE equip IS NOT NULL
), links AS (
    SELECT DISTINCT a.equip AS here, b.equip AS there FROM carried a JOIN carried b USING (serial)
), reached(equip, other) AS (
    SELECT equip, equip FROM carried
    UNION
    SELECT equip, there FROM reached JOIN links ON here = other
)
SELECT r.equip, min(other) AS group_id, count(DISTINCT other) AS group_size,
       count(DISTINCT serial) AS serial_count
FROM reached r JOIN carried c ON c.equip = other GROUP BY r.equip
"""

SUBSTATION_CROSSWALK = f"""
WITH links AS (
    SELECT {clean("subst")} AS surveyed, {clean("substation")} AS served,
           count(DISTINCT equip) FILTER (WHERE {clean("substation")} IS NOT NULL) AS shared
    FROM load_serving_regulatory_compliance
    LEFT JOIN customer_count USING (equip, file_year, file_month)
    GROUP BY ALL
)
SELECT surveyed AS subst, first(served ORDER BY shared DESC, served) AS substation,
       max(shared) AS shared_equipment, count(served) AS candidates
FROM links WHERE surveyed IS NOT NULL GROUP BY surveyed
"""
