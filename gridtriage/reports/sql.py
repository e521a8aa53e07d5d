"""DuckDB reference queries over the input tables for the reports that have exact results."""

from gridtriage.functions.sql import (
    FACTORS,
    clean,
    each,
    newest,
    parse_number,
    score,
    parse_customer_count,
)
from gridtriage.plans.sql import (
    CRITICALITY_SCORES,
    QUALITY_OF_SUPPLY,
    criticality_scores,
)

_QUALITY_FACTORS = [
    "customer_impact",
    "load_serving_capability_score",
    "regulatory_compliance_score",
    "system_restoration",
    "reputation",
]
_MOST_URGENT_FIRST = "ORDER BY criticality_score DESC, customers DESC NULLS LAST, equip"

PUBLISHED_SCORECARD = f"""
SELECT * FROM (
    SELECT equip, {each("max(@) AS @", [*FACTORS, "criticality_score"])},
           CAST(floor(max(criticality_score)) AS INTEGER) AS band
    FROM ({CRITICALITY_SCORES}) GROUP BY equip
) LEFT JOIN (
    SELECT equip, max({parse_customer_count()}) AS customers, min({clean("substation")}) AS substation
    FROM {newest("customer_count")} GROUP BY equip
) USING (equip) LEFT JOIN (
    SELECT equip,
           max({parse_number("const_yr", "INTEGER")})
               FILTER (WHERE {parse_number("const_yr")} BETWEEN 1880 AND 2022) AS const_yr,
           max(TRY_CAST(regexp_extract(high_side_voltage, '[0-9]+([.][0-9]+)?') AS DOUBLE))
               AS voltage_kv
    FROM {newest("load_serving_regulatory_compliance")} GROUP BY equip
) USING (equip)
"""

FLEET_RANKING = f"""
SELECT equip, criticality_score, customers,
       row_number() OVER ({_MOST_URGENT_FIRST}) AS list_position,
       rank() OVER (ORDER BY criticality_score DESC) AS score_rank,
       CAST(sum(coalesce(customers, 0)) OVER ({_MOST_URGENT_FIRST}) AS BIGINT)
           AS cumulative_customers,
       cumulative_customers / nullif(sum(customers) OVER (), 0) AS customer_share
FROM ({PUBLISHED_SCORECARD}) WHERE criticality_score IS NOT NULL
"""

TOP_PER_SUBSTATION = f"""
SELECT substation,
       CAST(row_number() OVER (PARTITION BY substation {_MOST_URGENT_FIRST}) AS INTEGER) AS place,
       equip, criticality_score, customers
FROM ({PUBLISHED_SCORECARD}) WHERE substation IS NOT NULL AND criticality_score IS NOT NULL
QUALIFY place <= 5
"""

SUBSTATION_SUMMARY = f"""
SELECT substation, count(*) AS equipment_count, count(criticality_score) AS scored_count,
       max(criticality_score) AS max_score, avg(criticality_score) AS mean_score,
       CAST(coalesce(sum(c.customers), 0) AS BIGINT) AS customers,
       sum(criticality_score * c.customers)
           / nullif(sum(c.customers) FILTER (WHERE criticality_score IS NOT NULL), 0)
           AS weighted_score
FROM ({PUBLISHED_SCORECARD}) c GROUP BY substation
"""

VOLTAGE_AGE_SUMMARY = f"""
SELECT CASE WHEN grouping(voltage_kv) = 0 AND grouping(built_decade) = 0 THEN 'both'
            WHEN grouping(voltage_kv) = 0 THEN 'voltage'
            WHEN grouping(built_decade) = 0 THEN 'decade' ELSE 'total' END AS breakdown,
       voltage_kv, built_decade, count(*) AS equipment_count,
       count(criticality_score) AS scored_count,
       avg(criticality_score) AS mean_score, max(criticality_score) AS max_score
FROM (SELECT *, const_yr // 10 * 10 AS built_decade FROM ({PUBLISHED_SCORECARD}))
GROUP BY CUBE (voltage_kv, built_decade) HAVING count(*) > 0
"""

DECIDING_FACTORS = f"""
WITH reduced AS (
    SELECT max(quality_of_supply_score) AS q, [{each("max(@)", _QUALITY_FACTORS)}] AS factors
    FROM ({QUALITY_OF_SUPPLY}) GROUP BY equip HAVING q IS NOT NULL
)
SELECT q AS quality_of_supply_score, factor, count(*) AS equipment_count,
       count(*) FILTER (WHERE v = q) AS reaching_count,
       count(*) FILTER (WHERE v = q AND len([f FOR f IN factors IF f = q]) = 1) AS sole_count,
       count(*) - count(v) AS missing_count
FROM (SELECT *, unnest({_QUALITY_FACTORS}) AS factor, unnest(factors) AS v FROM reduced)
GROUP BY q, factor
"""

_RANKS = "base_rank, safety_rank, environmental_rank, quality_rank, financial_rank"
RANKS_UNDER_DOUBLED_WEIGHTS = f"""
WITH weighed AS (
    SELECT equip, 25 * coalesce(safety, 0) AS s, 15 * coalesce(environmental, 0) AS e,
           30 * coalesce(quality_of_supply_score, 0) AS q, 30 * financial AS f,
           s + e + q + f AS points
    FROM ({PUBLISHED_SCORECARD}) WHERE financial IS NOT NULL
)
SELECT *, greatest({_RANKS}) - least({_RANKS}) AS rank_spread
FROM (
    SELECT equip, rank() OVER (ORDER BY points DESC) AS base_rank,
           rank() OVER (ORDER BY points + s DESC) AS safety_rank,
           rank() OVER (ORDER BY points + e DESC) AS environmental_rank,
           rank() OVER (ORDER BY points + q DESC) AS quality_rank,
           rank() OVER (ORDER BY points + f DESC) AS financial_rank
    FROM weighed
)
"""


def _max_scores(name: str, *thresholds: int) -> str:
    return f"""(
        SELECT equip, max(criticality_score) AS {name}
        FROM ({criticality_scores(*thresholds)}) GROUP BY equip
    )"""


SCORES_UNDER_OTHER_LIMITS = " UNION ALL ".join(
    f"""
    SELECT '{scenario}' AS scenario, *
    FROM {_max_scores("base_score")}
    JOIN {_max_scores("scenario_score", *thresholds)} USING (equip)
    WHERE base_score <> scenario_score
    """
    for scenario, thresholds in {"halved": (249, 2500), "doubled": (999, 10000)}.items()
)

EXACT_SCORES = f"""
SELECT equip, {each("@", FACTORS)}, criticality_score,
       CAST(round(0.25 * coalesce(safety, 0) + 0.15 * coalesce(environmental, 0)
                  + 0.3 * coalesce(quality_of_supply_score, 0) + 0.3 * financial, 1)
            AS DECIMAL(12, 1)) AS exact_score,
       coalesce(abs(exact_score - criticality_score) > 0.05, false) AS differs
FROM ({CRITICALITY_SCORES})
"""

INCOMPLETE_SCORE_RANGES = f"""
SELECT equip, concat_ws(',', {each("CASE WHEN @ IS NULL THEN '@' END", FACTORS)})
           AS missing_factors,
       criticality_score, {score(1, 1)} AS lowest_score, {score(4, 4)} AS highest_score
FROM ({PUBLISHED_SCORECARD}) WHERE missing_factors <> ''
"""

_WEIGHTED = ["safety", "environmental", "financial"]
_LAST_KNOWN = (
    "last(@ ORDER BY file_year, file_month, @) FILTER (WHERE @ IS NOT NULL) AS @"
)
SCORES_WITH_EARLIER_RATINGS = f"""
SELECT equip, restored_ratings, criticality_score, {score()} AS restored_score
FROM (
    SELECT equip, criticality_score, quality_of_supply_score,
           {each("coalesce(c.@, e.@) AS @", _WEIGHTED)},
           concat_ws(',', {each("if(c.@ IS NULL AND e.@ IS NOT NULL, '@', NULL)", _WEIGHTED)})
               AS restored_ratings
    FROM ({PUBLISHED_SCORECARD}) c JOIN (
        SELECT equip, {each(_LAST_KNOWN, _WEIGHTED)} FROM fact_characteristics_l2 GROUP BY equip
    ) e USING (equip)
)
WHERE restored_ratings <> ''
"""

DOMINANCE_LAYERS = f"""
WITH RECURSIVE equipment AS (
    SELECT equip, {each("@", FACTORS)}, [{each("coalesce(@, 0)", FACTORS)}] AS p
    FROM ({PUBLISHED_SCORECARD})
), profiles AS (
    SELECT DISTINCT p FROM equipment
), chains(p, layer) AS (
    SELECT p, 1 FROM profiles
    UNION
    SELECT below.p, layer + 1 FROM chains above JOIN profiles below
    ON above.p <> below.p AND {each("above.p[@] >= below.p[@]", "1234", " AND ")}
)
SELECT equipment.* EXCLUDE (p), layer
FROM equipment JOIN (SELECT p, max(layer) AS layer FROM chains GROUP BY p) USING (p)
"""
