"""DuckDB SQL fragments for the business rules, used to build each package's `sql` module.

The SQL is a reference implementation that favors readability over scalability and shares no code
or constants with the Spark jobs. The tests compare the results of the two.
"""

FACTORS = ("safety", "environmental", "quality_of_supply_score", "financial")
RATINGS = ("system_restoration", "reputation", "safety", "environmental", "financial")
LEVELS = {"low": 1, "medium": 2, "high": 3, "very_high": 4}
FAMILIES = ("load_serving", "regulatory_compliance")
FLAGS = {
    f"{name}_{family}": level for family in FAMILIES for name, level in LEVELS.items()
}
SNAPSHOT_TABLES = (
    "customer_count",
    "load_serving_regulatory_compliance",
    "dim_characteristics_l1",
    "fact_characteristics_l2",
)
MONTH_KEY = "(file_year * 100 + file_month)"
MONTH_ORDINAL = "(file_year * 12 + file_month)"
DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"


def each(template: str, names, separator: str = ", ") -> str:
    """Render the template once per name, substituting the name for '@', and join the results."""
    return separator.join(template.replace("@", name) for name in names)


def parse_number(text: str, as_type: str = "BIGINT") -> str:
    return (
        f"(CASE WHEN regexp_full_match(trim({text}, ' '), '-?[0-9]{{1,9}}([.]0+)?') "
        f"THEN CAST(CAST(trim({text}, ' ') AS DOUBLE) AS {as_type}) END)"
    )


def parse_customer_count(text: str = "sum_of_customers") -> str:
    return f"(CASE WHEN {parse_number(text)} >= 0 THEN {parse_number(text)} END)"


def is_not_blank(text: str) -> str:
    return f"(coalesce(trim({text}, ' '), '') <> '')"


def clean(text: str) -> str:
    return f"nullif(upper(trim({text}, ' ')), '')"


def customer_impact(count: str, medium: int = 499, high: int = 5000) -> str:
    return (
        f"(CASE WHEN {count} > {high} THEN 4 WHEN {count} > {medium} THEN 3 "
        f"WHEN {count} <> 0 THEN 2 WHEN {count} = 0 THEN 1 END)"
    )


def flag_score(family: str) -> str:
    active_levels = [
        f"CASE WHEN {name}_{family} = {n} THEN {n} END" for name, n in LEVELS.items()
    ]
    return f"coalesce(least({', '.join(active_levels)}), 1)"


def score(fill_value: int = 0, financial_fill_value: int | str = "NULL") -> str:
    """Build the weighted sum in doubles, rounded from its shortest decimal representation."""
    weighted_sum = (
        f"coalesce(safety, {fill_value}) * 0.25::DOUBLE"
        f" + coalesce(environmental, {fill_value}) * 0.15::DOUBLE"
        f" + coalesce(quality_of_supply_score, {fill_value}) * 0.3::DOUBLE"
        f" + coalesce(financial, {financial_fill_value}) * 0.3::DOUBLE"
    )
    return f"CAST(round(CAST(CAST({weighted_sum} AS VARCHAR) AS DECIMAL(38, 20)), 1) AS DOUBLE)"


def newest(table: str) -> str:
    return f"(SELECT * FROM {table} WHERE {MONTH_KEY} = (SELECT max({MONTH_KEY}) FROM {table}))"


def snapshot_as_of(table: str, calendar_table: str) -> str:
    """Select the latest snapshot as of each month in `calendar_table`, labelled with that month."""
    return f"""(
        SELECT t.* REPLACE (m.as_of // 100 AS file_year, m.as_of % 100 AS file_month)
        FROM {table} t JOIN (
            SELECT as_of, max(own) AS own
            FROM (SELECT DISTINCT {MONTH_KEY} AS as_of FROM {calendar_table})
            JOIN (SELECT DISTINCT {MONTH_KEY} AS own FROM {table}) ON own <= as_of
            GROUP BY as_of
        ) m ON m.own = {MONTH_KEY}
    )"""
