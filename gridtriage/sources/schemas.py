"""Names and schemas of the input tables."""

from gridtriage.functions.scores import FLAGS, RATINGS

CUSTOMER_TABLE = "customer_count"
SURVEY_TABLE = "load_serving_regulatory_compliance"
REGISTER_TABLE = "dim_characteristics_l1"
RATINGS_TABLE = "fact_characteristics_l2"
LANDING_FILES = "landing_files"
LANDING_LINES = "landing_lines"
PARTITION_CATALOG = "partition_catalog"
TABLE_FEEDS = "table_feeds"

SNAPSHOT_TABLES = (CUSTOMER_TABLE, SURVEY_TABLE, REGISTER_TABLE, RATINGS_TABLE)

# Data columns of the two raw feeds, in source file order.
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
TEXT_COLUMNS = {
    CUSTOMER_TABLE: tuple(name for name in CUSTOMER_COLUMNS if name != "equip"),
    SURVEY_TABLE: tuple(name for name in SURVEY_COLUMNS if name != "equip"),
}


def _snapshot_schema(*columns: str) -> str:
    return ", ".join(["equip bigint", *columns, "file_year int", "file_month int"])


SCHEMAS = {
    CUSTOMER_TABLE: _snapshot_schema(
        *[f"{name} string" for name in TEXT_COLUMNS[CUSTOMER_TABLE]]
    ),
    SURVEY_TABLE: _snapshot_schema(
        *[f"{name} string" for name in TEXT_COLUMNS[SURVEY_TABLE]]
    ),
    REGISTER_TABLE: _snapshot_schema(),
    RATINGS_TABLE: _snapshot_schema(
        "serial_num string", *[f"{name} int" for name in RATINGS], "execution_date date"
    ),
    LANDING_FILES: "file_id bigint, folder string, file_name string, modified_at timestamp_ntz",
    LANDING_LINES: "file_id bigint, line_no int, line_text string",
    PARTITION_CATALOG: "table_name string, partition_spec string",
    TABLE_FEEDS: "source_table string, target_table string",
}
