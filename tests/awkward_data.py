"""Small synthetic input tables covering the edge cases that the schemas allow."""

import csv
import io
from datetime import date, datetime, timedelta
from random import Random

from gridtriage.functions.scores import FLAGS, RATINGS
from gridtriage.sources import schemas

HEAVY_EQUIPMENT_ID = 9_000_000_001
EQUIPMENT_IDS = [-7, 0, 2**62, HEAVY_EQUIPMENT_ID, *range(1, 57)]
NUMERIC_STRINGS = [
    None,
    "",
    " ",
    "0",
    "-0",
    "0.0",
    "-1",
    "1",
    "249",
    "250",
    " 499 ",
    "500.00",
    "999",
]
NUMERIC_STRINGS += [
    "2501",
    "5000",
    "5001",
    "10001",
    "0042",
    "999999999",
    "0000000001",
    "12\n",
    "\t5",
    "٣",
]
NUMERIC_STRINGS += ["+5", "1.", "12.5", "1,204", "1e3", "N/A"]
FLAG_VALUES = [
    None,
    None,
    None,
    "",
    " ",
    "0",
    "0.0",
    "1",
    "2",
    " 2",
    "3",
    "3.0",
    "4",
    "-1",
    "X",
    "\t",
]
SITES = [
    None,
    "",
    "  ",
    "ASH ROAD",
    " ash road",
    "Ash Rd",
    "ÉLAN",
    "élan ",
    "Z\t",
    "ＡＢ",
    "𝐀𝐁",
]
VOLTAGES = [None, "", "KV", "69", "69 kV", "69KV ", "69kvkv", "34.5", "34.50", "115/69"]
VOLTAGES += [".5", "UNK"]
YEARS = [None, "1879", "1880", "1999", "2000.0", "2022", "2023", "9999", "old"]
PLACEHOLDER_VALUES = [None, "", "UNKNOWN", "000000", "n/a"]

# The sources have different start months, gaps and end months.
MONTHS = {
    schemas.CUSTOMER_TABLE: [
        (2021, 12),
        (2022, 1),
        (2022, 2),
        (2022, 9),
        (2022, 10),
        (2022, 12),
    ],
    schemas.SURVEY_TABLE: [(2022, 1), (2022, 9)],
    schemas.REGISTER_TABLE: [(2021, 11), (2021, 12), (2022, 2), (2022, 9), (2022, 11)],
    schemas.RATINGS_TABLE: [
        (2021, 10),
        (2021, 12),
        (2022, 1),
        (2022, 9),
        (2022, 10),
        (2022, 11),
    ],
}
RATING_DATES = [date(2022, 1, 4), date(2022, 11, 7), date(2022, 11, 9)]

FOLDERS = ["history/customer_count"] * 3 + ["history/load_serving"] * 2
FOLDERS += [
    "history/customer_count/archive",
    "History/customer_count",
    "history/2022-11-07",
]
NAME_STEMS = [
    "a_2022-09-03",
    "a_2022-09-30",
    "b 2022-08-31_to_2022-09-02",
    "2022-09-31",
    "undated",
]
NAME_STEMS += [
    "_2022-09-03",
    ".2022-11-07",
    "é_2022-11-07_2022-11-07",
    "12022-01-011",
    "20221107",
]
NAME_STEMS += ["2022-02-29_2022-03-01", "2020-02-29", "2022-09-"]

PARTITION_NAMES = [
    *[
        f"FILE_YEAR=2022/FILE_MONTH={month}"
        for month in ("1", "01", "9", "10", "009", "13", "0")
    ],
    "file_year=2021/file_month=11/batch=2",
    "zone=e/File_Year=2999/File_Month=12",
    "FILE_YEAR=2022/FILE_MONTH=13/FILE_YEAR=2022/FILE_MONTH=3",
    "FILE_YEAR=2022/FILE_MONTH=003/FILE_YEAR=2022/FILE_MONTH=4",
    "XFILE_YEAR=2022/FILE_MONTH=5",
    "FILE_YEAR=2022/x=1/FILE_MONTH=5",
    "FILE_YEAR=1999/FILE_MONTH=5",
    "FILE_YEAR=2022/FILE_MONTH=6\n",
    "FILE_YEAR=__HIVE_DEFAULT_PARTITION__/FILE_MONTH=7",
    "EXECUTION_DATE=2022-11-05",
    "execution_date=2022-02-30/execution_date=2022-02-03",
    "EXECUTION_DATE=2022-11-05 ",
    "",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    choice = rng.choice

    def make_serial_number() -> str | None:
        placeholder = choice(PLACEHOLDER_VALUES)
        template = choice(["sn{}", " SN{} "])
        return choice([placeholder] * 4 + [template.format(rng.randrange(1, 120))])

    def make_customer() -> dict:
        return {
            "substation": choice(SITES),
            "asset_dx": choice(
                [None, "", 'XFMR #1, "SPARE"', " a\\", '"', "note " * 3000 + ","]
            ),
            "primary_voltage": choice(VOLTAGES),
            "secondary_voltage": choice(VOLTAGES),
            "sum_of_customers": choice(NUMERIC_STRINGS),
        }

    def make_survey() -> dict:
        return {
            "serial_num": make_serial_number(),
            "subst": choice(SITES),
            "bank_dx": choice([None, "BK 1", "REG 2"]),
            "high_side_voltage": choice(VOLTAGES),
            "base_nameplate_kva": choice([None, "0", "10,000", "7500/9375", "9" * 400]),
            "const_yr": choice(YEARS),
            **{flag: choice(FLAG_VALUES) for flag in FLAGS},
        }

    def make_rating() -> dict:
        values = [None, None, None, -2, 0, 9, *[1, 2, 3, 4] * 2]
        ratings = {name: choice(values) for name in RATINGS}
        return {
            "serial_num": make_serial_number(),
            "execution_date": choice(RATING_DATES),
            **ratings,
        }

    def make_snapshots(table: str, make_record, extra_ids: list) -> list[dict]:
        return [
            {"equip": equip, **make_record(), "file_year": year, "file_month": month}
            for year, month in MONTHS[table]
            for equip in EQUIPMENT_IDS + extra_ids
            for _ in range(choice([0, 0, 1, 1, 1, 1, 2, 3]))
        ]

    files = [
        {
            "file_id": file_id,
            "folder": choice(FOLDERS),
            "file_name": choice(NAME_STEMS)
            + choice([".csv"] * 6 + [".CSV", ".csv.tmp"]),
            # The range crosses midnight and New York's spring-forward DST transition.
            "modified_at": datetime(2022, 3, 12, 20)
            + timedelta(minutes=15 * rng.randrange(60), microseconds=choice([0, 0, 1])),
        }
        for file_id in range(-3, 150)
    ]
    lines = []
    for file in [*files, {"file_id": 999, "folder": "unlisted"}]:
        is_survey = file["folder"] == "history/load_serving"
        columns = schemas.SURVEY_COLUMNS if is_survey else schemas.CUSTOMER_COLUMNS
        csv_lines = _generate_csv_lines(
            rng, columns, make_survey if is_survey else make_customer
        )
        line_numbers = sorted(
            rng.sample(range(1, choice([40, 900_000])), len(csv_lines))
        )
        lines += [
            {"file_id": file["file_id"], "line_no": line_no, "line_text": text}
            for line_no, text in zip(line_numbers, csv_lines)
        ]

    table_names = [f"db.t{i}" for i in range(24)] + ["DB.t1", "db.é"]
    tables = {
        schemas.CUSTOMER_TABLE: make_snapshots(
            schemas.CUSTOMER_TABLE,
            make_customer,
            [None] * 3 + [HEAVY_EQUIPMENT_ID] * 30,
        ),
        schemas.SURVEY_TABLE: make_snapshots(
            schemas.SURVEY_TABLE, make_survey, [None] * 3
        ),
        schemas.REGISTER_TABLE: make_snapshots(schemas.REGISTER_TABLE, dict, []),
        schemas.RATINGS_TABLE: make_snapshots(
            schemas.RATINGS_TABLE, make_rating, [77, 78]
        ),
        schemas.LANDING_FILES: files,
        schemas.LANDING_LINES: lines,
        schemas.PARTITION_CATALOG: [
            {"table_name": name, "partition_spec": spec}
            for name in table_names
            for spec in rng.sample(PARTITION_NAMES, choice([0, 1, 5, 5, 5, 5, 6]))
        ],
        schemas.TABLE_FEEDS: [
            {"source_table": choice(table_names), "target_table": choice(table_names)}
            for _ in range(30)
        ]
        * 2,
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _generate_csv_lines(
    rng: Random, columns: tuple[str, ...], make_record
) -> list[str]:
    choice = rng.choice
    header = rng.sample(columns, len(columns) - choice([0, 0, 0, 1]))
    for extra_column in choice([[], [], ["remark"], [""], ["equip"], ["a,b", " "]]):
        header.insert(rng.randrange(len(header)), extra_column)
    rows = [[choice([name, name.upper(), f" {name.title()} "]) for name in header]]
    for _ in range(choice([0, 1, 4, 9])):
        equip = choice(
            [
                *map(str, EQUIPMENT_IDS[:12]),
                " 5 ",
                "007",
                "100",
                "",
                "x",
                "1.0",
                "9" * 19,
            ]
        )
        record = {"equip": equip, **make_record()}
        fields = [(record.get(name) or "").replace("\n", "") for name in header]
        malformed_rows = [fields[:-2], [*fields, "surplus"], [*fields, ""], ["END"]]
        rows.append(choice([fields] * 6 + malformed_rows))

    lines = []
    for row in rows * choice([0, 1, 1, 1, 1, 1, 1, 1]):
        buffer = io.StringIO()
        quoting = choice([csv.QUOTE_MINIMAL, csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(row)
        lines += [*choice([[], [], [], [""], ["  "]]), buffer.getvalue()]
    return lines + lines[-1:] * choice([0, 0, 1])
