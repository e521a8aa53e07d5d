"""Tests for parsing numbers, dates, CSV fields and partition specs from strings."""

import csv
import io
import re
from datetime import date
from itertools import product
from random import Random

from gridtriage.catalog.partitions import parse_partitions
from gridtriage.functions import text
from gridtriage.functions.csv_fields import field_count, header_names, split_fields
from gridtriage.session import small_frame
from tests.support import evaluate_column


def read(spark, parser, expected: dict) -> dict:
    return dict(
        zip(
            expected,
            evaluate_column(spark, parser("text"), "text string", list(expected)),
        )
    )


def test_whole_number_matches_regex_on_all_short_strings(spark):
    inputs = [
        "".join(chars) for n in range(5) for chars in product(" -.07:/\n٣", repeat=n)
    ]
    inputs += ["999999999", "1000000000", "-999999999.000", "1,204", "1e3", "+5", "\t5"]
    expected = {
        value: (
            int(float(value))
            if re.fullmatch(r"-?[0-9]{1,9}(\.0+)?", value.strip(" "))
            else None
        )
        for value in inputs
    }
    assert read(spark, text.whole_number, expected | {None: None}) == expected | {
        None: None
    }


def test_equipment_number_accepts_only_digits(spark):
    expected = {
        " 007 ": 7,
        "9" * 18: 10**18 - 1,
        "9" * 19: None,
        "-1": None,
        "1.0": None,
        "": None,
    }
    assert read(spark, text.equipment_number, expected) == expected


def test_first_decimal_ignores_units_and_later_numbers(spark):
    expected = {
        "34.5 kV": 34.5,
        "115/69": 115.0,
        "kV 69.": 69.0,
        "UNK": None,
        None: None,
    }
    assert read(spark, text.first_decimal, expected) == expected


def test_first_day_in_uses_first_date_match_even_if_invalid(spark):
    expected = {
        "a_2020-02-29_2022-01-01.csv": date(2020, 2, 29),
        "a_2022-02-29_2022-01-01.csv": None,
        "0000-01-01": None,
        "20221107": None,
    }
    assert read(spark, text.first_day_in, expected) == expected


def test_days_in_returns_distinct_valid_dates(spark):
    expected = {
        "2022-11-07_2022-13-01_2022-11-07_2022-11-08": [
            date(2022, 11, 7),
            date(2022, 11, 8),
        ],
        "undated": [],
    }
    assert read(spark, text.days_in, expected) == expected


def test_fields_round_trip_through_csv_writer(spark):
    rng, expected = Random(0), {}
    for _ in range(500):
        fields = [
            "".join(rng.choices('a é,"\\', k=rng.randrange(5)))
            for _ in range(rng.randrange(1, 6))
        ]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
        expected[buffer.getvalue()] = fields
    assert read(spark, split_fields, expected) == expected
    assert list(read(spark, field_count, expected).values()) == list(
        map(len, expected.values())
    )


def test_long_quoted_field_is_not_truncated(spark):
    expected = {'1,"' + 'a "", ' * 50_000 + '"': ["1", 'a ", ' * 50_000]}
    assert read(spark, split_fields, expected) == expected


def test_header_names_are_trimmed_and_never_empty(spark):
    expected = {' Equip ,,"a,b", ': ["Equip", "_c1", "a,b", "_c3"]}
    assert read(spark, header_names, expected) == expected


def test_parses_partition_specs(spark):
    unparseable = (None, None, None)
    expected = {
        "FILE_YEAR=2022/FILE_MONTH=9": (2022, 9, None),
        "z=1/file_year=2020/file_month=01/execution_date=2020-02-03": (
            2020,
            1,
            date(2020, 2, 3),
        ),
        "FILE_YEAR=2022/FILE_MONTH=009": unparseable,
        "FILE_YEAR=2022/FILE_MONTH=13/FILE_YEAR=2022/FILE_MONTH=3": unparseable,
        "FILE_YEAR=__HIVE_DEFAULT_PARTITION__/FILE_MONTH=7": unparseable,
        "EXECUTION_DATE=2022-02-30": unparseable,
    }
    specs_df = small_frame(
        spark, [(spec,) for spec in expected], "partition_spec string"
    )
    assert {row[0]: row[1:] for row in parse_partitions(specs_df).collect()} == expected
