"""Tests for CSV ingestion from folders and a landing zone. All input files are synthetic."""

from datetime import datetime

import pytest

from gridtriage.ingest import evolution, landing, queries, sql, supplements
from gridtriage.ingest.files import SMALL_FILE_BYTES, ingest_csv, read_csv_files
from gridtriage.ingest.history import ingest_history
from gridtriage.sources import schemas
from gridtriage.sources.schemes import PartitionScheme
from gridtriage.sources.tables import AppendOnlyTable, PartitionedTable
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    row_multiset,
    get_final_plan,
    make_input_df,
    with_file_month,
    make_query_sql_params,
)


def write_files(folder, **contents: str) -> str:
    folder.mkdir()
    for name, content in contents.items():
        (folder / f"{name}.csv").write_text(content, encoding="utf-8")
    return str(folder)


def make_landing_zone(spark, contents: dict[str, str]):
    """Return file listing and line DataFrames for files landed in the customer folder, in order."""
    files, lines = [], []
    for file_id, (name, content) in enumerate(contents.items(), 1):
        metadata = {
            "folder": landing.CUSTOMER_FOLDER,
            "modified_at": datetime(2022, 10, file_id),
        }
        files.append({"file_id": file_id, "file_name": name, **metadata})
        lines += [
            {"file_id": file_id, "line_no": line_no, "line_text": text}
            for line_no, text in enumerate(content.split("\n"), 1)
        ]
    return (
        make_input_df(spark, schemas.LANDING_FILES, files),
        make_input_df(spark, schemas.LANDING_LINES, lines),
    )


@pytest.mark.parametrize("query, expected", make_query_sql_params(queries, sql))
def test_job_matches_reference_sql(spark, data_dir, query, expected):
    assert_matches_sql(query(spark, data_dir), expected, data_dir)


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    folder = write_files(
        tmp_path / "in",
        plain='a,b\n1," x, ""y"""\n\n   \n2\n3,"",surplus\n#4,\\\na,b\n\t\n',
        swapped="\n  \r\n B ,other,A,a\r\n5,6,7,8\r\n",
        narrow="b\n9",
        only_header="a,b\n",
        empty="",
        _hidden="a,b\n0,0\n",
    )
    expected = [("1", ' x, "y"'), ("2", None), ("3", None), ("#4", "\\"), ("a", "b")]
    expected += [("\t", None), ("7", "5"), (None, "9")]
    assert row_multiset(read_csv_files(spark, folder, ["a", "b"])) == row_multiset(
        expected
    )


def test_disk_and_landing_zone_readers_return_same_rows(spark, tmp_path, awkward_dir):
    tables = generate_edge_case_tables(seed=1)
    lines_by_file = {}
    for line in sorted(tables[schemas.LANDING_LINES], key=lambda line: line["line_no"]):
        lines_by_file.setdefault(line["file_id"], []).append(line["line_text"] + "\n")
    file_ids = [file["file_id"] for file in tables[schemas.LANDING_FILES]]
    folder = write_files(
        tmp_path / "in",
        **{f"f{n}": "".join(lines_by_file.get(n, [])) for n in file_ids},
    )
    columns = schemas.CUSTOMER_COLUMNS
    records_df = landing.records(
        *queries.read_landing_zone(spark, awkward_dir), columns
    )
    assert row_multiset(read_csv_files(spark, folder, columns)) == row_multiset(
        records_df.select(*columns)
    )


def test_header_applies_to_all_splits_of_a_file(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "4k"})
    rows = [(str(i), f"v{i}") for i in range(3_000)]
    folder = write_files(
        tmp_path / "in", big="b,a\n" + "".join(f"{b},{a}\n" for a, b in rows)
    )
    assert row_multiset(read_csv_files(spark, folder, ["a", "b"])) == row_multiset(rows)


def count_read_tasks(df) -> int:
    """Count the tasks that read the CSV files. Each task writes one intermediate file of lines."""
    return sum("gridtriage_lines_" in file for file in df.inputFiles())


def test_small_files_share_tasks_and_keep_their_own_headers(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "4m"})
    layouts = ["a,b\n1,\n1,\n", " \nb,a\n2,3", "a,b\n", "b\n\n,\n"]
    contents = {f"f{i}": layouts[i % 4] for i in range(192)}
    df = read_csv_files(
        spark, write_files(tmp_path / "in", empty="", **contents), ["a", "b"]
    )
    assert row_multiset(df) == {("1", None): 96, ("3", "2"): 48, (None, None): 48}
    assert count_read_tasks(df) == 6


def test_large_file_among_small_files_is_still_split_across_tasks(
    spark, tmp_path, configure
):
    configure({"spark.sql.files.maxPartitionBytes": str(SMALL_FILE_BYTES // 4)})
    small_files = {f"f{i}": "a,b\n1,2\n" for i in range(40)}
    folder = write_files(
        tmp_path / "in", large="b,a\n" + "3,4\n" * SMALL_FILE_BYTES, **small_files
    )
    df = read_csv_files(spark, folder, ["a", "b"])
    assert row_multiset(df) == {("1", "2"): 40, ("4", "3"): SMALL_FILE_BYTES}
    assert 16 < count_read_tasks(df) < 24


def test_ingest_csv_creates_external_table_and_overwrites_one_partition(
    spark, tmp_path
):
    first_folder = write_files(tmp_path / "first", a="EQUIP,Site Name\n1,x\n")
    second_folder = write_files(
        tmp_path / "second", a="site name,remark,equip\ny,r,2\n"
    )
    for folder, month in [
        (first_folder, 8),
        (first_folder, 9),
        (second_folder, 9),
        (second_folder, 9),
    ]:
        ingest_csv(spark, "new_database", "sites", folder, 2022, month)
    stored_df = spark.table("new_database.sites")
    assert stored_df.columns == ["EQUIP", "Site Name", "year", "month"]
    assert row_multiset(stored_df) == row_multiset(
        [("1", "x", 2022, 8), ("2", "y", 2022, 9)]
    )
    assert spark.catalog.getTable("new_database.sites").tableType == "EXTERNAL"
    assert all(
        "/new_database.db/sites/year=2022/month=" in file
        for file in stored_df.inputFiles()
    )


def test_column_inference_requires_header(spark, tmp_path):
    with pytest.raises(ValueError, match="No CSV header"):
        read_csv_files(spark, write_files(tmp_path / "in", blank=" \n"))


def test_ingest_history_quarantines_malformed_lines_and_skips_undated_files(
    spark, database
):
    landing_zone = make_landing_zone(
        spark,
        {
            "a_2022-08-31.csv": "a,b\n1,2\n1,2\nEND",
            "b_2022-09-01.csv": "b,a\n3,4\n5,6,7",
            "c_2022-09-31.csv": "a,b\n8,9",
        },
    )
    table = PartitionedTable(spark, database, "history", PartitionScheme.DELIVERY_MONTH)
    for _ in range(2):
        stored_df = ingest_history(
            *landing_zone, landing.CUSTOMER_FOLDER, ["a", "b"], table
        )
    assert row_multiset(stored_df) == {("1", "2", 2022, 8): 2, ("4", "3", 2022, 9): 1}
    quarantined_df = (
        table.companion("quarantine").read().select("file_id", "line_no", "line_text")
    )
    assert row_multiset(quarantined_df) == row_multiset(
        [(1, 4, "END"), (2, 3, "5,6,7")]
    )
    assert row_multiset(
        table.companion("skipped").read().select("file_id")
    ) == row_multiset([(3,)])


def test_renaming_misdated_file_drops_stale_partition(spark, database):
    table = PartitionedTable(spark, database, "history", PartitionScheme.DELIVERY_MONTH)
    for name in ("2022-08-01.csv", "2022-09-01.csv"):
        landing_zone = make_landing_zone(spark, {name: "a\n1"})
        stored_df = ingest_history(*landing_zone, landing.CUSTOMER_FOLDER, ["a"], table)
    assert row_multiset(stored_df) == row_multiset(
        [("1", 2022, 9)]
    ) and table.partitions() == [(2022, 9)]


def test_files_are_filtered_before_header_detection(spark, awkward_dir):
    files_df, lines_df = queries.read_landing_zone(spark, awkward_dir)
    survey_files_df = landing.deliveries(files_df, landing.SURVEY_FOLDER)
    plan = get_final_plan(landing.get_line_ranges(survey_files_df, lines_df))
    assert plan.rindex("HashAggregate") < plan.index("LeftSemi")
    assert "Sort" not in plan + get_final_plan(
        landing.with_headers(survey_files_df, lines_df)
    )


def test_schema_evolution_adds_columns_and_ingests_files_exactly_once(
    spark, database, monkeypatch
):
    files_df, lines_df = make_landing_zone(
        spark,
        {
            "first.csv": "Equip, line_no \n1,a",
            "second.csv": "site.`name`,EQUIP,,equip,File_ID\nx,2,y,z,\nx,2,y,z,",
            "blank.csv": " ",
        },
    )
    table = AppendOnlyTable(spark, database, "sites")
    original_append = AppendOnlyTable.append
    evolution.ingest_with_schema_evolution(
        files_df.filter("file_id = 1"), lines_df, table
    )

    def append_then_fail(*args):
        original_append(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(AppendOnlyTable, "append", append_then_fail)
        evolution.ingest_with_schema_evolution(files_df, lines_df, table)
    for _ in range(2):
        evolution.ingest_with_schema_evolution(files_df, lines_df, table)
    stored_df = table.read().drop(*evolution.LINEAGE_COLUMNS)
    assert stored_df.columns == ["Equip", "line_no", "site.`name`", "_c2", "File_ID"]
    assert row_multiset(stored_df) == {
        ("1", "a", None, None, None): 1,
        ("2", None, "x", "y", None): 2,
    }
    assert ("site.`name`", 3, 2, 1, 3, 2) in row_multiset(
        evolution.build_column_report(table)
    )


def test_merge_supplements_is_idempotent_and_rewrites_only_target_month(
    spark, database
):
    customer_rows = [
        {"equip": equip, "sum_of_customers": "0"} for equip in (1, 1, 2, None)
    ]
    snapshot_rows = with_file_month(2022, 8, *customer_rows) + with_file_month(
        2022, 9, *customer_rows
    )
    table = PartitionedTable(spark, database, "customers", PartitionScheme.MONTH)
    table.append(
        supplements.to_merged_schema(
            make_input_df(spark, schemas.CUSTOMER_TABLE, snapshot_rows)
        )
    )
    august_files = table.files((2022, 8))
    landing_zone = make_landing_zone(
        spark,
        {
            "earlier_2022-09-30.csv": "equip,sum_of_customers\n1,10\n3,600",
            "later_2022-09-01.csv": "equip,sum_of_customers\n 01 ,6000\nx,1",
        },
    )
    for _ in range(2):
        merged_df = supplements.merge_supplements(table, (2022, 9), *landing_zone)
        assert row_multiset(
            merged_df.select("equip", "customer_impact", "origin", "file_id")
        ) == {
            (1, 4, "replaced", 2): 1,
            (2, 1, "kept", None): 1,
            (3, 3, "inserted", 1): 1,
            (None, 1, "kept", None): 1,
        }
    assert table.files((2022, 8)) == august_files
    quarantined_df = table.partitioned_companion("quarantine").read()
    assert row_multiset(quarantined_df.select("file_id", "line_no")) == row_multiset(
        [(2, 3)]
    )
