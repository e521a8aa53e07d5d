"""Tests for WARC archives: round trips, third-party and corrupt files, and capture assembly."""

import gzip
import zlib
from pathlib import Path
from time import process_time

import pytest

from gridtriage.llm import queries, sql
from gridtriage.llm.captures import assemble_captures, resolve_revisits
from gridtriage.llm.warc import read_records, write_archives
from gridtriage.llm.warc_records import format_record, split_records
from gridtriage.session import small_frame
from tests.llm.support import (
    PAGE_SCHEMA,
    assert_matches_sql,
    generate_text,
    with_conflicting_columns,
    write_tables,
)
from tests.support import row_multiset, get_sample_dir

# Synthetic test data: a page that embeds a WARC record, and a URL that attempts header injection.
HTML_WITH_EMBEDDED_WARC = "<p>\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 1\r\n\r\nx\r\n\r\nWARC/1."
EDGE_CASE_PAGES = [
    (5, "http://a.example/x?y=1#z", "é" * 50),
    (3, "http://b.example", "é" * 50),
    (9, None, "é" * 50),
    (10, "no scheme", "x" * 99),
    (11, "", "x" * 99),
    (12, "http://a.example/null", None),
    (13, "http://a.example/empty", ""),
    (14, "http://a.example/ü b", HTML_WITH_EMBEDDED_WARC),
    (15, "http://a.example/long", generate_text(1, 200_000)),
    (16, "http://a.example/nul", "\x00﻿\r\n\x00"),
]


def record(
    record_type: str,
    record_id: str,
    block: bytes = b"",
    concurrent_to: str | None = None,
):
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        "WARC-Concurrent-To": concurrent_to,
    }
    return format_record(fields, block)


@pytest.mark.parametrize("rows", [EDGE_CASE_PAGES, []], ids=["odd", "empty"])
def test_report_matches_reference_sql_on_edge_cases(spark, tmp_path, rows):
    input_dir = write_tables(
        tmp_path, pages=with_conflicting_columns(small_frame(spark, rows, PAGE_SCHEMA))
    )
    assert_matches_sql(
        queries.archived_pages(spark, input_dir), sql.ARCHIVED_PAGES, input_dir, "pages"
    )


def test_pages_differing_only_by_url_are_separate_captures(spark, tmp_path):
    pages = [(None, ""), (1, "x"), (2, "y" * 100), (3, "y" * 100)]
    urls = [None, "None", "http://a.example/", "http://a.example/"]
    rows = [(page_id, url, html) for page_id, html in pages for url in urls]
    input_dir = write_tables(tmp_path, pages=small_frame(spark, rows, PAGE_SCHEMA))
    report_df = queries.archived_pages(spark, input_dir)
    assert_matches_sql(report_df, sql.ARCHIVED_PAGES, input_dir, "pages")
    assert report_df.count() == len(set(rows))


def test_report_matches_reference_sql_on_sample(spark):
    input_dir = get_sample_dir("sf0.001")
    assert_matches_sql(
        queries.archived_pages(spark, input_dir), sql.ARCHIVED_PAGES, input_dir, "pages"
    )


def test_pages_round_trip_byte_for_byte_as_nested_captures(spark, tmp_path):
    injection_row = (17, "http://a.example/\r\nWARC-Type: forged", "x")
    rows = [
        *EDGE_CASE_PAGES,
        EDGE_CASE_PAGES[0],
        injection_row,
        (None, "http://c.example/", "é" * 50),
    ]
    pages_df = small_frame(spark, rows, PAGE_SCHEMA)
    archive_dir = str(tmp_path / "archives")
    write_archives(pages_df, archive_dir, queries.CAPTURED_AT, captures_per_file=2)

    actual = {}
    for capture in resolve_revisits(
        assemble_captures(read_records(spark, archive_dir))
    ).collect():
        (request,), (metadata,) = capture.requests, capture.metadata
        assert request.concurrent_to == metadata.concurrent_to == [capture.capture_id]
        assert request.http_head.startswith("GET /")
        payload = (capture.original or capture).response.payload
        actual[metadata.fields.get("page-id")] = (
            capture.response.record_type,
            payload.decode(),
        )
    record_types = dict.fromkeys([5, 9, None], "revisit")
    assert actual == {
        n and str(n): (record_types.get(n, "response"), html or "")
        for n, _, html in rows
    }

    for archive in Path(archive_dir).glob("part-*"):
        assert archive.name.endswith(".warc.gz")
        remaining = archive.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            ((_, fields, _),) = split_records([decompressor.decompress(remaining)])
            assert decompressor.eof and fields
            remaining = decompressor.unused_data


def test_records_join_across_files_in_either_reference_direction(spark, tmp_path):
    first_records = [
        record("warcinfo", "<info>"),
        record("request", "<q1>"),
        record("metadata", "<m2>", concurrent_to="<q1>"),
        record("request", "<q2>", concurrent_to="<r2>"),
        record("request", "<orphan>", concurrent_to="<lost>"),
        record("response", "<r3>"),
    ]
    second_records = [
        record("response", "<r1>", b"\xff\xfe", concurrent_to="<q1>"),
        record("metadata", "<m1>", concurrent_to="<r1>"),
        record("revisit", "<r2>"),
        record("request", "<q2>", concurrent_to="<r2>"),
    ]
    (tmp_path / "first.warc").write_bytes(
        b"".join(first_records).replace(b"WARC/1.1", b"WARC/1.0")
    )
    (tmp_path / "second.warc.gz").write_bytes(
        b"".join(map(gzip.compress, second_records))
    )

    captures_df = resolve_revisits(
        assemble_captures(read_records(spark, str(tmp_path)))
    )
    actual_df = captures_df.selectExpr(
        "capture_id",
        "array_join(concat(requests.record_id, metadata.record_id), '')",
        "hex(response.payload)",
        "original",
    )
    assert row_multiset(actual_df) == row_multiset(
        [
            ("<r1>", "<q1><m1><m2>", "FFFE", None),
            ("<r2>", "<q2>", "", None),
            ("<r3>", "", "", None),
        ]
    )


def test_shared_reference_does_not_cross_join_requests_and_responses(spark, tmp_path):
    record_types = ["response", "request"] * 20
    records = [
        record(record_type, f"<{n}>", concurrent_to="<crawl>")
        for n, record_type in enumerate(record_types)
    ]
    (tmp_path / "all.warc").write_bytes(
        b"".join([*records, record("metadata", "<crawl>")])
    )
    captures_df = assemble_captures(read_records(spark, str(tmp_path)))
    assert row_multiset(captures_df.selectExpr("size(requests)", "size(metadata)")) == {
        (0, 1): 20
    }


@pytest.mark.parametrize("chunk_bytes", [1, 7, 10_000])
def test_reports_corrupt_data_and_parses_subsequent_records(chunk_bytes):
    # Intentionally corrupt: garbage bytes, a wrong length, a truncated header and a truncated final record.
    valid = record("response", "<r>", HTML_WITH_EMBEDDED_WARC.encode())
    wrong_length = record("response", "<w>", b"12345").replace(
        b"Length: 5", b"Length: 3"
    )
    parts = [
        b"noise",
        valid,
        wrong_length,
        valid,
        b"WARC/1.1\r\nWARC-Type: x\r\n",
        valid,
        valid[:70],
    ]
    stream = b"".join(parts)
    chunks = [stream[i : i + chunk_bytes] for i in range(0, len(stream), chunk_bytes)]

    parsed = list(split_records(chunks))
    assert [bool(fields) for _, fields, _ in parsed] == [
        part is valid for part in parts
    ]
    assert [block for *_, block in parsed] == [
        HTML_WITH_EMBEDDED_WARC.encode() if p is valid else p for p in parts
    ]
    assert all(
        stream.startswith(part, offset) for part, (offset, *_) in zip(parts, parsed)
    )


@pytest.mark.parametrize("digits", [10, 5_000])
def test_oversized_length_is_reported_as_corrupt_without_reading_rest_of_file(digits):
    # Intentionally corrupt: Content-Length exceeds the maximum block size.
    oversized = record("response", "<w>", b"12345").replace(
        b"Length: 5", b"Length: " + b"9" * digits
    )
    chunks = iter([oversized, *[record("response", "<r>")] * 100])
    assert next(split_records(chunks)) == (0, None, oversized)
    assert len(list(chunks)) == 99


@pytest.mark.parametrize(
    "opening", [b"", b"WARC/1.1\r\n"], ids=["noise", "endless header"]
)
def test_large_corrupt_region_is_scanned_only_once(opening):
    # Intentionally corrupt: megabytes without a blank line, split into many small chunks.
    corrupt_chunks = [opening, *[b"WARC/1." + b"x" * 93] * 40_000, b"\n"]
    start_time = process_time()
    parsed = list(split_records([*corrupt_chunks, record("response", "<r>", b"kept")]))
    assert [block for *_, block in parsed] == [b"".join(corrupt_chunks), b"kept"]
    assert process_time() - start_time < 5
