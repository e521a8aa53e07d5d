"""Write pages to WARC archives and read WARC archives as records.

Both use Spark's built-in text data source, so they work with any storage that Spark supports, and
output from failed or duplicate task attempts is never committed.
"""

import re
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from hashlib import sha1
from itertools import chain, groupby
from operator import itemgetter
from uuid import UUID

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    length,
    make_valid_utf8,
    sha2,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridtriage.llm.bloom import bloom_split_join
from gridtriage.llm.texts import chunk_batches, utf8_bytes
from gridtriage.llm.warc_records import (
    BLANK_LINE,
    MAGIC,
    Fields,
    format_fields,
    format_record,
    parse_fields,
    escape_control_chars,
    split_records,
)
from gridtriage.operators.reshape import union_by_name
from gridtriage.sources.folders import change_suffix
from gridtriage.sources.workspace import materialize_as_parquet

REVISIT_MIN_BYTES = 100
CAPTURES_PER_FILE = 50_000
COMPRESSION_LEVEL = 1
BATCH_BYTES = 4 << 20
HEADER_BYTES = 1024

# The WARC 1.1 profile URI for a revisit record whose payload is stored in another record.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
HOST_AND_TARGET_PATTERN = re.compile(r"://([^/?#]*)/?([^#]*)")
GZIP_WBITS = 16 + zlib.MAX_WBITS

DAMAGED_RECORD_TYPE = "damaged"
RECORD_SCHEMA = (
    "archive string, offset bigint, record_type string, record_id string, "
    "concurrent_to array<string>, refers_to string, target_uri string, date string, "
    "headers map<string, string>, http_head string, fields map<string, string>, payload binary"
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    revisit_min_bytes: int = REVISIT_MIN_BYTES,
    captures_per_file: int = CAPTURES_PER_FILE,
) -> None:
    """Write `pages` (page_id, url, html) to a new folder of .warc.gz files.

    Each page produces a request, a response and a metadata record containing its page_id, each as a
    separate gzip member. Identical payloads of at least `revisit_min_bytes` are deduplicated: the
    page with the smallest page_id gets the response, and the others get a revisit referring to it.

    A null html is written as an empty payload, a null url omits the target URI, and a page with a
    null ID is never referenced by a revisit. Record IDs are derived from the page_id, url and
    payload, so only rows identical in all three are written as copies of the same capture. Other
    columns are ignored, and empty input produces an archive with no records.
    """
    date = captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    hashed_pages = pages.select(
        col("page_id").cast("bigint"),
        make_valid_utf8("url").alias("url"),
        utf8_bytes("html").alias("payload"),
    ).withColumn("digest", sha2("payload", 256))
    page_ref = when(isnotnull("page_id"), struct("page_id", "url"))
    originals = materialize_as_parquet(
        hashed_pages.where(length("payload") >= revisit_min_bytes)
        .groupBy("digest")
        .agg(F.min(page_ref).alias("original"), count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies"),
        "originals",
    )

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in chunk_batches(batches, "payload"):
            # The text writer appends a separator to every row. A capture ends with the high byte of
            # its metadata record's size, which is zero, so strip it and let lineSep restore it.
            captures = [
                _serialize_capture(date, **row).removesuffix(b"\0")
                for row in batch.to_pylist()
            ]
            yield pa.record_batch({"value": pa.array(captures, pa.binary())})

    (
        union_by_name(bloom_split_join(hashed_pages, originals, "digest"))
        .mapInArrow(serialize_partition, "value binary")
        .select(col("value").cast("string"))
        .write.option("maxRecordsPerFile", captures_per_file)
        .text(folder, compression="none", lineSep="\0")
    )
    change_suffix(pages.sparkSession, folder, ".txt", ".warc.gz")


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the .warc.gz and .warc files under `path` into one `RECORD_SCHEMA` row per record.

    `offset` is in uncompressed bytes. `headers` holds all WARC fields, keyed by lowercase name. An
    HTTP block is split into `http_head` and `payload`, a warc-fields block is also parsed into
    `fields`, and any other block is returned as `payload`. Unparseable bytes become the payload of
    a row with record_type 'damaged'.

    Each file is read by a single task. Compressed files of any size are streamed record by record;
    uncompressed files are loaded into memory and must be under 2 GB.
    """

    def make_reader(pattern: str) -> DataFrameReader:
        return spark.read.options(pathGlobFilter=pattern, recursiveFileLookup=True)

    archive_path = col("_metadata.file_path").alias("archive")
    compressed = make_reader("*.warc.gz").text(path, lineSep=MAGIC.decode())
    uncompressed = make_reader("*.warc").format("binaryFile").load(path)
    chunks = compressed.select(
        archive_path, col("value").cast("binary").alias("chunk")
    ).union(uncompressed.select(archive_path, "content"))
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for file_path, stream in _iter_archive_streams(batches):
            for offset, fields, block in split_records(stream):
                rows.append(
                    {
                        "archive": file_path,
                        "offset": offset,
                        **_parse_record(fields, block),
                    }
                )
                buffered_bytes += HEADER_BYTES + len(block)
                if buffered_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return chunks.mapInArrow(parse_partition, RECORD_SCHEMA)


def _serialize_capture(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    original: dict | None,
) -> bytes:
    """Serialize a page as three WARC records, each compressed as a separate gzip member."""
    capture_id = _make_record_id("response", page_id, url, digest)

    def build_record(
        record_type: str,
        record_id: str,
        content_type: str,
        block: bytes,
        extra_fields: dict,
    ) -> bytes:
        fields = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": date,
        }
        fields |= {"WARC-Target-URI": url, **extra_fields, "Content-Type": content_type}
        compressor = zlib.compressobj(COMPRESSION_LEVEL, wbits=GZIP_WBITS)
        return compressor.compress(format_record(fields, block)) + compressor.flush()

    def build_concurrent_record(
        record_type: str, content_type: str, block: bytes
    ) -> bytes:
        link = {"WARC-Concurrent-To": capture_id}
        return build_record(
            record_type,
            _make_record_id(record_type, page_id, url, digest),
            content_type,
            block,
            link,
        )

    url_match = HOST_AND_TARGET_PATTERN.search(url or "")
    host, target = url_match.groups() if url_match else ("", "")
    request_line = (
        f"GET /{escape_control_chars(target).replace(' ', '%20')} HTTP/1.1\r\n"
    )
    request = request_line.encode() + format_fields({"Host": host}) + b"\r\n"
    response_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    http_head = b"HTTP/1.1 200 OK\r\n" + format_fields(response_headers) + b"\r\n"

    record_type, extra_fields = "response", {"WARC-Payload-Digest": f"sha256:{digest}"}
    if original and original["page_id"] != page_id:
        record_type, payload = "revisit", b""
        extra_fields["WARC-Profile"] = IDENTICAL_PAYLOAD_PROFILE
        extra_fields["WARC-Refers-To"] = _make_record_id(
            "response", **original, digest=digest
        )
        extra_fields["WARC-Refers-To-Target-URI"] = original["url"]
        extra_fields["WARC-Refers-To-Date"] = date
    return (
        build_concurrent_record("request", "application/http; msgtype=request", request)
        + build_record(
            record_type,
            capture_id,
            "application/http; msgtype=response",
            http_head + payload,
            extra_fields,
        )
        + build_concurrent_record(
            "metadata", "application/warc-fields", format_fields({"page-id": page_id})
        )
    )


def _make_record_id(
    record_type: str, page_id: int | None, url: str | None, digest: str
) -> str:
    id_hash = sha1(
        f"{record_type} {page_id} {url!a} {digest}".encode(), usedforsecurity=False
    ).digest()
    return f"<urn:uuid:{UUID(bytes=id_hash[:16], version=5)}>"


def _iter_archive_streams(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, Iterator[bytes]]]:
    """Yield (path, byte stream) per archive, restoring the separator the text reader removed."""
    sub_batches = chunk_batches(batches, "chunk")
    rows = chain.from_iterable(
        zip(*batch.to_pydict().values()) for batch in sub_batches
    )
    for file_path, chunks in groupby(rows, itemgetter(0)):
        yield file_path, (
            MAGIC + chunk if i else chunk for i, (_, chunk) in enumerate(chunks)
        )


def _parse_record(fields: Fields | None, block: bytes) -> dict:
    if fields is None:
        return {
            "record_type": DAMAGED_RECORD_TYPE,
            "concurrent_to": [],
            "payload": block,
        }
    headers = dict(fields)
    record = {
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "concurrent_to": [
            value for name, value in fields if name == "warc-concurrent-to"
        ],
        "refers_to": headers.get("warc-refers-to"),
        "target_uri": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "headers": headers,
        "payload": block,
    }
    content_type = headers.get("content-type", "").lower()
    if content_type.startswith("application/http"):
        http_head, _, record["payload"] = block.partition(BLANK_LINE)
        record["http_head"] = http_head.decode(errors="replace")
    elif content_type.startswith("application/warc-fields"):
        record["fields"] = dict(parse_fields(block))
    return record
