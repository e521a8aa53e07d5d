"""Single records of the Web ARChive format (WARC 1.1, ISO 28500) as bytes, and back."""

import re
from collections.abc import Iterable, Iterator, Mapping
from urllib.parse import quote

MAGIC = b"WARC/1."
BLANK_LINE = b"\r\n\r\n"
RECORD_START_PATTERN = re.compile(rb"WARC/1\.[01]\r\n")
HEADER_END_PATTERN = re.compile(rb"\r\n\r\n|\nWARC/1\.")
VERSION_LINE_BYTES = len(b"WARC/1.1\r\n")
CONTENT_LENGTH_PATTERN = re.compile(r"0*([0-9]{1,10})")
CONTROL_CHAR_PATTERN = re.compile(r"[\x00-\x1f\x7f]")
FOLDED_LINE_PATTERN = re.compile(r"\r\n[ \t]+")

# The largest binary value that a row can hold.
MAX_BLOCK_BYTES = 2**31 - 1

Fields = list[tuple[str, str]]


def escape_control_chars(text: str) -> str:
    """The text with control characters percent-encoded, so that it cannot forge a further line."""
    return (
        text
        if text.isprintable()
        else CONTROL_CHAR_PATTERN.sub(lambda m: quote(m[0]), text)
    )


def format_fields(fields: Mapping[str, object]) -> bytes:
    """One 'name: value' line per field that is not None."""
    lines = [
        escape_control_chars(f"{name}: {value}")
        for name, value in fields.items()
        if value is not None
    ]
    return "\r\n".join([*lines, ""]).encode()


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    header = format_fields({**fields, "Content-Length": len(block)})
    return b"".join([MAGIC, b"1\r\n", header, b"\r\n", block, BLANK_LINE])


def parse_fields(lines: bytes) -> Fields:
    """The names, in lower case, and the values of 'name: value' lines, repeats included."""
    unfolded = FOLDED_LINE_PATTERN.sub(" ", lines.decode(errors="replace"))
    parts = [line.partition(":") for line in unfolded.split("\r\n")]
    return [(name.lower(), value.strip(" \t")) for name, colon, value in parts if colon]


def split_records(
    chunks: Iterable[bytes],
) -> Iterator[tuple[int, Fields | None, bytes]]:
    """The offset, the header fields and the block of each record in a stream of bytes.

    Records are framed by their Content-Length, so a block may itself hold WARC records. Bytes that
    form no whole record are returned as a block with None for fields, and reading resumes at the
    next version line. Only the record in hand is kept in memory.
    """
    chunks, pending, offset = filter(None, chunks), bytearray(), 0

    def read_more() -> bool:
        pending.extend(chunk := next(chunks, b""))
        return bool(chunk)

    def read_up_to(size: int) -> None:
        while len(pending) < size and read_more():
            pass

    def read_until(mark: re.Pattern, start: int) -> int:
        """Where the next mark begins, or else the stream ends. Only new bytes are searched."""
        while not (found := mark.search(pending, start)):
            start = max(start, len(pending) - VERSION_LINE_BYTES)
            if not read_more():
                return len(pending)
        return found.start()

    def framed() -> tuple[Fields, int, int] | None:
        """The fields and the bounds of the block, if a whole record comes next."""
        read_up_to(VERSION_LINE_BYTES)
        if not RECORD_START_PATTERN.match(pending):
            return None
        header_end = read_until(HEADER_END_PATTERN, 0)
        if not pending.startswith(BLANK_LINE, header_end):
            return None
        fields = parse_fields(pending[VERSION_LINE_BYTES:header_end])
        length = _parse_content_length(fields)
        if length is None:
            return None
        start = header_end + len(BLANK_LINE)
        end = start + length
        read_up_to(end + len(BLANK_LINE))
        return (fields, start, end) if pending.startswith(BLANK_LINE, end) else None

    while pending or read_more():
        if record := framed():
            fields, start, end = record
            used = end + len(BLANK_LINE)
        else:
            fields, start = None, 0
            used = end = read_until(RECORD_START_PATTERN, 1)
        yield offset, fields, bytes(pending[start:end])
        del pending[:used]
        offset += used


def _parse_content_length(fields: Fields) -> int | None:
    """The Content-Length, unless it is missing, no number or more than a block can hold."""
    number = CONTENT_LENGTH_PATTERN.fullmatch(dict(fields).get("content-length", ""))
    return int(number[1]) if number and int(number[1]) <= MAX_BLOCK_BYTES else None
