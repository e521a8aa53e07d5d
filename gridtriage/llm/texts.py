"""Batches of texts as NumPy arrays, for the per-character work that tasks do.

A batch is worked through in pieces of about `PIECE_BYTES`, so a task's memory follows the longest
single text and not the size of its partition.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, make_valid_utf8

from gridtriage.functions.text import ColumnOrName, as_column

CHUNK_BYTES = 1 << 18
LATIN_1_CODE_POINTS = 256

# 2**64 divided by the golden ratio. Being odd, it has an inverse modulo 2**64.
HASH_BASE = 0x9E3779B97F4A7C15


def text_or_empty(text: ColumnOrName = "text") -> Column:
    """The text as tasks expect it: never null, and with U+FFFD for bytes that are not UTF-8."""
    return make_valid_utf8(_null_to_empty(text))


def utf8_bytes(text: ColumnOrName = "text") -> Column:
    """The bytes of the text; none for null."""
    return _null_to_empty(text).cast("binary")


def pieces(texts: pa.Array, piece_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Consecutive runs of whole texts, each of at most `piece_bytes` plus its last text."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    piece_of_text = (np.cumsum(sizes) - sizes) // piece_bytes
    firsts = np.flatnonzero(np.diff(piece_of_text, prepend=-1)).tolist()
    return (slice(first, end) for first, end in pairwise([*firsts, len(texts)]))


def chunk_batches(
    batches: Iterator[pa.RecordBatch],
    column: str = "text",
    piece_bytes: int = CHUNK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """The batches, cut by the `pieces` of one column."""
    return (
        batch[piece]
        for batch in batches
        for piece in pieces(batch[column], piece_bytes)
    )


@dataclass(frozen=True)
class Characters:
    """Texts end to end as code points. Text i is `points[bounds[i]:bounds[i + 1]]`.

    `alphabet` is Latin-1 and the further code points that occur; no others need to be classified.
    """

    points: np.ndarray
    bounds: np.ndarray
    alphabet: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, before: str = "", after: str = "") -> "Characters":
        """The texts, each put between `before` and `after`."""
        framed = [before + text + after for text in texts.to_pylist()]
        points = np.frombuffer("".join(framed).encode("utf-32-le"), "<u4")
        occurs = np.zeros(points.max(initial=0) + 1, bool)
        occurs[:LATIN_1_CODE_POINTS] = occurs[points[points >= LATIN_1_CODE_POINTS]] = (
            True
        )
        alphabet = np.flatnonzero(occurs).astype(np.uint32)
        return cls(points, np.cumsum([0, *map(len, framed)]), alphabet)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def mapped(self, convert: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Per character, what `convert` makes of it, such as `np.strings.isalnum`."""
        converted = convert(self.alphabet.view("U1"))
        by_point = np.empty(self.alphabet[-1] + 1, converted.dtype)
        by_point[self.alphabet] = converted
        return by_point.take(self.points)

    def folded(self) -> np.ndarray:
        """The code points in lower case, with 0 for whatever is neither a letter nor a digit."""

        def fold(alphabet: np.ndarray) -> np.ndarray:
            kept = np.where(np.strings.isalnum(alphabet), alphabet, "")
            is_upper = np.strings.isupper(kept)
            kept[is_upper] = [letter.lower()[0] for letter in kept[is_upper].tolist()]
            return kept.view(np.uint32)

        return self.mapped(fold)

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """The index of the text that holds each of the ascending positions."""
        return np.repeat(
            np.arange(len(self)), np.diff(np.searchsorted(positions, self.bounds))
        )


def find_true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of true flags starts, and where it ends (exclusive)."""
    changes = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return changes[0::2], changes[1::2]


class SpanHasher:
    """Karp-Rabin hashes of any spans of a sequence, each in constant time after one pass."""

    def __init__(self, values: np.ndarray):
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * _powers(HASH_BASE, len(values)), out=self._sums[1:])
        self._unshift = _powers(pow(HASH_BASE, -1, 1 << 64), len(values) + 1)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64 bits per span that depend on its values and not on where it lies."""
        return mix_hashes(
            (self._sums[ends] - self._sums[starts]) * self._unshift[starts]
        )


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit values, after which hashes of hashes no longer add up."""
    values = (values ^ (values >> 32)) * np.uint64(HASH_BASE)
    return values ^ (values >> 29)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """True for the first value and for every one that differs from the one before it."""
    flags = np.ones(len(values), bool)
    flags[1:] = values[1:] != values[:-1]
    return flags


def to_list_array(
    values: pa.Array | np.ndarray, owners: np.ndarray, owner_count: int
) -> pa.ListArray:
    """One list of values per owner from 0 to `owner_count` - 1. `owners` must be ascending."""
    offsets = np.searchsorted(owners, np.arange(owner_count + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def _null_to_empty(text: ColumnOrName) -> Column:
    # A column of nothing but nulls may have been stored without a text type.
    return coalesce(as_column(text).cast("string"), lit(""))


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
