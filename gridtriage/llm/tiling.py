"""Greedy string tiling of two token sequences, with running Karp-Rabin matching.

The algorithm repeatedly takes the longest common run of unmarked tokens as a tile and marks it in
both sequences. Tiles may occur in any order, so both reordered and verbatim passages are matched
(Wise, "String similarity via greedy string tiling and running Karp-Rabin matching", 1993).
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from gridtriage.llm.texts import SpanHasher, find_true_runs

FIRST_SEARCH_LENGTH = 16

# Modulus (a Mersenne prime) and base of the rolling hash.
MODULUS, BASE = (1 << 61) - 1, 1_000_003

Tokens = list[int | None]
"""A token sequence in which None represents a token that is marked or excluded from matching."""


class Tile(NamedTuple):
    pattern_start: int
    text_start: int
    length: int


def greedy_tiles(
    pattern: Sequence[int | None], text: Sequence[int | None], min_match: int
) -> list[Tile]:
    """Return the tiles of at least `min_match` tokens, longest first. None never matches.

    Ties are broken by the earliest start in the pattern, then by the earliest start in the text.
    """
    pattern, text, tiles = list(pattern), list(text), []
    unmarked = np.ones(len(pattern), bool), np.ones(len(text), bool)
    search_length = max(FIRST_SEARCH_LENGTH, min_match)
    while True:
        queue = [
            (-tile.length, tile)
            for tile in _maximal_matches(pattern, text, search_length)
        ]
        heapq.heapify(queue)
        while queue:
            p, t, length = match = heapq.heappop(queue)[1]
            parts = _unmarked_parts(match, *unmarked)
            if parts != [match]:
                for part in parts:
                    if part.length >= search_length:
                        heapq.heappush(queue, (-part.length, part))
            elif pattern[p : p + length] == text[t : t + length]:
                tiles.append(match)
                for tokens, mask, start in zip((pattern, text), unmarked, (p, t)):
                    tokens[start : start + length] = [None] * length
                    mask[start : start + length] = False
        if search_length == min_match:
            return tiles
        search_length = max(search_length // 2, min_match)


class IndexedText:
    """A text indexed for tiling against many patterns, at a cost that scales with their overlap.

    Every tile is covered by windows of `min_match` tokens that occur in both sequences. The text's
    window hashes are sorted once, so each pattern can look up its matches and skip the rest.
    """

    def __init__(self, tokens: Sequence[int], min_match: int):
        self._tokens = np.asarray(tokens, np.int64)
        self._min_match = min_match
        seeds = self._seeds_of(self._tokens)
        self._seed_starts = np.argsort(seeds)
        self._seeds = seeds[self._seed_starts]

    def tiles(self, pattern: Sequence[int]) -> list[Tile]:
        """Return the same tiles as running `greedy_tiles` on the pattern and the full text."""
        pattern_seeds = np.unique(self._seeds_of(np.asarray(pattern, np.int64)))
        lows, highs = (
            self._seeds.searchsorted(pattern_seeds, side) for side in ("left", "right")
        )
        counts = highs - lows
        hit_indices = np.repeat(highs - counts.cumsum(), counts) + np.arange(
            counts.sum()
        )
        covered = np.unique(
            self._seed_starts[hit_indices, None] + np.arange(self._min_match)
        )

        gaps = np.flatnonzero(np.diff(covered) > 1) + 1
        shared_tokens = np.insert(self._tokens[covered].astype(object), gaps, None)
        text_positions = np.insert(covered, gaps, -1).tolist()
        tiles = greedy_tiles(pattern, shared_tokens, self._min_match)
        return [
            tile._replace(text_start=text_positions[tile.text_start]) for tile in tiles
        ]

    def _seeds_of(self, tokens: np.ndarray) -> np.ndarray:
        starts = np.arange(len(tokens) - self._min_match + 1)
        return SpanHasher(tokens.view(np.uint64)).hashes(
            starts, starts + self._min_match
        )


def _maximal_matches(
    pattern: Tokens, text: Tokens, search_length: int
) -> Iterator[Tile]:
    """Yield the maximal common runs of at least `search_length` unmarked tokens.

    A run starts where windows with equal hashes have different preceding tokens, and ends on the
    same diagonal where they have different following tokens. Intermediate windows are never paired,
    so a long repetition of one token or phrase takes linear time. Hashes can collide, so callers
    must verify a run token by token before marking it.
    """
    by_previous, by_next = (defaultdict(lambda: defaultdict(list)) for _ in range(2))
    for p, window_hash in _rolling_hashes(pattern, search_length):
        by_previous[window_hash][_token_at(pattern, p - 1)].append(p)
        by_next[window_hash][_token_at(pattern, p + search_length)].append(p)
    if not by_previous:
        return

    def find_mismatches(
        token: int | None, by_neighbour: dict[int | None, list[int]]
    ) -> Iterator[int]:
        for neighbour, starts in by_neighbour.items():
            if token is None or neighbour != token:
                yield from starts

    open_runs, last_hit = {}, -1
    for t, window_hash in _rolling_hashes(text, search_length):
        if window_hash in by_previous:
            if t > last_hit + 1:
                # Any run still open after a gap was caused by a hash collision.
                open_runs.clear()
            last_hit = t
            for p in find_mismatches(_token_at(text, t - 1), by_previous[window_hash]):
                open_runs[t - p] = p
            for p in find_mismatches(
                _token_at(text, t + search_length), by_next[window_hash]
            ):
                run_start = open_runs.pop(t - p, p)
                yield Tile(run_start, run_start + t - p, p - run_start + search_length)


def _token_at(tokens: Tokens, index: int) -> int | None:
    return tokens[index] if 0 <= index < len(tokens) else None


def _rolling_hashes(tokens: Tokens, length: int) -> Iterator[tuple[int, int]]:
    """Yield the start index and rolling hash of every window of `length` unmarked tokens."""
    outgoing_weight = pow(BASE, length, MODULUS)
    window_hash = run_length = 0
    for end, token in enumerate(tokens, 1):
        if token is None:
            window_hash = run_length = 0
            continue
        run_length += 1
        outgoing_token = tokens[end - 1 - length] if run_length > length else 0
        window_hash = (
            window_hash * BASE + token - outgoing_token * outgoing_weight
        ) % MODULUS
        if run_length >= length:
            yield end - length, window_hash


def _unmarked_parts(
    match: Tile, pattern_unmarked: np.ndarray, text_unmarked: np.ndarray
) -> list[Tile]:
    p, t, length = match
    starts, ends = find_true_runs(
        pattern_unmarked[p : p + length] & text_unmarked[t : t + length]
    )
    return [Tile(p + a, t + a, b - a) for a, b in zip(starts.tolist(), ends.tolist())]
