"""Vectorized pre-tokenization for byte-level BPE tokenizers.

Such a tokenizer first extracts its added tokens, then splits the rest into contractions and runs of
letters, digits, symbols and whitespace, and merges bytes only within these pre-tokens. Finding the
boundaries with array operations is much faster than the tokenizer's own regex.
"""

import json
import re
import sys
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from gridtriage.llm.texts import Characters, is_run_start

# Contraction suffixes (after the apostrophe) that the byte-level regex splits off.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Character classes, and a sample character for each class that forms runs.
UNSEEN, LETTER, NUMBER, SIGN, SPACE = range(5)
CLASS_SAMPLE_CHARS = {LETTER: "a", NUMBER: "1", SIGN: "!"}


class PreTokenizer:
    """Splits text exactly like the byte-level BPE tokenizer defined in `tokenizer_file`."""

    def __init__(self, tokenizer_file: str | Path):
        config = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(
                f"{tokenizer_file} is not a plain byte-level BPE tokenizer"
            )
        added_tokens = [token["content"] for token in config["added_tokens"]]
        self._added_tokens = "|".join(
            map(re.escape, sorted(added_tokens, key=len, reverse=True))
        )
        self._classes = np.zeros(0, np.uint8)

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the pre-tokens of all texts in order, and the index of each one's source text."""
        characters = Characters.of(texts)
        code_points = characters.points
        added_spans = list(self._added_spans(texts, characters.bounds))
        # Splitting rules never cross the boundary of a text or an added token.
        is_boundary = np.zeros(len(code_points) + 1, bool)
        is_boundary[characters.bounds] = True
        is_boundary[np.array(added_spans, np.int64).ravel()] = True

        is_start = _run_starts(code_points, self._classify(code_points), is_boundary)
        _split_contractions(code_points, is_start, is_boundary)
        for start, end in added_spans:
            is_start[start + 1 : end] = False

        split_points = np.flatnonzero(is_start)
        utf8 = np.frombuffer(b"".join(texts.cast(pa.binary()).to_pylist()), np.uint8)
        byte_offsets = np.append(np.flatnonzero(utf8 & 0xC0 != 0x80), len(utf8))
        buffers = map(pa.py_buffer, (byte_offsets[split_points].astype(np.int32), utf8))
        return pa.StringArray.from_buffers(
            len(split_points) - 1, *buffers
        ), characters.text_at(split_points[:-1])

    def _added_spans(
        self, texts: pa.Array, offsets: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        if self._added_tokens:
            for text, offset in zip(texts.to_pylist(), offsets.tolist()):
                for match in re.finditer(self._added_tokens, text):
                    yield offset + match.start(), offset + match.end()

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        """Return the character class of each code point.

        Uncached characters are classified by the tokenizer library, because Unicode versions differ.
        """
        if not len(self._classes):
            self._classes = np.full(sys.maxunicode + 1, UNSEEN, np.uint8)
        classes = self._classes.take(code_points)
        if classes.all():
            return classes
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
        for code_point in np.unique(code_points[classes == UNSEEN]).tolist():
            matches = (
                char_class
                for char_class, sample in CLASS_SAMPLE_CHARS.items()
                if len(pre_tokenize(sample + chr(code_point))) == 1
            )
            self._classes[code_point] = next(matches, SPACE)
        return self._classes.take(code_points)


def _run_starts(
    code_points: np.ndarray, classes: np.ndarray, is_boundary: np.ndarray
) -> np.ndarray:
    """Return a mask that is True at the start of each same-class run and after the last character.

    The last whitespace character before a non-whitespace character is split from its run. If it is
    a plain space, it is attached to the following pre-token.
    """
    is_start = np.append(is_run_start(classes), True) | is_boundary
    is_space = classes == SPACE
    is_last_space = is_space[:-1] & ~is_space[1:] & ~is_boundary[1:-1]
    is_start[:-2] |= is_last_space
    is_start[1:-1] &= ~(is_last_space & (code_points[:-1] == ord(" ")))
    return is_start


def _split_contractions(
    code_points: np.ndarray, is_start: np.ndarray, is_boundary: np.ndarray
) -> None:
    apostrophes = np.flatnonzero((code_points == ord("'")) & is_start[:-1])
    for contraction in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(contraction, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(contraction)] = True


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config.get("model", {})
    added_tokens = config.get("added_tokens", [])
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and not model.get("dropout")
        and not any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        )
    )
