"""Tests for the array helpers shared by all text operators."""

import subprocess
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql.functions import lit

from gridtriage.llm.quality import text_features
from gridtriage.llm.texts import Characters, SpanHasher, pieces, text_or_empty


def test_batches_keep_texts_whole_and_stay_near_target_size():
    texts = pa.array(["", "abc", "x" * 100, "é", "", "abcdefghijk", "z"])
    batches = [
        texts[batch_slice].to_pylist() for batch_slice in pieces(texts, piece_bytes=10)
    ]
    assert sum(batches, []) == texts.to_pylist()
    assert all(len("".join(batch[:-1]).encode()) < 10 for batch in batches)
    assert list(pieces(texts[:0])) == []


def test_case_folding_keeps_one_code_point_per_character():
    characters = Characters.of(pa.array(["Aİß 9", "", "🙂É"]))
    assert "".join(map(chr, characters.folded())) == "aiß\x009\x00é"
    assert characters.text_at(np.arange(7)).tolist() == [0, 0, 0, 0, 0, 2, 2]


def test_non_latin_1_characters_are_classified_only_when_present():
    classified_chars = []

    def is_letter(alphabet: np.ndarray) -> np.ndarray:
        classified_chars.extend(alphabet.tolist())
        return np.strings.isalpha(alphabet)

    letter_mask = Characters.of(pa.array(["a🙂a", "\U0010fffd你"])).mapped(is_letter)
    assert letter_mask.tolist() == [True, False, True, False, True]
    assert classified_chars[256:] == ["你", "🙂", "\U0010fffd"]
    assert len(Characters.of(pa.array([""])).folded()) == 0


def test_span_hashes_are_equal_iff_spans_are_equal():
    values = np.random.default_rng(0).integers(1, 3, size=200, dtype=np.uint32)
    starts, ends = np.triu_indices(len(values), 1)
    hashes = SpanHasher(values).hashes(starts, ends).tolist()
    spans = [values[start:end].tobytes() for start, end in zip(starts, ends)]
    assert len(set(hashes)) == len(set(spans)) == len(set(zip(hashes, spans)))


def test_invalid_utf8_and_non_string_nulls_become_valid_strings(spark):
    # Intentionally corrupt: the middle byte is not valid UTF-8.
    invalid_utf8 = lit(b"a\xffb").cast("string")
    null_int = lit(None).cast("int")
    texts_df = spark.range(1).select(
        text_or_empty(invalid_utf8), text_or_empty(null_int)
    )
    assert texts_df.first() == ("a\ufffdb", "")


def test_pickled_task_function_runs_without_package_installed(tmp_path):
    script = (
        "import pickle, sys, pyarrow; sys.modules['gridtriage'] = None; "
        "assert pickle.load(sys.stdin.buffer)(pyarrow.array(['two words']))[0, 0] == 2"
    )
    pickled_func = cloudpickle.dumps(text_features)
    subprocess.run(
        [sys.executable, "-c", script], input=pickled_func, cwd=tmp_path, check=True
    )
