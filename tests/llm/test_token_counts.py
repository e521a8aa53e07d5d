"""Tests that compare token counts with encoding each full text using the tokenizers library."""

import os
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from gridtriage.llm import queries
from gridtriage.llm.pretokens import PreTokenizer
from gridtriage.llm.token_counts import count_tokens
from tests.llm.support import EDGE_CASE_DOCUMENTS, documents, with_conflicting_columns
from tests.support import row_multiset, get_sample_dir

EDGE_CASE_FRAGMENTS = [
    *"'''    \n\t\r\x0b\x1c\x85\xa0 ​　stmdSa1²٣.!é́你🙂\x00",
    *["re", "ve", "ll", "<|endoftext|>", "<|endof", "\U0001e4d0", "\U00010d50"],
]


@pytest.fixture(scope="module")
def tokenizer_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def tokenizer(tokenizer_file) -> Tokenizer:
    return Tokenizer.from_file(str(tokenizer_file))


def generate_edge_case_texts(count: int) -> list[str]:
    rng = Random(0)
    return [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(14)))
        for _ in range(count)
    ]


def expected_token_counts(tokenizer: Tokenizer, rows):
    for doc_id, text, *_ in rows:
        text = text or ""
        yield doc_id, len(text.encode()), len(
            tokenizer.encode(text, add_special_tokens=False)
        )


def test_pre_tokens_match_tokenizers_library(tokenizer, tokenizer_file):
    texts = generate_edge_case_texts(20_000)
    expected = []
    for text_index, text in enumerate(texts):
        for part_index, part in enumerate(text.split("<|endoftext|>")):
            expected += [(text_index, "<|endoftext|>")] * (part_index > 0)
            spans = tokenizer.pre_tokenizer.pre_tokenize_str(part)
            expected += [(text_index, part[start:end]) for _, (start, end) in spans]
    pre_tokenizer = PreTokenizer(tokenizer_file)
    pre_tokens, text_indices = pre_tokenizer.split(pa.array(texts))
    assert list(zip(text_indices.tolist(), pre_tokens.to_pylist())) == expected
    assert len(pre_tokenizer.split(pa.array(["", ""]))[0]) == 0


@pytest.mark.parametrize("most_broadcast_bytes", [0, 2_000, 10**7])
def test_edge_cases_at_each_broadcast_threshold(
    spark, tokenizer, tokenizer_file, most_broadcast_bytes
):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (99, "a" * 100_000),
        *enumerate(generate_edge_case_texts(500), 100),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    counts_df = count_tokens(docs_df, tokenizer_file, most_broadcast_bytes)
    assert row_multiset(counts_df) == row_multiset(
        expected_token_counts(tokenizer, rows)
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_table_and_null_or_empty_text(spark, tokenizer_file, rows):
    counts_df = count_tokens(documents(spark, rows), tokenizer_file)
    assert row_multiset(counts_df) == row_multiset((doc_id, 0, 0) for doc_id, _ in rows)


def test_job_matches_tokenizers_library_on_sample(spark, tokenizer):
    input_dir = get_sample_dir("sf0.001")
    expected = expected_token_counts(
        tokenizer, queries.read_table(spark, input_dir, "documents").collect()
    )
    assert row_multiset(queries.token_counts(spark, input_dir)) == row_multiset(
        (*r, r[2] > 1024) for r in expected
    )


def test_rejects_non_byte_level_tokenizer(tokenizer_file):
    with pytest.raises(ValueError, match="byte-level"):
        PreTokenizer(tokenizer_file.with_name("word_bpe_49k.json"))
