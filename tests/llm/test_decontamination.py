"""Tests for benchmark decontamination: seeded search and Karp-Rabin tiling vs. brute force."""

import re
from itertools import product
from random import Random
from time import process_time

import pytest

from gridtriage.llm import decontamination, queries, tiling
from gridtriage.llm.decontamination import (
    compute_contamination,
    decontaminate,
    find_leaks,
)
from gridtriage.llm.tiling import IndexedText, greedy_tiles
from gridtriage.session import small_frame
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import row_multiset, get_sample_dir

BENCHMARK_SCHEMA = "item_id bigint, text string"


def tokens(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def naive_greedy_string_tiling(
    pattern: list, text: list, min_match: int
) -> list[tuple[int, int, int]]:
    pattern = [*pattern, None]
    text = [*text, None]
    tiles = []
    while True:
        best = (0, 0, 0)
        for p, t in product(range(len(pattern)), range(len(text))):
            length = 0
            while (
                pattern[p + length] is not None
                and pattern[p + length] == text[t + length]
            ):
                length += 1
            best = (p, t, length) if length > best[2] else best
        p, t, length = best
        if length < min_match:
            return tiles
        tiles.append(best)
        pattern[p : p + length] = text[t : t + length] = [None] * length


@pytest.mark.parametrize(
    "modulus", [tiling.MODULUS, 7], ids=["wide hashes", "colliding hashes"]
)
@pytest.mark.parametrize("min_match", [1, 3, 5, 20])
def test_greedy_tiles_match_brute_force(monkeypatch, min_match, modulus):
    monkeypatch.setattr(tiling, "MODULUS", modulus)
    rng = Random(min_match)
    for _ in range(60):
        pattern = rng.choices([0, 1, 2, -5], k=rng.randrange(60))
        spans = [sorted(rng.choices(range(60), k=2)) for _ in range(4)]
        text = [t for a, b in spans for t in (*pattern[a:b], rng.choice([None, 0, 1]))]
        assert greedy_tiles(pattern, text, min_match) == naive_greedy_string_tiling(
            pattern, text, min_match
        )


@pytest.mark.parametrize("phrase", [[7], [1, 2, 3]])
def test_tiling_avoids_quadratic_time_on_repetitive_text(phrase):
    pattern = [*phrase * 1_000, *range(10, 50)]
    start_time = process_time()
    assert greedy_tiles(pattern, phrase * 30_000, 4) == [(0, 0, 1_000 * len(phrase))]
    assert process_time() - start_time < 10


@pytest.mark.parametrize("min_match", [1, 3, 5, 20])
def test_indexed_text_tiles_match_brute_force(min_match):
    rng = Random(min_match)
    for length in range(0, 90, 3):
        text = rng.choices([0, 1, 2, 3, -(2**63)], k=length)
        indexed = IndexedText(text, min_match)
        for num_spans in range(4):
            spans = [sorted(rng.choices(range(90), k=2)) for _ in range(num_spans)]
            pattern = [t for a, b in spans for t in (*text[a:b], rng.choice([0, 1, 9]))]
            assert indexed.tiles(pattern) == naive_greedy_string_tiling(
                pattern, text, min_match
            )


def test_indexed_lookup_time_does_not_scale_with_text_length():
    text = IndexedText(range(200_000), 4)
    start_time = process_time()
    for start in range(0, 200_000, 200):
        assert text.tiles(range(start, start + 40)) == [(0, start, 40)]
    assert process_time() - start_time < 20


def test_document_containing_entire_benchmark_matches_each_item_once(
    spark, monkeypatch
):
    monkeypatch.setattr(decontamination, "TOKENS_PER_PORTION", 5_000)
    items = [generate_text(n, 30) for n in range(1_000)]
    page = "\nNext question: ".join(items)
    benchmark = small_frame(spark, list(enumerate(items)), BENCHMARK_SCHEMA)
    leaks = find_leaks(documents(spark, [(1, page)]), benchmark).collect()
    matches = [
        (leak.item_id, page[t.start : t.end] + ".")
        for leak in leaks
        for t in leak.tiles
    ]
    assert sorted(matches) == list(enumerate(items))


def test_finds_all_leaks_when_items_share_a_template(spark):
    rng = Random(0)
    template = "which of the following is true of"
    items = [
        (n, f"{template} {generate_text(n, rng.randint(2, 22))}") for n in range(14)
    ]

    def sample_fragment() -> str:
        words = rng.choice(items)[1].split()
        start = rng.choice([0, rng.randrange(len(words))])
        return " ".join(words[start : start + rng.randint(2, 12)])

    docs = [(n, " and ".join(sample_fragment() for _ in range(5))) for n in range(40)]
    expected = []
    for (doc_id, text), (item_id, item) in product(docs, items):
        covered = sum(
            length
            for *_, length in naive_greedy_string_tiling(tokens(item), tokens(text), 4)
        )
        if (coverage := covered / len(tokens(item))) >= 0.5:
            expected.append((doc_id, item_id, coverage))
    leaks = find_leaks(
        documents(spark, docs), small_frame(spark, items, BENCHMARK_SCHEMA)
    )
    assert 20 < len(expected) < 400
    assert row_multiset(leaks.drop("tiles")) == row_multiset(expected)


def test_detects_reordered_and_fragmented_items_with_correct_offsets(spark):
    item = generate_text(1, 36)
    sentences = item.split(". ")
    docs = {
        "verbatim": f"🙂 {generate_text(2, 50)} {item} {generate_text(3, 50)}",
        "reordered": f"\n{generate_text(4, 20)}\n".join(reversed(sentences)).upper(),
        "last": f"{generate_text(5, 50_000)} {item}",
        "one sentence often": " ".join([sentences[0], generate_text(6, 5)] * 9),
        "shuffled words": " ".join(Random(0).sample(item.split(), 36)),
    }
    rows = list(enumerate(docs.values()))
    result = compute_contamination(
        documents(spark, rows), small_frame(spark, [(7, item)], BENCHMARK_SCHEMA)
    )
    result_by_case = dict(zip(docs, result.orderBy("doc_id").collect()))
    assert [row.coverage for row in result_by_case.values()] == [1, 1, 1, None, None]
    assert len(result_by_case["reordered"].tiles) == 4
    for name, row in result_by_case.items():
        for start, end, item_start, length in row.tiles or []:
            assert (
                tokens(docs[name][start:end])
                == tokens(item)[item_start : item_start + length]
            )


def test_handles_edge_case_documents_and_items(spark):
    leaked = [generate_text(1, 60), generate_text(7, 40), generate_text(9, 30)]
    items = [
        (1, leaked[0]),
        (1, leaked[0]),
        (None, leaked[1]),
        (3, leaked[2]),
        (2, leaked[2]),
    ]
    benchmark = small_frame(
        spark, [*items, (4, None), (5, ""), (6, "one")], BENCHMARK_SCHEMA
    )
    docs = make_edge_case_documents(spark)
    expected_by_text = dict(zip(leaked, [(True, 1, 1), (True, 1, None), (True, 2, 2)]))
    result = compute_contamination(docs, benchmark).drop(
        "document_key", "coverage", "tiles"
    )
    assert row_multiset(result) == row_multiset(
        (n, *expected_by_text.get(t, (False, 0, None)))
        for n, t, _ in EDGE_CASE_DOCUMENTS
    )


def test_empty_tables(spark):
    docs = make_edge_case_documents(spark)
    benchmark = small_frame(spark, [(1, generate_text(1, 60))], BENCHMARK_SCHEMA)
    assert row_multiset(decontaminate(docs, benchmark.limit(0))) == row_multiset(docs)
    assert compute_contamination(docs.limit(0), benchmark).collect() == []


def test_job_flags_exactly_the_sample_documents_containing_a_benchmark_item(spark):
    sf_dir = get_sample_dir("sf0.01")
    docs = queries.read_table(spark, sf_dir, "documents").collect()
    items = queries.read_table(spark, sf_dir, "benchmark").collect()
    item_regex = re.compile("|".join(" ".join(tokens(item.text)) for item in items))
    expected = [
        (doc.doc_id, bool(item_regex.search(" ".join(tokens(doc.text)))))
        for doc in docs
    ]
    result = queries.benchmark_contamination(spark, sf_dir)
    assert row_multiset(result.select("doc_id", "contaminated")) == row_multiset(
        expected
    )
