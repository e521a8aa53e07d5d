"""Tests for the corpus pipeline stages on injected duplicates, edge-case rows and empty input."""

from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from gridtriage.llm.queries import read_table
from tests.llm.support import (
    make_edge_case_documents,
    write_sample_with_near_duplicates,
)
from tests.support import row_multiset, get_sample_dir

STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_processes_previous_stage_output(spark, monkeypatch, tmp_path):
    input_dir = write_sample_with_near_duplicates(spark, tmp_path)
    stage_inputs = {}

    def spy_on_stage(name, stage):
        def run(spark, docs, sf_dir):
            stage_inputs[name] = docs.collect()
            return stage(spark, docs, sf_dir)

        return name, run

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [spy_on_stage(*entry) for entry in STAGES.items()]
    )
    sharded = corpus_pipeline.run(spark, input_dir)
    raw, filtered, deduped, decontaminated, mixed = stage_inputs.values()
    assert set(raw) > set(filtered) > set(deduped) > set(decontaminated) > set(mixed)

    quality_by_id = dict(
        read_table(spark, input_dir, "labels").select("doc_id", "quality").collect()
    )
    label_counts = Counter(quality_by_id.get(doc.doc_id) for doc in filtered)
    assert label_counts[0] <= 2 and label_counts[1] >= 0.99 * sum(
        quality_by_id.values()
    )

    min_id_by_text = {doc.text: doc.doc_id for doc in sorted(filtered, reverse=True)}
    assert all(min_id_by_text[doc.text] == doc.doc_id for doc in deduped)
    removed_ids = set(min_id_by_text.values()) - {doc.doc_id for doc in deduped}
    near_duplicate_ids = {
        doc_id for doc_id in min_id_by_text.values() if doc_id >= 10_000
    }
    assert removed_ids <= near_duplicate_ids and len(removed_ids) > 0.9 * len(
        near_duplicate_ids
    )

    items = [item.text for item in read_table(spark, input_dir, "benchmark").collect()]
    assert row_multiset(decontaminated) == row_multiset(
        doc for doc in deduped if not any(i in doc.text for i in items)
    )

    def count_tokens(docs) -> int:
        return sum(len(doc.text.split()) for doc in docs)

    assert count_tokens(mixed) == pytest.approx(
        1.5 * count_tokens(decontaminated), rel=0.02
    )
    assert row_multiset(sharded.drop("shard", "slot")) == row_multiset(mixed)
    assert len(row_multiset(sharded.select("shard", "slot"))) == len(mixed)


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_case_rows_and_preserves_schema(spark, name):
    docs = make_edge_case_documents(spark)
    result = STAGES[name](spark, docs, get_sample_dir("sf0.001"))
    if name == "sharding":
        docs = docs.drop("shard", "slot")
        result = result.drop("shard", "slot")
    assert result.dtypes == docs.dtypes
    before = row_multiset(docs)
    after = row_multiset(result)
    assert after and set(after) <= set(before)
    if name in ("decontamination", "sharding"):
        assert after == before
    if name == "near_dedup":
        assert Counter(row[0] for row in (before - after).elements()) == Counter(
            [2, 4, 5, 7, None]
        )


@pytest.mark.parametrize("name", STAGES)
def test_stage_returns_empty_output_for_empty_input(spark, name):
    docs = make_edge_case_documents(spark).filter("doc_id = 0")
    assert STAGES[name](spark, docs, get_sample_dir("sf0.001")).collect() == []


def test_cli_writes_shards_and_is_idempotent(spark, tmp_path, capsys):
    reports = []
    for _ in range(2):
        corpus_pipeline.main([get_sample_dir("sf0.001"), str(tmp_path)])
        reports.append(
            [line.split("\t") for line in capsys.readouterr().out.splitlines()]
        )
    assert reports[0] == reports[1] and [name for name, *_ in reports[0]] == list(
        STAGES
    )
    _, row_count, shards_dir = reports[0][-1]
    assert spark.read.parquet(shards_dir).count() == int(row_count) > 0
    assert len(list(Path(shards_dir).glob("shard=*"))) == 16
