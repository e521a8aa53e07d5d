"""Tests for the stage runner: resuming after a failure, persisted output and cleanup."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import concat, lit

from gridtriage.llm.stages import run_stages
from gridtriage.sources.workspace import materialize_as_parquet
from tests.llm.support import documents, write_tables
from tests.support import row_multiset, with_failing_tasks, list_checkpoint_dirs


@pytest.fixture
def corpus(spark, tmp_path) -> str:
    return write_tables(
        tmp_path, documents=documents(spark, [(n, "") for n in range(6)])
    )


def make_recording_stages(names: str, calls: list[str]) -> list:
    """Build one stage per letter; each records its call and appends its letter to every text."""

    def make_stage(name: str):
        def append_stage_name(spark, docs, data_dir):
            calls.append(name)
            return materialize_as_parquet(
                docs.withColumn("text", concat("text", lit(name))), name
            )

        return append_stage_name

    return [(name, make_stage(name)) for name in names]


def test_rerun_resumes_from_failed_stage(spark, corpus, tmp_path):
    output_dir = str(tmp_path / "results")
    calls = []
    initial_checkpoints = list_checkpoint_dirs(spark)
    failing_stage = (
        "b",
        lambda spark, docs, data_dir: with_failing_tasks(
            materialize_as_parquet(docs, "b")
        ),
    )
    with pytest.raises(PySparkException, match="staged failure"):
        run_stages(
            spark,
            [*make_recording_stages("a", calls), failing_stage],
            corpus,
            output_dir,
        )

    results = run_stages(spark, make_recording_stages("abc", calls), corpus, output_dir)
    assert row_multiset(results[-1].read(spark)) == row_multiset(
        (n, "abc", "web") for n in range(6)
    )
    assert (
        run_stages(spark, make_recording_stages("abc", calls), corpus, output_dir)
        == results
    )
    assert calls == ["a", "b", "c"]
    assert list_checkpoint_dirs(spark) == initial_checkpoints


def test_inserting_a_stage_reruns_downstream_stages(spark, corpus, tmp_path):
    output_dir, calls = str(tmp_path / "results"), []
    run_stages(spark, make_recording_stages("ac", []), corpus, output_dir)
    *_, final_result = run_stages(
        spark, make_recording_stages("abc", calls), corpus, output_dir
    )
    assert calls == ["b", "c"]
    assert row_multiset(final_result.read(spark).select("text")) == {("abc",): 6}


@pytest.mark.parametrize("row_count", [0, 4])
def test_final_output_is_partitioned_and_preserves_columns(
    spark, corpus, tmp_path, row_count
):
    filter_stage = (
        "first",
        lambda spark, docs, data_dir: docs.filter(f"doc_id < {row_count}"),
    )
    stages = [filter_stage, *make_recording_stages("a", [])]
    *_, final_result = run_stages(
        spark, stages, corpus, str(tmp_path / "results"), ["doc_id"]
    )
    assert final_result.read(spark).columns == ["doc_id", "text", "source"]
    assert row_multiset(final_result.read(spark)) == row_multiset(
        (n, "a", "web") for n in range(row_count)
    )
    assert len(list(tmp_path.glob("results/*/doc_id=*"))) == row_count
