"""Tests that streaming results are independent of arrival order, batching and restarts."""

from functools import partial
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from gridtriage.sources.exports import read_export, stream_export
from gridtriage.sources.keyed import KeyedTable
from gridtriage.sources.schemas import (
    CUSTOMER_TABLE,
    LANDING_FILES,
    LANDING_LINES,
    REGISTER_TABLE,
    SURVEY_TABLE,
)
from gridtriage.sources.schemes import PartitionScheme
from gridtriage.sources.tables import PartitionedTable, WholeTable
from gridtriage.streaming import queries, sql
from gridtriage.streaming.arrivals import ingest_arrivals
from gridtriage.streaming.scores import supply_scores_table
from gridtriage.streaming.sinks import catch_up
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    row_multiset,
    with_file_month,
    get_sample_dir,
    list_checkpoint_dirs,
    make_query_sql_params,
)

ONE_FILE_PER_TRIGGER = {"maxFilesPerTrigger": 1}


@pytest.fixture(scope="module")
def pieces_dir(tmp_path_factory) -> str:
    """Write each randomly ordered edge-case table as three files and return the directory."""
    data_dir = tmp_path_factory.mktemp("pieces")
    for table_name, rows in generate_edge_case_tables(seed=1).items():
        export_dir = data_dir / f"{table_name}.parquet"
        export_dir.mkdir()
        for part in range(3):
            pq.write_table(
                make_arrow_table(table_name, rows[part::3]),
                export_dir / f"{part}.parquet",
            )
    return str(data_dir)


@pytest.fixture
def stop_after_second_batch(monkeypatch):
    """Inject a failure after the second table write succeeds but before its batch is committed."""
    write_counter = count(1)

    def inject_failure(write_fn):
        def wrapper(table, df):
            result = write_fn(table, df)
            if next(write_counter) == 2:
                raise InterruptedError("staged stop")
            return result

        return wrapper

    for table_cls, method_name in [
        (WholeTable, "replace"),
        (PartitionedTable, "overwrite_partitions"),
        (PartitionedTable, "append"),
    ]:
        monkeypatch.setattr(
            table_cls, method_name, inject_failure(getattr(table_cls, method_name))
        )


@pytest.mark.parametrize("query, expected", make_query_sql_params(queries, sql))
def test_job_matches_reference_sql(spark, query, expected):
    data_dir = get_sample_dir("sf0.001")
    assert_matches_sql(query(spark, data_dir), expected, data_dir)


@pytest.mark.parametrize("query, expected", make_query_sql_params(queries, sql))
@pytest.mark.usefixtures("stop_after_second_batch")
def test_late_rows_and_replayed_batch_do_not_change_result(
    spark, database, pieces_dir, awkward_dir, monkeypatch, query, expected
):
    stream_one_file_per_trigger = partial(stream_export, options=ONE_FILE_PER_TRIGGER)
    monkeypatch.setattr(queries, "stream_export", stream_one_file_per_trigger)
    with pytest.raises(StreamingQueryException, match="staged stop"):
        query(spark, pieces_dir, database)
    assert_matches_sql(query(spark, pieces_dir, database), expected, awkward_dir)


def test_ingests_files_that_arrive_after_job_setup(spark, database, tmp_path):
    def write_landing_file(file_id: int) -> None:
        rows_by_table = {
            LANDING_LINES: [
                {"line_no": 1, "line_text": "equip"},
                {"line_no": 2, "line_text": "7"},
            ],
            LANDING_FILES: [{"folder": "counts", "file_name": "2022-09-01.csv"}],
        }
        for table_name, rows in rows_by_table.items():
            export_dir = tmp_path / f"{table_name}.parquet"
            export_dir.mkdir(exist_ok=True)
            rows = make_arrow_table(
                table_name, [{"file_id": file_id, **row} for row in rows]
            )
            pq.write_table(rows, export_dir / f"{file_id}.parquet")

    write_landing_file(2)
    checkpoints_before = list_checkpoint_dirs(spark)
    table = PartitionedTable(spark, database, "lines", PartitionScheme.DELIVERY_MONTH)
    files_stream = stream_export(spark, str(tmp_path), LANDING_FILES)
    read_lines = partial(read_export, spark, str(tmp_path), LANDING_LINES)
    job = ingest_arrivals(files_stream, read_lines, "counts", ["equip"], table)
    catch_up(job, str(tmp_path / "progress"))
    write_landing_file(1)
    catch_up(job, str(tmp_path / "progress"))
    assert row_multiset(table.read()) == row_multiset(
        [(1, 2, "7", 2022, 9), (2, 2, "7", 2022, 9)]
    )
    assert list_checkpoint_dirs(spark) == checkpoints_before


def test_late_survey_is_joined_without_rewriting_base_table(spark, database, tmp_path):
    table = supply_scores_table(spark, database, "live_supply_scores")

    def write_export(table_name: str, equip_ids: range) -> None:
        export_dir = tmp_path / f"{table_name}.parquet"
        export_dir.mkdir(exist_ok=True)
        arrow_table = make_arrow_table(
            table_name, with_file_month(2022, 9, *[{"equip": n} for n in equip_ids])
        )
        pq.write_table(arrow_table, export_dir / f"{equip_ids.start}.parquet")

    def run_job() -> tuple[int, list[str]]:
        joined_df = queries.paired_supply_scores(spark, str(tmp_path), database)
        return joined_df.count(), sorted(table.base.read().inputFiles())

    write_export(CUSTOMER_TABLE, range(1_000))
    write_export(SURVEY_TABLE, range(5))
    joined_count, base_files = run_job()
    write_export(SURVEY_TABLE, range(5, 15))
    assert joined_count == 5 and run_job() == (15, base_files)


def make_sum_table(spark, database: str) -> KeyedTable:
    return KeyedTable(
        spark, database, "sums", lambda df: df.groupBy("id").agg(F.sum("n").alias("n"))
    )


def test_keyed_table_rejects_replay_from_new_checkpoint(
    spark, database, pieces_dir, tmp_path
):
    register_stream = stream_export(
        spark, pieces_dir, REGISTER_TABLE, ONE_FILE_PER_TRIGGER
    )
    job = register_stream.writeStream.foreachBatch(
        KeyedTable(spark, database, "all", lambda df: df).upsert
    )
    catch_up(job, str(tmp_path / "first"))
    with pytest.raises(
        StreamingQueryException, match="not written with this stream's checkpoint"
    ):
        catch_up(job, str(tmp_path / "second"))


def test_small_batches_do_not_rewrite_base_table_until_compaction(spark, database):
    table = make_sum_table(spark, database)
    checkpoints_before = list_checkpoint_dirs(spark)

    def upsert(batch_id: int, row_count: int) -> list[str]:
        table.upsert(
            spark.range(row_count).withColumn("n", lit(1).cast("bigint")), batch_id
        )
        return sorted(table.base.read().inputFiles())

    upsert(0, 0)
    base_files = upsert(1, 1_000)
    assert upsert(2, 10) == upsert(3, 0) == upsert(4, 10) == upsert(4, 10) == base_files
    assert row_multiset(table.read().select("n")) == {(3,): 10, (1,): 990}
    assert upsert(5, 500) == upsert(5, 500) != base_files
    assert row_multiset(table.read().select("n")) == {(4,): 10, (2,): 490, (1,): 500}
    assert (
        table.deltas.partitions() == []
        and list_checkpoint_dirs(spark) == checkpoints_before
    )
