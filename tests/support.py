"""Shared test helpers."""

import inspect
import math
import os
from collections import Counter
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path
from types import ModuleType
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import raise_error, spark_partition_id, when
from pyspark.sql.types import StructType

from gridtriage.session import small_frame
from gridtriage.sources.schemas import SCHEMAS
from gridtriage.sources.schemes import PartitionScheme
from gridtriage.sources.tables import PartitionedTable

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
SPARK_TYPES = {"integer": "int", "varchar": "string", "timestamp": "timestamp_ntz"}


def get_sample_dir(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def make_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with an input table's schema; columns omitted from a row are null."""
    columns = [column.split() for column in SCHEMAS[table].split(", ")]
    return pa.Table.from_pylist(
        rows, pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in columns])
    )


def make_input_df(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), SCHEMAS[table])


def with_file_month(year: int, month: int, *rows: dict) -> list[dict]:
    return [{"file_year": year, "file_month": month, **row} for row in rows]


def evaluate_column(
    spark: SparkSession, column: Column, schema: str, rows: list
) -> list:
    """Evaluate a column expression on each row. Single-column rows may be passed as scalars."""
    rows = [row if isinstance(row, tuple) else (row,) for row in rows]
    return [
        value for (value,) in small_frame(spark, rows, schema).select(column).collect()
    ]


def with_failing_tasks(df: DataFrame) -> DataFrame:
    """Return a DataFrame with the same schema whose tasks each fail on their first row."""
    return df.filter(
        when(spark_partition_id() >= 0, raise_error("staged failure")).isNull()
    )


def write_exports(folder: Path, **tables: list[dict]) -> str:
    """Write a Parquet export of every input table; omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in SCHEMAS:
        pq.write_table(
            make_arrow_table(table, tables.get(table, [])), folder / f"{table}.parquet"
        )
    return str(folder)


def create_table_over_existing_partitions(
    spark: SparkSession, database: str, months: list[str]
) -> PartitionedTable:
    """Create a table over existing 2022 partition directories, with one row per month string."""
    table = PartitionedTable(spark, database, "adopted", PartitionScheme.MONTH)
    for index, month in enumerate(months):
        folder = Path(
            urlparse(table.folder()).path, "file_year=2022", f"file_month={month}"
        )
        folder.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.table({"k": ["old"], "v": [month]}), folder / f"{index}.parquet"
        )
    table.create(
        StructType.fromDDL("k string, v string, file_year int, file_month int")
    )
    return table


def list_checkpoint_dirs(spark: SparkSession) -> set[Path]:
    return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("gridtriage_*"))


def make_query_sql_params(queries: ModuleType, sql: ModuleType) -> list:
    """Build pytest params pairing each query with the SQL constant of the same name in uppercase."""
    return [
        pytest.param(query, getattr(sql, name.upper()), id=name)
        for name, query in inspect.getmembers(queries, inspect.isfunction)
        if hasattr(sql, name.upper())
    ]


def run_sql(sql: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run DuckDB SQL over the exports and return the schema (with Spark type names) and rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        result = connection.sql(sql)
        dtypes = [
            SPARK_TYPES.get(str(dtype).lower(), str(dtype).lower())
            for dtype in result.types
        ]
        return list(zip(result.columns, dtypes)), result.fetchall()


def row_multiset(rows) -> Counter:
    """Return the rows of a DataFrame or iterable as a multiset for order-insensitive comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that schema and rows match the SQL, allowing for summation-order error in doubles."""
    expected_dtypes, expected = run_sql(sql, data_dir)
    assert df.dtypes == expected_dtypes
    actual = row_multiset(df)
    expected = row_multiset(expected)
    unexpected = sorted((actual - expected).elements(), key=_row_sort_key)
    missing = sorted((expected - actual).elements(), key=_row_sort_key)
    assert len(unexpected) == len(
        missing
    ), f"surplus {unexpected[:3]}, missing {missing[:3]}"
    for got, wanted in zip(unexpected, missing):
        assert all(map(_is_close, got, wanted)), f"got {got}, wanted {wanted}"


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return the final adaptive query execution (AQE) plan."""
    df.collect()
    with redirect_stdout(StringIO()) as plan:
        df.explain()
    return plan.getvalue().rsplit("== Initial Plan ==", 1)[0]


def largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition of the final stage."""
    partition_sizes = Counter(df.select(spark_partition_id()).toArrow()[0].to_pylist())
    return max(partition_sizes.values()) / partition_sizes.total()


def _row_sort_key(row: tuple) -> list[str]:
    return [
        f"{value:.6g}" if isinstance(value, float) else repr(value) for value in row
    ]


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-12)
    return got == wanted
