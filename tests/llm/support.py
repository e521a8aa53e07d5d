"""Small test corpora and helpers. All texts, addresses and insults here are synthetic."""

from pathlib import Path
from random import Random

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, length, lit

from gridtriage.session import small_frame
from tests.support import row_multiset, get_sample_dir

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"
PAGE_SCHEMA = "page_id bigint, url string, html string"

# Output and intermediate column names used by the operators.
CONFLICTING_COLUMN_NAMES = (
    "row key lot size count score shard slot stretch fingerprint document document_key stays "
    "signature leaf copies copy identity seeds tokens taken target host path rule verdict forms "
    "payload digest original label held_out kept _lot _slices"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words. Different seeds share almost no phrases."""
    rng = Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "ren",
        "tu",
        "sé",
        "no",
        "vi",
        "pa",
        "dor",
        "ü",
        "shi",
    ]
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    sentences = [
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, num_words, 9)
    ]
    return " ".join(sentences)


# Covers nulls in every column, empty, blank and very long texts, duplicate rows and a duplicate ID.
EDGE_CASE_DOCUMENTS = [
    (1, generate_text(1, 60), "web"),
    (2, generate_text(1, 60), "books"),
    (3, None, "web"),
    (4, "", None),
    (5, " \t\n", "web"),
    (6, generate_text(6, 60_000), "books"),
    (7, generate_text(7, 40), None),
    (7, generate_text(7, 40), None),
    (8, generate_text(8, 30), "web"),
    (8, generate_text(9, 30), "web"),
    (None, generate_text(10, 30), "news"),
    (None, generate_text(1, 60), "news"),
    (-11, "Ünï 你好 🙂\x00 İ ǅ", ""),
    (2**63 - 1, "one", "web"),
]


def documents(spark: SparkSession, rows: list[tuple], partitions: int = 3) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) or (doc_id, text, source) tuples."""
    rows_with_source = [(*row, "web")[:3] for row in rows]
    return small_frame(spark, rows_with_source, DOCUMENT_SCHEMA).repartition(partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(f"my {name}") for name in CONFLICTING_COLUMN_NAMES}
    )


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    return with_conflicting_columns(documents(spark, EDGE_CASE_DOCUMENTS))


def write_tables(output_dir: Path, **tables: DataFrame) -> str:
    for name, df in tables.items():
        df.write.parquet(str(output_dir / f"{name}.parquet"))
    return str(output_dir)


def write_sample_with_near_duplicates(spark: SparkSession, output_dir: Path) -> str:
    """Write the sample tables, adding a near-duplicate (one extra word) of each long document."""
    docs, labels, benchmark = (
        spark.read.parquet(f"{get_sample_dir('sf0.01')}/{table}.parquet")
        for table in ("documents", "labels", "benchmark")
    )
    overrides = {
        "doc_id": col("doc_id") + 10_000,
        "text": concat("text", lit(" more.")),
    }
    near_duplicates = docs.filter(length("text") > 5_000).withColumns(overrides)
    return write_tables(
        output_dir,
        documents=docs.union(near_duplicates),
        labels=labels,
        benchmark=benchmark,
    )


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str, table: str) -> None:
    path = Path(data_dir, f"{table}.parquet")
    with duckdb.connect() as connection:
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {table} AS FROM '{files}'")
        expected = connection.sql(sql)
        assert result.columns == expected.columns
        assert row_multiset(result) == row_multiset(expected.fetchall())


def components(nodes, has_edge) -> dict:
    """Map each node to its connected component using brute-force pairwise comparison."""
    by_node = {}
    for node in nodes:
        component = {node}.union(
            *(by_node[other] for other in by_node if has_edge(node, other))
        )
        by_node.update(dict.fromkeys(component, frozenset(component)))
    return by_node
