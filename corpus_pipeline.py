"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory with documents.parquet,
labels.parquet and benchmark.parquet. Its output is checkpointed as Parquet and read back as the
next stage's `docs`. All stages preserve their input columns regardless of name, treat null text as
empty, and return an empty DataFrame for empty input.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gridtriage.llm import queries
from gridtriage.llm.decontamination import decontaminate
from gridtriage.llm.mixing import assign_round_robin_weights, mix_documents
from gridtriage.llm.quality import keep_good
from gridtriage.llm.sharding import assign_shards
from gridtriage.llm.simhash import drop_near_duplicates
from gridtriage.llm.stages import StageCheckpoint, run_stages
from gridtriage.session import session_builder
from gridtriage.sources.workspace import new_scratch_path


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality model trained on the labelled documents in `sf_dir`.

    Each row is classified on its text only. If there are no labels, all rows are kept.
    """
    return keep_good(docs, queries.train_quality_model(spark, sf_dir))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the smallest id (nulls last) in each SimHash cluster.

    Exact duplicate rows are removed too, and all texts with no words count as duplicates.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains at least half of a benchmark item, in any order.

    Each row is checked on its text only. If the benchmark is empty, all rows are kept.
    """
    return decontaminate(docs, queries.read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each row zero, one or two times so that the sources meet their target weights.

    A null source is treated as a separate source. Texts with no words add nothing and are dropped.
    """
    weights = assign_round_robin_weights(docs, queries.SOURCE_WEIGHTS)
    return mix_documents(docs, weights, queries.MIX_SHARE, queries.MAX_EPOCHS)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a shard and slot, overwriting any existing columns with those names.

    Rows with the same id, including a null id, go to the same shard.
    """
    return assign_shards(docs, queries.SHARD_COUNT)


STAGES = [
    ("quality", filter_by_quality),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def build_corpus(
    spark: SparkSession, sf_dir: str, folder: str
) -> list[StageCheckpoint]:
    """Checkpoint each stage's output in `folder`, writing the last as shard=<n>/*.parquet.

    Stages completed by a previous run in the same folder are skipped.
    """
    return run_stages(spark, STAGES, sf_dir, folder, partition_by=["shard"])


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the sharded corpus."""
    return build_corpus(spark, sf_dir, new_scratch_path(spark, "corpus"))[-1].read(
        spark
    )


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder of <table>.parquet")
    parser.add_argument(
        "folder", help="folder for the results; name it again to resume a run"
    )
    args = parser.parse_args(argv)
    spark = session_builder().getOrCreate()
    for checkpoint in build_corpus(spark, args.data_dir, args.folder):
        print(
            f"{checkpoint.stage}\t{checkpoint.read(spark).count()}\t{checkpoint.result}"
        )


if __name__ == "__main__":
    main()
