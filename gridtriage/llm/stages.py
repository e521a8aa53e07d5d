"""Run pipeline stages sequentially, with checkpoints so that an interrupted run can resume.

Each stage attempt writes to its own folder and then records a checkpoint. Nothing is overwritten,
and partial output from an interrupted attempt is never read because it has no checkpoint.
"""

import json
from collections.abc import Callable, Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gridtriage.session import small_frame
from gridtriage.sources.folders import create_folder_if_missing
from gridtriage.sources.tables import quoted
from gridtriage.sources.workspace import temporary_copies

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
"""Takes the session, the documents so far and the folder of the input tables."""

CHECKPOINT_SCHEMA = "stage string, source string, result string, schema string"


class StageCheckpoint(NamedTuple):
    """Record of a completed stage, with its input path (`source`) and output path (`result`)."""

    stage: str
    source: str
    result: str
    schema: str

    def read(self, spark: SparkSession) -> DataFrame:
        schema = StructType.fromJson(json.loads(self.schema))
        return (
            spark.read.schema(schema)
            .parquet(self.result)
            .select(*map(quoted, schema.names))
        )


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    folder: str,
    partition_by: Sequence[str] = (),
) -> list[StageCheckpoint]:
    """Run the named stages on the documents in `data_dir`, writing each output under `folder`.

    A stage is skipped if the folder has a checkpoint for its name and input path, so use a new
    folder when tables or settings change in place. A stage's temporary data is deleted once its
    output is written. The final output is partitioned by `partition_by`.
    """
    checkpoint_dir = f"{folder}/receipts"
    create_folder_if_missing(spark, checkpoint_dir)
    saved_checkpoints = map(
        StageCheckpoint._make,
        spark.read.schema(CHECKPOINT_SCHEMA).parquet(checkpoint_dir).collect(),
    )
    completed = {
        (checkpoint.stage, checkpoint.source): checkpoint
        for checkpoint in saved_checkpoints
    }

    input_path = f"{data_dir.rstrip('/')}/documents.parquet"
    checkpoints = []
    docs = spark.read.parquet(input_path)
    for stage_number, (name, stage) in enumerate(stages, 1):
        checkpoint = completed.get((name, input_path))
        if checkpoint is None:
            output_path = f"{folder}/{stage_number}_{name}_{uuid4().hex[:8]}"
            partition_columns = partition_by if stage_number == len(stages) else ()
            with temporary_copies(spark):
                output_df = stage(spark, docs, data_dir)
                output_df.write.partitionBy(*partition_columns).parquet(output_path)
            checkpoint = StageCheckpoint(
                name, input_path, output_path, output_df.schema.json()
            )
            small_frame(spark, [checkpoint], CHECKPOINT_SCHEMA).write.parquet(
                checkpoint_dir, mode="append"
            )
        checkpoints.append(checkpoint)
        input_path = checkpoint.result
        docs = checkpoint.read(spark)
    return checkpoints
