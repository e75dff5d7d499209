"""Helpers for incremental file streams: each run processes the files added since the previous run, then stops."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from siftwork.sizing import create_small_df
from siftwork.sources.workspace import Workspace


def read_file_stream(
    spark: SparkSession, input_dir: str, schema: str, files_per_batch: int
) -> DataFrame:
    """Stream the Parquet files under `input_dir`, including subdirectories, with the given schema."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True
    )
    return reader.schema(schema).parquet(input_dir)


def catch_up(writer: DataStreamWriter, workspace: Workspace) -> None:
    """Process all available input not yet recorded in the workspace's `progress` checkpoint, then return."""
    query = (
        writer.option("checkpointLocation", workspace.path("progress"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def append_batch_idempotently(
    workspace: Workspace, name: str, batch_id: int, build_fn: Callable[[], DataFrame]
) -> None:
    """Append a micro-batch to a table unless an earlier attempt already committed it."""
    batch_name = f"{name}/batch-{batch_id}"
    if not workspace.finished(batch_name):
        workspace.save(batch_name, build_fn())


def read_committed_batches(workspace: Workspace, name: str, schema: str) -> DataFrame:
    """Read all rows committed by `append_batch_idempotently`, ignoring partial output from failed attempts."""
    batch_paths = workspace.finished(f"{name}/batch-*")
    if not batch_paths:
        return create_small_df(workspace.spark, [], schema)
    return workspace.spark.read.schema(schema).parquet(*batch_paths)
