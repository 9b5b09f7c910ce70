"""Streaming file sources and exactly-once batch sinks."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_landed_stream(
    spark: SparkSession,
    folder: str,
    pattern: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A table landing in `folder` as a stream: single files named like `pattern`, or a folder
    of that name with any number of part files."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/{pattern}")


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch={batch_id:09d}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch to its own folder; a replay of the batch overwrites it,
    so a restart never duplicates nor loses rows."""
    df.write.mode("overwrite").parquet(batch_folder(root, batch_id))


def run_to_end(
    stream: DataFrame,
    handle_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
) -> None:
    """Process everything available now, batch by batch, and stop.

    Progress is recorded in `checkpoint`; rerunning with the same checkpoint
    resumes after the last committed batch.
    """
    query = (
        stream.writeStream.foreachBatch(handle_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All batch folders written under `root` (empty with `schema` if none)."""
    try:
        return spark.read.schema(schema).parquet(root)
    except Exception as err:  # a stream that received no rows wrote no folder
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise
