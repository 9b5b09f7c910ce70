"""A bar table kept as committed Parquet versions, with an idempotent upsert.

Each commit writes a complete new version folder ``v=<n>`` under the table
root; Spark's commit protocol writes ``_SUCCESS`` last, so a stop in the middle
leaves an uncommitted folder that readers ignore and the next commit replaces.
An upsert merges the current version with new landings by keeping, per key,
the row of the latest landing, so rerunning it, or feeding older landings,
leaves the table unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION_PREFIX = "v="


def _fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path, jvm


def committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Version numbers under `root` whose write completed."""
    fs, path, jvm = _fs(spark, root)
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append(int(name[len(VERSION_PREFIX):]))
    return sorted(out)


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    """The latest committed version of the table, or None for a new table."""
    versions = committed_versions(spark, root)
    if not versions:
        return None
    return spark.read.parquet(f"{root.rstrip('/')}/{VERSION_PREFIX}{versions[-1]:06d}")


def commit(df: DataFrame, root: str, partition_by: Sequence[str] = ()) -> str:
    """Write `df` as the next version of the table at `root`; returns its folder."""
    spark = df.sparkSession
    versions = committed_versions(spark, root)
    nxt = (versions[-1] + 1) if versions else 1
    target = f"{root.rstrip('/')}/{VERSION_PREFIX}{nxt:06d}"
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target


def upsert_latest(
    new_rows: DataFrame,
    root: str,
    keys: Sequence[str],
    rank: Sequence[str] = ("landed_at", "page_id"),
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Merge `new_rows` into the table at `root`, keeping per key the row with
    the largest `rank`, commit the result and return it as read back."""
    spark = new_rows.sparkSession
    current = read_current(spark, root)
    merged = new_rows if current is None else current.unionByName(new_rows.select(*current.columns))
    value_cols = [c for c in merged.columns if c not in keys]
    picked = merged.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in value_cols]), F.struct(*[F.col(c) for c in rank])).alias("_v")
    )
    out = picked.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in value_cols]).select(*merged.columns)
    target = commit(out, root, partition_by)
    return spark.read.parquet(target)
