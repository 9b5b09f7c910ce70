"""Exact deduplication with keyed streaming state.

A stream of (document, digest) rows updates one state entry per digest, kept on
disk by the RocksDB state store and never expired: how many documents carried
the digest, and the identifier and position of the one that stays. Digests seen
more than once are hits; the full bytes of all their texts are compared, and
texts that differ in spite of equal digests are grouped by their bytes instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbars.llm.tables import save, whole_text, write
from sparkbars.plans.common import work_dir
from sparkbars.sources.klines import read_table

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",  # small partitions need no space set aside
}


def sha256_digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def update_state(arrivals: DataFrame, checkpoint: str, key: str) -> DataFrame:
    """Run a stream of (key, id, position) rows into the state at `checkpoint`, and return that state.

    Returns one row per key: `key`, `last` (the largest id with its position) and
    `group_size`. A later call with the same checkpoint goes on where the last one
    stopped, and reads only files that it has not seen.
    """
    spark = arrivals.sparkSession
    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        query = (
            arrivals.groupBy(key)
            .agg(F.max(F.struct("id", "position")).alias("last"), F.count(F.lit(1)).alias("group_size"))
            .writeStream.format("noop")
            .outputMode("update")
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        state = spark.read.format("statestore").load(checkpoint)
        return save(state.select(f"key.{key}", F.col("value.max").alias("last"), F.col("value.count").alias("group_size")), "dedup-groups")
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _grouped(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Each row with its group, and the groups; `rows` has id, digest and `key`."""
    spark = rows.sparkSession
    landing = rows.withColumn("position", F.monotonically_increasing_id())
    path = write(landing, "dedup-landed")
    landed = spark.read.schema(landing.schema).parquet(path)
    arrivals = spark.readStream.schema(landing.schema).parquet(path)
    groups = update_state(arrivals, work_dir(spark, "dedup-state"), key)
    # Only texts that came more than once need a look at their group.
    hits = groups.filter("group_size > 1")
    result = landed.join(hits, key, "left").select(
        "id",
        F.coalesce("last.id", "id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce(F.col("last.position") == F.col("position"), F.lit(True)).alias("kept"),
        "digest",
    )
    return result, hits


def find_copies(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    digest: Callable[[Column], Column] = sha256_digest,
) -> DataFrame:
    """Group documents whose texts are identical byte for byte.

    Returns one row per input row: `id`, `keep_id` (the largest id of the group),
    `group_size`, `kept` (true for exactly one row of a group) and `digest`. A NULL
    text counts as empty, and all empty texts form one group. Rows that repeat an id
    are separate rows; one of them stays. Other columns are ignored. An empty input
    gives an empty result.
    """
    texts = documents.select(F.col(id_column).alias("id"), whole_text(text_column).alias("content"))
    texts = texts.withColumn("digest", digest(F.col("content")))
    result, hits = _grouped(texts.select("id", "digest"), "digest")

    # Full bytes of the hits: one row per distinct text, so a group of any size shrinks before it moves.
    suspects = texts.join(hits.select("digest"), "digest", "left_semi")
    distinct = suspects.groupBy("content").agg(F.first("digest").alias("digest"))
    collided = save(distinct.groupBy("digest").agg(F.count(F.lit(1)).alias("texts")).filter("texts > 1"), "dedup-collisions")
    if collided.isEmpty():
        return result
    apart = texts.join(collided, "digest", "left_semi")
    by_content, _ = _grouped(apart.select("id", "digest", "content"), "content")
    return result.join(collided, "digest", "left_anti").select(*by_content.columns).unionByName(by_content)


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Copy groups of all documents: which row of each group of equal texts stays."""
    copies = find_copies(read_table(spark, sf_dir, "documents"))
    return copies.select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )
