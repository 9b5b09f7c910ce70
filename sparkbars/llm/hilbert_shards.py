"""Sharding along a Hilbert curve.

Several metadata dimensions are quantised to a grid, the grid cells are numbered
along a Hilbert curve, and the documents, sorted by that number, are cut into runs
of equal row counts. Neighbouring cells lie close on the curve, so each shard covers
a compact box of every dimension and readers skip most files by their statistics.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbars.llm.tables import save, whole_text
from sparkbars.plans.common import work_dir
from sparkbars.sources.klines import read_table

BITS = 7  # grid cells per dimension: 2 ** BITS
ROW_OVERHEAD = 16  # bytes counted for a row besides its text


def curve_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of each row of grid coordinates.

    Walks from the coarsest bit down, undoing the reflection and axis exchange that
    each quadrant applies to the curve inside it, then turns the Gray code into a number.
    """
    x = np.array(cells, dtype=np.int64).T.copy()
    dims = len(x)
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for i in range(dims):
            high = (x[i] >> level) & 1 == 1
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(high, x[0] ^ low, x[0] ^ swap)
            x[i] ^= swap
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        flip ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    x ^= flip
    index = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(dims):
            index = (index << 1) | ((x[i] >> level) & 1)
    return index


def category_cells(rows: DataFrame, column: str, bits: int = BITS) -> Column:
    """Grid coordinate of a category in the order of its values, so that a file's least and greatest value say much.

    The distinct values are ranged into at most ``2 ** bits`` groups, whose least values part
    the cells; those are spread over the whole grid. NULL shares the first cell.
    """
    value = F.col(column).cast("string")
    ranged = rows.select(value.alias("value")).filter("value IS NOT NULL").distinct().repartitionByRange(1 << bits, "value")
    least = ranged.groupBy(F.spark_partition_id()).agg(F.min("value").alias("value")).collect()  # one value per group
    bounds = sorted((r.value for r in least), key=lambda v: v.encode())[1:]
    passed = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b <= value)) if bounds else F.lit(0)
    return F.when(value.isNull(), 0).otherwise(F.floor(passed * (1 << bits) / (len(bounds) + 1))).cast("int")


def size_cell(size: Column, bits: int = BITS) -> Column:
    """Grid coordinate of a size on a logarithmic scale, from 64 bytes to 64 KB; others share the outer cells."""
    cells = 1 << bits
    place = F.floor(F.log2(F.greatest(size, F.lit(64)) / 64) * (cells / 10))
    return F.least(F.lit(cells - 1), place).cast("int")


def assign_shards(
    rows: DataFrame, cells: Sequence[Column], order: Sequence[str | Column], shards: int, bits: int = BITS
) -> DataFrame:
    """Add `curve`, `shard` and `slot` to `rows`: runs along the curve whose counts differ by at most one.

    `order` breaks ties within a cell and should end in a unique column; rows equal in
    all of it come in any order. `slot` counts from 0 within a shard. Shards stay empty
    where there are fewer rows than shards. Columns of `rows` with one of the three names
    are replaced; all others go along, whatever their names.
    """

    @F.pandas_udf("long")
    def along_curve(*columns: pd.Series) -> pd.Series:
        return pd.Series(curve_index(np.column_stack(columns), bits))

    # The whole row travels in one struct, so that its names cannot clash with those used here.
    ties = [(F.col(c) if isinstance(c, str) else c).alias(f"tie{i}") for i, c in enumerate(order)]
    names = [f"tie{i}" for i in range(len(ties))]
    ranked = rows.select(F.struct(*[rows[f"`{c}`"] for c in rows.columns]).alias("row"), along_curve(*cells).alias("curve"), *ties)
    # A global sort spreads one crowded cell over many tasks, since the order columns split it.
    ranked = ranked.repartitionByRange("curve", *names).sortWithinPartitions("curve", *names)
    place = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    ranked = save(ranked.select("row", "curve", F.spark_partition_id().alias("task"), place.alias("place")), "curve-order")
    counts = {r["task"]: r["count"] for r in ranked.groupBy("task").count().collect()}  # one number per task
    starts, total = [], 0
    for task in sorted(counts):
        starts.append((task, total))
        total += counts[task]
    offsets = rows.sparkSession.createDataFrame(starts, "task int, start long")
    shard = F.expr(f"(start + place) * {shards} div {max(total, 1)}")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")  # rank of the shard's first row
    placed = ranked.join(F.broadcast(offsets), "task").withColumn("shard", shard.cast("int"))
    kept = [F.col("row").getField(c).alias(c) for c in rows.columns if c.lower() not in ("curve", "shard", "slot")]
    return placed.select(*kept, "curve", "shard", (F.col("start") + F.col("place") - first).alias("slot"))


def write_shards(placed: DataFrame, path: str) -> DataFrame:
    """Write rows placed by :func:`assign_shards` with all their columns, one folder per shard, and read them back.

    Each file is sorted along the curve. The rows are already dealt out in runs along it, so
    they are not moved again, and a task writes to few shards.
    """
    placed.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
    return placed.sparkSession.read.schema(placed.schema).parquet(path)


def shard_documents(documents: DataFrame, path: str, shards: int = 40) -> DataFrame:
    """Write whole documents in `shards` shards along a curve over source, language and size.

    `documents` has doc_id, text, lang and source; other columns go along. Returns the rows
    as read from the files in `path`, with `size` (bytes of the text, 0 for NULL, plus 16),
    `curve`, `shard` and `slot`; columns of these names are replaced. Filters on source,
    language or size skip files by their statistics. Repeated rows are placed one by one;
    an empty table gives no rows.
    """
    size = (F.octet_length(whole_text()) + ROW_OVERHEAD).cast("long")
    sized = documents.select(*[documents[f"`{c}`"] for c in documents.columns if c.lower() != "size"], size.alias("size"))
    cells = [category_cells(documents, "source"), category_cells(documents, "lang"), size_cell(F.col("size"))]
    return write_shards(assign_shards(sized, cells, [F.crc32(whole_text().cast("binary")), "doc_id"], shards), path)


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents in 40 shards; returns the place, size and checksum of each as its file holds it."""
    text = whole_text()
    return shard_documents(read_table(spark, sf_dir, "documents"), work_dir(spark, "shards")).select(
        "doc_id",
        "size",
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve",
    )
