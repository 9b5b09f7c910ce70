"""Long series cut into blocks, so that one series is worked on by many tasks.

Windows of a fixed length need only the rows just before them. A series is cut
at day boundaries into blocks of about the same number of rows, and each block
also gets the last rows of the block before it and the first day of the next.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkbars import SERIES_KEYS, TIME_COL
from sparkbars.functions.columns import running, series_window, utc_date

BLOCK_ROWS = 20_000


def day_positions(
    df: DataFrame, keys: Sequence[str] = SERIES_KEYS, order: str = TIME_COL, counted: Column | None = None
) -> DataFrame:
    """Per series and UTC day (``_day``): positions of its first row and of the row after its last.

    Only rows for which `counted` holds take up a position (default: all).
    """
    rows = F.count(F.lit(1)) if counted is None else F.count_if(counted)
    days = df.groupBy(*keys, utc_date(order).alias("_day")).agg(rows.alias("_rows"))
    end = F.sum("_rows").over(running(series_window(keys, "_day")))
    return days.withColumn("_end", end).withColumn("_start", F.col("_end") - F.col("_rows")).drop("_rows")


def with_day(df: DataFrame, days: DataFrame, keys: Sequence[str] = SERIES_KEYS, order: str = TIME_COL) -> DataFrame:
    """Each row with the columns of its series' day; rows with NULL keys or times are kept."""
    on = [*keys, "_day"]
    right = days.withColumnsRenamed({c: f"_of_{c}" for c in on})
    same: Column = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in on])
    return df.withColumn("_day", utc_date(order)).join(right, same).drop(*[f"_of_{c}" for c in on])


def in_blocks(
    df: DataFrame,
    compute: Callable[[DataFrame, list[str]], DataFrame],
    before: int | Column,
    keys: Sequence[str] = SERIES_KEYS,
    order: str = TIME_COL,
    rows: int = BLOCK_ROWS,
    counted: Column | None = None,
) -> DataFrame:
    """Apply `compute` to blocks of about `rows` rows; the result is that of whole series.

    `compute` takes the rows and the keys of a block. It may look at `before`
    earlier rows and at the next one, and must keep one row per input row with
    all its columns. `before` may depend on the keys. With `counted`, only rows for
    which it holds make up the `before` rows, however many others lie between them.
    """
    block = F.floor(F.col("_start") / rows)
    days = day_positions(df, keys, order, counted).withColumn("_own", block)
    # A day also serves the blocks that start within `before` rows of its end, and the block before its own.
    last = F.greatest(F.col("_own"), F.floor((F.col("_end") + before) / rows))
    previous = F.coalesce(F.lag("_own").over(series_window(keys, "_day")), F.col("_own"))
    days = days.withColumn("_blocks", F.array_union(F.sequence("_own", last), F.array(previous)))
    placed = with_day(df, days.select(*keys, "_day", "_own", "_blocks"), keys, order)
    placed = placed.withColumn("_block", F.explode("_blocks")).drop("_blocks", "_day")
    done = compute(placed, [*keys, "_block"])
    return done.filter(F.col("_own") == F.col("_block")).drop("_own", "_block")


def row_numbers(df: DataFrame, keys: Sequence[str] = SERIES_KEYS, order: str = TIME_COL) -> tuple[DataFrame, Column]:
    """Rows with their day, and a column with their position in the series, counted from 0."""
    placed = with_day(df, day_positions(df, keys, order), keys, order)
    within = F.row_number().over(Window.partitionBy(*keys, "_day").orderBy(order))
    return placed, (F.col("_start") + within - 1).cast("long")
