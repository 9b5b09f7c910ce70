"""Resampling finer bars into coarser ones.

Bars are grouped by series and by the coarser bar they fall in (buckets aligned
to 00:00 UTC). This is a plain aggregate with partial (map-side) aggregation,
so a hot series is reduced before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkbars import TIME_COL

VOLUME_DECIMAL = "decimal(28,8)"  # twenty digits before the point; sums of them have ten more


def exact_sum(col: str):
    """Sum of values with at most eight decimals, added exactly and rounded once to DOUBLE."""
    return F.sum(F.col(col).cast(VOLUME_DECIMAL)).cast("double")


def bucket_start(order: str, length_ms: int):
    """Start of the `length_ms` bucket holding the timestamp column `order`."""
    ms = F.unix_millis(F.col(order))
    return F.timestamp_millis(ms - F.pmod(ms, F.lit(int(length_ms))))


def resample_bars(
    bars: DataFrame,
    length_ms: int,
    keys: Sequence[str],
    order: str = TIME_COL,
    out_time: str = TIME_COL,
) -> DataFrame:
    """OHLCV bars of `length_ms` from finer bars, one row per bucket with bars.

    open is the earliest bar's open and close the latest bar's close; high,
    low and volume are the max, min and sum of the values present (NULL if
    none); volumes are summed exactly, so the result does not depend on the
    order rows arrive in. ``bar_count`` counts the finer bars.
    """
    staged = bars.withColumn("_bucket", bucket_start(order, length_ms))
    agg = staged.groupBy(*keys, "_bucket").agg(
        F.min_by("open", order).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", order).alias("close"),
        exact_sum("volume").alias("volume"),
        F.count("*").alias("bar_count"),
    )
    return agg.withColumnRenamed("_bucket", out_time).select(
        *keys, out_time, "open", "high", "low", "close", "volume", "bar_count"
    )
