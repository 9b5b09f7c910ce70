"""Polls of the latest bars of live-traded pairs.

Each poll returns the newest bars at ``polled_at``; the newest is usually still
forming. A bar is closed in a poll when its open time plus the bar length is
at or before ``polled_at``. Closed copies of a bar agree, except that volume is
rarely NaN in one poll.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkbars.functions.columns import nan_to_null

BAR_MINUTES = 5


def ntz_as_utc(c: Column | str) -> Column:
    """A zone-less timestamp holding a UTC wall-clock time, as a UTC instant."""
    col = F.col(c) if isinstance(c, str) else c
    return F.make_timestamp(
        F.year(col),
        F.month(col),
        F.dayofmonth(col),
        F.hour(col),
        F.minute(col),
        F.date_part(F.lit("SECOND"), col),
        F.lit("UTC"),
    )


def closed_flag(bar_minutes: int = BAR_MINUTES) -> Column:
    """The bar of this row had closed when the poll was taken."""
    return (ntz_as_utc("ts") + F.make_dt_interval(mins=F.lit(bar_minutes))) <= F.col("polled_at")


def closed_copies(snaps: DataFrame, bar_minutes: int = BAR_MINUTES) -> DataFrame:
    """Only the closed copies of bars, with ``bar_time`` (UTC instant of ``ts``)."""
    return snaps.filter(closed_flag(bar_minutes)).withColumn("bar_time", ntz_as_utc("ts"))


def merge_copies(copies: DataFrame) -> DataFrame:
    """One row per (symbol, ts) from closed copies: prices of the first poll, the
    volume that is not NaN (NULL if none) and the first poll time."""
    return copies.groupBy("symbol", "ts").agg(
        F.min_by("open", "polled_at").alias("open"),
        F.min_by("high", "polled_at").alias("high"),
        F.min_by("low", "polled_at").alias("low"),
        F.min_by("close", "polled_at").alias("close"),
        F.max(nan_to_null("volume")).alias("volume"),
        F.min("polled_at").alias("first_polled_at"),
    )


def closed_bars(snaps: DataFrame, bar_minutes: int = BAR_MINUTES) -> DataFrame:
    """Deduplicated closed bars with ``bar_time`` as a UTC timestamp."""
    merged = merge_copies(closed_copies(snaps, bar_minutes))
    return merged.withColumn("bar_time", ntz_as_utc("ts"))
