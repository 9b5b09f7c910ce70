"""Landed kline rows: typing, deduplication and the canonical bar table.

Landings overlap: a later page repeats the last bars of an earlier one, whose
final bar may have been landed while still forming. The bar kept for a
(symbol, interval, open_time) is the one from the latest landing (latest
``landed_at``, then largest ``page_id``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbars import SERIES_KEYS
from sparkbars.functions.columns import decimal_text, ms_to_timestamp, nan_to_null

BAR_FIELDS = ("open", "high", "low", "close", "volume")

KLINE_EXTRA_FIELDS = (
    "close_time",
    "quote_asset_volume",
    "number_of_trades",
    "taker_buy_base_volume",
    "taker_buy_quote_volume",
)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A Parquet table `name` stored as `<base_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def normalize_klines(raw: DataFrame) -> DataFrame:
    """Type every landed kline row; repeats and revisions are kept.

    Times become UTC timestamps, NaN prices become NULL and the volume-like
    decimal text is parsed to DOUBLE.
    """
    return raw.select(
        "symbol",
        "interval",
        ms_to_timestamp("open_time").alias("open_time"),
        *[nan_to_null(c).alias(c) for c in BAR_FIELDS],
        ms_to_timestamp("close_time").alias("close_time"),
        decimal_text("quote_asset_volume").alias("quote_asset_volume"),
        F.col("number_of_trades").cast("long").alias("number_of_trades"),
        decimal_text("taker_buy_base_volume").alias("taker_buy_base_volume"),
        decimal_text("taker_buy_quote_volume").alias("taker_buy_quote_volume"),
        F.col("page_id").cast("long").alias("page_id"),
        "landed_at",
    )


def latest_landing(
    raw: DataFrame,
    carry: Sequence[str],
    keys: Sequence[str] = SERIES_KEYS,
    time_col: str = "open_time",
) -> DataFrame:
    """One row per (keys, time): the copy from the latest landing.

    Ties on ``landed_at`` go to the largest ``page_id``; rows equal in both are
    copies, so the pick is deterministic. This is an aggregate, not a window, so
    repeated rows collapse in the partial (map-side) stage.
    No series is gathered in one task here; a series window that follows does that
    with the rows that are left.
    """
    value = F.struct(*[F.col(c) for c in carry])
    rank = F.struct(F.col("landed_at"), F.col("page_id"))
    picked = raw.groupBy(*keys, time_col).agg(F.max_by(value, rank).alias("_v"))
    return picked.select(*keys, time_col, *[F.col(f"_v.{c}").alias(c) for c in carry])


def bars_from_klines(
    raw: DataFrame,
    extra: Sequence[str] = (),
    keys: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """The canonical bar table: deduplicated, NaN as NULL, UTC timestamps.

    Columns: keys, open_time, open, high, low, close, volume, then `extra`
    (any of the other kline fields, typed as in :func:`normalize_klines`).
    """
    picked = latest_landing(raw, carry=[*BAR_FIELDS, *extra], keys=keys)
    cols = [*keys, ms_to_timestamp("open_time").alias("open_time")]
    cols += [nan_to_null(c).alias(c) for c in BAR_FIELDS]
    for c in extra:
        if c == "close_time":
            cols.append(ms_to_timestamp(c).alias(c))
        elif c in ("quote_asset_volume", "taker_buy_base_volume", "taker_buy_quote_volume"):
            cols.append(decimal_text(c).alias(c))
        elif c in ("number_of_trades", "page_id"):
            cols.append(F.col(c).cast("long").alias(c))
        else:
            cols.append(F.col(c))
    return picked.select(*cols)


def load_bars(spark: SparkSession, base_dir: str, extra: Sequence[str] = ()) -> DataFrame:
    """Deduplicated bars of every landed series in `base_dir`."""
    return bars_from_klines(read_table(spark, base_dir, "klines"), extra=extra)
