"""Landing and export jobs: page decoding, merges, upserts and file exports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkbars import SERIES_KEYS
from sparkbars.operators import indicators as ind
from sparkbars.plans.common import bars, table, work_dir
from sparkbars.plans.strategy_jobs import evaluate_sma
from sparkbars.sources import files, pages, store
from sparkbars.sources.klines import latest_landing, normalize_klines

K = list(SERIES_KEYS)
BAR_VALUES = ["open", "high", "low", "close", "volume"]


def record_bad_pages(spark: SparkSession, bad: DataFrame, folder: str) -> None:
    """Write the pages that do not decode as table ``pages`` in `folder`, and their number per reason as ``counts``."""
    bad.write.parquet(f"{folder}/pages")
    recorded = spark.read.schema(bad.schema).parquet(f"{folder}/pages")
    recorded.groupBy("source", "reason").agg(F.count(F.lit(1)).alias("pages")).write.parquet(f"{folder}/counts")


def read_klines(spark: SparkSession, base_dir: str, bad_folder: str | None = None) -> DataFrame:
    """Typed rows of the landed 12-field kline pages, one per inner array.

    Pages whose body does not decode are listed and counted in `bad_folder`
    (default: a new folder under ``spark.checkpoint.dir``).
    """
    kp = table(spark, base_dir, "kline_pages").filter(F.col("source") == "klines")
    record_bad_pages(spark, pages.bad_pages(kp, pages.KLINE_FIELDS), bad_folder or work_dir(spark, "undecodable_kline_pages"))
    return pages.decode_klines(kp).drop("landed_at")


def read_ohlcv(spark: SparkSession, base_dir: str, bad_folder: str | None = None) -> DataFrame:
    """Typed bar rows of the landed 6-field OHLCV pages, one per inner array; bad pages as in :func:`read_klines`."""
    kp = table(spark, base_dir, "kline_pages").filter(F.col("source") == "ohlcv")
    record_bad_pages(spark, pages.bad_pages(kp, pages.OHLCV_FIELDS), bad_folder or work_dir(spark, "undecodable_ohlcv_pages"))
    return pages.decode_ohlcv(kp).drop("landed_at")


def merge_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """One bar per (symbol, interval, open_time) from pages of both formats, newest landing first."""
    rows = pages.decode_any(table(spark, base_dir, "kline_pages"))
    merged = latest_landing(rows, carry=[*BAR_VALUES, "source", "page_id"])
    return merged.select(*K, "open_time", *BAR_VALUES, "source", "page_id")


BAR_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("interval", T.StringType()),
        T.StructField("open_time", T.TimestampType()),
        *[T.StructField(c, T.DoubleType()) for c in BAR_VALUES],
    ]
)


def write_bars_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the deduplicated bars as CSV, one folder per symbol, and read them back."""
    path = work_dir(spark, "bars_csv")
    out = bars(spark, base_dir).select(*K, "open_time", *BAR_VALUES)
    files.write_csv(out.sortWithinPartitions(*K, "open_time"), path, partition_by=["symbol"])
    return files.read_csv(spark, path, BAR_SCHEMA).select(*K, "open_time", *BAR_VALUES)


STATS_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("interval", T.StringType()),
        T.StructField("initial_equity", T.DoubleType()),
        T.StructField("final_equity", T.DoubleType()),
        T.StructField("total_return", T.DoubleType()),
        T.StructField("max_drawdown", T.DoubleType()),
        T.StructField("sharpe_approx", T.DoubleType()),
        T.StructField("num_trades", T.LongType()),
    ]
)


def write_stats_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write each series' SMA 10/50 statistics as JSON records and read them back."""
    path = work_dir(spark, "stats_json")
    files.write_json(evaluate_sma(spark, base_dir), path)
    return files.read_json(spark, path, STATS_SCHEMA)


EXPORT_AS_OF = dt.datetime(2025, 6, 30, tzinfo=dt.timezone.utc)


def export_bars_with_indicators(
    spark: SparkSession, base_dir: str, as_of: dt.datetime = EXPORT_AS_OF, days: int = 365
) -> DataFrame:
    """Decode landed kline pages into bars, add SMA 20/50 and EMA 20/50, export CSV per symbol.

    The trailing volume fields stay as delivered text. Returns the written
    files read back, so the result is exactly what was exported.
    """
    kp = table(spark, base_dir, "kline_pages").filter(F.col("source") == "klines")
    record_bad_pages(spark, pages.bad_pages(kp, pages.KLINE_FIELDS), work_dir(spark, "export_skipped_pages"))
    rows = pages.decode_klines_raw_text(kp)
    text_fields = ["close_time", "quote_asset_volume", "number_of_trades", "taker_buy_base_volume",
                   "taker_buy_quote_volume", "ignore"]
    picked = latest_landing(rows, carry=[*BAR_VALUES, *text_fields])
    end = F.lit(as_of).cast("timestamp")
    window = picked.filter(F.col("open_time").between(end - F.make_dt_interval(F.lit(days)), end))
    with_ind = ind.add_sma(ind.add_ema(window, [20, 50]), [20, 50])
    cols = [*K, "open_time", *BAR_VALUES, *text_fields, "sma_20", "sma_50", "ema_20", "ema_50"]
    out = with_ind.select(*cols)
    path = work_dir(spark, "bars_with_indicators_csv")
    files.write_csv(out.sortWithinPartitions(*K, "open_time"), path, partition_by=["symbol"])
    schema = T.StructType(
        [
            T.StructField("symbol", T.StringType()),
            T.StructField("interval", T.StringType()),
            T.StructField("open_time", T.TimestampType()),
            *[T.StructField(c, T.DoubleType()) for c in BAR_VALUES],
            T.StructField("close_time", T.TimestampType()),
            T.StructField("quote_asset_volume", T.StringType()),
            T.StructField("number_of_trades", T.LongType()),
            T.StructField("taker_buy_base_volume", T.StringType()),
            T.StructField("taker_buy_quote_volume", T.StringType()),
            T.StructField("ignore", T.StringType()),
            *[T.StructField(c, T.DoubleType()) for c in ("sma_20", "sma_50", "ema_20", "ema_50")],
        ]
    )
    return files.read_csv(spark, path, schema).select(*cols)


def typed_landings(raw: DataFrame) -> DataFrame:
    """Landed kline rows typed for the bar table (``ignore`` dropped)."""
    return normalize_klines(raw)


def ingest_klines_upsert(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Merge the landed kline rows into a bar table keyed by (symbol, interval, open_time).

    A newer landing replaces the stored bar; older landings and reruns leave
    the table unchanged. `root` is the table location (a fresh folder under
    the session's checkpoint folder when not given).
    """
    root = root or work_dir(spark, "bar_table")
    landed = typed_landings(table(spark, base_dir, "klines"))
    return store.upsert_latest(landed, root, keys=[*K, "open_time"])
