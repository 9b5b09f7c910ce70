"""Data-quality, resampling and live-position bookkeeping jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbars import SERIES_KEYS
from sparkbars.functions.columns import INTERVAL_MS, interval_ms, nan_to_null
from sparkbars.operators import quality as qa
from sparkbars.operators.resample import resample_bars
from sparkbars.plans.common import table, work_dir
from sparkbars.sources.klines import bars_from_klines

K = list(SERIES_KEYS)


def timeframe_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly bars per symbol resampled from its 1m, 5m and 15m series."""
    raw = table(spark, base_dir, "klines").filter(F.col("interval").isin("1m", "5m", "15m"))
    fine = bars_from_klines(raw)
    hourly = resample_bars(fine, INTERVAL_MS["1h"], ["symbol", "interval"])
    return hourly.withColumnRenamed("interval", "source_interval").select(
        "symbol", "source_interval", "open_time", "open", "high", "low", "close", "volume", "bar_count"
    )


def bar_gap_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every run of missing bars in each landed series."""
    return qa.gaps(table(spark, base_dir, "klines"))


END_OF_DATA = dt.datetime(2025, 6, 30, tzinfo=dt.timezone.utc)
REQUEST_BARS = 1_000  # the exchange returns no more at once


def backfill_requests(spark: SparkSession, base_dir: str, end: dt.datetime = END_OF_DATA) -> DataFrame:
    """The exchange requests that would fill every missing bar of every landed series up to `end`."""
    missing = qa.missing_slots(table(spark, base_dir, "klines"), int(end.timestamp() * 1000))
    requests = qa.cover_slots(missing, REQUEST_BARS)
    step = interval_ms("interval")
    return requests.select(
        *K, (F.col("start") * step).alias("start_ms"), (F.col("last") * step).alias("end_ms"), F.col("missing").alias("missing_bars")
    )


def duplicate_bar_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bars landed with differing values: version count, landings, first and final close."""
    v = qa.bar_versions(table(spark, base_dir, "klines"))
    return v.filter(F.col("versions") > 1).select(
        *K,
        F.timestamp_millis("open_time").alias("open_time"),
        F.col("versions").cast("long"),
        F.col("landings").cast("long"),
        "first_landed_at",
        "last_landed_at",
        nan_to_null("first_close").alias("first_close"),
        nan_to_null("final_close").alias("final_close"),
    )


def kline_quality_gate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per series: repeats, revisions, gaps and bad values; clean bars and
    quarantined bars (with a reason) are written as separate tables."""
    raw = table(spark, base_dir, "klines")
    rows = raw.groupBy(*K).agg(F.count("*").alias("rows"))
    distinct_rows = raw.distinct().groupBy(*K).agg(F.count("*").alias("_distinct"))
    versions = qa.bar_versions(raw).groupBy(*K).agg(
        F.count("*").alias("bars"), F.count_if(F.col("versions") > 1).alias("revised_bars")
    )
    missing = qa.gaps(raw).groupBy(*K).agg(F.sum("missing_bars").alias("missing_bars"))

    latest = bars_from_klines(raw, extra=("close_time", "number_of_trades", "page_id", "landed_at"))
    # Classify the stored values (NaN kept distinct from NULL only for the checks).
    checked = qa.classify_bars(latest)
    clean_path = work_dir(spark, "clean_bars")
    quarantine_path = work_dir(spark, "quarantined_bars")
    checked.filter(F.col("reason").isNull()).drop("bad_price", "bad_range", "null_volume", "reason").write.mode(
        "overwrite"
    ).parquet(clean_path)
    checked.filter(F.col("reason").isNotNull()).drop("bad_price", "bad_range", "null_volume").write.mode(
        "overwrite"
    ).parquet(quarantine_path)
    bad = checked.groupBy(*K).agg(
        F.count_if("bad_price").alias("bad_price_bars"),
        F.count_if("bad_range").alias("bad_range_bars"),
        F.count_if("null_volume").alias("null_volume_bars"),
    )
    out = (
        rows.join(distinct_rows, K)
        .join(versions, K)
        .join(missing, K, "left")
        .join(bad, K, "left")
    )
    return out.select(
        *K,
        F.col("rows").cast("long"),
        F.col("bars").cast("long"),
        (F.col("rows") - F.col("_distinct")).cast("long").alias("exact_repeats"),
        F.col("revised_bars").cast("long"),
        F.coalesce("missing_bars", F.lit(0)).cast("long").alias("missing_bars"),
        F.coalesce("bad_price_bars", F.lit(0)).cast("long").alias("bad_price_bars"),
        F.coalesce("bad_range_bars", F.lit(0)).cast("long").alias("bad_range_bars"),
        F.coalesce("null_volume_bars", F.lit(0)).cast("long").alias("null_volume_bars"),
    )


def position_state_current(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current position per symbol: the latest change by when it took effect."""
    log = table(spark, base_dir, "position_updates")
    cols = ["position_id", "active", "qty", "entry_price", "entry_time", "stop_loss", "take_profit", "updated_at"]
    rank = F.struct(F.col("updated_at"), F.col("update_id"))
    latest = log.groupBy("symbol").agg(F.max_by(F.struct(*[F.col(c) for c in cols]), rank).alias("_v"))
    return latest.select("symbol", *[F.col(f"_v.{c}").alias(c) for c in cols]).withColumns(
        {"stop_loss": nan_to_null("stop_loss"), "take_profit": nan_to_null("take_profit")}
    )
