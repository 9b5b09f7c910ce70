"""Structured Streaming jobs over polled bars and landed exchange pages.

Each job reads landed Parquet files as a stream, processes everything
available with checkpointed micro-batches, and returns the resulting table as
read back. Sinks write one folder per micro-batch id, so a batch replayed
after a restart replaces its own output instead of duplicating it.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkbars.operators.resample import exact_sum
from sparkbars.plans.common import work_dir
from sparkbars.sources import pages, store
from sparkbars.sources.klines import latest_landing
from sparkbars.sources.snapshots import closed_copies, merge_copies
from sparkbars.streaming.sources import batch_folder, read_batches, read_landed_stream, run_to_end, write_batch
from sparkbars.streaming.state import SignalState

SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("snapshot_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("timeframe", T.StringType()),
        T.StructField("polled_at", T.TimestampType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
    ]
)

PAGE_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("interval", T.StringType()),
        T.StructField("start_ms", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

CLOSED_BAR_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("first_polled_at", T.TimestampType()),
    ]
)


def _roots(spark: SparkSession, name: str, out_root: str | None) -> str:
    return out_root or work_dir(spark, name)


# ---------------------------------------------------------------- closed bars


def land_closed_bars(batch: DataFrame, root: str, batch_id: int) -> None:
    """Append the batch's closed bars (merged within the batch) to the bar log."""
    write_batch(merge_copies(closed_copies(batch)), f"{root}/bars", batch_id)


def read_closed_bars(spark: SparkSession, root: str) -> DataFrame:
    """One row per closed (symbol, ts) over everything landed so far."""
    logged = read_batches(spark, f"{root}/bars", CLOSED_BAR_SCHEMA).select(*CLOSED_BAR_SCHEMA.names)
    return logged.groupBy("symbol", "ts").agg(
        F.min_by("open", "first_polled_at").alias("open"),
        F.min_by("high", "first_polled_at").alias("high"),
        F.min_by("low", "first_polled_at").alias("low"),
        F.min_by("close", "first_polled_at").alias("close"),
        F.max("volume").alias("volume"),
        F.min("first_polled_at").alias("first_polled_at"),
    )


def stream_bars(
    spark: SparkSession,
    base_dir: str,
    pattern: str = "bar_snapshots*.parquet",
    max_files_per_trigger: int | None = None,
    out_root: str | None = None,
) -> DataFrame:
    """Take in polled 5-minute bars as they land, keeping each closed bar once.

    Forming bars are ignored. The result does not depend on arrival order,
    micro-batch split or repeated polls; volume is the copy's value that is not
    NaN, and ``first_polled_at`` the earliest poll that saw the bar closed.
    """
    root = _roots(spark, "stream_bars", out_root)
    src = read_landed_stream(spark, base_dir, pattern, SNAPSHOT_SCHEMA, max_files_per_trigger)
    run_to_end(src, lambda df, bid: land_closed_bars(df, root, bid), f"{root}/_checkpoint")
    return read_closed_bars(spark, root)


HOUR_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("hour_start", T.TimestampNTZType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("bar_count", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


def _hour_of(col: str):
    return F.date_trunc("hour", F.col(col)).cast("timestamp_ntz")


def roll_up_hours(spark: SparkSession, batch: DataFrame, root: str, batch_id: int) -> None:
    """Land the batch's closed bars, then recompute only the hours it touched."""
    land_closed_bars(batch, root, batch_id)
    touched = closed_copies(batch).select("symbol", _hour_of("ts").alias("hour_start")).distinct()
    bars = read_closed_bars(spark, root).withColumn("hour_start", _hour_of("ts"))
    hit = bars.join(touched, ["symbol", "hour_start"], "left_semi")
    hours = hit.groupBy("symbol", "hour_start").agg(
        F.min_by("open", "ts").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "ts").alias("close"),
        exact_sum("volume").alias("volume"),
        F.count("*").alias("bar_count"),
    )
    write_batch(hours.withColumn("batch_id", F.lit(batch_id).cast("long")), f"{root}/hours", batch_id)


def stream_timeframe_bars(
    spark: SparkSession,
    base_dir: str,
    pattern: str = "bar_snapshots*.parquet",
    max_files_per_trigger: int | None = None,
    out_root: str | None = None,
) -> DataFrame:
    """Roll closed 5-minute bars up into hourly bars as polls land.

    Each micro-batch recomputes the hours it touched from all closed bars
    landed so far, so late polls still count in their hour; the latest
    recomputation of an hour wins.
    """
    root = _roots(spark, "stream_hours", out_root)
    src = read_landed_stream(spark, base_dir, pattern, SNAPSHOT_SCHEMA, max_files_per_trigger)
    run_to_end(src, lambda df, bid: roll_up_hours(spark, df, root, bid), f"{root}/_checkpoint")
    hours = read_batches(spark, f"{root}/hours", HOUR_SCHEMA).select(*HOUR_SCHEMA.names)
    latest = hours.groupBy("symbol", "hour_start").agg(
        F.max_by(F.struct("open", "high", "low", "close", "volume", "bar_count"), "batch_id").alias("_v")
    )
    return latest.select(
        "symbol", "hour_start", *[F.col(f"_v.{c}").alias(c) for c in ("open", "high", "low", "close", "volume",
                                                                      "bar_count")]
    )


# ---------------------------------------------------------------- live signals

SIGNAL_OUT = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("sma_fast", T.DoubleType()),
        T.StructField("sma_slow", T.DoubleType()),
        T.StructField("signal_long", T.BooleanType()),
        T.StructField("signal_exit", T.BooleanType()),
    ]
)

EVENT_OUT = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("event", T.StringType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("qty", T.DoubleType()),
        T.StructField("stop_loss", T.DoubleType()),
        T.StructField("take_profit", T.DoubleType()),
        T.StructField("reason", T.StringType()),
    ]
)


def _walk(fast: int, slow: int, notional: float | None):
    """Walk one symbol's closed bars in time order: signals per bar, or position events with `notional`."""

    def fn(key: tuple, bars: pd.DataFrame) -> pd.DataFrame:
        st = SignalState(fast, slow, 14)
        out = []
        for bar in bars.sort_values("ts", kind="mergesort").itertuples():
            vals = st.push(bar.ts, bar.high, bar.low, bar.close)
            flags = vals["signal_long"], vals["signal_exit"]
            if notional is None:
                out.append((key[0], bar.ts, bar.close, vals["sma_fast"], vals["sma_slow"], *flags))
                continue
            event = st.trade(bar.ts, bar.close, *flags, vals["atr"], notional)
            if event is not None:
                p, reason = event[1], event[2] if event[0] != "BUY" else None
                out.append((key[0], bar.ts, event[0], bar.close, p.qty, p.stop_loss, p.take_profit, reason))
        return pd.DataFrame(out, columns=(SIGNAL_OUT if notional is None else EVENT_OUT).names)

    return fn


SYMBOL_OUT = T.StructType([T.StructField("symbol", T.StringType()), T.StructField("batch_id", T.LongType())])


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])


def _update_symbols(batch: DataFrame, root: str, batch_id: int, walk, schema: T.StructType) -> None:
    """Land the batch's closed bars, then redo the symbols they belong to.

    A bar that lands late changes what follows it, so a touched symbol's rows are
    replaced as a whole by the newest batch that touched it.
    """
    spark = batch.sparkSession
    land_closed_bars(batch, root, batch_id)
    number = F.lit(batch_id).cast("long").alias("batch_id")
    write_batch(closed_copies(batch).select("symbol", number).distinct(), f"{root}/touched", batch_id)
    touched = spark.read.schema(SYMBOL_OUT).parquet(batch_folder(f"{root}/touched", batch_id))
    bars = read_closed_bars(spark, root).join(touched, "symbol", "left_semi").select("symbol", "ts", "high", "low", "close")
    rows = bars.groupBy("symbol").applyInPandas(walk, schema)
    write_batch(rows.select("*", number), f"{root}/out", batch_id)


def _current_rows(spark, base_dir, pattern, max_files, root, walk, schema):
    src = read_landed_stream(spark, base_dir, pattern, SNAPSHOT_SCHEMA, max_files)
    run_to_end(src, lambda df, bid: _update_symbols(df, root, bid, walk, schema), f"{root}/_checkpoint")
    newest = read_batches(spark, f"{root}/touched", SYMBOL_OUT).groupBy("symbol").agg(F.max("batch_id").alias("batch_id"))
    rows = read_batches(spark, f"{root}/out", _with_batch(schema))
    return rows.join(newest, ["symbol", "batch_id"], "left_semi").select(*schema.names)


def stream_signals(
    spark: SparkSession,
    base_dir: str,
    pattern: str = "bar_snapshots*.parquet",
    max_files_per_trigger: int | None = None,
    out_root: str | None = None,
    fast: int = 20,
    slow: int = 50,
) -> DataFrame:
    """SMA crossover signals, one row for each closed bar of the polled stream.

    The averages cover the whole history, not one poll's window. The table is the
    same in whatever order and micro-batches the polls land.
    """
    root = _roots(spark, "stream_signals", out_root)
    return _current_rows(spark, base_dir, pattern, max_files_per_trigger, root, _walk(fast, slow, None), SIGNAL_OUT)


def live_signal_stream(
    spark: SparkSession,
    base_dir: str,
    pattern: str = "bar_snapshots*.parquet",
    max_files_per_trigger: int | None = None,
    out_root: str | None = None,
    equity: float = 10_000.0,
    risk_per_trade: float = 0.01,
) -> DataFrame:
    """Track one long position per symbol from SMA 20/50 signals with ATR brackets.

    Lists each BUY and SELL event once, in whatever order and micro-batches the polls
    land; no order is sent.
    """
    root = _roots(spark, "live_positions", out_root)
    walk = _walk(20, 50, equity * risk_per_trade)
    return _current_rows(spark, base_dir, pattern, max_files_per_trigger, root, walk, EVENT_OUT)


# ---------------------------------------------------------------- exchange pages

PAGE_BAR_COLUMNS = ["symbol", "interval", "open_time", "open", "high", "low", "close", "volume", "page_id",
                    "landed_at"]


def ingest_page_batch(batch: DataFrame, root: str, batch_id: int) -> None:
    """Quarantine the batch's bad pages and upsert its bars into the bar table."""
    write_batch(pages.bad_pages(batch), f"{root}/quarantine", batch_id)
    rows = pages.decode_any(batch).select(*PAGE_BAR_COLUMNS)
    picked = latest_landing(rows, carry=["open", "high", "low", "close", "volume", "page_id", "landed_at"])
    store.upsert_latest(picked, f"{root}/bars", keys=["symbol", "interval", "open_time"])


def ingest_pages_stream(
    spark: SparkSession,
    base_dir: str,
    pattern: str = "kline_pages*.parquet",
    max_files_per_trigger: int | None = None,
    out_root: str | None = None,
) -> DataFrame:
    """Stream landed pages of both formats into one bar table, quarantining bad pages.

    Each micro-batch upserts into a versioned bar table keeping, per bar, the
    row of the latest landing (then the largest page_id); the merge is
    idempotent, so pages landed twice or batches replayed after a restart
    change nothing.
    """
    root = _roots(spark, "page_ingest", out_root)
    src = read_landed_stream(spark, base_dir, pattern, PAGE_SCHEMA, max_files_per_trigger)
    run_to_end(src, lambda df, bid: ingest_page_batch(df, root, bid), f"{root}/_checkpoint")
    current = store.read_current(spark, f"{root}/bars")
    if current is None:
        return spark.createDataFrame([], "symbol STRING, interval STRING, open_time TIMESTAMP, open DOUBLE, "
                                         "high DOUBLE, low DOUBLE, close DOUBLE, volume DOUBLE, page_id BIGINT")
    return current.select(*PAGE_BAR_COLUMNS[:-1])


__all__ = [
    "ingest_pages_stream",
    "live_signal_stream",
    "stream_bars",
    "stream_signals",
    "stream_timeframe_bars",
]
