"""Streams equal the batch computation for any micro-batch split and across a restart."""

from __future__ import annotations

import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from sparkbars.operators import brackets as br
from sparkbars.operators import indicators as ind
from sparkbars.operators import signals as sg
from sparkbars.sources.snapshots import closed_bars
from sparkbars.streaming import jobs


def split_polls(rows: pd.DataFrame, parts: int) -> list[pd.DataFrame]:
    """The polls in poll order, cut into `parts` consecutive groups."""
    polls = sorted(rows["polled_at"].unique())
    bounds = [polls[int(len(polls) * k / parts)] for k in range(parts)] + [None]
    out = []
    for k in range(parts):
        lo, hi = bounds[k], bounds[k + 1]
        out.append(rows[(rows["polled_at"] >= lo) & ((rows["polled_at"] < hi) if hi is not None else True)])
    return out


def land(part: pd.DataFrame, folder: str, k: int, prefix: str = "bar_snapshots") -> None:
    part.to_parquet(os.path.join(folder, f"{prefix}-{k:04d}.parquet"), index=False)


def land_in_files(rows: pd.DataFrame, folder: str, parts: int, late: bool = False) -> None:
    """Write the polls as `parts` files, newest polls first if `late`; one file per micro-batch."""
    split = split_polls(rows, parts)
    for k, part in enumerate(reversed(split) if late else split):
        land(part, folder, k)
        stamp = 1_700_000_000 + k  # files are read in the order of their times
        os.utime(os.path.join(folder, f"bar_snapshots-{k:04d}.parquet"), (stamp, stamp))


def test_a_table_of_many_files_is_read_whole(spark, odd_dir, snapshots):
    folder = tempfile.mkdtemp(prefix="snap-")
    os.mkdir(os.path.join(folder, "bar_snapshots.parquet"))
    for k, part in enumerate(split_polls(snapshots, 3)):
        part.to_parquet(os.path.join(folder, "bar_snapshots.parquet", f"part-{k}.parquet"), index=False)
    got = jobs.stream_bars(spark, folder).toPandas()
    exp = closed_bars(spark.read.parquet(f"{odd_dir}/bar_snapshots.parquet")).drop("bar_time").toPandas()
    compare(got, exp, ["symbol", "ts"])


@pytest.fixture(scope="module")
def snapshots(odd_dir):
    return pd.read_parquet(f"{odd_dir}/bar_snapshots.parquet")


def batch_signals(spark, odd_dir):
    bars = closed_bars(spark.read.parquet(f"{odd_dir}/bar_snapshots.parquet"))
    sig = sg.sma_cross(bars.select("symbol", F.col("ts").alias("open_time"), "open", "close"), 20, 50,
                       keys=["symbol"])
    return sig.select("symbol", F.col("open_time").alias("ts"), "close", "sma_fast", "sma_slow", "signal_long",
                      "signal_exit").toPandas()


def compare(a: pd.DataFrame, b: pd.DataFrame, keys):
    a = a.sort_values(keys).reset_index(drop=True)
    b = b.sort_values(keys).reset_index(drop=True)
    assert len(a) == len(b)
    pd.testing.assert_frame_equal(a[b.columns], b, check_dtype=False)


@pytest.mark.parametrize("parts, late", [(1, False), (3, False), (3, True)])
def test_stream_signals_equal_batch(spark, odd_dir, snapshots, parts, late):
    folder = tempfile.mkdtemp(prefix="snap-")
    land_in_files(snapshots, folder, parts, late)
    got = jobs.stream_signals(spark, folder, max_files_per_trigger=1).toPandas()
    compare(got, batch_signals(spark, odd_dir), ["symbol", "ts"])


def test_stream_signals_survive_restart(spark, odd_dir, snapshots):
    folder = tempfile.mkdtemp(prefix="snap-")
    out = tempfile.mkdtemp(prefix="out-")
    parts = split_polls(snapshots, 3)
    land(parts[0], folder, 0)
    land(parts[1], folder, 1)
    jobs.stream_signals(spark, folder, max_files_per_trigger=1, out_root=out)
    land(parts[2], folder, 2)
    got = jobs.stream_signals(spark, folder, max_files_per_trigger=1, out_root=out).toPandas()
    compare(got, batch_signals(spark, odd_dir), ["symbol", "ts"])


def test_stream_bars_and_hours_equal_batch(spark, odd_dir, snapshots):
    folder = tempfile.mkdtemp(prefix="snap-")
    land_in_files(snapshots, folder, 3)
    got = jobs.stream_bars(spark, folder, max_files_per_trigger=1).toPandas()
    exp = closed_bars(spark.read.parquet(f"{odd_dir}/bar_snapshots.parquet")).drop("bar_time").toPandas()
    compare(got, exp, ["symbol", "ts"])
    hours = jobs.stream_timeframe_bars(spark, folder, max_files_per_trigger=1).toPandas()
    assert hours["bar_count"].sum() == len(exp)


@pytest.mark.parametrize("late", [False, True])
def test_live_positions_equal_batch_brackets(spark, odd_dir, snapshots, late):
    folder = tempfile.mkdtemp(prefix="snap-")
    land_in_files(snapshots, folder, 3, late)
    events = jobs.live_signal_stream(spark, folder, max_files_per_trigger=1).toPandas()
    bars = closed_bars(spark.read.parquet(f"{odd_dir}/bar_snapshots.parquet")).select(
        "symbol", F.col("ts").alias("open_time"), "open", "high", "low", "close")
    sig = ind.add_atr(sg.sma_cross(bars, 20, 50, keys=["symbol"]), 14, keys=["symbol"])
    trades = br.bracket_trades(sig, notional=100.0, keys=["symbol"]).toPandas()
    buys = events[events["event"] == "BUY"].sort_values(["symbol", "ts"])
    sells = events[events["event"] == "SELL"].sort_values(["symbol", "ts"])
    assert len(sells) == len(trades)
    assert list(sells["reason"]) == list(trades.sort_values(["symbol", "exit_time"])["exit_reason"])
    assert len(buys) >= len(sells)
