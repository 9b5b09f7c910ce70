"""Accounts of many configurations at once equal the window functions' ledger, row by row."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sparkbars.operators import backtest as bt
from sparkbars.operators import sweep as sw

K = ["symbol", "interval"]
EACH = [*K, "config_id"]
CONFIGS = [
    sw.Config(1, "ema", 2, 5), sw.Config(2, "alligator", None, None), sw.Config(3, "sma", 2, 5),
    sw.Config(4, "sma", 3, 40), sw.Config(5, "ema", 1, 9), sw.Config(6, "sma", 1, 2),
]


@pytest.fixture(scope="module")
def bars(spark):
    # Made-up prices on a coarse grid, so that averages often tie, with flat stretches, missing opens and a series of one bar.
    rng = np.random.default_rng(3)
    rows = []
    for symbol, n in (("A", 230), ("B", 61), ("C", 1), ("D", 2)):
        close = 20 + np.cumsum(rng.choice([-0.1, 0.0, 0.1, 0.3, -0.3], n)).round(1)
        close[30:60] = close[30:31]
        for i, c in enumerate(close):
            opened = None if i % 17 == 5 else 0.0 if i % 29 == 7 else float(c)
            rows.append((symbol, "1h", dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=i), opened, float(c) + 0.2, float(c) - 0.1, float(c)))
    return spark.createDataFrame(rows, "symbol string, interval string, open_time timestamp, open double, high double, low double, close double").cache()


@pytest.fixture
def small_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def same(got, expected, keys):
    got, expected = (df.toPandas().sort_values(keys).reset_index(drop=True) for df in (got, expected))
    assert len(expected)
    pd.testing.assert_frame_equal(got[expected.columns], expected, check_dtype=False, rtol=1e-9, atol=1e-11)


def test_accounts_equal_the_ledger(spark, bars, small_batches):
    ledger = sw.sweep_ledger(bars, CONFIGS).cache()
    same(sw.sweep_curves(bars, CONFIGS), bt.equity_curve(ledger, EACH), [*EACH, "open_time"])
    same(sw.sweep_trades(bars, CONFIGS), bt.trade_ledger(ledger, EACH), [*EACH, "exit_time"])
    same(sw.sweep_stats(bars, CONFIGS), bt.performance_summary(ledger, keys=EACH), EACH)


def test_accounts_start_anew_in_each_period(spark, bars, small_batches):
    day = F.floor(F.unix_millis("open_time") / 86_400_000).cast("long")
    ledger = bt.simulate_long_only(sw.sweep_signals(bars, CONFIGS).withColumn("period_id", day), keys=[*K, "period_id", "config_id"])
    keys = [*K, "period_id", "config_id"]
    same(sw.sweep_stats(bars, CONFIGS, period=day), bt.performance_summary(ledger, keys=keys), keys)


def test_bars_are_not_multiplied_before_a_shuffle(spark, bars):
    for swept in (sw.sweep_stats(bars, CONFIGS), sw.sweep_curves(bars, CONFIGS), sw.sweep_trades(bars, CONFIGS)):
        assert "explode" not in swept._jdf.queryExecution().toString()


def test_more_configurations_add_no_windows(spark, bars):
    many = [sw.Config(i, strategy, i, 2 * i) for i, strategy in enumerate(["sma", "ema"] * 20, start=1)]
    windows = [sw.sweep_stats(bars, some)._jdf.queryExecution().optimizedPlan().toString().count("lag(") for some in (many[:2], many)]
    assert windows[0] == windows[1]


def test_sums_beyond_64_bits_keep_their_order(spark, small_batches):
    # Made-up prices whose totals need more than 64 bits, below zero too; averages tie on the flat stretch.
    closes = [9e5, 9e5, 9e5 + 1e-6, 9e5, -9e5, -9e5, -9e5, 9e5, 9e5, 9e5, 9e5 - 1e-6, 9e5] * 3
    times = [dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=i) for i in range(len(closes))]
    rows = [("A", "1h", t, 1.0, c, c, c) for t, c in zip(times, closes)]
    bars = spark.createDataFrame(rows, "symbol string, interval string, open_time timestamp, open double, high double, low double, close double")
    check_chosen(spark, bars, [sw.Config(1, "sma", 1, 2), sw.Config(2, "sma", 2, 3), sw.Config(3, "sma", 3, 7)])


def check_chosen(spark, bars, configs):
    columns = [*EACH, "open_time", "close", "next_open", "signal_long", "signal_exit", "tradable_extra"]
    every = sw.sweep_signals(bars, configs).select(columns).cache()
    for c in configs:
        chosen = bars.select(*K).distinct().withColumn("config_id", F.lit(c.config_id))
        same(sw.chosen_signals(bars, configs, chosen).select(columns), every.filter(F.col("config_id") == c.config_id), [*K, "open_time"])


def test_chosen_signals_equal_those_of_the_sweep(spark, bars, small_batches):
    check_chosen(spark, bars, CONFIGS)


def test_choosing_works_out_no_list_of_averages(spark, bars):
    chosen = bars.select(*K).distinct().withColumn("config_id", F.lit(3))
    assert "_sum40" not in sw.chosen_signals(bars, CONFIGS, chosen)._jdf.queryExecution().toString()
