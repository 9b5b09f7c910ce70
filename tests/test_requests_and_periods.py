"""Requests with periods of their own, and strategies picked period by period."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from sparkbars.operators import signals as sg
from sparkbars.operators.sweep import Config
from sparkbars.plans import request_jobs, sweep_jobs


def daily_bars(spark, closes, start="2025-01-12"):
    """Daily bars made up for the test."""
    times = pd.date_range(start, periods=len(closes), freq="D")
    frame = pd.DataFrame({"symbol": "AAAAUSDX", "interval": "1d", "open_time": times, "open": closes,
                          "high": [c * 1.1 for c in closes], "low": [c * 0.9 for c in closes], "close": closes})
    return spark.createDataFrame(frame)


def test_every_request_gets_the_flags_of_its_own_periods(spark):
    closes = [10.0 + (i * i) % 7 + i % 11 if i % 60 < 40 else 12.5 for i in range(200)]
    bars = daily_bars(spark, closes)
    asked = [("sma", 1, 2), ("sma", 3, 20), ("sma", 5, 500), ("ema", 1, 2), ("ema", 4, 30), ("alligator", None, None)]
    rows = [(f"{s}-{f}-{n}", s, f, n, 1e4, 0.001) for s, f, n in asked]
    wanted = spark.createDataFrame(rows, "param string, strategy string, fast int, slow int, _e0 double, _fee double")
    found = request_jobs.request_signals(bars.crossJoin(wanted)).toPandas()
    columns = ["open_time", "next_open", "signal_long", "signal_exit", "tradable_extra"]
    for param, strategy, fast, slow, *_ in rows:
        alone = sg.strategy_signals(bars, strategy, fast, slow).select(columns).orderBy("open_time").toPandas()
        part = found[found.param == param].sort_values("open_time", ignore_index=True)
        pd.testing.assert_frame_equal(part[columns], alone, obj=param)


def test_equal_parameters_share_a_key_and_others_do_not(spark):
    row = "symbol, interval, timestamp '2025-01-01 00:00:00.000001' start, timestamp '2025-02-01' end, strategy, fast, 50 slow, 1e4 e0, 0.1 fee"
    values = "values ('A', '1h', 'sma', 5), ('A', '1h', 'sma', 5), ('A', '1h', 'sma', null), ('A\",\"1h', '', 'sma', 5)"
    keys = spark.sql(f"select {row} from {values} as t(symbol, interval, strategy, fast)").select(request_jobs.param_key().alias("k"))
    assert keys.distinct().count() == 3
    assert keys.agg(F.max(F.length("k"))).first()[0] <= 32  # every bar of a request carries it


def test_indicators_run_on_across_periods(spark):
    closes = [10.0] * 62 + [20.0] * 5 + [5.0] * 23
    found = sweep_jobs.walk_forward(daily_bars(spark, closes), [Config(7, "sma", 2, 40)]).orderBy("period_start")
    rows = found.select(F.date_format("period_start", "yyyy-MM-dd").alias("day"), "period_trades", "period_return").collect()
    assert [(r["day"], r["period_trades"]) for r in rows] == [("2025-02-11", 0), ("2025-03-13", 1)]
    # Bought at 20, sold at 5, both with a fee of 0.1%.
    assert rows[1]["period_return"] == pytest.approx(5 * 0.999 / (20 * 1.001) - 1, abs=1e-9)
