"""Trading from recorded winners, against a walk over each whole series."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from sparkbars.operators import brackets as br
from sparkbars.operators.indicators import add_atr
from sparkbars.plans import sweep_jobs
from sparkbars.plans.common import tradable_bars

KEYS = ["symbol", "interval"]


def test_events_follow_the_recorded_configuration(spark, data_dir, tmp_path):
    path = str(tmp_path / "winners")
    events = sweep_jobs.trade_recorded_winner(spark, data_dir, winners_table=path).toPandas()
    assert len(events) and not events.duplicated([*KEYS, "open_time"]).any()
    start = pd.Timestamp(sweep_jobs.TRADED_FROM).tz_localize(None)
    assert events.open_time.min() >= start
    winners = spark.read.parquet(path).toPandas().set_index(KEYS)
    signals = sweep_jobs.auto_strategy_signals(spark, data_dir, path)
    atr = add_atr(tradable_bars(spark, data_dir)).select(*KEYS, "open_time", "close", "atr_14")
    rows = signals.join(atr, [*KEYS, "open_time"]).toPandas()
    expected = []
    for key, g in rows[rows.open_time >= start].groupby(KEYS):
        state = br.BracketState()
        for r in g.sort_values("open_time").itertuples():
            state, event = br.step(state, r.open_time, r.close, r.signal_long and r.close > 0, r.signal_exit, r.atr_14, 100.0, 1.0, 2.0, False)
            if event:
                reason = event[2] if event[0] == "SELL" else None
                expected.append((*key, r.open_time, winners.config_id[key], event[0], r.close, event[1].qty, reason))
    got = events.astype({"reason": object}).where(events.notna(), None)
    got = sorted(got[[*KEYS, "open_time", "config_id", "event", "price", "qty", "reason"]].itertuples(index=False, name=None))
    assert len(got) == len(expected)
    for one, other in zip(got, sorted(expected), strict=True):
        assert one[:6] == other[:6] and one[7] == other[7]
        assert one[6] == pytest.approx(other[6])


def test_stretches_between_exit_signals_change_no_trade(spark):
    closes = [10.0, 11.0, 12.0, 9.0, 10.0, 13.0, 12.0, 8.0, 9.0, 10.0]  # made-up prices
    long, leave = {0, 4, 6, 8}, {2, 6, 7}  # bar 6 signals both ways
    rows = [("S", "1h", dt.datetime(2024, 1, 1, i), c, i in long, i in leave, 5.0) for i, c in enumerate(closes)]
    sig = spark.createDataFrame(rows, "symbol string, interval string, open_time timestamp, close double, signal_long boolean, signal_exit boolean, atr_14 double")
    trades = br.bracket_trades(sig, still_open=True).orderBy("entry_time").collect()
    assert [(t.entry_time.hour, t.exit_time and t.exit_time.hour, t.exit_reason) for t in trades] == [(0, 2, "signal"), (4, 6, "signal"), (8, None, None)]


def test_positions_pass_from_batch_to_batch(spark):
    # Made-up prices; many exit signals, missing closes and ATRs, and positions still open at the end of a series.
    rng = np.random.default_rng(5)
    rows = []
    for symbol, n in (("A", 90), ("B", 1), ("C", 40)):
        for i, close in enumerate(20 + np.cumsum(rng.choice([-0.4, 0.1, 0.3], n))):
            start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
            long = i == n - 1 or bool(rng.random() < 0.3)
            rows.append((symbol, "1h", start + dt.timedelta(hours=i), None if i % 13 == 5 else float(close), long, i % 4 == 3 and i < n - 1, None if i % 7 == 2 else 0.5))
    sig = spark.createDataFrame(rows, "symbol string, interval string, open_time timestamp, close double, signal_long boolean, signal_exit boolean, atr_14 double")
    expected = []
    for symbol in "ABC":
        state = br.BracketState()
        for _, _, t, *values in (r for r in rows if r[0] == symbol):
            state, event = br.step(state, t.timestamp(), *values, 100.0, 1.0, 2.0, False)
            if event and event[0] == "SELL":
                expected.append((symbol, event[1].entry_time, t.timestamp(), event[1].stop_loss, event[2]))
        if state.active:
            expected.append((symbol, state.entry_time, None, state.stop_loss, None))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        trades = br.bracket_trades(sig, still_open=True)
        got = [(r.symbol, r.entered, r.left, r.stop_loss, r.exit_reason) for r in trades.selectExpr(
            "*", "cast(entry_time as double) entered", "cast(exit_time as double) left").orderBy("symbol", "entry_time").collect()]
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == expected and None in [g[2] for g in got]
    # A group of its own for each stretch between exit signals would cost far more than the walk.
    assert "FlatMapGroups" not in trades._jdf.queryExecution().toString()
