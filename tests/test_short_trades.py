"""Returns of short trades on worked prices."""

from __future__ import annotations

import datetime as dt

import pytest

from sparkbars.plans import strategy_jobs


@pytest.mark.parametrize("exit_price, expected", [(50.0, 0.5), (200.0, -1.0), (100.0, 0.0), (0.0, None)])
def test_short_return_follows_the_price(spark, monkeypatch, exit_price, expected):
    # One short from bar 1 to bar 3, so it fills at the opens of bars 2 and 4.
    start = dt.datetime(2025, 1, 1, tzinfo=dt.UTC)
    opens, position = [100.0, 100.0, 100.0, 80.0, exit_price, 90.0], [0, -1, -1, 0, 0, 0]
    rows = [("A", "1h", start + dt.timedelta(hours=i), o, o, o, o, 1.0, p) for i, (o, p) in enumerate(zip(opens, position, strict=True))]
    bars = spark.createDataFrame(rows, "symbol string, interval string, open_time timestamp, open double, high double, low double, close double, volume double, position int")
    monkeypatch.setattr(strategy_jobs, "tradable_bars", lambda *_: bars)
    monkeypatch.setattr(strategy_jobs, "SIG_INPUT", bars.columns)
    monkeypatch.setattr(strategy_jobs.sg, "alligator_position", lambda df: df)
    trades = strategy_jobs.short_side_evaluation(spark, "", fee_rate=0.0).collect()
    assert [t.ret for t in trades] == ([] if expected is None else [expected])
