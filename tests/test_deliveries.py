"""Tables that jobs write beside their result, read back."""

from __future__ import annotations

import pandas as pd
import pytest

import models
from sparkbars.plans import io_jobs, strategy_jobs, sweep_jobs


@pytest.mark.parametrize("strategy, job", [("ema", strategy_jobs.evaluate_ema), ("alligator", strategy_jobs.evaluate_alligator)])
def test_curve_and_trades_match_sequential_model(spark, odd_dir, tmp_path, strategy, job):
    stats = job(spark, odd_dir, str(tmp_path / "report")).toPandas()
    bars = models.dedup_bars(pd.read_parquet(f"{odd_dir}/klines.parquet"))
    _, curves, trades, _ = models.evaluate(bars, strategy)
    curve = spark.read.parquet(str(tmp_path / "report/curve")).toPandas()
    both = curves.merge(curve, on=["symbol", "interval", "open_time"], how="outer", indicator=True)
    assert (both["_merge"] == "both").all()
    assert (both["equity_x"] - both["equity_y"]).abs().max() < 1e-5
    closed = spark.read.parquet(str(tmp_path / "report/trades")).toPandas()
    assert len(closed) == len(trades) == stats["num_trades"].sum()
    both = trades.merge(closed, on=["symbol", "interval", "entry_time"], how="outer", indicator=True)
    assert (both["_merge"] == "both").all()
    assert (both["pnl_x"] - both["pnl_y"]).abs().max() < 1e-5


def test_signals_adopt_recorded_winners(spark, odd_dir, tmp_path):
    path = str(tmp_path / "winners")
    winners = sweep_jobs.select_best_strategy(spark, odd_dir, winners_table=path).toPandas()
    signals = sweep_jobs.auto_strategy_signals(spark, odd_dir, path)
    adopted = signals.select("symbol", "interval", "config_id").distinct().toPandas()
    keys = ["symbol", "interval"]
    expected = winners[[*keys, "config_id"]].sort_values(keys).reset_index(drop=True)
    pd.testing.assert_frame_equal(adopted.sort_values(keys).reset_index(drop=True), expected)


def test_undecodable_pages_are_listed_and_counted(spark, data_dir, tmp_path):
    rows = io_jobs.read_klines(spark, data_dir, str(tmp_path / "bad"))
    bad = spark.read.parquet(str(tmp_path / "bad/pages")).toPandas()
    counts = spark.read.parquet(str(tmp_path / "bad/counts")).toPandas()
    assert counts["pages"].sum() == len(bad)
    assert not set(bad["page_id"]) & {r[0] for r in rows.select("page_id").distinct().collect()}
