"""Spark jobs against the DuckDB reference SQL of what they compute."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pandas as pd
import pytest

from sparkbars.plans import bar_jobs, io_jobs, quality_jobs, strategy_jobs
from sparkbars.plans import reference_sql as ref

TABLES = ["klines", "kline_pages", "bar_snapshots", "run_requests", "position_updates", "strategy_grid"]

CASES = [
    ("normalize_bars", bar_jobs.normalize_bars, ref.NORMALIZED_KLINES, None),
    ("order_bars", bar_jobs.order_bars, ref.ORDERED_BARS, ["symbol", "interval", "open_time"]),
    ("median_price", bar_jobs.median_price, ref.MEDIAN_PRICES, ["symbol", "interval", "open_time"]),
    ("bar_offsets", bar_jobs.bar_offsets, ref.BAR_OFFSETS, ["symbol", "interval", "open_time"]),
    ("recent_bars", bar_jobs.recent_bars, ref.RECENT_200_BARS, ["symbol", "interval", "open_time"]),
    ("lookback_filter", bar_jobs.lookback_filter, ref.LAST_30_DAYS, ["symbol", "interval", "open_time"]),
    ("sma", bar_jobs.sma, ref.SMA_20_50, ["symbol", "interval", "open_time"]),
    ("true_range", bar_jobs.true_range, ref.TRUE_RANGES, ["symbol", "interval", "open_time"]),
    ("atr", bar_jobs.atr, ref.ATR_14, ["symbol", "interval", "open_time"]),
    ("breakout_levels", bar_jobs.breakout_levels, ref.BREAKOUT_20, ["symbol", "interval", "open_time"]),
    ("timeframe_bars", quality_jobs.timeframe_bars, ref.HOURLY_FROM_FINE_BARS,
     ["symbol", "source_interval", "open_time"]),
    ("bar_gap_report", quality_jobs.bar_gap_report, ref.BAR_GAPS, ["symbol", "interval", "gap_after"]),
    ("duplicate_bar_conflicts", quality_jobs.duplicate_bar_conflicts, ref.DUPLICATE_BAR_CONFLICTS,
     ["symbol", "interval", "open_time"]),
    ("position_state_current", quality_jobs.position_state_current, ref.CURRENT_POSITIONS, ["symbol"]),
    ("sma_cross_signals", bar_jobs.sma_cross_signals, ref.SMA_10_50_CROSSOVERS, ["symbol", "interval", "open_time"]),
    ("last_closed_signal", bar_jobs.last_closed_signal, ref.LAST_CLOSED_SMA_10_50, ["symbol", "interval"]),
    ("equity_curve", strategy_jobs.equity_curve, ref.SMA_10_50_EQUITY, ["symbol", "interval", "open_time"]),
    ("trade_ledger", strategy_jobs.trade_ledger, ref.SMA_10_50_TRADES, ["symbol", "interval", "entry_time"]),
    ("evaluate_sma", strategy_jobs.evaluate_sma, ref.SMA_10_50_STATISTICS, ["symbol", "interval"]),
]


def run_duckdb(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def normalise(df: pd.DataFrame, cols: list[str], keys: list[str] | None) -> pd.DataFrame:
    df = df[cols].copy()
    for c in cols:
        if pd.api.types.is_datetime64_any_dtype(df[c]):
            df[c] = pd.to_datetime(df[c]).dt.tz_localize(None) if getattr(df[c].dt, "tz", None) is None \
                else df[c].dt.tz_convert("UTC").dt.tz_localize(None)
            df[c] = df[c].astype("datetime64[us]")
    order = keys or cols
    return df.sort_values(order, kind="mergesort").reset_index(drop=True)


def assert_same(got: pd.DataFrame, exp: pd.DataFrame, keys):
    cols = list(got.columns)
    g, e = normalise(got, cols, keys), normalise(exp, cols, keys)
    assert len(g) == len(e), (len(g), len(e))
    for c in cols:
        a, b = g[c], e[c]
        if pd.api.types.is_float_dtype(a) or pd.api.types.is_float_dtype(b):
            a, b = a.astype("float64").to_numpy(), b.astype("float64").to_numpy()
            both_nan = np.isnan(a) & np.isnan(b)
            same = (a == b) | both_nan
            assert same.all(), (c, g[~same].head(), e[~same].head())
        else:
            same = (a.astype(object).where(a.notna(), None) == b.astype(object).where(b.notna(), None)) | (
                a.isna() & b.isna())
            assert same.all(), (c, g[~same].head(), e[~same].head())


@pytest.mark.parametrize("name, job, sql, keys", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf0.001", "sf0.01", "odd"])
def test_job_equals_reference_sql(spark, data_dir, odd_dir, name, job, sql, keys, which):
    folder = {"sf0.001": data_dir, "odd": odd_dir}.get(which) or os.path.join(os.path.dirname(data_dir), which)
    got = job(spark, folder).toPandas()
    exp = run_duckdb(sql, folder)
    assert_same(got, exp, keys)
