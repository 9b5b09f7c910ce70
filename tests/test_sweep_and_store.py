"""The sweep agrees with single-strategy runs; the bar store's upsert is idempotent."""

from __future__ import annotations

import tempfile

import pandas as pd
from pyspark.sql import functions as F

from sparkbars.operators import sweep as sw
from sparkbars.plans import io_jobs, strategy_jobs, sweep_jobs
from sparkbars.sources import store
from sparkbars.sources.klines import normalize_klines


def test_sweep_rows_equal_single_runs(spark, odd_dir):
    sweep = sweep_jobs.parameter_sweep(spark, odd_dir).toPandas()
    grid = spark.read.parquet(f"{odd_dir}/strategy_grid.parquet").toPandas()
    sma_id = int(grid[(grid.strategy == "sma") & (grid.fast == 10) & (grid.slow == 50)].config_id.iloc[0])
    ema_id = int(grid[(grid.strategy == "ema") & (grid.fast == 10) & (grid.slow == 50)].config_id.iloc[0])
    all_id = int(grid[grid.strategy == "alligator"].config_id.iloc[0])
    for cid, job in ((sma_id, strategy_jobs.evaluate_sma), (ema_id, strategy_jobs.evaluate_ema),
                     (all_id, strategy_jobs.evaluate_alligator)):
        single = job(spark, odd_dir).toPandas().sort_values(["symbol", "interval"]).reset_index(drop=True)
        part = sweep[sweep.config_id == cid].sort_values(["symbol", "interval"]).reset_index(drop=True)
        pd.testing.assert_frame_equal(part[single.columns], single, check_dtype=False)
    # Grid rows without usable periods are left out of the sweep; every other row is scored.
    skipped = sw.unusable_configs(spark.read.parquet(f"{odd_dir}/strategy_grid.parquet"))
    assert set(skipped) == set(grid[grid.strategy.isin(["sma", "ema"]) & grid[["fast", "slow"]].isna().any(axis=1)]
                               .config_id.astype(int))
    assert sweep.groupby(["symbol", "interval"]).size().eq(len(grid) - len(skipped)).all()


def test_best_and_ranks_are_consistent(spark, odd_dir):
    board = sweep_jobs.strategy_leaderboard(spark, odd_dir).toPandas()
    best = sweep_jobs.best_by_sharpe(spark, odd_dir).toPandas()
    top = board[board.sharpe_rank == 1][["symbol", "interval", "config_id"]]
    merged = best.merge(top, on=["symbol", "interval"], suffixes=("", "_top"))
    assert len(merged) == len(best) and (merged.config_id == merged.config_id_top).all()
    assert board.groupby(["symbol", "interval"]).sharpe_rank.apply(lambda r: sorted(r) == list(range(1, len(r) + 1))).all()


def test_upsert_reruns_and_older_landings_change_nothing(spark, odd_dir):
    root = tempfile.mkdtemp(prefix="bars-")
    raw = spark.read.parquet(f"{odd_dir}/klines.parquet")
    landed = normalize_klines(raw)
    first = store.upsert_latest(landed, root, ["symbol", "interval", "open_time"]).toPandas()
    again = store.upsert_latest(landed, root, ["symbol", "interval", "open_time"]).toPandas()
    cutoff = raw.agg(F.expr("percentile_approx(unix_millis(landed_at), 0.5)")).first()[0]
    older = normalize_klines(raw.filter(F.unix_millis("landed_at") < cutoff))
    after_old = store.upsert_latest(older, root, ["symbol", "interval", "open_time"]).toPandas()
    keys = ["symbol", "interval", "open_time"]
    for other in (again, after_old):
        pd.testing.assert_frame_equal(first.sort_values(keys).reset_index(drop=True),
                                      other.sort_values(keys).reset_index(drop=True))
    assert not first.duplicated(keys).any()
    direct = io_jobs.ingest_klines_upsert(spark, odd_dir).count()
    assert direct == len(first)
