"""Shared inputs and report conventions of the jobs in this package."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkbars.sources.klines import load_bars, read_table

# Report precision: money (equity, cash, proceeds) and ratios (returns, drawdowns, Sharpe).
MONEY_DECIMALS = 6
RATIO_DECIMALS = 9

STAT_COLUMNS = ("initial_equity", "final_equity", "total_return", "max_drawdown", "sharpe_approx", "num_trades")


def money(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.round(col, MONEY_DECIMALS)


def ratio(c: str | Column) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.round(col, RATIO_DECIMALS)


def report_stats(stats: DataFrame, keys: list[str]) -> DataFrame:
    """The six statistics at report precision."""
    return stats.select(
        *keys,
        money("initial_equity").alias("initial_equity"),
        money("final_equity").alias("final_equity"),
        ratio("total_return").alias("total_return"),
        ratio("max_drawdown").alias("max_drawdown"),
        ratio("sharpe_approx").alias("sharpe_approx"),
        F.col("num_trades").cast("long").alias("num_trades"),
    )


def bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deduplicated bars of every landed series (NULL closes kept)."""
    return load_bars(spark, base_dir)


def tradable_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deduplicated bars without NULL closes: the rows a backtest walks."""
    return load_bars(spark, base_dir).filter(F.col("close").isNotNull())


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for the files a job writes, under the session's checkpoint folder.

    The cluster names a shared folder in ``spark.checkpoint.dir``; every job run
    gets its own subfolder there, so reruns never overwrite each other.
    """
    base = shared_dir(spark)
    return f"{base}/sparkbars/{name}/{uuid.uuid4().hex}"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name a folder every executor can reach. Only
    a local-mode session without the setting gets a scratch folder of its own.
    """
    sc = spark.sparkContext
    base = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job outputs and checkpoints")
        base = tempfile.mkdtemp(prefix="sparkbars-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base.rstrip("/")
