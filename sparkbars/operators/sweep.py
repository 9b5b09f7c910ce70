"""Score many strategy configurations on many series in one job.

Averages are computed once per series for every distinct period (13 SMA
periods and 13 EMA spans for the default grid, instead of one pair per
configuration). Statistics, curves and trades come from accounts that walk the
bars for all configurations at once and work out the averages on their way. :func:`sweep_ledger` gives every column of the
ledger instead: there each bar fans out to the configurations with a generator, and
the accounting windows run per (series, configuration).

The configuration table is a small parameter table; its size is checked
before it is turned into the fan-out list, so nothing that grows with the data
passes through the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkbars import SERIES_KEYS, TIME_COL
from sparkbars.functions.columns import price_decimal, running, series_window
from sparkbars.operators import accounts
from sparkbars.operators import backtest as bt
from sparkbars.operators.indicators import (
    ALLIGATOR_LINES,
    PERIOD_DECIMAL,
    SUM_DECIMAL,
    WINDOW_DECIMAL,
    add_ewm,
    add_exact_sums,
    median_price,
)
from sparkbars.operators.signals import STRATEGIES, alligator_flags, cross_flags

MAX_CONFIGS = 10_000


@dataclass(frozen=True)
class Config:
    config_id: int
    strategy: str
    fast: int | None
    slow: int | None


def read_grid(grid: DataFrame, max_configs: int = MAX_CONFIGS) -> list[Config]:
    """Usable configurations of a grid table (config_id, strategy, fast, slow).

    Rows with an unknown strategy, or a crossover without 1 <= fast < slow, are
    left out (see :func:`unusable_configs`), so one bad row cannot stop a
    sweep. Raises ``ValueError`` for an oversized grid or repeated ids, before
    any job over the bars starts.
    """
    n = grid.limit(max_configs + 1).count()
    if n > max_configs:
        raise ValueError(f"strategy grid has more than {max_configs} configurations")
    out = []
    for r in grid.select("config_id", "strategy", "fast", "slow").collect():
        cfg = _parse(r)
        if cfg is not None:
            out.append(cfg)
    ids = [c.config_id for c in out]
    if len(set(ids)) != len(ids):
        raise ValueError("config_id must be unique in the strategy grid")
    return sorted(out, key=lambda c: c.config_id)


def _parse(r) -> Config | None:
    name = (r["strategy"] or "").strip().lower()
    if name not in STRATEGIES:
        return None
    if name == "alligator":
        return Config(int(r["config_id"]), name, None, None)
    fast, slow = r["fast"], r["slow"]
    if fast is None or slow is None or int(fast) < 1 or int(fast) >= int(slow):
        return None
    return Config(int(r["config_id"]), name, int(fast), int(slow))


def unusable_configs(grid: DataFrame, max_configs: int = MAX_CONFIGS) -> list[int]:
    """Ids of grid rows that :func:`read_grid` leaves out."""
    rows = grid.select("config_id", "strategy", "fast", "slow").limit(max_configs + 1).collect()
    return sorted(int(r["config_id"]) for r in rows if _parse(r) is None)


def _signal_table(
    bars: DataFrame, configs: Sequence[Config], keys: Sequence[str], order: str
) -> tuple[DataFrame, list[int], list[int]]:
    """Per bar: every indicator any configuration needs, and their previous values."""
    sma_periods = sorted({p for c in configs if c.strategy == "sma" for p in (c.fast, c.slow)})
    ema_spans = sorted({p for c in configs if c.strategy == "ema" for p in (c.fast, c.slow)})
    use_alligator = any(c.strategy == "alligator" for c in configs)
    src = bars.select(*keys, order, "open", "high", "low", "close")
    base = _indicators(src, sma_periods, ema_spans, use_alligator, keys, order)
    keep = [*keys, order, "close", "next_open", "_S", "_pS", "_E", "_pE", "long_entry", "long_exit", "_lines_ok"]
    return base.select(*keep), sma_periods, ema_spans


def _indicators(
    base: DataFrame, sma_periods: list[int], ema_spans: list[int], use_alligator: bool, keys: Sequence[str], order: str
) -> DataFrame:
    w = series_window(keys, order)
    specs = [("close", f"_ema{n}", 2.0 / (n + 1.0)) for n in ema_spans]
    if use_alligator:
        base = base.withColumn("median_price", median_price())
        specs += [("median_price", f"smma_{p}", 1.0 / p) for _, p, _ in ALLIGATOR_LINES]
    if specs:
        base = add_ewm(base, specs, keys, order)
    if use_alligator:
        base = base.withColumns({name: F.lag(f"smma_{p}", d).over(w) for name, p, d in ALLIGATOR_LINES})
        base = alligator_flags(base, keys, order).withColumn(
            "_lines_ok", F.col("jaw").isNotNull() & F.col("teeth").isNotNull() & F.col("lips").isNotNull()
        )
    else:
        base = base.withColumns({"long_entry": F.lit(False), "long_exit": F.lit(False), "_lines_ok": F.lit(False)})
    if sma_periods:
        base = add_exact_sums(base, "close", sma_periods, keys, order)
        base = base.withColumn("_S", F.array(*[F.col(f"_sum{n}") for n in sma_periods]))
    else:
        base = base.withColumn("_S", F.array().cast(f"array<{WINDOW_DECIMAL}>"))
    if ema_spans:
        base = base.withColumn("_E", F.array(*[F.col(f"_ema{n}") for n in ema_spans]))
    else:
        base = base.withColumn("_E", F.array().cast("array<double>"))
    return base.withColumns(
        {"_pS": F.lag("_S").over(w), "_pE": F.lag("_E").over(w), "next_open": F.lead("open").over(w)}
    )


def config_table(configs: Sequence[Config], sma_periods: list[int], ema_spans: list[int]) -> list[dict]:
    """Each configuration with the positions of its periods in the indicator arrays."""
    rows = []
    for c in configs:
        table = sma_periods if c.strategy == "sma" else ema_spans
        fi = table.index(c.fast) if c.strategy != "alligator" else -1
        si = table.index(c.slow) if c.strategy != "alligator" else -1
        rows.append(dict(config_id=c.config_id, strategy=c.strategy, fast=c.fast or 0, slow=c.slow or 0, fi=fi, si=si))
    return rows


def signals_for_configs(fanned: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Crossover or Alligator flags of the configuration in struct column ``_c``."""
    c = F.col("_c")
    fast_d = c["fast"].cast(PERIOD_DECIMAL)
    slow_d = c["slow"].cast(PERIOD_DECIMAL)

    def sma_sign(arr: str) -> Column:
        return F.signum(F.col(arr)[c["fi"]] * slow_d - F.col(arr)[c["si"]] * fast_d)

    def ema_diff(arr: str) -> Column:
        return F.col(arr)[c["fi"]] - F.col(arr)[c["si"]]

    is_sma = c["strategy"] == "sma"
    is_ema = c["strategy"] == "ema"
    sma_flags = cross_flags(sma_sign("_S"), sma_sign("_pS"))
    ema_flags = cross_flags(ema_diff("_E"), ema_diff("_pE"))
    return fanned.select(
        *keys,
        c["config_id"].alias("config_id"),
        order,
        "close",
        "next_open",
        F.when(is_sma, sma_flags["signal_long"])
        .when(is_ema, ema_flags["signal_long"])
        .otherwise(F.col("long_entry"))
        .alias("signal_long"),
        F.when(is_sma, sma_flags["signal_exit"])
        .when(is_ema, ema_flags["signal_exit"])
        .otherwise(F.col("long_exit"))
        .alias("signal_exit"),
        F.when(is_sma | is_ema, F.lit(True)).otherwise(F.col("_lines_ok")).alias("tradable_extra"),
    )


def sweep_signals(
    bars: DataFrame,
    configs: Sequence[Config],
    keys: Sequence[str] = SERIES_KEYS,
    order: str = TIME_COL,
    spread: bool = True,
) -> DataFrame:
    """Signal rows for every (series, configuration): keys, ``config_id``, time,
    close, next_open, flags and ``tradable_extra``.

    With `spread` the fanned-out rows are hash-partitioned by (series,
    configuration), so one long series spreads its configurations over many
    tasks; without it they stay with the series' partition and no second
    shuffle is needed.
    """
    table, sma_periods, ema_spans = _signal_table(bars, configs, keys, order)
    items = [
        F.struct(*[F.lit(v).alias(k) for k, v in row.items()])
        for row in config_table(configs, sma_periods, ema_spans)
    ]
    fanned = table.withColumn("_c", F.explode(F.array(*items)))
    out = signals_for_configs(fanned, keys, order)
    if spread:
        out = out.repartition(*keys, "config_id")
    return out


def _passing_bars(bars: DataFrame, configs: Sequence[Config], keys: Sequence[str], order: str, also: Sequence[str] = ()) -> DataFrame:
    """Per bar: the Alligator's flags, and running totals from which a pass in time order works out all averages.

    Columns named in `also` come along.
    """
    use_alligator = any(c.strategy == "alligator" for c in configs)
    table = _indicators(bars.select(*keys, order, "open", "high", "low", "close", *also), [], [], use_alligator, keys, order)
    w = series_window(keys, order)
    total = F.coalesce(F.sum(price_decimal("close")).over(running(w)), F.lit(0)).cast(SUM_DECIMAL)
    return table.select(
        *keys, order, "close", "next_open", "long_entry", "long_exit", "_lines_ok", *also,
        total.alias("_total"),
        F.count("close").over(running(w)).alias("_known"),
        F.row_number().over(w).cast("long").alias("_number"),
    )


def _listed(configs: Sequence[Config]) -> tuple[list[dict], list[int], list[int]]:
    """The configurations by strategy, and the periods of all simple and exponential averages."""
    configs = sorted(configs, key=lambda c: STRATEGIES.index(c.strategy))
    periods, spans = (sorted({p for c in configs if c.strategy == name for p in (c.fast, c.slow)}) for name in ("sma", "ema"))
    return config_table(configs, periods, spans), periods, spans


def chosen_signals(
    bars: DataFrame,
    configs: Sequence[Config],
    chosen: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    order: str = TIME_COL,
    also: Sequence[str] = (),
) -> DataFrame:
    """Signal rows of one chosen configuration per series.

    `chosen` has the series keys and ``config_id``. Columns of `bars` named in `also` come along.
    """
    listed, periods, spans = _listed(configs)
    places = bars.sparkSession.createDataFrame([(c["config_id"], i) for i, c in enumerate(listed)], "config_id INT, _config INT")
    picks = chosen.select(*keys, "config_id").join(F.broadcast(places), "config_id")
    table = _passing_bars(bars.join(picks, list(keys)), configs, keys, order, ["config_id", "_config", *also])
    crossed = accounts.add_crossings(table, listed, periods, spans)
    by_lines = F.col("_config") >= sum(c["strategy"] != "alligator" for c in listed)
    return crossed.select(
        *keys, "config_id", order, "close", "next_open",
        F.when(by_lines, F.col("long_entry")).otherwise(F.col("_cross") == 1).alias("signal_long"),
        F.when(by_lines, F.col("long_exit")).otherwise(F.col("_cross") == -1).alias("signal_exit"),
        F.when(by_lines, F.col("_lines_ok")).otherwise(True).alias("tradable_extra"),
        *also,
    )


def sweep_ledger(
    bars: DataFrame,
    configs: Sequence[Config],
    initial_equity: float = bt.DEFAULT_EQUITY,
    fee_rate: float = bt.DEFAULT_FEE,
    keys: Sequence[str] = SERIES_KEYS,
    order: str = TIME_COL,
    spread: bool = True,
) -> DataFrame:
    """Per-row ledger of every configuration on every series (see :func:`simulate_long_only`)."""
    sig = sweep_signals(bars, configs, keys, order, spread)
    return bt.simulate_long_only(sig, initial_equity, fee_rate, keys=[*keys, "config_id"], order=order)


def _accounts(
    bars: DataFrame,
    configs: Sequence[Config],
    report: accounts.Report,
    fields: str,
    initial_equity: float = bt.DEFAULT_EQUITY,
    fee_rate: float = bt.DEFAULT_FEE,
    keys: Sequence[str] = SERIES_KEYS,
    order: str = TIME_COL,
    period: Column | None = None,
    blocks: int = 1,
) -> DataFrame:
    """What `report` tells about the accounts of every configuration on every series.

    `period`, a number that never falls with time, comes along as ``period_id``: accounts start
    anew, flat, in each one, while signals run on. ``block`` numbers `blocks` stretches of a
    series' equity rows of about equal length.
    """
    listed, periods, spans = _listed(configs)
    table = _passing_bars(bars, configs, keys, order)
    w = series_window(keys, order)
    table = table.withColumn("period_id", F.lit(0).cast("long") if period is None else period)
    flag = F.when(F.col("_lines_ok") & F.col("long_entry"), 1).when(F.col("_lines_ok") & F.col("long_exit"), -1).otherwise(0)
    place = F.lit(0) if blocks == 1 else F.floor(
        (F.col("_number") - 1) * blocks / F.greatest(F.count(F.lit(1)).over(Window.partitionBy(*keys)) - 1, F.lit(1))
    )
    rows = table.select(
        *keys, order, "close", "next_open", "period_id", "_total", "_known", "_number",
        F.col(order).alias("_time"),
        flag.alias("_flag"),  # an entry and an exit exclude each other
        F.coalesce(F.lag("period_id").over(w) != F.col("period_id"), F.lit(True)).alias("_first"),
        F.coalesce(F.lead("period_id").over(w) == F.col("period_id"), F.lit(False)).alias("_walked"),
        place.cast("int").alias("block"),
    ).withColumn("_part", F.col("block"))
    keep = [*keys, order, "next_open", "period_id", "block"]
    return accounts.run_accounts(rows, listed, periods, spans, report, fields, keep, initial_equity, fee_rate)


def sweep_curves(bars: DataFrame, configs: Sequence[Config], keys: Sequence[str] = SERIES_KEYS, order: str = TIME_COL) -> DataFrame:
    """``equity`` on every bar but the last, of every configuration on every series."""
    curves = _accounts(bars, configs, accounts.every_equity, accounts.EQUITY, keys=keys, order=order)
    return curves.select(*keys, "config_id", order, "equity")


def sweep_trades(bars: DataFrame, configs: Sequence[Config], keys: Sequence[str] = SERIES_KEYS, order: str = TIME_COL) -> DataFrame:
    """One row per closed trade of every configuration (see :func:`sparkbars.operators.backtest.trade_ledger`)."""
    trades = _accounts(bars, configs, accounts.closed_trades, accounts.TRADE, keys=keys, order=order)
    return trades.select(
        *keys, "config_id", "entry_time", F.col(order).alias("exit_time"), "entry_price", F.col("next_open").alias("exit_price"), "pnl", "ret", "profit"
    )


def sweep_stats(
    bars: DataFrame,
    configs: Sequence[Config],
    initial_equity: float = bt.DEFAULT_EQUITY,
    fee_rate: float = bt.DEFAULT_FEE,
    keys: Sequence[str] = SERIES_KEYS,
    order: str = TIME_COL,
    period: Column | None = None,
) -> DataFrame:
    """The six statistics per series and configuration; with `period`, also per ``period_id``, each with an account of its own."""
    sums = _accounts(bars, configs, accounts.summary, accounts.SUMMARY, initial_equity, fee_rate, keys, order, period)
    each = [*keys, *(["period_id"] if period is not None else []), "config_id"]
    stats = sums.groupBy(*each).agg(
        F.max_by("equity", order).alias("final_equity"),
        F.min("drawdown").alias("max_drawdown"),
        (F.sum("total") / F.sum("rows")).alias("_mean"),
        (F.sum("squares") / F.sum("rows")).alias("_square"),
        F.sum("num_trades").alias("num_trades"),
    )
    deviation = F.sqrt(F.greatest(F.col("_square") - F.col("_mean") * F.col("_mean"), F.lit(0.0)))
    return stats.select(
        *each,
        F.lit(float(initial_equity)).alias("initial_equity"),
        "final_equity",
        (F.col("final_equity") / float(initial_equity) - 1.0).alias("total_return"),
        "max_drawdown",
        bt.sharpe_expr(F.col("_mean"), deviation, bt.REPORT_PERIODS).alias("sharpe_approx"),
        "num_trades",
    )


def sweep_blocks(
    bars: DataFrame, configs: Sequence[Config], blocks: int, keys: Sequence[str] = SERIES_KEYS, order: str = TIME_COL
) -> DataFrame:
    """Returns of every configuration, summed up over `blocks` stretches of each series of about equal length.

    Gives ``block``, ``rows``, ``mean``, ``variance``, ``low`` and ``high``. Series with fewer equity rows than blocks are left out.
    """
    sums = _accounts(bars, configs, accounts.summary, accounts.SUMMARY, keys=keys, order=order, blocks=blocks)
    each = [*keys, "config_id"]
    parts = sums.groupBy(*each, F.col("block").cast("long").alias("block")).agg(
        F.sum("rows").alias("rows"),
        (F.sum("total") / F.sum("rows")).alias("mean"),
        (F.sum("squares") / F.sum("rows")).alias("_square"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    )
    variance = F.greatest(F.col("_square") - F.col("mean") * F.col("mean"), F.lit(0.0))
    return parts.select(*each, "block", "rows", "mean", variance.alias("variance"), "low", "high")


def config_frame(spark, configs: Sequence[Config]) -> DataFrame:
    """The validated configurations as a small DataFrame (fast/slow NULL for the Alligator)."""
    return spark.createDataFrame(
        [(c.config_id, c.strategy, c.fast, c.slow) for c in configs],
        "config_id INT, strategy STRING, fast INT, slow INT",
    )


def pick_best(
    stats: DataFrame, measure: str, keys: Sequence[str] = SERIES_KEYS, tie: str = "config_id"
) -> DataFrame:
    """Per series the row with the highest `measure`; ties go to the lowest `tie`."""
    w = series_window(keys, [F.col(measure).desc(), F.col(tie).asc()])
    return stats.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r")


def add_ranks(stats: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """``sharpe_rank`` and ``return_rank`` within each series, ties by config_id."""
    ws = series_window(keys, [F.col("sharpe_approx").desc(), F.col("config_id").asc()])
    wr = series_window(keys, [F.col("total_return").desc(), F.col("config_id").asc()])
    return stats.withColumns(
        {"sharpe_rank": F.row_number().over(ws).cast("int"), "return_rank": F.row_number().over(wr).cast("int")}
    )


__all__ = [
    "Config",
    "MAX_CONFIGS",
    "add_ranks",
    "config_frame",
    "pick_best",
    "chosen_signals",
    "config_table",
    "read_grid",
    "unusable_configs",
    "signals_for_configs",
    "sweep_blocks",
    "sweep_curves",
    "sweep_ledger",
    "sweep_signals",
    "sweep_stats",
    "sweep_trades",
]
