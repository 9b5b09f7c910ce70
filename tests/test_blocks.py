"""Series cut into blocks, and prices, volumes and periods of unusual size."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from sparkbars.operators import indicators as ind
from sparkbars.operators import signals as sg
from sparkbars.operators.blocks import in_blocks, row_numbers
from sparkbars.operators.resample import resample_bars

KEYS = ["symbol", "interval"]


def made_up_bars(spark, closes, step="7h", symbol="AAAAUSDX"):
    """Bars made up for the test, with flat stretches and a gap of days."""
    n = len(closes)
    times = pd.date_range("2025-01-01", periods=n, freq=step) + pd.to_timedelta([9 if i > n // 2 else 0 for i in range(n)], unit="D")
    return spark.createDataFrame(
        pd.DataFrame(
            {"symbol": symbol, "interval": "1h", "open_time": times, "open": closes, "high": [c * 1.5 for c in closes],
             "low": [c * 0.5 for c in closes], "close": closes, "volume": 2e12}
        )
    )


def rows_of(df):
    return df.orderBy("symbol", "open_time").toPandas()


CASES = {
    "sma": (lambda df, keys: ind.add_sma(df, [3, 8], keys=keys), 8),
    "offsets": (ind.add_bar_offsets, 1),
    "atr": (lambda df, keys: ind.add_atr(df, 4, keys), 4),
    "bollinger": (lambda df, keys: ind.add_bollinger(df, 5, keys=keys), 5),
    "breakout": (lambda df, keys: ind.add_breakout_levels(df, 5, keys), 5),
    "cross": (lambda df, keys: sg.sma_cross(df, 3, 8, keys=keys), 8),
}


def sequential_average(values, alpha):
    """The recurrence, value by value."""
    found, average, weight = [], None, 1.0
    for x in values:
        weight *= 1 - alpha
        if x is not None:
            average = x if average is None else average if x == average else (weight * average + alpha * x) / (weight + alpha)
            weight = 1.0
        found.append(average)
    return found


@pytest.mark.parametrize("batch", [3, 70, 10_000])
def test_recursive_averages_carry_their_state_from_batch_to_batch(spark, batch):
    closes = [10.0 + (i * i) % 7 + i % 11 if i % 90 < 50 else 12.5 for i in range(300)]
    rows = [(s, i, None if i < 2 or 60 <= i < 75 or i == 299 else c * k) for s, k in (("a", 1), (None, 3)) for i, c in enumerate(closes)]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        df = spark.createDataFrame(rows, "symbol string, open_time int, close double").withColumn("weight", F.lit(0.25))
        found = ind.add_ewm(df.repartition(5), [("close", "fast", "weight"), ("close", "slow", 0.04)], ["symbol"]).toPandas()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    for s in ("a", None):
        own = found[found["symbol"].isna() if s is None else found["symbol"] == s].sort_values("open_time")
        values = [v for k, _, v in rows if k == s]
        for name, alpha in (("fast", 0.25), ("slow", 0.04)):
            expected = [float("nan") if v is None else v for v in sequential_average(values, alpha)]
            assert own[name].tolist() == pytest.approx(expected, rel=1e-14, nan_ok=True)


def test_a_long_flat_stretch_makes_no_new_crossover(spark):
    """Made up: the averages rise after bar 5 and again after bar 24,000, but cross only once."""
    closes = [1.0] * 5 + [2.0] * 23_995 + [3.0] * 1_000
    found = sg.signals_in_blocks(made_up_bars(spark, closes, "1min"), "ema", 10, 50).filter("signal_long or signal_exit")
    assert found.count() == 1


@pytest.mark.parametrize("name", CASES)
@pytest.mark.parametrize("rows", [1, 7, 1000])
def test_blocks_give_the_result_of_whole_series(spark, name, rows):
    compute, before = CASES[name]
    closes = [10.0 + (i * i) % 7 if i % 40 < 25 else 12.5 for i in range(130)]
    bars = made_up_bars(spark, closes).unionByName(made_up_bars(spark, closes[::-1][:9], "1min", "BBBBUSDX"))
    whole = compute(bars, KEYS)
    cut = in_blocks(bars, compute, before, rows=rows)
    pd.testing.assert_frame_equal(rows_of(cut.select(whole.columns)), rows_of(whole))


def test_row_numbers_run_over_days(spark):
    placed, number = row_numbers(made_up_bars(spark, [1.0] * 50))
    assert rows_of(placed.withColumn("n", number))["n"].tolist() == list(range(50))


def test_tiny_prices_keep_their_averages_and_cross(spark):
    closes = [2e-9] * 12 + [3e-9] * 3
    found = rows_of(sg.sma_cross(made_up_bars(spark, closes), 2, 5))
    assert found["sma_slow"][11] == 2e-9
    assert found["sma_fast"][12] == pytest.approx(2.5e-9, rel=1e-12)
    assert found["signal_long"].tolist() == [i == 12 for i in range(15)]


def test_long_periods_and_large_volumes(spark):
    bars = made_up_bars(spark, [5.0] * 10_050, "1min")
    found = sg.sma_cross(bars, 10, 10_000)
    assert found.filter("sma_slow = 5.0").count() == 51
    assert found.filter("signal_long or signal_exit").count() == 0
    assert resample_bars(bars, 86_400_000, KEYS).agg({"volume": "sum"}).first()[0] == 2e12 * 10_050
