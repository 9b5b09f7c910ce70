"""sparkbars: price-bar analytics as composable Spark DataFrame operators.

Bars (open, high, low, close, volume) are loaded from landed exchange data,
deduplicated, turned into indicators and entry/exit signals, and evaluated as
long-only strategies (trades, equity curves, risk measures) for many series and
many parameter sets in one job. Streaming variants track live signals and
positions. Every operator is a function from DataFrame to DataFrame that takes
the series key columns, so the same code handles one symbol or thousands.
"""

SERIES_KEYS = ("symbol", "interval")
TIME_COL = "open_time"

__all__ = ["SERIES_KEYS", "TIME_COL"]
