"""Column-level helpers: casts, NaN handling, interval lengths, exact sums."""

from sparkbars.functions.columns import (
    INTERVAL_MS,
    PRICE_DECIMAL,
    decimal_text,
    interval_ms,
    ms_to_timestamp,
    nan_to_null,
    price_decimal,
    series_window,
    running,
)

__all__ = [
    "INTERVAL_MS",
    "PRICE_DECIMAL",
    "decimal_text",
    "interval_ms",
    "ms_to_timestamp",
    "nan_to_null",
    "price_decimal",
    "series_window",
    "running",
]
