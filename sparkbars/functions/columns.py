"""Scalar column expressions shared by the operators.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; nothing here runs Python per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

# Bar interval tokens and their lengths in milliseconds, as the exchange names them.
INTERVAL_MS = {
    "1m": 60_000,
    "5m": 300_000,
    "15m": 900_000,
    "1h": 3_600_000,
    "4h": 14_400_000,
    "1d": 86_400_000,
}

# Holds prices exactly down to 14 decimals, so that sums of them stay exact too.
PRICE_DECIMAL = "decimal(27,14)"


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes NULL; every other value (NULL included) is kept."""
    col = F.col(c) if isinstance(c, str) else c
    return F.nanvl(col, F.lit(None).cast("double"))


def ms_to_timestamp(c: Column | str) -> Column:
    """Epoch milliseconds to a UTC timestamp."""
    col = F.col(c) if isinstance(c, str) else c
    return F.timestamp_millis(col.cast("long"))


def decimal_text(c: Column | str) -> Column:
    """Decimal text as delivered by the exchange to DOUBLE; unparsable text is NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.trim(col.cast("string")).try_cast("double")


def interval_ms(c: Column | str) -> Column:
    """Length of a bar interval token in milliseconds; unknown tokens give NULL."""
    col = F.col(c) if isinstance(c, str) else c
    pairs = []
    for name, ms in INTERVAL_MS.items():
        pairs += [F.lit(name), F.lit(ms).cast("long")]
    return F.element_at(F.create_map(*pairs), col)


def price_decimal(c: Column | str) -> Column:
    """A price as an exact decimal, for sums that must not drift."""
    col = F.col(c) if isinstance(c, str) else c
    return col.cast(PRICE_DECIMAL)


def series_window(keys: Sequence[str], order: str | Column | Sequence[str | Column]) -> WindowSpec:
    """Rows of one series in time order."""
    order_cols = [order] if isinstance(order, (str, Column)) else list(order)
    return Window.partitionBy(*keys).orderBy(*order_cols)


def running(w: WindowSpec, end: int = 0) -> WindowSpec:
    """The frame from the first row of the series up to `end` rows from the current one."""
    return w.rowsBetween(Window.unboundedPreceding, end)


def utc_date(c: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    col = F.col(c) if isinstance(c, str) else c
    return F.date_from_unix_date(F.floor(F.unix_millis(col) / F.lit(86_400_000)).cast("int"))
