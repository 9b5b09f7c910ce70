"""Readers and writers: landed klines, exchange pages, polled snapshots, files."""

from sparkbars.sources.klines import (
    BAR_FIELDS,
    bars_from_klines,
    latest_landing,
    load_bars,
    normalize_klines,
    read_table,
)

__all__ = [
    "BAR_FIELDS",
    "bars_from_klines",
    "latest_landing",
    "load_bars",
    "normalize_klines",
    "read_table",
]
