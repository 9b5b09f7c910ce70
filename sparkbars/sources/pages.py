"""Raw exchange responses ("pages") as landed: decoding and validation.

A page body is JSON text. Good bodies are arrays of positional arrays: 12
fields for full klines (prices as text), 6 numbers for OHLCV. Empty arrays are
valid and give no rows; error objects and bodies cut off mid-way do not decode.
Decoding is a built-in ``from_json`` plus ``explode``, so it runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkbars.functions.columns import ms_to_timestamp

KLINE_FIELDS = 12
OHLCV_FIELDS = 6

# Positions of the fields in a full kline array, as the exchange sends them.
KLINE_LAYOUT = (
    "open_ms",
    "open",
    "high",
    "low",
    "close",
    "volume",
    "close_ms",
    "quote_asset_volume",
    "number_of_trades",
    "taker_buy_base_volume",
    "taker_buy_quote_volume",
    "ignore",
)


def _num(c: Column, kind: str = "double") -> Column:
    return F.trim(c).try_cast(kind)


def with_decoded_body(pages: DataFrame, fields: int | None = None) -> DataFrame:
    """Adds ``_rows`` (the body as an array of string arrays) and ``decode_error``.

    ``decode_error`` is NULL for a good body, else one of ``not_json_array``
    (error object, cut-off text, anything but an array of arrays) or
    ``wrong_field_count`` (an inner array without `fields` entries; with
    `fields` NULL, the count expected for the page's source).
    """
    parsed = F.from_json(F.col("body"), "array<array<string>>")
    expected = (
        F.lit(fields)
        if fields is not None
        else F.when(F.col("source") == "klines", F.lit(KLINE_FIELDS)).otherwise(F.lit(OHLCV_FIELDS))
    )
    staged = pages.withColumn("_rows", parsed).withColumn("_expected", expected)
    sizes_ok = F.forall("_rows", lambda r: r.isNotNull() & (F.size(r) == F.col("_expected")))
    error = (
        F.when(F.col("_rows").isNull(), F.lit("not_json_array"))
        .when(~sizes_ok, F.lit("wrong_field_count"))
    )
    return staged.withColumn("decode_error", error).drop("_expected")


def explode_rows(decoded: DataFrame) -> DataFrame:
    """One row per inner array of the good pages, with page metadata and ``_a`` (the array)."""
    return decoded.filter(F.col("decode_error").isNull()).select(
        "page_id", "source", "symbol", "interval", "landed_at", F.explode("_rows").alias("_a")
    )


def decode_klines(pages: DataFrame) -> DataFrame:
    """Typed rows of the good 12-field kline pages, one per inner array, repeats kept."""
    decoded = with_decoded_body(pages, KLINE_FIELDS)
    a = F.col("_a")
    return explode_rows(decoded).select(
        F.col("page_id").cast("long").alias("page_id"),
        "symbol",
        "interval",
        ms_to_timestamp(_num(a[0], "long")).alias("open_time"),
        _num(a[1]).alias("open"),
        _num(a[2]).alias("high"),
        _num(a[3]).alias("low"),
        _num(a[4]).alias("close"),
        _num(a[5]).alias("volume"),
        ms_to_timestamp(_num(a[6], "long")).alias("close_time"),
        _num(a[7]).alias("quote_asset_volume"),
        _num(a[8], "long").alias("number_of_trades"),
        _num(a[9]).alias("taker_buy_base_volume"),
        _num(a[10]).alias("taker_buy_quote_volume"),
        a[11].alias("ignore"),
        "landed_at",
    )


def decode_klines_raw_text(pages: DataFrame) -> DataFrame:
    """As :func:`decode_klines`, but the four trailing volume fields and ``ignore``
    stay as delivered text."""
    decoded = with_decoded_body(pages, KLINE_FIELDS)
    a = F.col("_a")
    return explode_rows(decoded).select(
        F.col("page_id").cast("long").alias("page_id"),
        "symbol",
        "interval",
        ms_to_timestamp(_num(a[0], "long")).alias("open_time"),
        _num(a[1]).alias("open"),
        _num(a[2]).alias("high"),
        _num(a[3]).alias("low"),
        _num(a[4]).alias("close"),
        _num(a[5]).alias("volume"),
        ms_to_timestamp(_num(a[6], "long")).alias("close_time"),
        a[7].alias("quote_asset_volume"),
        _num(a[8], "long").alias("number_of_trades"),
        a[9].alias("taker_buy_base_volume"),
        a[10].alias("taker_buy_quote_volume"),
        a[11].alias("ignore"),
        "landed_at",
    )


def decode_ohlcv(pages: DataFrame) -> DataFrame:
    """Typed bar rows of the good 6-field OHLCV pages, one per inner array, repeats kept."""
    decoded = with_decoded_body(pages, OHLCV_FIELDS)
    a = F.col("_a")
    return explode_rows(decoded).select(
        F.col("page_id").cast("long").alias("page_id"),
        "symbol",
        "interval",
        ms_to_timestamp(_num(a[0], "long")).alias("open_time"),
        _num(a[1]).alias("open"),
        _num(a[2]).alias("high"),
        _num(a[3]).alias("low"),
        _num(a[4]).alias("close"),
        _num(a[5]).alias("volume"),
        "landed_at",
    )


def decode_any(pages: DataFrame) -> DataFrame:
    """Bar rows (fields 0-5) of good pages of both formats; symbols lose any '/'."""
    decoded = with_decoded_body(pages)
    a = F.col("_a")
    return explode_rows(decoded).select(
        F.regexp_replace("symbol", "/", "").alias("symbol"),
        "interval",
        ms_to_timestamp(_num(a[0], "long")).alias("open_time"),
        _num(a[1]).alias("open"),
        _num(a[2]).alias("high"),
        _num(a[3]).alias("low"),
        _num(a[4]).alias("close"),
        _num(a[5]).alias("volume"),
        "source",
        F.col("page_id").cast("long").alias("page_id"),
        "landed_at",
    )


def bad_pages(pages: DataFrame, fields: int | None = None) -> DataFrame:
    """Pages whose body does not decode: page_id, source, symbol, interval, reason."""
    decoded = with_decoded_body(pages, fields)
    return decoded.filter(F.col("decode_error").isNotNull()).select(
        F.col("page_id").cast("long").alias("page_id"),
        "source",
        "symbol",
        "interval",
        "landed_at",
        F.col("decode_error").alias("reason"),
    )
