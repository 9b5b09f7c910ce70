"""Data-quality checks over landed klines: repeats, revisions, gaps, bad values.

Landed rows are grouped by bar key with partial aggregation, so exact repeats
and revisions collapse before the shuffle; gaps come from one lag over the
distinct bar times of each series.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkbars import SERIES_KEYS
from sparkbars.functions.columns import interval_ms, ms_to_timestamp, series_window

VALUES = ("open", "high", "low", "close", "volume")


def _value_tuple() -> Column:
    # NaN and NULL each compare equal to themselves inside a struct, so a tuple
    # with a NaN is one version however often it repeats.
    return F.struct(*[F.col(c) for c in VALUES])


def gaps(raw: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """One row per run of missing bars between consecutive distinct bar times."""
    times = raw.select(*keys, "open_time").distinct()
    w = series_window(keys, "open_time")
    step = interval_ms("interval")
    staged = times.withColumn("_next", F.lead("open_time").over(w)).filter(F.col("_next").isNotNull())
    diff = F.col("_next") - F.col("open_time")
    return staged.filter(diff > step).select(
        *keys,
        ms_to_timestamp("open_time").alias("gap_after"),
        ms_to_timestamp("_next").alias("gap_before"),
        (F.floor(diff / step) - 1).cast("long").alias("missing_bars"),
    )


def missing_slots(raw: DataFrame, end_ms: int, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Runs of missing bars as slot numbers (open time by interval length): ``first`` and ``last``.

    A series should have a bar in every slot from its first bar to the last slot that ends by
    `end_ms`. Bars that open off the grid fill no slot; unknown intervals give no rows.
    """
    step = interval_ms("interval")
    times = raw.select(*keys, "open_time").distinct().withColumn("_step", step).filter(F.col("_step").isNotNull())
    slots = times.filter(F.col("open_time") % F.col("_step") == 0).select(*keys, F.expr("open_time div _step").alias("slot"))
    span = times.groupBy(*keys).agg(F.min("open_time").alias("_from"), F.first("_step").alias("_step"))
    span = span.select(*keys, F.ceil(F.col("_from") / F.col("_step")).alias("_first"), F.floor(F.lit(end_ms) / F.col("_step")).alias("_end"))
    # Filled slots just outside the span stand for its ends.
    edges = span.select(*keys, F.explode(F.array(F.col("_first") - 1, F.col("_end"))).alias("slot"), F.col("_end"))
    inside = slots.join(span.select(*keys, "_end"), list(keys)).filter(F.col("slot") < F.col("_end")).select(*keys, "slot", "_end")
    w = series_window(keys, "slot")
    runs = inside.unionByName(edges.filter(F.col("slot") <= F.col("_end"))).withColumn("_next", F.lead("slot").over(w))
    return runs.filter(F.col("_next") > F.col("slot") + 1).select(*keys, (F.col("slot") + 1).alias("first"), (F.col("_next") - 1).alias("last"))


def cover_slots(missing: DataFrame, most: int, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Requests of up to `most` consecutive slots that cover all missing ones, each starting at the first left over.

    `missing` is as from :func:`missing_slots`. Its rows stream through in order; only the
    open request of a series is held. Returns keys, ``start``, ``last`` missing slot covered
    and ``missing``, how many there are.
    """
    names = [*keys, "start", "last", "missing"]

    def plan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        request: list = []  # series, start, last, missing
        for batch in batches:
            done = []
            for *series, first, last in batch[[*keys, "first", "last"]].itertuples(index=False, name=None):
                while first <= last:
                    if not request or request[0] != series or first >= request[1] + most:
                        if request:
                            done.append([*request[0], *request[1:]])
                        request = [series, first, first, 0]
                    end = min(last, request[1] + most - 1)
                    request[2:] = [end, request[3] + end - first + 1]
                    first = end + 1
            yield pd.DataFrame(done, columns=names)
        if request:
            yield pd.DataFrame([[*request[0], *request[1:]]], columns=names)

    fields = ", ".join(f"`{k}` {missing.schema[k].dataType.simpleString()}" for k in keys)
    ordered = missing.repartition(*keys).sortWithinPartitions(*keys, "first")
    return ordered.mapInPandas(plan, f"{fields}, start long, last long, missing long")


def bar_versions(raw: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Per landed bar key: distinct value tuples, landings and first/final versions."""
    first_rank = F.struct(F.col("landed_at"), F.col("page_id"))
    return raw.groupBy(*keys, "open_time").agg(
        F.count_distinct(_value_tuple()).alias("versions"),
        F.count_distinct("page_id").alias("landings"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
        F.min_by("close", first_rank).alias("first_close"),
        F.max_by("close", first_rank).alias("final_close"),
        F.count("*").alias("rows"),
    )


def bad_price(c: str) -> Column:
    col = F.col(c)
    return col.isNull() | F.isnan(col) | (col <= 0)


def classify_bars(bars: DataFrame) -> DataFrame:
    """Adds ``reason``: NULL for a clean bar, else the first problem found."""
    any_bad_price = bad_price("open") | bad_price("high") | bad_price("low") | bad_price("close")
    bad_range = (F.col("high") < F.greatest("open", "close")) | (F.col("low") > F.least("open", "close"))
    null_volume = F.col("volume").isNull() | F.isnan("volume")
    return bars.withColumns(
        {
            "bad_price": any_bad_price,
            "bad_range": ~any_bad_price & bad_range,
            "null_volume": null_volume,
        }
    ).withColumn(
        "reason",
        F.when(F.col("bad_price"), F.lit("bad_price"))
        .when(F.col("bad_range"), F.lit("bad_range"))
        .when(F.col("null_volume"), F.lit("null_volume")),
    )
