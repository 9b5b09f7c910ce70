"""As-of lookups: for each event, the latest row known by then."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkbars.functions.columns import utc_date


def latest_known(
    events: DataFrame, event_time: str, rows: DataFrame, known_at: str, values: Sequence[str], keys: Sequence[str] = ("symbol",)
) -> DataFrame:
    """Each event with `values` of the latest row of its keys whose `known_at` is not after `event_time`.

    They are NULL where there is no such row. Events are compared with the rows of their own
    UTC day only. For earlier days the last row of each day is enough, so a key with many
    rows is spread over as many tasks as it has days. Rows of `events` must be distinct.
    """
    keys = list(keys)
    value = F.struct(F.col(known_at), *values)
    dated = events.withColumn("_day", F.unix_date(utc_date(event_time)))
    days = rows.select(*keys, F.unix_date(utc_date(known_at)).alias("_day"), value.alias("_row"))
    asked = dated.select(*keys, "_day", F.col(event_time).alias("_at")).distinct()
    same_day = (
        asked.join(days, [*keys, "_day"]).filter(F.col(f"_row.{known_at}") <= F.col("_at"))
        .groupBy(*keys, "_at").agg(F.max("_row").alias("_today"))
    )
    last = days.groupBy(*keys, "_day").agg(F.max("_row").alias("_last"))
    both = last.join(asked.select(*keys, "_day").distinct(), [*keys, "_day"], "full")
    earlier = Window.partitionBy(*keys).orderBy("_day").rangeBetween(Window.unboundedPreceding, -1)
    before = both.select(*keys, "_day", F.last("_last", ignorenulls=True).over(earlier).alias("_before"))
    found = dated.withColumn("_at", F.col(event_time)).join(same_day, [*keys, "_at"], "left").join(before, [*keys, "_day"], "left")
    chosen = F.coalesce("_today", "_before")
    return found.select(*[F.col(c) for c in events.columns], *[chosen[v].alias(v) for v in values])


__all__ = ["latest_known"]
