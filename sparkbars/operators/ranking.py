"""A dense 1..n rank over a whole table without gathering it into one task.

Rows are split into value buckets at approximate quantiles of the leading sort
measure (a bounded list of cut points), ranked inside each bucket in parallel,
and offset by the sizes of the buckets before them (one small row per bucket).
Equal measures always fall into the same bucket, so ties keep the requested
secondary order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_rank(
    df: DataFrame,
    order: Sequence[Column],
    measure: str,
    descending: bool,
    buckets: int = 64,
    out: str = "_rank",
) -> DataFrame:
    """Add `out`: the 1-based position of each row in `order` across the whole table.

    `measure` is the leading sort column (numeric); `descending` says whether
    `order` sorts it high to low. NULL measures sort last.
    """
    cuts = sorted(set(v for v in df.approxQuantile(measure, [i / buckets for i in range(1, buckets)], 0.001)))
    m = F.col(measure)
    bucket = F.lit(len(cuts))
    for i, cut in reversed(list(enumerate(cuts))):
        bucket = F.when(m <= F.lit(cut), F.lit(i)).otherwise(bucket)
    if descending:
        bucket = F.lit(len(cuts)) - bucket
    bucket = F.when(m.isNull(), F.lit(len(cuts) + 1)).otherwise(bucket)
    staged = df.withColumn("_bucket", bucket.cast("int"))
    sizes = staged.groupBy("_bucket").agg(F.count("*").alias("_n"))
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
    ).select("_bucket", "_offset")
    local = F.row_number().over(Window.partitionBy("_bucket").orderBy(*order))
    ranked = staged.withColumn("_local", local).join(F.broadcast(offsets), "_bucket")
    return ranked.withColumn(out, (F.col("_offset") + F.col("_local")).cast("long")).drop(
        "_bucket", "_local", "_offset"
    )
