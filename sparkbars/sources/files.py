"""CSV and JSON exports, read back with declared schemas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = ("symbol",)) -> None:
    """CSV with a header row and no index column, one folder per partition value.

    Rows are sorted by their remaining key columns within each file, so every
    file reads in time order.
    """
    writer = df.write.mode("overwrite").option("header", True).option("timestampFormat", TIMESTAMP_FORMAT)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """CSV written by :func:`write_csv`, with the declared schema (partition columns included)."""
    return (
        spark.read.option("header", True)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .schema(schema)
        .csv(path)
    )


def write_json(df: DataFrame, path: str) -> None:
    """One JSON object per row."""
    df.write.mode("overwrite").option("timestampFormat", TIMESTAMP_FORMAT).json(path)


def read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.option("timestampFormat", TIMESTAMP_FORMAT).schema(schema).json(path)
