"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkbars.plans.common import work_dir


def write(df: DataFrame, name: str, file_rows: int = 0) -> str:
    """Write `df` to a new folder under ``spark.checkpoint.dir``; returns the folder.

    A task reads thousands of rows of a file at once. Where rows are large, `file_rows` limits
    how many a file holds, and so the memory that reading takes (0: no limit).
    """
    path = work_dir(df.sparkSession, name)
    df.write.option("maxRecordsPerFile", file_rows).parquet(path)
    return path


def save(df: DataFrame, name: str, file_rows: int = 0) -> DataFrame:
    """Write `df` under ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage: later steps start from files that survive the loss
    of any executor, and values that depend on row order stay fixed.
    """
    return df.sparkSession.read.schema(df.schema).parquet(write(df, name, file_rows))


def whole_text(column: str | Column = "text") -> Column:
    """The text, with NULL counted as empty."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))
