"""Intermediate tables that several results read: written once as Parquet in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stakeline.session import scratch_dir


def staged(df: DataFrame, label: str) -> DataFrame:
    """``df`` written below the checkpoint folder and read back, so later scans read only the columns they need."""
    path = scratch_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
