"""Full snapshots of catalogue tables: a dated copy plus the latest copy.

Dated copies are partitions ``snapshot_id=<id>`` of a history table, written
with dynamic partition overwrite so that earlier snapshots stay and a retry of
the same id replaces only its own partition.  The latest copy is overwritten
whole, so a part (a commission view, say) that is empty now is empty there too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_snapshot(df: DataFrame, root: str, snapshot_id: str, by: Sequence[str] = (),
                   keep_on_empty: bool = True) -> DataFrame:
    """Write ``root/history`` (dated) and ``root/latest``; returns the dated copy read back.

    With ``keep_on_empty`` an empty pull writes nothing, so the previous
    latest snapshot stays in place.
    """
    spark = df.sparkSession
    root = root.rstrip("/")
    tagged = df.withColumn("snapshot_id", F.lit(snapshot_id))
    if keep_on_empty and df.isEmpty():
        return spark.createDataFrame([], tagged.schema)
    (
        tagged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by, "snapshot_id")
        .parquet(f"{root}/history")
    )
    latest = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    (latest.partitionBy(*by) if by else latest).parquet(f"{root}/latest")
    dated = spark.read.schema(tagged.schema).option("basePath", f"{root}/history").parquet(f"{root}/history")
    return dated.where(F.col("snapshot_id") == snapshot_id).select(*tagged.columns)


def read_latest(df_root: str, spark) -> DataFrame:
    return spark.read.parquet(f"{df_root.rstrip('/')}/latest")
