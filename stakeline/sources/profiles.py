"""Quality and freshness profiles of a landed change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def profile_batch(df: DataFrame, key: str, ts: str) -> DataFrame:
    """One row: rows, distinct non-null keys, rows with a cursor, least and greatest cursor."""
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(key).alias("distinct_keys"),
        F.count(ts).alias("non_null_ts"),
        F.min(ts).alias("min_ts"),
        F.max(ts).alias("max_ts"),
    )


def profile_freshness(df: DataFrame, cursor: str, as_of: str, days: int = 7, newest: int = 5) -> DataFrame:
    """A 'window' row with count, least and greatest cursor in [as_of - days, as_of], then the newest cursors.

    The newest cursors come from a top-k (a bounded sort per partition, then a
    merge of k rows per partition), never a full sort.
    """
    hi = F.lit(as_of).cast("timestamp_ntz")
    lo = hi - F.expr(f"INTERVAL {days} DAYS")
    c = F.col(cursor)
    window = df.where(c.between(lo, hi)).agg(
        F.count(F.lit(1)).alias("n"), F.min(cursor).alias("ts_min"), F.max(cursor).alias("ts_max")
    ).select(
        F.lit("window").alias("kind"), F.lit(0).alias("rank"), "n", "ts_min", "ts_max",
        F.lit(None).cast("timestamp_ntz").alias("ts"),
    )
    top = df.where(c.isNotNull()).select(c.alias("ts")).orderBy(F.desc("ts")).limit(newest)
    ranked = top.select(
        F.lit("newest").alias("kind"),
        F.row_number().over(Window.orderBy(F.desc("ts"))).cast("int").alias("rank"),
        F.lit(None).cast("long").alias("n"),
        F.lit(None).cast("timestamp_ntz").alias("ts_min"),
        F.lit(None).cast("timestamp_ntz").alias("ts_max"),
        "ts",
    )
    return window.unionByName(ranked)


def import_status(runs: DataFrame, as_of: str, hours: int = 24) -> DataFrame:
    """Per feed: the last run's status, start and duration, and runs and successes in the last ``hours``.

    ``runs`` is a landing run log (``feed, batch_id, started_at, duration_s,
    status, rows``); one aggregation per feed, so the result has one row per feed.
    """
    hi = F.lit(as_of).cast("timestamp_ntz")
    lo = hi - F.expr(f"INTERVAL {hours} HOURS")
    recent = F.col("started_at").between(lo, hi)
    last = F.max_by(F.struct(F.lower(F.trim("status")).alias("status"), "started_at", "duration_s", "rows"), F.struct("started_at", "batch_id"))
    agg = runs.groupBy("feed").agg(
        last.alias("_last"),
        F.count_if(recent).alias("runs_24h"),
        F.count_if(recent & F.lower(F.trim("status")).isin("success", "empty")).alias("successes_24h"),
    )
    return agg.select(
        "feed",
        F.col("_last.status").alias("last_status"),
        F.col("_last.started_at").alias("last_run_at"),
        F.col("_last.duration_s").alias("last_duration_s"),
        F.col("_last.rows").alias("last_rows"),
        "runs_24h",
        "successes_24h",
    ).orderBy("feed")
