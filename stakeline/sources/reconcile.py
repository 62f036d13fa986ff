"""Audit of landed logs: find the source rows that incremental pulls missed, and land exactly those.

Source and log are first compared by counts and hash sums, one pair per change day and slice of the rows.  Only slices
that differ are then compared row by row, so a clean log costs two scans and a tiny shuffle, and a late commit costs the
rows of a few slices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakeline.functions.columns import day
from stakeline.sources.landing import append_increment, read_log
from stakeline.sources.staging import staged
from stakeline.sources.tables import CURSOR, require_columns

_NO_DAY = "0001-01-01"


def missing_rows(source: DataFrame, log: DataFrame, cursor: str, slices: int = 64) -> tuple[DataFrame, DataFrame]:
    """The source rows that ``log`` lacks, and per change day the rows of both.

    Rows are the same if all source columns are equal, null to null.  A row that stands more often in the source comes
    as often as it lacks.
    """
    columns = source.columns

    def sliced(rows: DataFrame, side: int) -> DataFrame:
        mark = F.xxhash64(*columns)
        return rows.select(
            *columns, F.lit(side).alias("_side"), mark.alias("_mark"), F.pmod(mark, F.lit(slices)).alias("_slice"),
            F.coalesce(day(cursor), F.lit(_NO_DAY).cast("date")).alias("_day"),
        )

    both = sliced(source, 1).unionByName(sliced(log.select(columns), -1))
    mine = F.col("_side") > 0
    cells = staged(both.groupBy("_day", "_slice").agg(
        F.count_if(mine).alias("source_rows"), F.count_if(~mine).alias("landed_rows"),
        F.sum(F.col("_side") * F.col("_mark").cast("decimal(38,0)")).alias("gap"),
    ), "log-audit")
    # At most ``slices`` rows per day of the calendar.
    differing = F.broadcast(cells.where("source_rows != landed_rows or gap != 0").select("_day", "_slice"))
    counted = both.join(differing, ["_day", "_slice"], "left_semi").groupBy(*columns).agg(F.sum("_side").alias("_lacks"))
    lacking = counted.where("_lacks > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "_lacks"))).select(columns)
    days = cells.groupBy(F.nullif("_day", F.lit(_NO_DAY).cast("date")).alias("change_date")).agg(
        F.sum("source_rows").alias("source_rows"), F.sum("landed_rows").alias("landed_rows")
    )
    return lacking, days


def reconcile_log(source: DataFrame, log_path: str, cursor: str, batch_id: str, feed: str = "source") -> DataFrame:
    """Land what the log lacks as the batch ``batch_id``; earlier batches and the stored cursor stay as they are.

    Returns one row per change day with missing rows: ``feed, change_date, source_rows, landed_rows, missing_rows``, as they
    were before.  ``batch_id`` must be new to the log; a second audit under another one finds and lands nothing.
    """
    spark = source.sparkSession
    require_columns(source, [cursor], feed)
    log = read_log(spark, log_path, source.withColumn("batch_id", F.lit("")).schema)
    if not log.where(F.col("batch_id") == batch_id).isEmpty():
        raise ValueError(f"{feed}: batch {batch_id} has landed before")
    lacking, days = missing_rows(source, log, cursor)
    lacking = staged(lacking.withColumn(CURSOR, F.col(cursor).cast("timestamp_ntz")), f"missing-{feed}")
    if not lacking.isEmpty():
        append_increment(lacking, log_path, batch_id)
    missing = lacking.groupBy(day(cursor).alias("missed")).agg(F.count("*").alias("missing_rows"))
    return days.join(missing, F.col("change_date").eqNullSafe(F.col("missed"))).select(
        F.lit(feed).alias("feed"), "change_date", "source_rows", "landed_rows", "missing_rows"
    )
