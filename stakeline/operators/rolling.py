"""Exact rolling distinct counts.

Spark rejects distinct aggregates over sliding windows, and a range join of
every day against the 30 days before it multiplies the data by 30.  Instead,
from the distinct (user, day) pairs each user emits +1 on an active day and
-1 on the day its activity stops counting: 30 days later, or earlier if the
user is active again before then (the two events then cancel).  A running
sum of the per-day deltas over the calendar is the exact number of distinct
users in the trailing window.  That is two rows per user-day instead of
thirty, and only the per-day totals reach the final (one row per day) window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stakeline.operators.calendar import activity_calendar, densify


def rolling_distinct(activity: DataFrame, key: str, date_col: str, days: int = 30,
                     calendar: DataFrame | None = None) -> DataFrame:
    """``date, active``: distinct ``key`` values active on days d-(days-1)..d, for every calendar day.

    ``activity`` holds one row per event with a key and a date; the default
    calendar runs from the first to the last active day.
    """
    pairs = (
        activity.select(F.col(key).alias("_k"), F.col(date_col).alias("date"))
        .where(F.col("_k").isNotNull() & F.col("date").isNotNull())
        .distinct()
    )
    # The next active day of the same key; a key has at most one row per calendar day.
    pairs = pairs.withColumn("_next", F.lead("date").over(Window.partitionBy("_k").orderBy("date")))
    nxt = F.col("_next")
    expiry = F.date_add("date", days)
    stop = F.when(nxt.isNotNull() & (nxt < expiry), nxt).otherwise(expiry)
    deltas = pairs.select(
        F.explode(
            F.array(
                F.struct(F.col("date").alias("d"), F.lit(1).alias("delta")),
                F.struct(stop.alias("d"), F.lit(-1).alias("delta")),
            )
        ).alias("e")
    )
    per_day = deltas.groupBy(F.col("e.d").alias("date")).agg(F.sum("e.delta").cast("long").alias("delta"))
    cal = calendar if calendar is not None else activity_calendar(pairs)
    dense = densify(per_day, cal)
    running = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return dense.select("date", F.sum("delta").over(running).cast("long").alias("active"))
