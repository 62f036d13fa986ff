"""Calendar operators: dense day ranges, aligning daily tables, re-graining.

Daily tables have one row per day, so their size is bounded by the length of
the calendar (a few thousand rows for a decade), not by the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType


def _date(v: str | Column) -> Column:
    return F.to_date(F.lit(v)) if isinstance(v, str) else v


def day_range(spark: SparkSession, start: str | Column, end: str | Column) -> DataFrame:
    """One row per calendar day from start to end inclusive; none when end < start."""
    s, e = _date(start), _date(end)
    return spark.range(1).select(F.explode(F.when(s <= e, F.sequence(s, e))).alias("date"))


def activity_calendar(daily: DataFrame, date_col: str = "date") -> DataFrame:
    """Every calendar day from the first to the last date present in ``daily``."""
    bounds = daily.agg(F.min(date_col).alias("_lo"), F.max(date_col).alias("_hi"))
    return bounds.select(
        F.explode(F.when(F.col("_lo") <= F.col("_hi"), F.sequence("_lo", "_hi"))).alias("date")
    )


def fill_zero(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace nulls in numeric ``columns`` by 0 of the column's own type."""
    types = dict(df.dtypes)
    return df.select(
        *[
            F.coalesce(F.col(c), F.lit(0).cast(types[c])).alias(c) if c in columns else F.col(c)
            for c in df.columns
        ]
    )


def densify(daily: DataFrame, calendar: DataFrame, date_col: str = "date") -> DataFrame:
    """Left join a daily table onto a calendar; missing measures become 0."""
    keyed = daily if date_col == "date" else daily.withColumnRenamed(date_col, "date")
    joined = calendar.select("date").join(keyed, "date", "left")
    measures = [c for c in keyed.columns if c != "date"]
    return fill_zero(joined, measures).select("date", *measures)


def align_daily(*tables: DataFrame, date_col: str = "date") -> DataFrame:
    """Line daily tables up on the union of their dates; missing measures become 0."""
    out = tables[0]
    for t in tables[1:]:
        out = out.join(t, date_col, "full")
    measures = [c for c in out.columns if c != date_col]
    return fill_zero(out, measures)


def period_start(date: str | Column, grain: str) -> Column:
    """First day of the bucket holding ``date``: the day itself, its Monday, or the 1st of its month."""
    d = F.col(date) if isinstance(date, str) else date
    if grain == "day":
        return d
    if grain == "week":
        return F.date_trunc("week", d).cast("date")
    if grain == "month":
        return F.trunc(d, "month")
    raise ValueError(f"unknown grain {grain!r}")


def regrain(daily: DataFrame, grain: str, avg_fields: Sequence[str] = (), date_col: str = "date") -> DataFrame:
    """Aggregate a daily table to weeks (Monday start) or months.

    Numeric columns are summed, ``avg_fields`` average their non-null values,
    other columns take the value of the bucket's first day; ``days`` counts the
    daily rows in the bucket.
    """
    numeric = {f.name for f in daily.schema.fields if isinstance(f.dataType, NumericType)}
    aggs = [F.count(F.lit(1)).alias("days")]
    for c in daily.columns:
        if c == date_col:
            continue
        if c in avg_fields:
            aggs.append(F.avg(c).alias(c))
        elif c in numeric:
            aggs.append(F.sum(c).alias(c))
        else:
            aggs.append(F.min_by(c, date_col).alias(c))
    return daily.groupBy(period_start(date_col, grain).alias("period_start")).agg(*aggs)


def in_range(df: DataFrame, start: str | None, end: str | None, date_col: str = "date") -> DataFrame:
    """Rows whose date lies in [start, end]; either bound may be absent."""
    if start is not None:
        df = df.where(F.col(date_col) >= F.to_date(F.lit(start)))
    if end is not None:
        df = df.where(F.col(date_col) <= F.to_date(F.lit(end)))
    return df


def calendar_window(days: int, date_col: str = "date") -> Window:
    """Trailing window over the last ``days`` calendar days (not rows) of a one-row-per-day table."""
    return Window.orderBy(F.unix_date(F.col(date_col))).rangeBetween(-(days - 1), 0)
