"""Table-wide values attached to every row.

A table-wide value, such as the newest date of a feed, a switch chosen from
the whole table or a total, is a one-row aggregate.  It is attached as a
scalar subquery: Spark computes it once, before the query that uses it, and
ships the value to the tasks with the plan.  No join is planned, nothing is
shuffled or broadcast for it, and Spark merges several values taken from the
same aggregate into one computation.  A frame with more than one row is an
error at run time; an empty frame gives nulls.

Several one-row results that together form one report row (the totals of
each domain over a date range) are put side by side by stacking and one
aggregate instead, so they stay in a single plan whose jobs run together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_values(df: DataFrame, one_row: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """``df`` with the columns of the one-row frame ``one_row`` (all, or ``columns``) added to every row."""
    names = list(columns) if columns is not None else one_row.columns
    return df.select("*", *[one_row.select(c).scalar().alias(c) for c in names])


def side_by_side(*one_row: DataFrame) -> DataFrame:
    """One row holding the columns of several one-row frames, which must not share column names.

    The frames are stacked by name (a column a frame lacks is null) and
    collapsed by one aggregate that keeps each column's value from the frame
    that has it.  All frames stay in one plan, so their jobs run side by side,
    and the stacked table has one row per frame.
    """
    names = [c for df in one_row for c in df.columns]
    if len(names) != len(set(names)):
        raise ValueError("one-row frames share a column name")
    tag = "__part"
    stacked = None
    for i, df in enumerate(one_row):
        tagged = df.withColumn(tag, F.lit(i))
        stacked = tagged if stacked is None else stacked.unionByName(tagged, allowMissingColumns=True)
    if stacked is None:
        raise ValueError("no frames given")
    owner = {c: i for i, df in enumerate(one_row) for c in df.columns}
    return stacked.agg(*[F.max_by(F.col(c), F.col(tag) == owner[c]).alias(c) for c in names])
