"""Shares of a total over small grouped results."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def share_of_total(grouped: DataFrame, measure: str, name: str = "pct") -> DataFrame:
    """Adds each row's percent of the column total, the denominator at least 1.

    Meant for grouped results with one row per category (segments, countries,
    bet types), whose size does not grow with the data; the total is a window
    over that small result.
    """
    total = F.greatest(F.sum(measure).over(Window.partitionBy()), F.lit(1))
    return grouped.withColumn(name, F.lit(100.0) * F.col(measure).cast("double") / total.cast("double"))
