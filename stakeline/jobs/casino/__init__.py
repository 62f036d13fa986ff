"""Casino jobs over provider-player-day totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stakeline.jobs import DEFAULT_END, DEFAULT_START
from stakeline.plans import casino as C
from stakeline.sources.tables import Tables


def casino_daily(spark: SparkSession, base: str) -> DataFrame:
    """The daily casino mart."""
    return C.casino_daily(Tables(spark, base).casino_play)


def casino_by_provider(spark: SparkSession, base: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Casino totals per provider in the range, GGR descending."""
    return C.casino_by_provider(Tables(spark, base).casino_play, start, end)


def casino_by_type(spark: SparkSession, base: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Casino totals per casino type in the range, GGR descending."""
    return C.casino_by_type(Tables(spark, base).casino_play, start, end)


def casino_rolling_daily(spark: SparkSession, base: str) -> DataFrame:
    """Dense daily casino calendar with 30-day distinct players, stake and GGR."""
    return C.casino_rolling_daily(Tables(spark, base).casino_play)
