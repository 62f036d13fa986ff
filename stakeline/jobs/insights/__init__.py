"""Player-level revenue breakdown jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from stakeline.plans import insights as I
from stakeline.sources.tables import Tables


def geographic_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Players, GGR and player share per country of current players."""
    t = Tables(spark, base)
    return I.geographic_distribution(t.players, t.betslips, t.casino_play)


def ggr_by_profile_monthly(spark: SparkSession, base: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Monthly settled sportsbook and casino GGR per player profile."""
    t = Tables(spark, base)
    return I.ggr_by_profile_monthly(t.players, t.betslips, t.casino_play, start=start, end=end)


def detailed_breakdown(spark: SparkSession, base: str, start: str | None = None, end: str | None = None,
                       dimensions: Sequence[str] = ("country", "bet_type"), filters: Mapping[str, str | None] | None = None) -> DataFrame:
    """Daily placed stake by chosen dimensions with change from the group's previous day."""
    t = Tables(spark, base)
    return I.detailed_breakdown(t.players, t.betslips, start, end, dimensions, filters)
