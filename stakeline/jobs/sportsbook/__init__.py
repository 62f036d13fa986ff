"""Sportsbook jobs over the betslip change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stakeline.jobs import DEFAULT_END, DEFAULT_START
from stakeline.plans import players as P
from stakeline.plans import sportsbook as S
from stakeline.sources.tables import Tables


def current_betslips(spark: SparkSession, base: str) -> DataFrame:
    """Newest landed version of every betslip."""
    return S.current_betslips(Tables(spark, base).betslips)


def betslips_placed_daily(spark: SparkSession, base: str) -> DataFrame:
    """Placement-day bettors, slips, stake and open exposure."""
    return S.betslips_placed_daily(Tables(spark, base).betslips)


def betslips_settled_daily(spark: SparkSession, base: str) -> DataFrame:
    """Payment-day settled stake, winnings, GGR, hold and rates."""
    return S.betslips_settled_daily(Tables(spark, base).betslips)


def betslips_daily(spark: SparkSession, base: str) -> DataFrame:
    """The daily sportsbook mart on the union of placement and payment days."""
    return S.betslips_daily(Tables(spark, base).betslips)


def betslips_by_status(spark: SparkSession, base: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Current slips placed in the range per status."""
    return S.betslips_by_status(Tables(spark, base).betslips, start, end)


def betslips_by_type(spark: SparkSession, base: str, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
    """Current slips placed in the range per bet type."""
    return S.betslips_by_type(Tables(spark, base).betslips, start, end)


def bet_type_breakdown(spark: SparkSession, base: str, start: str = DEFAULT_START, end: str = DEFAULT_END,
                       k: int = 10) -> DataFrame:
    """Slips, share, stake, revenue and margin per bet type, top k by slips."""
    return S.bet_type_breakdown(Tables(spark, base).betslips, start, end, k)


def betslips_of_filtered_users(spark: SparkSession, base: str, territory: str = "east",
                               status: str = "active") -> DataFrame:
    """Current slips of current non-test players passing territory and status filters."""
    t = Tables(spark, base)
    users = P.filter_users(P.current_players(t.players), territory=territory, status=status)
    return S.betslips_of_users(t.betslips, users)
