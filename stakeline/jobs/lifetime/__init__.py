"""Jobs on players over time: lifetime value, retention, history and the revenue cube."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stakeline.plans import lifetime as L
from stakeline.sources.tables import Tables


def player_value(spark: SparkSession, base: str) -> DataFrame:
    """Lifetime cash flow, revenue, bonus cost and net revenue of every current player."""
    t = Tables(spark, base)
    return L.player_value(t.players, t.betslips, t.casino_play, t.transfers, t.bonus_grants, t.first_deposits)


def retention_cohorts(spark: SparkSession, base: str) -> DataFrame:
    """Share of each monthly registration cohort that still plays in every later month."""
    t = Tables(spark, base)
    return L.retention_cohorts(t.players, t.betslips, t.casino_play)


def revenue_by_player_history(spark: SparkSession, base: str) -> DataFrame:
    """Periods of equal status and profile per player, with the revenue of bets placed in each."""
    t = Tables(spark, base)
    return L.revenue_by_player_history(t.players, t.betslips)


def revenue_cube(spark: SparkSession, base: str, start: str = "2024-02", end: str = "2024-05", status: str | None = "enabled") -> DataFrame:
    """Monthly players and revenue by territory, profile and product, with all subtotals."""
    t = Tables(spark, base)
    return L.revenue_cube(t.players, t.betslips, t.casino_play, start, end, status=status)
