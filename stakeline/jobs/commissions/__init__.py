"""Agent commission jobs over the combined commissions table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stakeline.plans import commissions as K
from stakeline.plans import network as N
from stakeline.sources.tables import Tables


def union_commissions(spark: SparkSession, base: str) -> DataFrame:
    """All commission rows stacked by name and tagged with their view."""
    return K.tagged_commissions(Tables(spark, base).commissions)


def commissions_summary(spark: SparkSession, base: str) -> DataFrame:
    """Total, sport and casino commissions and the number of agents."""
    return K.commissions_summary(K.tagged_commissions(Tables(spark, base).commissions))


def commissions_daily(spark: SparkSession, base: str) -> DataFrame:
    """Daily commissions with their stake and winnings."""
    return K.commissions_daily(K.tagged_commissions(Tables(spark, base).commissions))


def top_agents(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The agents with the highest total commission."""
    return K.top_agents(K.tagged_commissions(Tables(spark, base).commissions), k)


def agent_hierarchy(spark: SparkSession, base: str) -> DataFrame:
    """Agents by role with their direct players, the stake of these and the agents' own commissions."""
    t = Tables(spark, base)
    return N.agent_hierarchy(t.hierarchy, t.betslips, t.casino_play, t.commissions)


def commission_audit(spark: SparkSession, base: str) -> DataFrame:
    """Every commission with its reported stake and what the agent's accounts played in its period."""
    t = Tables(spark, base)
    return N.commission_audit(t.commissions, t.hierarchy, t.betslips, t.casino_play)
