"""Compliance and operations jobs: self-exclusions, coming events, agent networks and landing runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakeline.jobs import DEFAULT_AS_OF
from stakeline.plans import compliance as C
from stakeline.plans.network import agent_network as network
from stakeline.sources import profiles
from stakeline.sources.tables import Tables


def self_exclusion_summary(spark: SparkSession, base: str) -> DataFrame:
    """Self-exclusions and players by status, by period and overall."""
    return C.self_exclusion_summary(Tables(spark, base).self_exclusions)


def self_exclusion_breaches(spark: SparkSession, base: str) -> DataFrame:
    """Bets, casino play, deposits and logins of self-excluded players."""
    t = Tables(spark, base)
    return C.self_exclusion_breaches(t.self_exclusions, t.betslips, t.casino_play, t.transfers, t.logins)


def upcoming_events(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF, limit: int = 20) -> DataFrame:
    """The next sporting events from a time on, soonest first."""
    return C.upcoming_events(Tables(spark, base).event_program, as_of, limit)


def agent_network(spark: SparkSession, base: str) -> DataFrame:
    """Size, depth and revenue of every agent's whole downline, next to the agent's commissions."""
    t = Tables(spark, base)
    return network(t.hierarchy, t.betslips, t.casino_play, t.commissions)


def import_status(spark: SparkSession, base: str, as_of: str | None = None) -> DataFrame:
    """Each feed's last landing run, and its runs and successes in the 24 hours up to ``as_of`` (the newest run)."""
    runs = Tables(spark, base).import_runs.distinct()
    newest = as_of or str(runs.agg(F.max("started_at")).first()[0])
    return profiles.import_status(runs, newest)


def unplayed_withdrawals(spark: SparkSession, base: str) -> DataFrame:
    """Deposited money that players withdraw again without having played it, per player and day."""
    t = Tables(spark, base)
    return C.unplayed_withdrawals(t.transfers, t.betslips, t.casino_play)
