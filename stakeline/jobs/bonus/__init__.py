"""Bonus, campaign and free-bet jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stakeline.plans import bonus as B
from stakeline.sources.tables import Tables


def first_deposit_campaigns(spark: SparkSession, base: str) -> DataFrame:
    """Ids of first-deposit campaigns."""
    return B.first_deposit_campaigns(Tables(spark, base).campaigns)


def first_deposit_bonus_daily(spark: SparkSession, base: str) -> DataFrame:
    """Daily spend bonuses of first-deposit campaigns."""
    t = Tables(spark, base)
    return B.first_deposit_bonus_daily(t.bonus_grants, t.campaigns)


def bonus_by_campaign_daily(spark: SparkSession, base: str) -> DataFrame:
    """Daily spend bonuses per campaign with the first-deposit flag."""
    t = Tables(spark, base)
    return B.bonus_by_campaign_daily(t.bonus_grants, t.campaigns)


def bonus_daily(spark: SparkSession, base: str) -> DataFrame:
    """The daily bonus mart."""
    t = Tables(spark, base)
    return B.bonus_daily(t.bonus_grants, t.campaigns)


def bonus_summary(spark: SparkSession, base: str) -> DataFrame:
    """One-row summary of the campaign and free-bet catalogues."""
    t = Tables(spark, base)
    return B.bonus_summary(t.campaigns, t.freebets)


def campaigns_by_status(spark: SparkSession, base: str, status: str = "active") -> DataFrame:
    """Campaigns whose status text matches, ignoring case."""
    return B.campaigns_by_status(Tables(spark, base).campaigns, status)


def campaign_performance(spark: SparkSession, base: str) -> DataFrame:
    """Every campaign with its bonused users and credited spend."""
    t = Tables(spark, base)
    return B.campaign_performance(t.campaigns, t.bonus_grants)


def freebet_funnel(spark: SparkSession, base: str) -> DataFrame:
    """Free bets issued, used, expired and pending."""
    return B.freebet_funnel(Tables(spark, base).freebets)


def campaign_return(spark: SparkSession, base: str, today: str = "2024-06-30") -> DataFrame:
    """Revenue of each campaign's players in the 30 days from their first bonus against the 30 before, less the cost."""
    t = Tables(spark, base)
    return B.campaign_return(t.campaigns, t.bonus_grants, t.betslips, t.casino_play, today)
