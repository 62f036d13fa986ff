"""Player jobs: registrations, profiles, statuses, first deposits, cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stakeline.plans import churn as C
from stakeline.plans import players as P
from stakeline.sources.tables import Tables


def registrations_daily(spark: SparkSession, base: str) -> DataFrame:
    """Non-test players per day of their first creation."""
    return P.registrations_daily(Tables(spark, base).players)


def registrations_by_profile(spark: SparkSession, base: str) -> DataFrame:
    """Daily registrations by the profile on each player's earliest row."""
    return P.registrations_by_profile(Tables(spark, base).players)


def users_by_profile(spark: SparkSession, base: str) -> DataFrame:
    """Current non-test players per profile, largest first."""
    return P.users_by_profile(Tables(spark, base).players)


def current_players(spark: SparkSession, base: str) -> DataFrame:
    """Current version of every non-test player."""
    return P.current_players(Tables(spark, base).players)


def user_status_breakdown(spark: SparkSession, base: str) -> DataFrame:
    """Current players per account status, largest first."""
    return P.user_status_breakdown(Tables(spark, base).players)


def account_health(spark: SparkSession, base: str) -> DataFrame:
    """One row of current accounts by compliance-relevant status."""
    return P.account_health(Tables(spark, base).players)


def users_with_balances(spark: SparkSession, base: str) -> DataFrame:
    """Current non-test players with their wallet snapshot values."""
    t = Tables(spark, base)
    return P.users_with_balances(t.players, t.balances)


def filtered_registrations(spark: SparkSession, base: str, territory: str = "east",
                           status: str = "active") -> DataFrame:
    """Registrations per day among current players passing territory and status filters."""
    return P.filtered_registrations(Tables(spark, base).players, territory=territory, status=status)


def ftd_daily(spark: SparkSession, base: str) -> DataFrame:
    """First-time depositors per day of their earliest first deposit."""
    return P.ftd_daily(Tables(spark, base).first_deposits)


def registration_deposit_lag(spark: SparkSession, base: str) -> DataFrame:
    """Days from each player's first registration to their first deposit."""
    t = Tables(spark, base)
    return P.registration_deposit_lag(t.players, t.first_deposits)


def conversion_cohorts(spark: SparkSession, base: str) -> DataFrame:
    """Registration-day cohorts with 7- and 30-day deposit conversion."""
    t = Tables(spark, base)
    return P.conversion_cohorts(t.players, t.first_deposits)


def first_deposit_curve(spark: SparkSession, base: str) -> DataFrame:
    """Share of each monthly registration cohort that has deposited n days after registering."""
    t = Tables(spark, base)
    return P.first_deposit_curve(t.players, t.first_deposits)


def churn_risk(spark: SparkSession, base: str, as_of: str = "2024-05-31") -> DataFrame:
    """Probability that each active player does not play in the 30 days after ``as_of``, so that retention work starts in time."""
    t = Tables(spark, base)
    return C.churn_risk(t.betslips, t.casino_play, t.transfers, t.logins, as_of)


def churn_model_quality(spark: SparkSession, base: str, as_of: str = "2024-05-31") -> DataFrame:
    """How well the churn model, and the last play alone, rank the players of the newest period with a known outcome."""
    t = Tables(spark, base)
    examples, _ = C.churn_examples(t.betslips, t.casino_play, t.transfers, t.logins, as_of)
    return spark.createDataFrame(list(C.held_out_quality(examples).items()), "signals string, area_under_curve double")
