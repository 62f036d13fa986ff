"""Rolling activity, session and feed-profile jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakeline.jobs import DEFAULT_NOW
from stakeline.plans import activity as A
from stakeline.plans.range_actives import actives_in_every_range, returning_players
from stakeline.session import scratch_dir
from stakeline.sources import profiles
from stakeline.sources.tables import Tables


def rolling_active_bettors(spark: SparkSession, base: str, days: int = 30) -> DataFrame:
    """Exact distinct bettors over the trailing 30 days, every calendar day."""
    return A.rolling_active_bettors(Tables(spark, base).betslips, days)


def rolling_daily(spark: SparkSession, base: str, days: int = 30) -> DataFrame:
    """The dense rolling activity mart."""
    return A.rolling_daily(Tables(spark, base).betslips, days)


def recent_sessions(spark: SparkSession, base: str, limit: int = 50) -> DataFrame:
    """The newest logins."""
    logins = Tables(spark, base).logins
    return (
        logins.where(F.col("logindate").isNotNull())
        .orderBy(F.desc("logindate"), F.asc("userid"), F.asc_nulls_last("logoutdate"))
        .limit(limit)
        .select("userid", "logindate", "logoutdate")
    )


def profile_batch(spark: SparkSession, base: str) -> DataFrame:
    """Row count, distinct keys and cursor span of the betslip log."""
    return profiles.profile_batch(Tables(spark, base).betslips, "betslipid", "__cursor__")


def profile_freshness(spark: SparkSession, base: str, as_of: str = DEFAULT_NOW, days: int = 7) -> DataFrame:
    """Cursor statistics of the last days and the five newest cursors of the betslip log."""
    return profiles.profile_freshness(Tables(spark, base).betslips, "__cursor__", as_of, days)


def active_players_any_range(spark: SparkSession, base: str, first: str = "2024-01-01", last: str = "2024-06-30", out: str | None = None) -> DataFrame:
    """Different active players of every date range, answered from a stored mart of returning players."""
    t = Tables(spark, base)
    target = out or scratch_dir(spark, "returning-players")
    returning_players(t.betslips, t.casino_play).coalesce(1).write.mode("overwrite").parquet(target)
    return actives_in_every_range(spark.read.parquet(target), first, last)
