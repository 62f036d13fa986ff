"""Casino marts over provider-player-day totals.

A casino row is already a total per provider, player and day, and a later
version of the same id revises those totals, so every mart reads the current
version of each id.  Rounds are ``sum(betsnumber)``, not a row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stakeline.functions.columns import as_double, day, money, safe_ratio
from stakeline.operators.calendar import activity_calendar, densify
from stakeline.operators.rolling import rolling_distinct
from stakeline.operators.versions import current_state

KEY = "casinoid"
# Version order of a casino row: landing cursor, insert time, then the totals.
VERSION_ORDER = [
    "__cursor__",
    "insertdate",
    "placementdate",
    "stake",
    "winnings",
    "betsnumber",
    "userid",
    "providername",
    "bookmakerprovidername",
    "providerid",
    "casinotype",
    "casinotypeid",
]
DAILY_COLUMNS = ["date", "casino_stake", "casino_winnings", "casino_ggr", "casino_bets", "casino_actives"]


def current_casino(casino: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Newest version of each casino total; the input is returned as is without ``casinoid``."""
    if KEY not in casino.columns:
        return casino if columns is None else casino.select(*[c for c in columns if c in casino.columns])
    return current_state(casino, KEY, VERSION_ORDER, columns)


def _bets(df: DataFrame) -> F.Column:
    return F.coalesce(F.col("betsnumber").cast("long"), F.lit(0)) if "betsnumber" in df.columns else F.lit(0).cast("long")


def casino_daily(casino: DataFrame, dedup: bool = True) -> DataFrame:
    """Per placement day: stake, winnings, GGR, rounds and distinct players (``dedup=False``: rows are current)."""
    cols = ["userid", "placementdate", "stake", "winnings", "betsnumber"]
    cur = current_casino(casino, cols) if dedup else casino.select(*[c for c in cols if c in casino.columns])
    agg = (
        cur.where(F.col("placementdate").isNotNull())
        .groupBy(day("placementdate").alias("date"))
        .agg(
            F.sum(money("stake")).alias("_stake"),
            F.sum(money("winnings")).alias("_winnings"),
            F.sum(_bets(cur)).alias("casino_bets"),
            F.count_distinct("userid").alias("casino_actives"),
        )
    )
    return agg.select(
        "date",
        as_double("_stake").alias("casino_stake"),
        as_double("_winnings").alias("casino_winnings"),
        as_double(F.col("_stake") - F.col("_winnings")).alias("casino_ggr"),
        "casino_bets",
        "casino_actives",
    )


def _in_range(cur: DataFrame, start: str | None, end: str | None) -> DataFrame:
    d = day("placementdate")
    if start is not None:
        cur = cur.where(d >= F.to_date(F.lit(start)))
    if end is not None:
        cur = cur.where(d <= F.to_date(F.lit(end)))
    return cur


def casino_by_provider(casino: DataFrame, start: str | None = None, end: str | None = None,
                       dedup: bool = True) -> DataFrame:
    """Stake, winnings, GGR and rounds per provider in a placement range, GGR descending.

    The provider is ``providername``; only when that column is absent does the
    upper-case alternative name, and then the id, stand in.  ``dedup=False``
    sums every landed version, for reconciliation with figures built that way.
    """
    name = next((c for c in ("providername", "bookmakerprovidername", "providerid") if c in casino.columns), None)
    rows = current_casino(casino, ["placementdate", "stake", "winnings", "betsnumber", name]) if dedup else casino
    cur = _in_range(rows, start, end)
    agg = (
        cur.where(F.col(name).isNotNull())
        .groupBy(F.col(name).cast("string").alias("provider_name"))
        .agg(
            F.sum(money("stake")).alias("_stake"),
            F.sum(money("winnings")).alias("_winnings"),
            F.sum(_bets(cur)).alias("bets"),
        )
    )
    return agg.select(
        "provider_name",
        as_double("_stake").alias("stake"),
        as_double("_winnings").alias("winnings"),
        as_double(F.col("_stake") - F.col("_winnings")).alias("ggr"),
        "bets",
    ).orderBy(F.desc("ggr"), "provider_name")


def casino_by_type(casino: DataFrame, start: str | None = None, end: str | None = None,
                   dedup: bool = True) -> DataFrame:
    """Stake, winnings and GGR per casino type in a placement range, GGR descending (``dedup`` as above)."""
    name = "casinotype" if "casinotype" in casino.columns else "casinotypeid"
    rows = current_casino(casino, ["placementdate", "stake", "winnings", name]) if dedup else casino
    cur = _in_range(rows, start, end)
    agg = (
        cur.where(F.col(name).isNotNull())
        .groupBy(F.col(name).cast("string").alias("casino_type"))
        .agg(F.sum(money("stake")).alias("_stake"), F.sum(money("winnings")).alias("_winnings"))
    )
    return agg.select(
        "casino_type",
        as_double("_stake").alias("stake"),
        as_double("_winnings").alias("winnings"),
        as_double(F.col("_stake") - F.col("_winnings")).alias("ggr"),
    ).orderBy(F.desc("ggr"), "casino_type")


def casino_rolling_daily(casino: DataFrame, days: int = 30) -> DataFrame:
    """Dense daily casino calendar with trailing activity, the casino twin of the rolling bettor mart.

    Per calendar day from the first to the last placement day: players and
    rounds of the day, the exact number of distinct players over the trailing
    ``days`` days, trailing stake and GGR, and trailing GGR per active player.
    Rows are the current provider-player-day totals.  The distinct count uses
    the +1/-1 event form of ``rolling_distinct`` (two rows per player-day), and
    the trailing sums run over one row per day.
    """
    cols = ["userid", "placementdate", "stake", "winnings", "betsnumber"]
    cur = current_casino(casino, cols).where(F.col("placementdate").isNotNull()).withColumn(
        "pday", day("placementdate")
    )
    daily = cur.groupBy(F.col("pday").alias("date")).agg(
        F.count_distinct("userid").alias("players_daily"),
        F.sum(_bets(cur)).alias("rounds_daily"),
        F.sum(money("stake")).alias("_stake"),
        F.sum(money("stake") - money("winnings")).alias("_ggr"),
    )
    cal = activity_calendar(daily)
    active = rolling_distinct(cur, "userid", "pday", days, calendar=cal)
    trailing = Window.orderBy("date").rowsBetween(-(days - 1), 0)
    dense = densify(daily, cal).select(
        "date",
        "players_daily",
        "rounds_daily",
        F.sum("_stake").over(trailing).alias("_stake30"),
        F.sum("_ggr").over(trailing).alias("_ggr30"),
    )
    act = F.coalesce(F.col("active"), F.lit(0).cast("long"))
    return dense.join(active, "date", "left").select(
        "date",
        "players_daily",
        "rounds_daily",
        act.alias("active_players_30d"),
        as_double("_stake30").alias("casino_stake_30d"),
        as_double("_ggr30").alias("casino_ggr_30d"),
        safe_ratio("_ggr30", act).alias("ggr_per_active_30d"),
    )
