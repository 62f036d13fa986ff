"""Player segments at many past dates, and how players move between them.

Every log is read once for all dates.  A slip's version counts at the dates from its landing until the next version's,
so one pass over the versions of a slip tells its state at every date, and only states inside a date's 30-day window go
on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stakeline.functions.columns import SETTLED_STATUS, as_double, day, money
from stakeline.plans import players as P
from stakeline.plans import sportsbook as S
from stakeline.plans.rfm import RECENCY_CAP, rfm_rescore
from stakeline.sources.staging import staged
from stakeline.sources.tables import CURSOR


def _at(dates: Sequence[str], *known: Column) -> Column:
    """The dates at which all conditions hold, as an array to explode."""
    return F.array_compact(F.array(*[F.when(F.lit(True) & known_at, F.lit(d).cast("date")) for d, known_at in zip(dates, known)]))


def _midnight(date: str, days: int = 0) -> Column:
    return F.date_add(F.lit(date).cast("date"), days).cast("timestamp_ntz")


def features_by_date(players: DataFrame, betslips: DataFrame, logins: DataFrame, dates: Sequence[str], days: int = 30) -> DataFrame:
    """The features that the segments rest on, per ``date`` and player, from the rows that existed at the date's end.

    They are those of ``rfm_features`` as of the date's midnight over the logs cut off at the end of the date.
    """
    users = P.without_test_users(players)
    order = F.struct(*[c for c in P.VERSION_ORDER if c in users.columns])
    scored = users.select(
        "userid", order.alias("version"), "lastlogin", F.explode(_at(dates, *[F.col(CURSOR) <= _midnight(d, 1) for d in dates])).alias("date")
    ).groupBy("date", "userid").agg(F.max_by("lastlogin", "version").alias("lastlogin"))

    ordered = [c for c in S.VERSION_ORDER if c in betslips.columns]
    versions = Window.partitionBy(S.KEY).orderBy(*[F.col(c).asc_nulls_first() for c in ordered])
    slips = betslips.select(S.KEY, *ordered).withColumn("next", F.lead(CURSOR).over(versions))

    def counts_at(d: str) -> Column:
        current = (F.col(CURSOR) <= _midnight(d, 1)) & (F.col("next").isNull() | (F.col("next") > _midnight(d, 1)))
        return current & F.col("paymentdate").between(_midnight(d, -days), _midnight(d, 1))

    settled = F.col("betslipstatus") == SETTLED_STATUS
    bets = slips.select("userid", "stake", "winnings", "betslipstatus", F.explode(_at(dates, *map(counts_at, dates))).alias("date")).groupBy("date", "userid").agg(
        F.count("*").alias("bets"), F.sum(F.when(settled, money("stake"))).alias("stake"), F.sum(F.when(settled, money("winnings"))).alias("winnings")
    )
    since = F.col("logindate") >= F.date_add("date", -days).cast("timestamp_ntz")
    sessions = staged(
        logins.where("logindate is not null").select("userid", "logindate", F.explode(_at(dates, *[F.col("logindate") <= _midnight(d, 1) for d in dates])).alias("date"))
        .groupBy("date", "userid").agg(F.max("logindate").alias("last"), F.count_if(since).alias("sessions")), "sessions-by-date"
    )
    # One row per date: whether anyone had logged in by then.
    logged = F.broadcast(sessions.select("date").distinct().withColumn("logged", F.lit(True)))
    rows = staged(scored.join(bets, ["date", "userid"], "left").join(sessions, ["date", "userid"], "left").join(logged, "date", "left"), "features-by-date")
    by_sessions = F.broadcast(rows.groupBy("date").agg(F.coalesce(F.bool_or(F.col("sessions") > 0), F.lit(False)).alias("by_sessions")))
    last = F.when(F.col("logged"), F.col("last")).otherwise(F.col("lastlogin"))
    gap = F.datediff("date", day(last))
    none = F.lit(0).cast("decimal(38,4)")
    stake, winnings = (F.coalesce(F.col(x).cast("decimal(38,4)"), none) for x in ("stake", "winnings"))
    return rows.join(by_sessions, "date").select(
        "date", "userid", F.when(gap.isNull(), RECENCY_CAP).otherwise(F.least(F.greatest(gap, F.lit(0)), F.lit(RECENCY_CAP))).alias("recency_days"),
        F.coalesce(F.when(F.col("by_sessions"), F.col("sessions")).otherwise(F.col("bets")), F.lit(0)).alias("frequency_30d"),
        as_double(stake).alias("monetary_30d"), as_double(stake - winnings).alias("ggr_30d"),
    )


def segment_migration(players: DataFrame, betslips: DataFrame, logins: DataFrame, dates: Sequence[str]) -> DataFrame:
    """Players and their revenue by segment at each date and at the one before it; ``New`` for those not scored then."""
    dates = sorted(dates)
    scored = staged(
        rfm_rescore(features_by_date(players, betslips, logins, dates), by="date").select("date", "userid", "segment", F.col("ggr_30d").cast("decimal(38,4)").alias("ggr")), "segments-by-date"
    )
    following = F.create_map(*[F.lit(x).cast("date") for pair in zip(dates, dates[1:]) for x in pair])
    before = scored.select(following[F.col("date")].alias("date"), "userid", F.col("segment").alias("old"), F.col("ggr").alias("old_ggr")).where("date is not null")
    earlier = F.create_map(*[F.lit(x).cast("date") for pair in zip(dates[1:], dates) for x in pair])
    moved = scored.where(F.col("date") > F.lit(dates[0]).cast("date")).join(before, ["date", "userid"], "left")
    return moved.groupBy(
        earlier[F.col("date")].alias("from_date"), F.col("date").alias("to_date"), F.coalesce("old", F.lit("New")).alias("from_segment"), F.col("segment").alias("to_segment")
    ).agg(
        F.count("*").alias("players"), F.coalesce(as_double(F.sum("old_ggr")), F.lit(0.0)).alias("ggr_before"), as_double(F.sum("ggr")).alias("ggr_after")
    )
