"""Recency, frequency and monetary (RFM) player segmentation.

Features are computed for every non-test player at an as-of time, including
players with no activity.  Each feature is scored 1..5 by exact quintiles of
the players' positions (best = 5), and the three scores map to a segment.

The as-of time may be a literal or a one-row DataFrame with an ``as_of``
column (for example the newest day of a mart), which is attached as a scalar
subquery.  Logins are read once and stored as one row per user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakeline.functions.columns import SETTLED_STATUS, as_double, day, money
from stakeline.operators.ranking import quintile_scores
from stakeline.operators.scalars import with_values
from stakeline.operators.shares import share_of_total
from stakeline.plans.players import current_players
from stakeline.plans.sportsbook import current_betslips
from stakeline.sources.staging import staged

SEGMENTS = ["Champions", "Loyal", "Big Spenders", "Mid", "At Risk", "Dormant"]
SNAPSHOT_COLUMNS = {
    "Champions": "rfm_champions",
    "Loyal": "rfm_loyal",
    "Big Spenders": "rfm_big_spenders",
    "Mid": "rfm_mid",
    "At Risk": "rfm_at_risk",
    "Dormant": "rfm_dormant",
}
FEATURE_COLUMNS = [
    "userid",
    "userstatus",
    "last_login_dt",
    "recency_days",
    "sessions_30d",
    "bets_30d",
    "frequency_30d",
    "frequency_basis",
    "settled_stake_30d",
    "settled_winnings_30d",
    "ggr_30d",
    "monetary_30d",
]
SCORE_COLUMNS = ["r_score", "f_score", "m_score", "rfm_score", "segment"]
RECENCY_CAP = 365


def as_of_frame(spark, as_of: str | DataFrame) -> DataFrame:
    """A one-row DataFrame with the as-of timestamp in column ``as_of``."""
    if isinstance(as_of, DataFrame):
        return as_of.select(F.col("as_of").cast("timestamp_ntz").alias("as_of"))
    return spark.range(1).select(F.lit(as_of).cast("timestamp_ntz").alias("as_of"))


def rfm_features(players: DataFrame, betslips: DataFrame, logins: DataFrame | None,
                 as_of: str | DataFrame, days: int = 30, dedup: bool = True) -> DataFrame:
    """Per non-test player: last login, recency, sessions, bets, settled money and frequency basis.

    The activity window is ``as_of - days <= t <= as_of + 1 day``.  Bets are
    dated by payment time (placement when the feed has no payment column), and
    only slips with status 'Paid - Closed' carry money.  Last login is the
    newest session, or the player row's last login when there are no sessions
    at all.  Frequency is sessions when any scored player has a session in the
    window, bets otherwise.  ``dedup=False`` counts every landed betslip
    version, for reconciliation with features built that way.
    """
    spark = players.sparkSession
    asof = as_of_frame(spark, as_of)
    lo = F.col("as_of") - F.expr(f"INTERVAL {days} DAYS")
    hi = F.col("as_of") + F.expr("INTERVAL 1 DAYS")

    users = current_players(players).select(
        "userid", "userstatus", F.col("lastlogin") if "lastlogin" in players.columns else F.lit(None).alias("lastlogin")
    )

    t_col = "paymentdate" if "paymentdate" in betslips.columns else "placementdate"
    wanted = ["userid", t_col, "stake", "winnings", "betslipstatus"]
    slips = current_betslips(betslips, wanted) if dedup else betslips.select(*[c for c in wanted if c in betslips.columns])
    settled = (
        F.col("betslipstatus") == SETTLED_STATUS if "betslipstatus" in slips.columns else F.lit(True)
    )
    zero = F.lit(0).cast("decimal(19,4)")
    bets = (
        with_values(slips, asof)
        .where(F.col(t_col).between(lo, hi))
        .groupBy("userid")
        .agg(
            F.count(F.lit(1)).alias("bets_30d"),
            F.sum(F.when(settled, money("stake")).otherwise(zero)).alias("_stake"),
            F.sum(F.when(settled, money("winnings")).otherwise(zero)).alias("_winnings"),
        )
    )

    if logins is not None:
        # Stored per user, because both table-wide switches below read it too.
        sessions = staged(
            with_values(logins, asof)
            .groupBy("userid")
            .agg(
                F.max("logindate").alias("_last_session"),
                F.count_if(F.col("logindate").between(lo, hi)).alias("sessions_30d"),
            ),
            "sessions",
        )
        has_sessions = sessions.agg((F.count(F.lit(1)) > 0).alias("_any_logins"))
    else:
        sessions = None
        has_sessions = spark.range(1).select(F.lit(False).alias("_any_logins"))

    feats = users.join(bets, "userid", "left")
    if sessions is not None:
        feats = feats.join(sessions, "userid", "left")
    else:
        feats = feats.withColumn("_last_session", F.lit(None).cast("timestamp_ntz")).withColumn(
            "sessions_30d", F.lit(0).cast("long")
        )
    feats = with_values(with_values(feats, asof), has_sessions)
    last_login = F.when(F.col("_any_logins"), F.col("_last_session")).otherwise(
        F.col("lastlogin").cast("timestamp_ntz")
    )
    feats = feats.withColumn("last_login_dt", last_login)
    gap = F.datediff(day("as_of"), day("last_login_dt"))
    feats = feats.select(
        "userid",
        "userstatus",
        "last_login_dt",
        F.when(F.col("last_login_dt").isNull(), F.lit(RECENCY_CAP))
        .otherwise(F.least(F.greatest(gap, F.lit(0)), F.lit(RECENCY_CAP)))
        .cast("int")
        .alias("recency_days"),
        F.coalesce("sessions_30d", F.lit(0).cast("long")).alias("sessions_30d"),
        F.coalesce("bets_30d", F.lit(0).cast("long")).alias("bets_30d"),
        F.coalesce(F.col("_stake"), zero).alias("_stake"),
        F.coalesce(F.col("_winnings"), zero).alias("_winnings"),
    )
    basis = feats.agg(F.coalesce(F.bool_or(F.col("sessions_30d") > 0), F.lit(False)).alias("_by_sessions"))
    feats = with_values(feats, basis)
    return feats.select(
        "userid",
        "userstatus",
        "last_login_dt",
        "recency_days",
        "sessions_30d",
        "bets_30d",
        F.when(F.col("_by_sessions"), F.col("sessions_30d")).otherwise(F.col("bets_30d")).alias("frequency_30d"),
        F.when(F.col("_by_sessions"), F.lit("sessions")).otherwise(F.lit("bets")).alias("frequency_basis"),
        as_double("_stake").alias("settled_stake_30d"),
        as_double("_winnings").alias("settled_winnings_30d"),
        as_double(F.col("_stake") - F.col("_winnings")).alias("ggr_30d"),
        as_double("_stake").alias("monetary_30d"),
    )


def segment_of(r: F.Column, f: F.Column, m: F.Column) -> F.Column:
    """Segment rules, first match wins."""
    return (
        F.when((r == 5) & (f == 5) & (m == 5), F.lit("Champions"))
        .when((f >= 4) & (m == 5), F.lit("Big Spenders"))
        .when((r >= 4) & (f >= 4) & (m >= 3), F.lit("Loyal"))
        .when((r <= 2) & (f >= 3), F.lit("At Risk"))
        .when((r <= 2) & (f <= 2), F.lit("Dormant"))
        .otherwise(F.lit("Mid"))
    )


def rfm_rescore(features: DataFrame, compat: bool = False, by: str | None = None) -> DataFrame:
    """Scores, combined score and segment from a feature table; any old scores are replaced.

    ``by`` names a column, such as the date of a history, whose values are scored each by itself.

    Recency: fewer days is better.  Frequency and monetary: larger is better.
    ``compat=True`` ranks in the opposite direction, so the best players
    score 1 (and the segment names then describe the least active players
    as champions); it exists for reconciliation with scores built that way.
    """
    base = features.drop(*[c for c in SCORE_COLUMNS if c in features.columns])
    scored = quintile_scores(
        base,
        "userid",
        {
            "r_score": ("recency_days", compat),
            "f_score": ("frequency_30d", not compat),
            "m_score": ("monetary_30d", not compat),
        },
        by,
    )
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    return scored.select(
        *base.columns,
        "r_score",
        "f_score",
        "m_score",
        (r * 100 + f * 10 + m).cast("int").alias("rfm_score"),
        segment_of(r, f, m).alias("segment"),
    )


def rfm_users(players: DataFrame, betslips: DataFrame, logins: DataFrame | None,
              as_of: str | DataFrame) -> DataFrame:
    """Per-player features, scores and segment, sorted by segment then score descending."""
    scored = rfm_rescore(rfm_features(players, betslips, logins, as_of))
    return scored.orderBy("segment", F.desc("rfm_score"), "userid")


def rfm_snapshot(rfm: DataFrame, date: str | DataFrame) -> DataFrame:
    """One row: players per segment and per recency band (<= 7, <= 30, > 30 days); zeros when empty."""
    seg = F.col("segment")
    counts = rfm.agg(
        *[F.count_if(seg == s).alias(c) for s, c in SNAPSHOT_COLUMNS.items()],
        F.count_if(F.col("recency_days") <= 7).alias("rfm_active_7d"),
        F.count_if(F.col("recency_days") <= 30).alias("rfm_active_30d"),
        F.count_if(F.col("recency_days") > 30).alias("rfm_dormant_30d"),
    )
    dated = as_of_frame(rfm.sparkSession, date).select(day("as_of").alias("date"))
    return with_values(dated, counts)


def rfm_segment_counts(rfm: DataFrame) -> DataFrame:
    """Size and share of each segment present, largest first."""
    counts = rfm.groupBy("segment").agg(F.count(F.lit(1)).alias("users"))
    return share_of_total(counts, "users").orderBy(F.desc("users"), "segment")


def top_rfm_users(rfm: DataFrame, limit: int = 200, segment: str | None = None,
                  by: str = "rfm_score") -> DataFrame:
    """The highest-scoring players (by combined score, or by monetary value), ties by userid.

    Sorting happens before projection, so the ranking column need not be
    among the returned columns.
    """
    df = rfm if segment is None else rfm.where(F.col("segment") == segment)
    ranked = df.orderBy(F.desc(by), F.asc("userid")).limit(limit)
    return ranked.select("userid", "segment", "rfm_score", "monetary_30d")


def latest_segment_distribution(daily: DataFrame, segment: str | None = None) -> DataFrame:
    """Segment mix on the newest mart day whose segment counts are not all zero."""
    cols = list(SNAPSHOT_COLUMNS.values())
    any_nonzero = F.greatest(*[F.col(c) for c in cols]) > 0
    latest = daily.where(any_nonzero).orderBy(F.desc("date")).limit(1)
    stacked = latest.select(
        F.explode(
            F.array(*[F.struct(F.lit(s).alias("segment"), F.col(c).alias("count")) for s, c in SNAPSHOT_COLUMNS.items()])
        ).alias("s")
    ).select("s.segment", "s.count")
    stacked = stacked.where(F.col("count") != 0)
    if segment is not None:
        stacked = stacked.where(F.col("segment") == segment)
    return share_of_total(stacked, "count")
