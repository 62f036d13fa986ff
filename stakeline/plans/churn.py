"""Churn risk: how likely each active player is to stop playing, learned from how earlier players went on.

Players are described at the end of every period of 30 days, from the rows that had landed by then.  Whoever is active
at one of these dates and not at the next has churned.  A model is fitted on the older periods and measured on the newest
one whose outcome is known; then it is fitted again with that period and scores the players of the last date.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stakeline.functions.columns import day
from stakeline.plans import casino as C
from stakeline.plans import payments as P
from stakeline.plans import sportsbook as S
from stakeline.sources.staging import staged
from stakeline.sources.tables import CURSOR

PERIOD = 30
HISTORY = 90
RECENCY = ["idle_days"]
SIGNALS = RECENCY + ["days_played", "days_last_week", "days_before", "longest_known", "bets", "stake", "casino_days", "transfers", "sessions", "days_since_login"]


def period_ends(as_of: str, periods: int) -> list[date]:
    """``as_of`` and the ends of the ``periods`` periods before it, oldest first."""
    return [date.fromisoformat(as_of) - timedelta(PERIOD * back) for back in range(periods, -1, -1)]


def _dates_of(ends: Sequence[date], holds) -> Column:
    """One row per period end for which ``holds``."""
    return F.explode(F.filter(F.array(*[F.lit(x) for x in ends]), holds)).alias("period_end")


def _known_at(log: DataFrame, key: str, order: Sequence[str], when: str, ends: Sequence[date], days: int) -> DataFrame:
    """The rows of a change log that were current at each ``period_end``, if they fall in the ``days`` up to it.

    A version is current from its landing until that of the next one, so all dates share one pass over the log.
    """
    ordered = [c for c in order if c in log.columns]
    versions = Window.partitionBy(key).orderBy(*[F.col(c).asc_nulls_first() for c in ordered])
    rows = log.select(key, *ordered).withColumn("next", F.lead(CURSOR).over(versions))

    def holds(end: Column) -> Column:
        midnight = F.date_add(end, 1).cast("timestamp_ntz")
        current = (F.col(CURSOR) < midnight) & (F.col("next").isNull() | (F.col("next") >= midnight))
        return current & day(when).between(F.date_sub(end, days - 1), end)

    return rows.where("userid is not null").select("*", _dates_of(ends, holds))


def players_by_period(betslips: DataFrame, casino: DataFrame, transfers: DataFrame, logins: DataFrame, ends: Sequence[date]) -> DataFrame:
    """``period_end, userid, last_play`` and the signals of every player who played in the 30 days up to each date.

    Play is a slip of any status or a casino row, on the day of its placement.  Rows without a player or a time are left
    out.  Bets and stakes are logarithms, so that a few large accounts do not outweigh all others.
    """
    slips = _known_at(betslips, S.KEY, S.VERSION_ORDER, "placementdate", ends, HISTORY)
    rounds = _known_at(casino, C.KEY, C.VERSION_ORDER, "placementdate", ends, HISTORY)
    played = [x.select("period_end", "userid", day("placementdate").alias("day"), "stake", F.lit(kind).alias("casino")) for x, kind in ((slips, 0), (rounds, 1))]
    days = played[0].unionByName(played[1]).groupBy("period_end", "userid", "day").agg(
        F.count("*").alias("bets"), F.sum("stake").alias("stake"), F.max("casino").alias("casino")
    )
    ago = F.datediff("period_end", "day")
    recent = ago < PERIOD
    players = days.groupBy("period_end", "userid").agg(
        F.max("day").alias("last_play"), F.min(ago).alias("idle_days"), F.count_if(recent).alias("days_played"),
        F.count_if(ago < 7).alias("days_last_week"), F.count_if(~recent).alias("days_before"), F.max(ago).alias("longest_known"),
        F.log1p(F.sum(F.when(recent, F.col("bets")))).alias("bets"),
        F.log1p(F.greatest(F.sum(F.when(recent, F.col("stake"))).cast("double"), F.lit(0.0))).alias("stake"),
        F.count_if(recent & (F.col("casino") == 1)).alias("casino_days"),
    ).where("days_played > 0")
    moved = _known_at(transfers, P.KEY, P.VERSION_ORDER, "date", ends, PERIOD)
    moved = moved.groupBy("period_end", "userid").agg(F.log1p(F.count("*")).alias("transfers"))
    seen = logins.select("userid", "logindate", _dates_of(ends, lambda end: day("logindate").between(F.date_sub(end, HISTORY - 1), end)))
    since = F.datediff("period_end", day("logindate"))
    seen = seen.groupBy("period_end", "userid").agg(F.count_if(since < PERIOD).alias("sessions"), F.min(since).alias("days_since_login"))
    return (
        players.join(moved, ["period_end", "userid"], "left").join(seen, ["period_end", "userid"], "left")
        .fillna({"days_since_login": HISTORY}).fillna(0, SIGNALS).select("period_end", "userid", "last_play", *SIGNALS)
    )


def with_outcome(players: DataFrame) -> DataFrame:
    """The rows with ``churned``: 1 if the player is not active at the following period's end, else 0."""
    still = players.select(F.date_sub("period_end", PERIOD).alias("period_end"), "userid", F.lit(0.0).alias("churned"))
    return players.join(still, ["period_end", "userid"], "left").fillna(1.0, ["churned"])


def _ranked(examples: DataFrame, score: str) -> float:
    """Area under the ROC curve: how often a churned player scores above one who stayed."""
    return BinaryClassificationEvaluator(rawPredictionCol=score, labelCol="churned", numBins=0).evaluate(examples)


def _scored(examples: DataFrame, players: DataFrame, signals: list[str]) -> DataFrame:
    """``players`` with ``p_churn`` by a logistic regression on ``examples``, or their churned share if all went one way."""
    total, churned = examples.agg(F.count("*"), F.sum("churned")).first()
    if not total or churned in (0, total):
        return players.withColumn("p_churn", F.lit(((churned or 0) + 1) / (total + 2)))
    steps = [VectorAssembler(inputCols=signals, outputCol="signals"), LogisticRegression(featuresCol="signals", labelCol="churned", regParam=1e-3)]
    scored = Pipeline(stages=steps).fit(examples).transform(players)
    return scored.withColumn("p_churn", vector_to_array("probability")[1]).drop("signals", "rawPrediction", "probability", "prediction")


def held_out_quality(examples: DataFrame) -> dict[str, float]:
    """How well ``all signals`` and ``last play`` alone rank the players of the newest period, learned from those before it.

    Both are 0.5, as by chance, where a period lacks players of either outcome.
    """
    newest = examples.agg(F.max("period_end")).first()[0]
    last, before = examples.where(F.col("period_end") == newest), examples.where(F.col("period_end") < newest)
    if any(x.select("churned").distinct().count() < 2 for x in (last, before)):
        return {"all signals": 0.5, "last play": 0.5}
    scored = _scored(before, last, SIGNALS).withColumn("idle", F.col("idle_days").cast("double"))
    return {"all signals": _ranked(scored, "p_churn"), "last play": _ranked(scored, "idle")}


def churn_examples(betslips: DataFrame, casino: DataFrame, transfers: DataFrame, logins: DataFrame, as_of: str, periods: int = 4) -> tuple[DataFrame, DataFrame]:
    """Players of earlier periods with their outcome, and those active at ``as_of``, whose outcome is not known yet."""
    players = staged(players_by_period(betslips, casino, transfers, logins, period_ends(as_of, periods)), "players-by-period")
    open_end = F.col("period_end") == F.lit(as_of).cast("date")
    return staged(with_outcome(players).where(~open_end), "churn-examples"), players.where(open_end)


def churn_risk(betslips: DataFrame, casino: DataFrame, transfers: DataFrame, logins: DataFrame, as_of: str, periods: int = 4) -> DataFrame:
    """``userid, last_play, days_played, p_churn`` of every player active in the 30 days up to ``as_of``.

    ``p_churn`` is the probability of no play in the 30 days after it.  Only rows landed by the end of ``as_of`` count.  If
    the signals together rank the held-out period worse than the time since the last play does, that time alone is used.
    """
    examples, players = churn_examples(betslips, casino, transfers, logins, as_of, periods)
    quality = held_out_quality(examples)
    signals = SIGNALS if quality["all signals"] > quality["last play"] else RECENCY
    return _scored(examples, players, signals).select("userid", "last_play", "days_played", "p_churn")
