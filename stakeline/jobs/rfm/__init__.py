"""RFM segmentation jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stakeline.jobs import DEFAULT_AS_OF
from stakeline.plans import rfm as R
from stakeline.plans import marts as M
from stakeline.plans import segment_history as H
from stakeline.sources.tables import Tables


def _features(spark: SparkSession, base: str, as_of: str) -> DataFrame:
    t = Tables(spark, base)
    return R.rfm_features(t.players, t.betslips, t.logins, as_of)


def _users(spark: SparkSession, base: str, as_of: str) -> DataFrame:
    return R.rfm_rescore(_features(spark, base, as_of))


def rfm_features(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Recency, frequency and monetary features of every non-test player."""
    return _features(spark, base, as_of)


def rfm_users(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per-player scores and segment, sorted by segment then score."""
    t = Tables(spark, base)
    return R.rfm_users(t.players, t.betslips, t.logins, as_of)


def rfm_rescore(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Scores and segments recomputed from the feature table."""
    return R.rfm_rescore(_features(spark, base, as_of))


def rfm_snapshot(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One row of players per segment and recency band."""
    return R.rfm_snapshot(_users(spark, base, as_of), as_of)


def rfm_segment_counts(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Size and share of each segment."""
    return R.rfm_segment_counts(_users(spark, base, as_of))


def top_rfm_users(spark: SparkSession, base: str, as_of: str = DEFAULT_AS_OF, limit: int = 200) -> DataFrame:
    """The highest-scoring players by combined RFM score."""
    return R.top_rfm_users(_users(spark, base, as_of), limit=limit)


def latest_segment_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Segment mix on the newest KPI-mart day that carries segment counts."""
    t = Tables(spark, base)
    return R.latest_segment_distribution(M.daily_kpis(t.players, t.betslips, t.logins))


MONTH_ENDS = ("2024-01-31", "2024-02-29", "2024-03-31", "2024-04-30", "2024-05-31", "2024-06-30")


def segment_migration(spark: SparkSession, base: str, dates: Sequence[str] = MONTH_ENDS) -> DataFrame:
    """Players who moved between segments from one month-end to the next, with their revenue before and after."""
    t = Tables(spark, base)
    return H.segment_migration(t.players, t.betslips, t.logins, dates)
