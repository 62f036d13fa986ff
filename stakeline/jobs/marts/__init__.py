"""Main KPI mart jobs and the scheduled mart rebuild."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stakeline.plans import marts as M
from stakeline.session import scratch_dir
from stakeline.sources import exports
from stakeline.sources.tables import Tables


def daily_kpis(spark: SparkSession, base: str) -> DataFrame:
    """Registrations, the sportsbook mart and the newest day's RFM counts."""
    t = Tables(spark, base)
    return M.daily_kpis(t.players, t.betslips, t.logins)


def daily_kpis_placement_basis(spark: SparkSession, base: str) -> DataFrame:
    """Registrations with placement-day turnover and GGR of every current slip."""
    t = Tables(spark, base)
    return M.daily_kpis_placement_basis(t.players, t.betslips)


def build_marts(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Rebuild and overwrite the nine serving marts; returns each mart's name and row count read back."""
    target = out or scratch_dir(spark, "marts")
    marts = M.DailyMarts(Tables(spark, base)).all()
    return exports.write_marts(spark, marts, target)


def export_series_json(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Each numeric KPI-mart column as one JSON document of date-ordered points; returns the documents read back."""
    t = Tables(spark, base)
    target = out or scratch_dir(spark, "series-json")
    return exports.export_series_json(M.daily_kpis(t.players, t.betslips, t.logins), target)
