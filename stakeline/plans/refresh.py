"""Scheduled refresh: land what changed in the source views, then build the daily marts from the landed logs alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakeline.plans.marts import DailyMarts
from stakeline.session import scratch_dir
from stakeline.sources import landing
from stakeline.sources.feeds import LandedTables, check_sources
from stakeline.sources.tables import CHANGE_LOGS


def land_sources(spark: SparkSession, sources: dict[str, DataFrame], root: str, batch_id: str, now: str,
                 initial_days: int = 90) -> None:
    """Pull the changes of every source view since its last batch and land them below ``root``, one log per feed."""
    check_sources(sources)
    for feed, source in sources.items():
        key, cursor = CHANGE_LOGS[feed]
        landing.ingest_incremental(source, f"{root}/{feed}", cursor, batch_id, now, initial_days, [key], feed)


# Columns of the combined daily table, by the mart that holds them.
DAILY_MEASURES = {
    "registrations": ["registrations"], "ftd": ["ftds"], "betslips": ["settled_stake", "ggr"], "casino": ["casino_stake", "casino_ggr"],
    "transactions": ["deposits", "withdrawals"], "bonus": ["bonus_credited"],
}
COUNTS = ("registrations", "ftds")
MART_TABLES = {
    "registrations": ["players"], "ftd": ["first_deposits"], "betslips": ["betslips"], "casino": ["casino_play"],
    "transactions": ["transfers"], "bonus": ["bonus_grants"],
}


def daily_from_logs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build and write the daily marts from the landed logs below ``root``; returns their main measures per date.

    Domains without landed data are skipped and count 0.
    """
    tables = LandedTables(spark, root)
    marts = DailyMarts(tables, logins=False)
    target = out or scratch_dir(spark, "daily-marts")
    stacked = None
    for name, measures in DAILY_MEASURES.items():
        if any(tables.get(table) is None for table in MART_TABLES[name]):
            continue
        mart = getattr(marts, name)
        mart.write.mode("overwrite").parquet(f"{target}/{name}")
        written = spark.read.schema(mart.schema).parquet(f"{target}/{name}").select("date", *measures)
        stacked = written if stacked is None else stacked.unionByName(written, allowMissingColumns=True)
    if stacked is None:
        raise FileNotFoundError(f"no feed has landed below {root}")
    columns = [x for measures in DAILY_MEASURES.values() for x in measures]
    total = {x: F.sum(x) if x in stacked.columns else F.lit(None) for x in columns}
    return stacked.groupBy("date").agg(
        *[F.coalesce(total[x].cast("long" if x in COUNTS else "double"), F.lit(0)).alias(x) for x in columns]
    )
