"""Daily marts stored by date and brought up to date after a new batch, rewriting only the days that changed.

A batch can change a day through the old and the new versions of its keys.  For these days, and only for the keys that
ever had a version on them, the mart is built anew and compared with what is stored.  Days that differ are rewritten and
every restated figure is reported.

Each day is a partition.  A day that no longer has any row cannot be deleted by an overwrite, so it is stored as ``gone``
and readers skip it.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stakeline.functions.columns import day
from stakeline.plans import bonus, casino, payments, players, sportsbook
from stakeline.sources.feeds import LandedTables
from stakeline.sources.landing import read_log
from stakeline.sources.staging import staged
from stakeline.sources.tables import CHANGE_LOGS, Tables, read_if_present

FIGURES = "date date, metric string, old_value double, new_value double"


@dataclass(frozen=True)
class DailyMart:
    """A daily mart of one change log: the columns that date its rows, its builder and the figures that are reported."""

    feed: str
    dates: tuple[str, ...]
    metrics: tuple[str, ...]
    build: Callable[[DataFrame, DataFrame | None, str], DataFrame]


# Builders take the log, the campaigns (or None) and the rule that tells transfers apart.
MARTS = {
    "registrations": DailyMart("players", ("creationdate",), ("registrations",), lambda log, campaigns, rule: players.registrations_daily(log)),
    "ftd": DailyMart("first_deposits", ("dataprimodeposito",), ("ftds",), lambda log, campaigns, rule: players.ftd_daily(log)),
    "betslips": DailyMart("betslips", ("placementdate", "paymentdate"), ("settled_stake", "ggr"), lambda log, campaigns, rule: sportsbook.betslips_daily(log)),
    "casino": DailyMart("casino_play", ("placementdate",), ("casino_stake", "casino_ggr"), lambda log, campaigns, rule: casino.casino_daily(log)),
    "transactions": DailyMart("transfers", ("date",), ("deposits", "withdrawals"), lambda log, campaigns, rule: payments.transactions_daily(log, rule)),
    "bonus": DailyMart("bonus_grants", ("insertdate",), ("bonus_credited",), lambda log, campaigns, rule: bonus.bonus_daily(log, campaigns)),
}


def _write_days(rows: DataFrame, path: str) -> None:
    rows.repartition("date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(path)


def _rule(spark: SparkSession, tables: Tables, out: str) -> tuple[str, bool]:
    """The rule that tells transfers apart now, and whether it is the one of the stored mart; it becomes that one."""
    transfers = tables.get("transfers")
    rule = "sign" if transfers is None else payments.chosen_rule(transfers)
    stored = read_if_present(spark, f"{out}/transfer_rule", "rule string").first()
    if stored is None or stored["rule"] != rule:
        spark.createDataFrame([(rule,)], "rule string").coalesce(1).write.mode("overwrite").parquet(f"{out}/transfer_rule")
    return rule, stored is not None and stored["rule"] == rule


def _for_each_mart(spark: SparkSession, work: Callable[[str, DailyMart], DataFrame | None]) -> list[DataFrame]:
    """What ``work`` returns for every mart, in order and without None.

    The marts do not depend on each other, so their jobs run side by side: the many short steps of one leave most cores to
    the others.
    """
    with ThreadPoolExecutor(len(MARTS)) as pool:
        started = [pool.submit(inheritable_thread_target(spark)(work), name, mart) for name, mart in MARTS.items()]
        return [found for x in started if (found := x.result()) is not None]


def publish_marts(spark: SparkSession, root: str, out: str) -> None:
    """Build all daily marts from the logs landed below ``root`` and store them by date below ``out``."""
    tables = LandedTables(spark, root)
    rule, _ = _rule(spark, tables, out)

    def publish(name: str, mart: DailyMart) -> None:
        log = tables.get(mart.feed)
        if log is not None:
            _write_days(mart.build(log, tables.get("campaigns"), rule).withColumn("gone", F.lit(False)), f"{out}/{name}")

    _for_each_mart(spark, publish)


def read_mart(spark: SparkSession, out: str, name: str) -> DataFrame:
    """A stored daily mart."""
    return spark.read.parquet(f"{out}/{name}").where("not gone").drop("gone")


def _dates(mart: DailyMart) -> Column:
    return F.array(*[day(x) for x in mart.dates])


def _changes(spark: SparkSession, mart: DailyMart, log: DataFrame, brought: DataFrame | None, build: Callable[[DataFrame], DataFrame], path: str) -> DataFrame:
    """``date, old, new`` of every day whose stored row and row built anew differ; a null side has no such day.

    ``brought`` holds the keys of the new batch; without it all days are compared.
    """
    key = CHANGE_LOGS[mart.feed][0]
    if brought is None:
        touched, rows = F.lit(True), log
    else:
        dates = log.join(brought, key, "left_semi").select(F.explode(_dates(mart)).alias("date")).where("date is not null").distinct()
        days = [r["date"] for r in dates.collect()]  # bounded by the calendar
        touched = F.col("date").isin(days) if days else F.lit(False)
        on_days = reduce(lambda a, b: a | b, [day(x).isin(days) for x in mart.dates]) if days else F.lit(False)
        rows = log.join(log.where(on_days).select(key).distinct(), key, "left_semi")
    new = build(rows).where(touched)
    measures = [x for x in new.columns if x != "date"]
    stored = read_if_present(spark, path, new.withColumn("gone", F.lit(False)).schema).where("not gone").where(touched)
    sides = [x.select("date", F.struct(*measures).alias(name)) for x, name in ((stored, "old"), (new, "new"))]
    return staged(sides[0].join(sides[1], "date", "full").where(~F.col("old").eqNullSafe(F.col("new"))), "changed-days")


def refresh_marts(spark: SparkSession, root: str, out: str, batch_id: str) -> DataFrame:
    """Bring the marts below ``out`` up to date after ``batch_id`` landed; returns ``date, metric, old_value, new_value``.

    One row per restated figure; a day that a mart lacks counts 0.  Landing the same batch again changes nothing.  A change
    of the campaigns or of the rule for transfers is taken up for the days that the batch touches and for all days.
    """
    tables = LandedTables(spark, root)
    rule, same_rule = _rule(spark, tables, out)

    def refresh(name: str, mart: DailyMart) -> DataFrame | None:
        log, key = tables.get(mart.feed), CHANGE_LOGS[mart.feed][0]
        if log is None:
            return None
        whole = name == "transactions" and not same_rule
        brought = None if whole else read_log(spark, f"{root}/{mart.feed}").where(F.col("batch_id") == batch_id).select(F.col(key).cast("long").alias(key)).distinct()
        changed = _changes(spark, mart, log, brought, lambda rows: mart.build(rows, tables.get("campaigns"), rule), f"{out}/{name}")
        gone = F.col("new").isNull()
        _write_days(changed.select("date", "new.*", gone.alias("gone")), f"{out}/{name}")
        figures = F.array(*[
            F.struct(F.lit(x).alias("metric"), *[F.coalesce(F.col(f"{side}.{x}").cast("double"), F.lit(0.0)).alias(f"{side}_value") for side in ("old", "new")])
            for x in mart.metrics
        ])
        return changed.select("date", F.explode(figures).alias("x")).select("date", "x.*").where("old_value != new_value")

    return reduce(DataFrame.unionByName, _for_each_mart(spark, refresh), spark.createDataFrame([], FIGURES))
