"""Rolling bettor activity over a dense daily calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stakeline.functions.columns import SETTLED_STATUS, as_double, day, money, safe_ratio
from stakeline.operators.calendar import activity_calendar, densify
from stakeline.operators.rolling import rolling_distinct
from stakeline.plans.sportsbook import current_betslips


def _placements(betslips: DataFrame, dedup: bool = True) -> DataFrame:
    wanted = ["userid", "placementdate", "paymentdate", "stake", "winnings", "betslipstatus"]
    cur = current_betslips(betslips, wanted) if dedup else betslips.select(*[c for c in wanted if c in betslips.columns])
    return cur.withColumn("pday", day("placementdate"))


def rolling_active_bettors(betslips: DataFrame, days: int = 30) -> DataFrame:
    """Exact distinct bettors over the trailing ``days`` days, for every day from first to last placement."""
    return rolling_distinct(_placements(betslips), "userid", "pday", days)


def rolling_daily(betslips: DataFrame, days: int = 30, dedup: bool = True) -> DataFrame:
    """Dense daily calendar of bettors, slips, rolling actives, settled stake and GGR.

    Activity is dated by placement; settled money by payment (placement when
    the feed has no payment column).  The calendar runs from the first to the
    last placement day, so later payments fall outside it; trailing sums cover
    calendar days d-(days-1)..d.  ``dedup=False`` counts every landed
    version of a slip, for reconciliation with figures built that way.
    """
    cur = _placements(betslips, dedup)
    placed = cur.where(F.col("pday").isNotNull())
    cal = activity_calendar(placed.select(F.col("pday").alias("date")))
    daily = placed.groupBy(F.col("pday").alias("date")).agg(
        F.count_distinct("userid").alias("bettors_daily"), F.count(F.lit(1)).alias("bets_daily")
    )
    pay_col = "paymentdate" if "paymentdate" in cur.columns else "placementdate"
    settled = (
        cur.where((F.col("betslipstatus") == SETTLED_STATUS) & F.col(pay_col).isNotNull())
        .groupBy(day(pay_col).alias("date"))
        .agg(
            F.sum(money("stake")).alias("_stake"),
            F.sum(money("stake") - money("winnings")).alias("_ggr"),
        )
    )
    # Trailing sums must see payments from before the first placement day, so
    # the money series runs on a calendar that starts at the earlier of the two.
    money_cal = activity_calendar(
        placed.select(F.col("pday").alias("date")).unionByName(settled.select("date"))
    ).where(F.col("date") <= cal.select(F.max("date")).scalar())
    trailing = Window.orderBy("date").rowsBetween(-(days - 1), 0)
    money_roll = densify(settled, money_cal).select(
        "date",
        F.sum("_stake").over(trailing).alias("_stake30"),
        F.sum("_ggr").over(trailing).alias("_ggr30"),
    )
    active = rolling_distinct(placed, "userid", "pday", days, calendar=cal)
    out = (
        densify(daily, cal)
        .join(active, "date", "left")
        .join(money_roll, "date", "left")
    )
    return out.select(
        "date",
        "bettors_daily",
        "bets_daily",
        F.coalesce("active", F.lit(0).cast("long")).alias("active_bettors_30d"),
        F.coalesce(as_double("_stake30"), F.lit(0.0)).alias("settled_stake_30d"),
        F.coalesce(as_double("_ggr30"), F.lit(0.0)).alias("ggr_30d"),
        safe_ratio(F.coalesce(F.col("_stake30"), F.lit(0)), F.col("active")).alias("stake_per_active_30d"),
        safe_ratio(F.coalesce(F.col("_ggr30"), F.lit(0)), F.col("active")).alias("ggr_per_active_30d"),
    )
