"""Bonus marts and the campaign and free-bet catalogues.

A bonus is *spend* when its current version has status 2 (to be credited) or
5 (credited); a later cancellation (status 7) therefore removes an earlier
credit.  The status filter runs after versions are collapsed, never before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stakeline.functions.columns import (
    SETTLED_STATUS,
    SPEND_BONUS_STATUS_IDS,
    SPEND_BONUS_STATUS_TEXTS,
    as_double,
    day,
    money,
    norm_text,
    pct,
)
from stakeline.operators.scalars import side_by_side
from stakeline.operators.versions import current_state
from stakeline.plans.casino import current_casino
from stakeline.plans.sportsbook import current_betslips

KEY = "bonusid"
# Version order of a bonus grant: landing cursor, change time, then status and amount.
VERSION_ORDER = [
    "__cursor__",
    "dateversion",
    "insertdate",
    "bonusstatusid",
    "bonusstatus",
    "amount",
    "userid",
    "campaignid",
]


def current_bonuses(bonuses: DataFrame, columns: list[str] | None = None) -> DataFrame:
    return current_state(bonuses, KEY, VERSION_ORDER, columns)


def spend_filter(current: DataFrame) -> DataFrame:
    """Spend bonuses: status id 2 or 5; without the id, the status text; with neither, all rows."""
    if "bonusstatusid" in current.columns:
        return current.where(F.col("bonusstatusid").isin(*SPEND_BONUS_STATUS_IDS))
    if "bonusstatus" in current.columns:
        return current.where(F.lower(F.col("bonusstatus")).isin(*SPEND_BONUS_STATUS_TEXTS))
    return current


def spend_bonuses(bonuses: DataFrame, columns: list[str] | None = None) -> DataFrame:
    cols = None if columns is None else [*columns, "bonusstatusid", "bonusstatus"]
    return spend_filter(current_bonuses(bonuses, cols))


def first_deposit_campaigns(campaigns: DataFrame) -> DataFrame:
    """Ids of campaigns whose lower-cased bonus type contains both 'first' and 'deposit'."""
    t = F.lower(F.col("bonustype"))
    return (
        campaigns.where(t.contains("first") & t.contains("deposit") & F.col("campaignid").isNotNull())
        .select("campaignid")
        .distinct()
    )


def _daily(spend: DataFrame, prefix: str) -> DataFrame:
    agg = (
        spend.where(F.col("insertdate").isNotNull())
        .groupBy(day("insertdate").alias("date"))
        .agg(
            F.count(F.lit(1)).alias(f"{prefix}_count"),
            F.count_distinct("userid").alias(f"{prefix}_users"),
            F.sum(money("amount")).alias("_amount"),
        )
    )
    return agg.select("date", f"{prefix}_count", f"{prefix}_users", as_double("_amount").alias(f"{prefix}_amount"))


def first_deposit_bonus_daily(bonuses: DataFrame, campaigns: DataFrame | None) -> DataFrame:
    """Per insert day: count, users and amount of spend bonuses from first-deposit campaigns.

    The campaign ids are deduplicated before the semi join; whether they are
    broadcast is left to the planner's size check, since nothing bounds a
    catalogue's size.
    """
    spend = spend_bonuses(bonuses, ["userid", "insertdate", "amount", "campaignid"])
    if campaigns is None:
        spend = spend.limit(0)
    else:
        spend = spend.join(first_deposit_campaigns(campaigns), "campaignid", "left_semi")
    return _daily(spend, "first_deposit_bonus")


def bonus_by_campaign_daily(bonuses: DataFrame, campaigns: DataFrame | None) -> DataFrame:
    """Per insert day and campaign: count, users and amount of spend bonuses, flagged first-deposit or not.

    Bonuses without a campaign form their own (null) campaign group; a
    campaign unknown to the catalogue is not a first-deposit one.  The
    bonuses are aggregated first, so the catalogue flag joins one row per
    day and campaign instead of one per bonus.
    """
    spend = spend_bonuses(bonuses, ["userid", "insertdate", "amount", "campaignid"])
    agg = (
        spend.where(F.col("insertdate").isNotNull())
        .groupBy(day("insertdate").alias("date"), "campaignid")
        .agg(
            F.count(F.lit(1)).alias("bonus_count"),
            F.count_distinct("userid").alias("bonus_users"),
            as_double(F.sum(money("amount"))).alias("bonus_amount"),
        )
    )
    if campaigns is None:
        flagged = agg.withColumn("_fd", F.lit(None).cast("boolean"))
    else:
        flagged = agg.join(first_deposit_campaigns(campaigns).withColumn("_fd", F.lit(True)), "campaignid", "left")
    return flagged.select(
        "date",
        "campaignid",
        F.coalesce(F.col("_fd"), F.lit(False)).alias("is_first_deposit"),
        "bonus_count",
        "bonus_users",
        "bonus_amount",
    )


def bonus_daily(bonuses: DataFrame, campaigns: DataFrame | None, dedup: bool = True) -> DataFrame:
    """Per insert day: credited amount, bonus count, bonused users and the first-deposit share.

    Pass ``dedup=False`` when ``bonuses`` already holds current versions only.
    """
    spend = spend_bonuses(bonuses, ["userid", "insertdate", "amount", "campaignid"]) if dedup else spend_filter(bonuses)
    fd_ids = (
        first_deposit_campaigns(campaigns).withColumn("_fd", F.lit(True))
        if campaigns is not None
        else None
    )
    tagged = (
        spend.join(fd_ids, "campaignid", "left")
        if fd_ids is not None
        else spend.withColumn("_fd", F.lit(None).cast("boolean"))
    )
    fd = F.coalesce(F.col("_fd"), F.lit(False))
    zero = F.lit(0).cast("decimal(19,4)")
    agg = (
        tagged.where(F.col("insertdate").isNotNull())
        .groupBy(day("insertdate").alias("date"))
        .agg(
            F.sum(money("amount")).alias("_credited"),
            F.count(F.lit(1)).alias("bonus_count"),
            F.count_distinct("userid").alias("unique_bonus_users"),
            F.count_if(fd).alias("first_deposit_bonus_count"),
            F.count_distinct(F.when(fd, F.col("userid"))).alias("first_deposit_bonus_users"),
            F.sum(F.when(fd, money("amount")).otherwise(zero)).alias("_fd_amount"),
        )
    )
    return agg.select(
        "date",
        as_double("_credited").alias("bonus_credited"),
        "bonus_count",
        "unique_bonus_users",
        "first_deposit_bonus_count",
        "first_deposit_bonus_users",
        as_double("_fd_amount").alias("first_deposit_bonus_amount"),
    )


def campaign_is_active(campaigns: DataFrame) -> F.Column:
    """Status id 1; when the id is null, the trimmed status text equal to 'active' (any case)."""
    sid = F.col("campaignstatusid") if "campaignstatusid" in campaigns.columns else F.lit(None).cast("int")
    text = norm_text("campaignstatus") if "campaignstatus" in campaigns.columns else F.lit(None).cast("string")
    return F.coalesce(F.when(sid.isNotNull(), sid == 1).otherwise(text == "active"), F.lit(False))


def bonus_summary(campaigns: DataFrame, freebets: DataFrame) -> DataFrame:
    """One row: campaign totals, active and first-deposit campaigns, free-bet totals."""
    t = F.lower(F.col("bonustype"))
    is_fd = t.contains("first") & t.contains("deposit")
    camp = campaigns.agg(
        F.count(F.lit(1)).alias("total_campaigns"),
        F.count_if(campaign_is_active(campaigns)).alias("active_campaigns"),
        F.count_distinct(F.when(is_fd, F.col("campaignid"))).alias("first_deposit_campaigns"),
    )
    fb = freebets.agg(
        F.count(F.lit(1)).alias("total_freebets"),
        F.count_if(F.col("freebetstatusid") == 1).alias("active_freebets"),
        as_double(F.sum(money("amount"))).alias("_amt"),
    ).select("total_freebets", "active_freebets", F.coalesce("_amt", F.lit(0.0)).alias("total_freebet_amount"))
    return side_by_side(camp, fb)


def campaigns_by_status(campaigns: DataFrame, status: str | None) -> DataFrame:
    """Campaign rows whose lower-cased status equals ``status`` exactly (no trimming)."""
    if status is None or status == "":
        return campaigns
    return campaigns.where(F.lower(F.col("campaignstatus")) == status.lower())


def campaign_performance(campaigns: DataFrame, bonuses: DataFrame) -> DataFrame:
    """Every campaign with the distinct users and amount of its spend bonuses (0 when none)."""
    spend = spend_bonuses(bonuses, ["userid", "amount", "campaignid"]).where(F.col("campaignid").isNotNull())
    per_campaign = spend.groupBy("campaignid").agg(
        F.count_distinct("userid").alias("users_enrolled"), F.sum(money("amount")).alias("_paid")
    )
    return campaigns.join(per_campaign, "campaignid", "left").select(
        *campaigns.columns,
        F.coalesce("users_enrolled", F.lit(0).cast("long")).alias("users_enrolled"),
        F.coalesce(as_double("_paid"), F.lit(0.0)).alias("total_paid"),
    )


def freebet_funnel(freebets: DataFrame) -> DataFrame:
    """Issued, used, expired and pending free bets, each as a share of issued."""
    counts = freebets.agg(
        F.count(F.lit(1)).alias("issued"),
        F.count_if(F.col("freebetstatusid") == 2).alias("used"),
        F.count_if(F.col("freebetstatusid") == 3).alias("expired"),
    ).withColumn("pending", F.col("issued") - F.col("used") - F.col("expired"))
    stages = counts.select(
        "issued",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(i).alias("ord"), F.lit(s).alias("stage"), F.col(s).alias("count"))
                    for i, s in enumerate(["issued", "used", "expired", "pending"])
                ]
            )
        ).alias("s"),
    )
    return stages.select(
        F.col("s.stage").alias("stage"), F.col("s.count").alias("count"), pct("s.count", "issued").alias("pct")
    ).orderBy(F.col("s.ord"))


def campaign_return(campaigns: DataFrame, bonuses: DataFrame, betslips: DataFrame, casino: DataFrame, today: str, days: int = 30) -> DataFrame:
    """Whether each campaign pays: its players' revenue in the ``days`` from their first bonus and in those before it.

    Revenue is GGR of settled slips by payment day and of casino play.  Players whose days are not over by ``today``
    count as running and nowhere else.  A player counts in each of their campaigns.
    """
    grants = spend_bonuses(bonuses, ["userid", "campaignid", "insertdate", "amount"]).where("insertdate is not null and campaignid is not null").groupBy(
        "campaignid", "userid", day("insertdate").alias("date")
    ).agg(F.sum(money("amount")).alias("amount"))
    first = F.min("date").over(Window.partitionBy("campaignid", "userid"))
    granted = grants.withColumn("day", F.datediff("date", first)).withColumn("first", first)
    running = F.date_add("first", days - 1) > F.to_date(F.lit(today))
    members = granted.groupBy("campaignid", "userid", "first").agg(F.sum(F.when(F.col("day") < days, F.col("amount"))).alias("cost")).withColumn("running", running)

    slips = current_betslips(betslips, ["userid", "paymentdate", "stake", "winnings", "betslipstatus"]).where(F.col("betslipstatus") == SETTLED_STATUS)
    rounds = current_casino(casino, ["userid", "placementdate", "stake", "winnings"])
    won = (money("stake") - money("winnings")).alias("ggr")
    # At most one row per player and day meets the campaigns.
    revenue = slips.select("userid", day("paymentdate").alias("date"), won).unionByName(rounds.select("userid", day("placementdate").alias("date"), won)).where(
        "userid is not null and date is not null"
    ).groupBy("userid", "date").agg(F.sum("ggr").alias("ggr"))
    since = F.datediff("date", "first")
    earned = members.where("not running").join(revenue, "userid").where(since.between(-days, days - 1)).groupBy("campaignid").agg(
        F.sum(F.when(since < 0, F.col("ggr"))).alias("before"), F.sum(F.when(since >= 0, F.col("ggr"))).alias("after")
    )
    counts = members.groupBy("campaignid").agg(
        F.count_if(~F.col("running")).alias("players"), F.count_if("running").alias("running"), F.sum(F.when(~F.col("running"), F.col("cost"))).alias("cost")
    )
    none = F.lit(0).cast("decimal(38,4)")
    cost, before, after = (F.coalesce(F.col(x).cast("decimal(38,4)"), none) for x in ("cost", "before", "after"))
    return campaigns.select("campaignid").join(counts, "campaignid", "left").join(earned, "campaignid", "left").select(
        "campaignid", F.coalesce("players", F.lit(0)).alias("players"), F.coalesce("running", F.lit(0)).alias("running"), as_double(cost).alias("bonus_cost"),
        as_double(before).alias("ggr_before"), as_double(after).alias("ggr_after"), as_double(after - before - cost).alias("net_return"),
    )
