"""Self-exclusions and what happened during them, and the programme of coming events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stakeline.functions.columns import CANCELLED_OUTCOME, as_double, clean_label, day, money, norm_text
from stakeline.plans.casino import current_casino
from stakeline.plans.payments import classify_transfers, current_transfers
from stakeline.plans.sportsbook import current_betslips

_OPEN = "9999-12-31 00:00:00"


def exclusion_spans(exclusions: DataFrame) -> DataFrame:
    """``userid, excluded_from, until``: exclusions in force, joined where they overlap or touch.

    A missing end follows from the period; without either the span is open and ends in the year 9999.  Pending
    exclusions, and those without a start or with an end not after it, are left out.
    """
    end = F.coalesce("enddate", F.expr("startdate + make_dt_interval(period_days)"), F.lit(_OPEN).cast("timestamp_ntz"))
    valid = exclusions.select("userid", "startdate", end.alias("until"), norm_text("status").alias("status")).where(
        F.col("userid").isNotNull() & (F.col("until") > F.col("startdate")) & (F.coalesce("status", F.lit("")) != "pending")
    )
    order = Window.partitionBy("userid").orderBy("startdate", "until")
    reached = F.max("until").over(order.rowsBetween(Window.unboundedPreceding, -1))
    new = F.coalesce((F.col("startdate") > reached).cast("int"), F.lit(1))
    numbered = valid.withColumn("new", new).withColumn("span", F.sum("new").over(order))
    return numbered.groupBy("userid", "span").agg(F.min("startdate").alias("excluded_from"), F.max("until").alias("until")).drop("span")


def self_exclusion_breaches(exclusions: DataFrame, betslips: DataFrame, casino: DataFrame, transfers: DataFrame, logins: DataFrame) -> DataFrame:
    """Per span of exclusion: the bets, casino stake, deposits and logins that fall into it; spans without any are left out.

    Events are stacked and meet the spans in one join on the player.  A casino total counts if its whole day does.
    """
    slips = current_betslips(betslips, ["userid", "placementdate", "stake"])
    rounds = current_casino(casino, ["userid", "placementdate", "stake"])
    moves = classify_transfers(current_transfers(transfers, ["date", "userid", "amount", "transactionamounttypeid", "transactionamounttype"]))
    midnight = day("placementdate").cast("timestamp_ntz")

    def events(rows: DataFrame, kind: str, start: F.Column, end: F.Column, stake: F.Column) -> DataFrame:
        return rows.select("userid", F.lit(kind).alias("kind"), start.alias("begins"), end.alias("ends"), stake.alias("stake"))

    none = F.lit(0).cast("decimal(19,4)")
    happened = (
        events(slips, "bet", F.col("placementdate"), F.col("placementdate"), money("stake"))
        .unionByName(events(rounds, "casino", midnight, midnight + F.expr("interval 1 day"), money("stake")))
        .unionByName(events(moves.where("is_deposit"), "deposit", F.col("date"), F.col("date"), none))
        .unionByName(events(logins.distinct(), "login", F.col("logindate"), F.col("logindate"), none))
    )
    until = F.col("until")
    inside = (F.col("begins") >= F.col("excluded_from")) & (F.col("begins") < until) & (F.col("ends") <= until)
    kind = F.col("kind")
    found = happened.join(exclusion_spans(exclusions), "userid").where(inside).groupBy("userid", "excluded_from", "until").agg(
        F.count_if(kind == "bet").alias("bets"), F.sum(F.when(kind == "bet", F.col("stake")).otherwise(none)).alias("stake"),
        F.sum(F.when(kind == "casino", F.col("stake")).otherwise(none)).alias("casino_stake"),
        F.count_if(kind == "deposit").alias("deposits"), F.count_if(kind == "login").alias("logins"),
    )
    return found.select(
        "userid", "excluded_from", F.when(until < F.lit(_OPEN).cast("timestamp_ntz"), until).alias("excluded_until"),
        "bets", as_double("stake").alias("stake"), as_double("casino_stake").alias("casino_stake"), "deposits", "logins",
    )


def self_exclusion_summary(exclusions: DataFrame) -> DataFrame:
    """Exclusions and players by status, by period and overall; exact repeats count once."""
    rows = exclusions.distinct().select("userid", F.initcap(clean_label("status")).alias("status"), "period_days")
    by = {"status": F.col("status"), "period_days": F.coalesce(F.col("period_days").cast("string"), F.lit("Unknown")), "all": F.lit("all")}
    views = F.array(*[F.struct(F.lit(name).alias("grouping"), value.alias("value")) for name, value in by.items()])
    return rows.select("userid", F.explode(views).alias("view")).select("userid", "view.*").groupBy("grouping", "value").agg(
        F.count("*").alias("exclusions"), F.count_distinct("userid").alias("players")
    )


def upcoming_events(program: DataFrame, as_of: str, limit: int = 20) -> DataFrame:
    """The next ``limit`` enabled events that start at ``as_of`` or later, soonest first."""
    enabled = F.coalesce(norm_text("status"), F.lit("enabled")) == "enabled"
    return program.where((F.col("startdate") >= F.lit(as_of).cast("timestamp_ntz")) & enabled).orderBy("startdate", "eventid").limit(limit)


def unplayed_withdrawals(transfers: DataFrame, betslips: DataFrame, casino: DataFrame) -> DataFrame:
    """Per player and day: withdrawn money that was deposited but never played.

    Within a day deposits come first, then play, then withdrawals.  Unplayed money grows by deposits, falls by stakes and
    withdrawals and never below 0, so it is the running balance less the lowest it ever was: two window sums over one row
    per player and day, and no state carried from row to row.  Only accepted transfers count, and no cancelled slips.
    """
    moves = classify_transfers(current_transfers(transfers, [
        "date", "userid", "amount", "transactionamounttypeid", "transactionamounttype", "transactionmanagementstatus"
    ])).where(F.col("status_bucket").isin("accepted", "system"))
    slips = current_betslips(betslips, ["userid", "placementdate", "stake", "betslipstatus", "outcometype"]).where(
        ~(F.col("betslipstatus").eqNullSafe(CANCELLED_OUTCOME) | F.col("outcometype").eqNullSafe(CANCELLED_OUTCOME))
    )
    rounds = current_casino(casino, ["userid", "placementdate", "stake"])
    stakes = slips.select("userid", "placementdate", "stake").unionByName(rounds.select("userid", "placementdate", "stake"))
    paid = {"deposits": "is_deposit", "withdrawals": "is_withdrawal"}
    facts = moves.select("userid", day("date").alias("date"), *[F.when(F.col(mark), F.col("amount_abs")).alias(x) for x, mark in paid.items()]).unionByName(
        stakes.select("userid", day("placementdate").alias("date"), money("stake").alias("stake")), allowMissingColumns=True
    )
    none = F.lit(0).cast("decimal(28,4)")
    days = facts.where("userid is not null and date is not null").groupBy("userid", "date").agg(
        *[F.coalesce(F.sum(x).cast("decimal(28,4)"), none).alias(x) for x in ("deposits", "stake", "withdrawals")]
    )
    order = Window.partitionBy("userid").orderBy("date")
    balance = days.withColumn("left", F.sum(F.col("deposits") - F.col("stake") - F.col("withdrawals")).over(order))
    lowest = F.min("left").over(order.rowsBetween(Window.unboundedPreceding, -1))
    played = F.col("left") + F.col("withdrawals")
    unplayed = balance.withColumn("unplayed", played - F.least(none, F.coalesce(lowest, none), played))
    returned = F.least("unplayed", "withdrawals")
    return unplayed.where(returned > 0).select(
        "userid", "date", *[as_double(x).alias(x) for x in ("deposits", "stake", "withdrawals", "unplayed")], as_double(returned).alias("returned")
    )
