"""Players over time: lifetime value, retention of cohorts, status history and the monthly revenue cube.

Every log is reduced to its current rows and then to few numbers per player before anything is joined, so joins carry
one row per player (and month), not one per bet.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stakeline.functions.columns import SETTLED_STATUS, as_double, day, money, norm_text
from stakeline.plans.bonus import spend_bonuses
from stakeline.plans.casino import current_casino
from stakeline.plans.insights import PROFILES, territory_of
from stakeline.plans.payments import classify_transfers, current_transfers
from stakeline.plans.players import current_players, first_deposit_times, first_registrations
from stakeline.plans.sportsbook import current_betslips

VALUE_SUMS = ["deposits", "withdrawals", "sports_stake", "sports_ggr", "casino_stake", "casino_ggr", "bonus_credited"]


def _month(ts: str) -> Column:
    return F.trunc(day(ts), "month")


def player_value(players: DataFrame, betslips: DataFrame, casino: DataFrame, transfers: DataFrame, bonuses: DataFrame,
                 first_deposits: DataFrame) -> DataFrame:
    """One row per current player: cash in and out, revenue, bonus cost, net revenue and the dates of their life.

    The logs are stacked as narrow rows of ``userid`` and amounts and summed in one aggregation.
    """
    slips = current_betslips(betslips, ["userid", "placementdate", "paymentdate", "stake", "winnings", "betslipstatus"])
    rounds = current_casino(casino, ["userid", "placementdate", "stake", "winnings"])
    moves = classify_transfers(current_transfers(transfers, ["date", "userid", "amount", "transactionamounttypeid", "transactionamounttype"]))
    grants = spend_bonuses(bonuses, ["userid", "insertdate", "amount"])
    settled = F.coalesce((F.col("betslipstatus") == SETTLED_STATUS) & F.col("paymentdate").isNotNull(), F.lit(False))
    played = F.col("placementdate").isNotNull()
    revenue = money("stake") - money("winnings")
    parts = [
        slips.select("userid", "placementdate", F.when(settled, money("stake")).alias("sports_stake"), F.when(settled, revenue).alias("sports_ggr")),
        rounds.select("userid", "placementdate", F.when(played, money("stake")).alias("casino_stake"), F.when(played, revenue).alias("casino_ggr")),
        moves.where(F.col("date").isNotNull()).select(
            "userid", F.when(F.col("is_deposit"), F.col("amount_abs")).alias("deposits"), F.when(F.col("is_withdrawal"), F.col("amount_abs")).alias("withdrawals")
        ),
        grants.where(F.col("insertdate").isNotNull()).select("userid", money("amount").alias("bonus_credited")),
    ]
    facts = parts[0]
    for part in parts[1:]:
        facts = facts.unionByName(part, allowMissingColumns=True)
    sums = facts.groupBy("userid").agg(F.max("placementdate").alias("last_bet"), *[F.sum(x).alias(x) for x in VALUE_SUMS])
    zero = F.lit(0).cast("decimal(38,4)")
    users = current_players(players).select("userid")
    born = first_registrations(players).select("userid", day("creationdate").alias("registered"))
    paid = first_deposit_times(first_deposits).select("userid", day("first_deposit").alias("first_deposit"))
    found = users.join(born, "userid", "left").join(paid, "userid", "left").join(sums, "userid", "left")
    found = found.withColumns({x: F.coalesce(F.col(x).cast("decimal(38,4)"), zero) for x in VALUE_SUMS})
    ngr = F.col("sports_ggr") + F.col("casino_ggr") - F.col("bonus_credited")
    return found.select("userid", "registered", "first_deposit", "last_bet", *[as_double(x).alias(x) for x in VALUE_SUMS], as_double(ngr).alias("ngr"))


def retention_cohorts(players: DataFrame, betslips: DataFrame, casino: DataFrame) -> DataFrame:
    """Per registration month and later month: players of the cohort, those who bet or played, and their share."""
    active = (
        current_betslips(betslips, ["userid", "placementdate"]).select("userid", _month("placementdate").alias("activity_month"))
        .unionByName(current_casino(casino, ["userid", "placementdate"]).select("userid", _month("placementdate").alias("activity_month")))
        .where(F.col("activity_month").isNotNull()).distinct()
    )
    born = first_registrations(players).select("userid", _month("creationdate").alias("cohort_month"))
    sizes = born.groupBy("cohort_month").agg(F.count("*").alias("players"))
    span = active.agg(F.min("activity_month").alias("oldest"), F.max("activity_month").alias("newest"))
    oldest, newest = span.select("oldest").scalar(), span.select("newest").scalar()
    first = F.greatest("cohort_month", oldest)
    grid = sizes.withColumn("newest", newest).withColumn("first", first).where("first <= newest").select(
        "cohort_month", "players", F.explode(F.sequence("first", "newest", F.expr("interval 1 month"))).alias("activity_month")
    )
    counts = active.join(born, "userid").groupBy("cohort_month", "activity_month").agg(F.count("*").alias("active"))
    since = F.months_between("activity_month", "cohort_month").cast("int")
    return grid.join(counts, ["cohort_month", "activity_month"], "left").select(
        "cohort_month", "activity_month", since.alias("months_since"), "players", F.coalesce("active", F.lit(0)).alias("active"),
        (100 * F.coalesce("active", F.lit(0)) / F.col("players")).alias("retention_pct"),
    )


def revenue_by_player_history(players: DataFrame, betslips: DataFrame) -> DataFrame:
    """Each player's periods of equal status and profile, with the settled slips placed in them.

    A slip placed before the first known version belongs to the first period.
    """
    text = {x: F.nullif(norm_text(x), F.lit("")).alias(x) for x in ("userstatus", "userprofile")}
    ranked = players.where("dateversion is not null").select(
        "userid", "dateversion", *text.values(),
        F.row_number().over(Window.partitionBy("userid", "dateversion").orderBy(
            F.desc_nulls_last("detaildateversion"), F.desc_nulls_last("userstatus"), F.desc_nulls_last("userprofile")
        )).alias("rank"),
    )
    order = Window.partitionBy("userid").orderBy("dateversion")
    state = F.struct("userstatus", "userprofile")
    changed = ranked.where("rank = 1").withColumn("before", F.lag(state).over(order))
    periods = changed.where(F.col("before").isNull() | ~F.col("before").eqNullSafe(state)).select(
        "userid", F.col("dateversion").alias("valid_from"), F.lead("dateversion").over(order).alias("valid_to"), "userstatus", "userprofile",
        (F.row_number().over(order) == 1).alias("first"),
    )
    slips = current_betslips(betslips, ["userid", "placementdate", "paymentdate", "stake", "winnings", "betslipstatus"]).where(
        (F.col("betslipstatus") == SETTLED_STATUS) & F.col("paymentdate").isNotNull() & F.col("placementdate").isNotNull()
    ).groupBy(F.col("userid").alias("player"), "placementdate").agg(
        F.count("*").alias("n"), F.sum(money("stake")).alias("stake"), F.sum(money("winnings")).alias("winnings")
    )
    placed = F.col("placementdate")
    inside = (F.col("first") | (placed >= F.col("valid_from"))) & (F.col("valid_to").isNull() | (placed < F.col("valid_to")))
    zero = F.lit(0).cast("decimal(38,4)")
    # An inner join, whose busiest players Spark can split over tasks; the few sums then meet their periods.
    sums = periods.join(slips, (F.col("userid") == F.col("player")) & inside).groupBy("userid", "valid_from").agg(
        F.sum("n").alias("n"), F.sum("stake").alias("stake"), F.sum("winnings").alias("winnings")
    )
    return periods.join(sums, ["userid", "valid_from"], "left").select(
        "userid", "valid_from", "valid_to", "userstatus", "userprofile", F.coalesce("n", F.lit(0)).alias("slips"),
        as_double(F.coalesce("stake", zero)).alias("stake"), as_double(F.coalesce(F.col("stake") - F.col("winnings"), zero)).alias("ggr"),
    )


CUBE_DIMENSIONS = ("territory", "profile", "product")


def revenue_cube(players: DataFrame, betslips: DataFrame, casino: DataFrame, start: str = "2024-02", end: str = "2024-05",
                 dimensions: Sequence[str] = CUBE_DIMENSIONS, status: str | None = "enabled") -> DataFrame:
    """Monthly players, stake, winnings and GGR for every subset of the dimensions; ``all`` marks those left out.

    Months are given as ``YYYY-MM``, both included and in either order.  ``status`` keeps players of that account
    status and those without one.
    """
    low, high = (F.to_date(F.lit(f"{x}-01")) for x in sorted([start, end]))
    slips = current_betslips(betslips, ["userid", "paymentdate", "stake", "winnings", "betslipstatus"]).where(F.col("betslipstatus") == SETTLED_STATUS)
    rounds = current_casino(casino, ["userid", "placementdate", "stake", "winnings"])
    facts = slips.select("userid", _month("paymentdate").alias("month"), F.lit("sportsbook").alias("product"), "stake", "winnings").unionByName(
        rounds.select("userid", _month("placementdate").alias("month"), F.lit("casino").alias("product"), "stake", "winnings")
    )
    sums = facts.where(F.col("month").between(low, high)).groupBy("userid", "month", "product").agg(
        F.sum(money("stake")).alias("stake"), F.sum(money("winnings")).alias("winnings")
    )
    label = norm_text("userprofile")
    users = current_players(players).select(
        "userid", territory_of(F.trim("country")).alias("territory"),
        F.when(label.isin([x.lower() for x in PROFILES]), label).otherwise("other").alias("profile"),
        F.regexp_replace(F.lower("userstatus"), "[^a-z0-9]+", "").alias("status"),
    )
    rows = sums.join(users, "userid", "left").fillna({"territory": "unknown", "profile": "other"})
    if status is not None:
        rows = rows.where(F.col("status").isNull() | F.col("status").isin("", status))
    subsets = F.array(*[
        F.struct(*[(F.col(x) if chosen >> i & 1 else F.lit("all")).alias(x) for i, x in enumerate(dimensions)]) for chosen in range(1 << len(dimensions))
    ])
    spread = rows.select("month", "userid", "stake", "winnings", F.explode(subsets).alias("cell")).select("month", "userid", "stake", "winnings", "cell.*")
    return spread.groupBy("month", *dimensions).agg(
        F.count_distinct("userid").alias("players"), as_double(F.sum("stake")).alias("stake"), as_double(F.sum("winnings")).alias("winnings"),
        as_double(F.sum("stake") - F.sum("winnings")).alias("ggr"),
    )
