"""Player-level revenue breakdowns: geography, profile and dimension trends.

Facts are first reduced to one row per player (and month or day), which is
where the heavy lifting happens with map-side partial aggregation; only those
reduced rows are joined to the current player table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stakeline.functions.columns import SETTLED_STATUS, as_double, clean_label, day, money
from stakeline.operators.shares import share_of_total
from stakeline.plans.casino import current_casino
from stakeline.plans.filters import DIMENSION_LABELS, filter_date_range, filter_dimensions, filter_month_range
from stakeline.plans.players import TERRITORIES, current_players
from stakeline.plans.sportsbook import current_betslips

# Player profiles that get their own column; any other profile is reported as 'other'.
PROFILES = ["Mass", "Mix", "PVIP", "VIP"]


def territory_of(country: F.Column) -> F.Column:
    """The territory of a country name (ignoring case), else null."""
    c = F.lower(country)
    expr = None
    for territory, names in TERRITORIES.items():
        cond = c.isin([n.lower() for n in names])
        expr = F.when(cond, F.lit(territory)) if expr is None else expr.when(cond, F.lit(territory))
    return expr.otherwise(F.lit(None).cast("string"))


def _settled_ggr(betslips: DataFrame) -> DataFrame:
    cur = current_betslips(betslips, ["userid", "paymentdate", "stake", "winnings", "betslipstatus"])
    return cur.where(F.col("betslipstatus") == SETTLED_STATUS).select(
        "userid", F.col("paymentdate").alias("ts"), (money("stake") - money("winnings")).alias("ggr")
    )


def _casino_ggr(casino: DataFrame) -> DataFrame:
    cur = current_casino(casino, ["userid", "placementdate", "stake", "winnings"])
    return cur.select("userid", F.col("placementdate").alias("ts"), (money("stake") - money("winnings")).alias("ggr"))


def geographic_distribution(players: DataFrame, betslips: DataFrame, casino: DataFrame) -> DataFrame:
    """Per country label: current players, their all-time settled sportsbook + casino GGR, player share."""
    facts = _settled_ggr(betslips).unionByName(_casino_ggr(casino))
    per_user = facts.groupBy("userid").agg(F.sum("ggr").alias("ggr"))
    users = current_players(players).select("userid", clean_label("country").alias("country"))
    joined = users.join(per_user, "userid", "left")
    grouped = joined.groupBy("country").agg(
        F.count(F.lit(1)).alias("players"), F.coalesce(F.sum("ggr"), F.lit(0).cast("decimal(38,4)")).alias("_ggr")
    )
    out = grouped.select("country", territory_of(F.col("country")).alias("territory"), "players",
                         as_double("_ggr").alias("ggr"))
    return share_of_total(out, "players").orderBy(F.desc("players"), "country")


def ggr_by_profile_monthly(players: DataFrame, betslips: DataFrame, casino: DataFrame,
                           profiles: Sequence[str] = PROFILES, start: str | None = None,
                           end: str | None = None) -> DataFrame:
    """Monthly settled sportsbook (by payment month) plus casino (by placement month) GGR, one column per profile.

    With ``start`` and ``end`` only months that the range touches are kept, and those whole.
    """
    facts = _settled_ggr(betslips).unionByName(_casino_ggr(casino)).where(F.col("ts").isNotNull())
    facts = filter_month_range(facts, "ts", start, end)
    per_user_month = facts.groupBy("userid", F.trunc(day("ts"), "month").alias("month")).agg(
        F.sum("ggr").alias("ggr")
    )
    label = F.trim(F.col("userprofile"))
    known = {p.lower(): p.lower() for p in profiles}
    bucket = F.lit("other")
    for low in reversed(list(known)):
        bucket = F.when(F.lower(label) == low, F.lit(low)).otherwise(bucket)
    users = current_players(players).select("userid", bucket.alias("profile"))
    joined = per_user_month.join(users, "userid", "left").withColumn("profile", F.coalesce("profile", F.lit("other")))
    cols = [p.lower() for p in profiles] + ["other"]
    wide = joined.groupBy("month").pivot("profile", cols).agg(F.sum("ggr"))
    return wide.select(
        "month", *[F.coalesce(as_double(c), F.lit(0.0)).alias(c) for c in cols]
    ).orderBy("month")


# Dimensions of the detailed breakdown: attributes of the player and of the betslip.
PLAYER_DIMENSIONS = {"country": "country", "segment": "userprofile", "status": "userstatus"}
SLIP_DIMENSIONS = {"bet_type": "betsliptype", "outcome": "outcometype"}


def detailed_breakdown(players: DataFrame, betslips: DataFrame, start: str | None = None, end: str | None = None,
                       dimensions: Sequence[str] = ("country", "bet_type"), filters: Mapping[str, str | None] | None = None,
                       labels: Mapping[str, Mapping[str, str]] = DIMENSION_LABELS) -> DataFrame:
    """Placed stake per placement day and chosen ``dimensions``, with change from the group's previous day.

    Dimensions: country, territory, segment, status (of the player), bet_type, outcome (of the slip).  ``filters`` maps
    any of them to a wanted value, see ``filter_dimensions``.  Each group has at most one row per day, so the
    partitioned ``lag`` works on small, calendar-bounded groups.
    """
    filters = dict(filters or {})
    used = {*dimensions, *filters}
    known = {*PLAYER_DIMENSIONS, *SLIP_DIMENSIONS, "territory"}
    if not used <= known:
        raise ValueError(f"unknown dimension(s) {sorted(used - known)}; choose from {sorted(known)}")
    of_slip = [x for x in SLIP_DIMENSIONS if x in used]
    cur = current_betslips(betslips, ["userid", "placementdate", "stake", *[SLIP_DIMENSIONS[x] for x in of_slip]])
    cur = filter_date_range(cur.where(F.col("placementdate").isNotNull()), "placementdate", start, end)
    per_user_day = cur.groupBy("userid", day("placementdate").alias("date"), *[clean_label(SLIP_DIMENSIONS[x]).alias(x) for x in of_slip]).agg(
        F.sum(money("stake")).alias("stake"), F.count(F.lit(1)).alias("slips")
    )
    users = current_players(players, drop_test_users=False).select(
        "userid", *[clean_label(column).alias(x) for x, column in PLAYER_DIMENSIONS.items()]
    ).withColumn("territory", territory_of(F.col("country")))
    joined = per_user_day.join(users.select("userid", *[x for x in users.columns if x in used]), "userid", "left")
    joined = filter_dimensions(joined, filters, labels).fillna("Unknown", [x for x in dimensions])
    grouped = joined.groupBy("date", *dimensions).agg(F.sum("stake").alias("_value"), F.sum("slips").alias("slips"))
    prev = F.lag("_value").over(Window.partitionBy(*dimensions).orderBy("date"))
    change = F.when(prev.isNull() | (prev == 0), F.lit(None).cast("double")).otherwise(
        F.lit(100.0) * as_double(F.col("_value") - prev) / as_double(prev)
    )
    return grouped.select("date", *dimensions, "slips", as_double("_value").alias("value"), change.alias("pct_change"))
