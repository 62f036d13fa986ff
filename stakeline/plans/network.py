"""The agent tree: the accounts below each agent, what they play, and the commissions paid on it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakeline.functions.columns import SETTLED_STATUS, as_double, day, money, norm_text
from stakeline.operators.scalars import with_values
from stakeline.plans.casino import current_casino
from stakeline.plans.sportsbook import current_betslips
from stakeline.sources.staging import staged

AGENT_ROLES = ("master agent", "sub-agent")


def account_links(hierarchy: DataFrame) -> DataFrame:
    """``ancestor, userid`` of every account and its parent; accounts that name themselves have none."""
    linked = hierarchy.where("userid is not null and parentid is not null and userid != parentid")
    return linked.select(F.col("parentid").alias("ancestor"), "userid").distinct()


def downlines(hierarchy: DataFrame) -> DataFrame:
    """``ancestor, userid, distance`` of every account below another one, by the fewest links.

    Every round doubles the reach: an account's jump leads 2^k links up, and the ancestors known for the place it leads
    to are as many links further away.  A tree of 1,000 levels thus takes ten rounds.  Each account has one pair per
    account above it.  In a loop, every account is below all others once and never below itself.
    """
    jumps = staged(account_links(hierarchy), "agent-links")
    known = jumps.withColumn("distance", F.lit(1))
    reach, pairs = 1, known.count()
    while True:
        above = known.select(F.col("userid").alias("place"), F.col("ancestor").alias("top"), "distance")
        further = jumps.join(above, F.col("ancestor") == F.col("place")).where("top != userid").select(
            F.col("top").alias("ancestor"), "userid", (F.col("distance") + reach).alias("distance")
        )
        known = staged(known.unionByName(further).groupBy("ancestor", "userid").agg(F.min("distance").alias("distance")), "downlines")
        found = known.count()
        if found == pairs:
            return known
        higher = jumps.select(F.col("userid").alias("place"), F.col("ancestor").alias("top"))
        jumps = staged(jumps.join(higher, F.col("ancestor") == F.col("place")).select(F.col("top").alias("ancestor"), "userid").distinct(), "agent-links")
        reach, pairs = 2 * reach, found


def account_roles(hierarchy: DataFrame) -> DataFrame:
    """``userid, role`` of every account, the role trimmed and in lower case."""
    return hierarchy.where("userid is not null").groupBy("userid").agg(F.max(norm_text("role")).alias("role"))


def _play(betslips: DataFrame, casino: DataFrame) -> DataFrame:
    """``userid, product, time, stake, ggr`` of every settled slip and casino row."""
    slips = current_betslips(betslips, ["userid", "paymentdate", "stake", "winnings", "betslipstatus"]).where(F.col("betslipstatus") == SETTLED_STATUS)
    rounds = current_casino(casino, ["userid", "placementdate", "stake", "winnings"])
    amounts = [money("stake").alias("stake"), (money("stake") - money("winnings")).alias("ggr")]
    played = slips.select("userid", F.lit("sport").alias("product"), F.col("paymentdate").alias("time"), *amounts).unionByName(
        rounds.select("userid", F.lit("casino").alias("product"), F.col("placementdate").alias("time"), *amounts)
    )
    return played.where("userid is not null and time is not null")


def agent_hierarchy(hierarchy: DataFrame, betslips: DataFrame, casino: DataFrame, commissions: DataFrame) -> DataFrame:
    """One row per agent: its role, the agents of that role, and its direct players with their stake.

    Direct players are the player accounts right below the agent; ``players_per_agent`` is their number over all agents,
    as a mean.  The stake is that of settled slips and of casino play.  Commissions are the agent's own, from the direct
    and from the network views.
    """
    roles = account_roles(hierarchy)
    level = F.when(F.col("role") == "master agent", "Master Agent").otherwise("Sub-Agent")
    agents = roles.where(F.col("role").isin(*AGENT_ROLES)).select(F.col("userid").alias("agent_id"), level.alias("role_level"))
    stakes = _play(betslips, casino).groupBy("userid").agg(F.sum("stake").alias("stake"))
    players = account_links(hierarchy).join(roles.where("role = 'player'"), "userid").join(stakes, "userid", "left")
    direct = players.groupBy(F.col("ancestor").alias("agent_id")).agg(F.count("*").alias("players"), F.sum("stake").alias("stake"))
    network = F.col("source_view").endswith("network")
    earned = commissions.groupBy(F.col("userid").alias("agent_id")).agg(
        F.sum(F.when(~network, money("commissions"))).alias("direct"), F.sum(F.when(network, money("commissions"))).alias("network")
    )
    rows = staged(agents.join(direct, "agent_id", "left").join(earned, "agent_id", "left").fillna(0, ["players"]), "agents")
    # One row per role, of which there are two.
    levels = rows.groupBy("role_level").agg(F.count("*").alias("level_agents"))
    mean = rows.agg(F.avg("players").alias("players_per_agent"))
    amount = {x: F.coalesce(as_double(x), F.lit(0.0)) for x in ("stake", "direct", "network")}
    return with_values(rows.join(F.broadcast(levels), "role_level"), mean).select(
        "agent_id", "role_level", "level_agents", "players_per_agent", F.col("players").alias("direct_players"), amount["stake"].alias("direct_stake"),
        amount["direct"].alias("direct_commissions"), amount["network"].alias("network_commissions"),
    ).orderBy(F.desc("direct_stake"), "agent_id")


def commission_audit(commissions: DataFrame, hierarchy: DataFrame, betslips: DataFrame, casino: DataFrame) -> DataFrame:
    """Every commission with the stake it was reported on and what the agent's accounts really played in its period.

    Direct views cover the accounts right below the agent, network views its whole downline.  Periods are spread over
    their days, so that play meets commissions by agent and day, and the exact times decide.
    """
    direct = ~F.col("source_view").endswith("network")
    periods = commissions.where("userid is not null and datestart <= dateend").select(
        "source_view", "commissionid", F.col("userid").alias("ancestor"), "datestart", "dateend", direct.alias("direct"),
        F.substring_index("source_view", "_", 1).alias("product"), F.explode(F.sequence(day("datestart"), day("dateend"))).alias("day"),
    )
    agents = commissions.select(F.col("userid").alias("ancestor")).distinct()
    accounts = downlines(hierarchy).join(agents, "ancestor", "left_semi")
    played = _play(betslips, casino).withColumn("day", day("time")).join(accounts, "userid")
    inside = F.col("time").between(F.col("datestart"), F.col("dateend")) & (~F.col("direct") | (F.col("distance") == 1))
    key = ["source_view", "commissionid"]
    found = played.join(periods, ["ancestor", "product", "day"]).where(inside).groupBy(*key).agg(
        F.count_distinct("userid").alias("players"), F.sum("stake").alias("found"), F.sum("ggr").alias("ggr")
    )
    none = F.lit(0).cast("decimal(38,4)")
    reported = F.when(F.col("source_view") == "casino_network", money("played")).otherwise(money("stake"))
    stake = F.coalesce(F.col("found").cast("decimal(38,4)"), none)
    return commissions.join(found, key, "left").select(
        *key, F.col("userid").alias("agent_id"), F.coalesce("players", F.lit(0)).alias("players"), as_double(reported).alias("stake_reported"),
        as_double(stake).alias("stake_found"), as_double(reported - stake).alias("stake_gap"), F.coalesce(as_double("ggr"), F.lit(0.0)).alias("ggr_found"),
        as_double(money("commissions")).alias("commissions"),
    )


def agent_network(hierarchy: DataFrame, betslips: DataFrame, casino: DataFrame, commissions: DataFrame) -> DataFrame:
    """One row per agent: players, agents and levels below it, their revenue, and the agent's own commissions."""
    revenue = _play(betslips, casino).groupBy("userid").agg(
        *[F.sum(F.when(F.col("product") == product, F.col("ggr"))).alias(name) for product, name in (("sport", "sports"), ("casino", "casino"))]
    )
    roles = account_roles(hierarchy)
    agents = roles.where(F.col("role").isin(*AGENT_ROLES)).select(F.col("userid").alias("agent_id"))
    below = downlines(hierarchy).join(agents, F.col("ancestor") == F.col("agent_id"), "left_semi")
    sums = below.join(roles, "userid", "left").join(revenue, "userid", "left").groupBy(F.col("ancestor").alias("agent_id")).agg(
        F.count_if(F.col("role") == "player").alias("players"), F.count_if(F.col("role").isin(*AGENT_ROLES)).alias("agents"),
        F.max("distance").alias("levels"), F.sum("sports").alias("sports"), F.sum("casino").alias("casino"),
    )
    earned = commissions.groupBy(F.col("userid").alias("agent_id")).agg(F.sum(money("commissions")).alias("earned"))
    zero = F.lit(0)
    return agents.join(sums, "agent_id", "left").join(earned, "agent_id", "left").select(
        "agent_id", *[F.coalesce(x, zero).alias(x) for x in ("players", "agents", "levels")],
        F.coalesce(as_double("sports"), F.lit(0.0)).alias("sports_ggr"), F.coalesce(as_double("casino"), F.lit(0.0)).alias("casino_ggr"),
        F.coalesce(as_double("earned"), F.lit(0.0)).alias("commissions"),
    )
