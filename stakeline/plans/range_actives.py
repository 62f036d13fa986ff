"""Exact numbers of different active players for any date range, from a small stored mart.

The mart counts, per product and day, the active players by the day on which they were active before.  A player counts
for a range on their first active day inside it, which is the day whose predecessor lies before the range.  So the
number of players of a range is a sum over the mart's rows, and the mart has at most one row per product and pair of
days, whatever the number of players.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stakeline.functions.columns import day
from stakeline.plans.casino import current_casino
from stakeline.plans.sportsbook import current_betslips

PRODUCTS = {"sports": "sports_actives", "casino": "casino_actives", "any": "actives"}


def returning_players(betslips: DataFrame, casino: DataFrame) -> DataFrame:
    """The mart: ``product, date, previous, players``; ``previous`` is null on a player's first active day.

    Bettors are active on the placement day of a slip of any status, casino players on that of a casino row; product
    ``any`` takes both together.
    """
    slips = current_betslips(betslips, ["userid", "placementdate"]).select("userid", day("placementdate").alias("date"), F.lit("sports").alias("product"))
    rounds = current_casino(casino, ["userid", "placementdate"]).select("userid", day("placementdate").alias("date"), F.lit("casino").alias("product"))
    days = slips.unionByName(rounds).where("userid is not null and date is not null").distinct()
    both = days.select("userid", "date", F.explode(F.array("product", F.lit("any"))).alias("product")).distinct()
    before = F.lag("date").over(Window.partitionBy("product", "userid").orderBy("date"))
    return both.withColumn("previous", before).groupBy("product", "date", "previous").agg(F.count("*").alias("players"))


def _inside(start: Column, end: Column) -> Column:
    return F.col("date").between(start, end) & (F.col("previous").isNull() | (F.col("previous") < start))


def actives_in_range(mart: DataFrame, start: str, end: str) -> DataFrame:
    """One row: different active players from ``start`` to ``end``, both included, per product and in either."""
    inside = _inside(F.to_date(F.lit(start)), F.to_date(F.lit(end)))
    return mart.where(inside).agg(
        *[F.coalesce(F.sum(F.when(F.col("product") == product, F.col("players"))), F.lit(0)).alias(name) for product, name in PRODUCTS.items()]
    )


def actives_in_every_range(mart: DataFrame, first: str, last: str) -> DataFrame:
    """``start_date, end_date`` and the same counts for every range from ``first`` to ``last``; zeros where nobody was active.

    For a fixed day, the players new to a range are a running total over its start; for a fixed start, the players of a
    range are a running total over its end.
    """
    low, high = F.to_date(F.lit(first)), F.to_date(F.lit(last))
    days = mart.sparkSession.range(1).select(F.explode(F.when(low <= high, F.sequence(low, high))).alias("date"))
    grid = days.select("date", F.explode(F.sequence(low, "date")).alias("start"))
    # A player active on a day and before on another is new to all ranges that start after that other day.
    since = F.greatest(low, F.coalesce(F.date_add("previous", 1), low))
    counts = [F.sum(F.when(F.col("product") == product, F.col("players"))).alias(name) for product, name in PRODUCTS.items()]
    new = mart.where(F.col("date").between(low, high)).groupBy("date", since.alias("start")).agg(*counts)
    by_start, by_end = Window.partitionBy("date").orderBy("start"), Window.partitionBy("start").orderBy("date")
    found = grid.join(new, ["date", "start"], "left")
    for window in (by_start, by_end):
        found = found.withColumns({x: F.coalesce(F.sum(x).over(window), F.lit(0)) for x in PRODUCTS.values()})
    return found.select(F.col("start").alias("start_date"), F.col("date").alias("end_date"), *PRODUCTS.values())
