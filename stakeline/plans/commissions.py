"""Agent commissions from the four commission views.

The four views (sport and casino, direct and network) have different columns;
they are stacked by name with each row tagged by its view.  Casino network
reports its stake in ``played``; it is kept there and not added to stake.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakeline.functions.columns import as_double, day, money

VIEWS = ["sport_direct", "sport_network", "casino_direct", "casino_network"]


def union_commissions(views: Mapping[str, DataFrame]) -> DataFrame:
    """Stack the views by column name; a column a view lacks is null; ``_source`` names the view."""
    out = None
    for name, df in views.items():
        tagged = df.withColumn("_source", F.lit(name))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    if out is None:
        raise ValueError("no commission views given")
    return out


def split_views(commissions: DataFrame) -> dict[str, DataFrame]:
    """The four views out of a table that holds them all tagged by ``source_view``."""
    return {v: commissions.where(F.col("source_view") == v) for v in VIEWS}


def tagged_commissions(commissions: DataFrame) -> DataFrame:
    """All rows of a combined commissions table with ``_source`` = its view tag."""
    return commissions.withColumn("_source", F.col("source_view"))


def commissions_summary(union: DataFrame) -> DataFrame:
    """One row: total, sport and casino commissions and the number of distinct agents."""
    c = money("commissions")
    zero = F.lit(0).cast("decimal(19,4)")
    src = F.col("_source")
    agg = union.agg(
        F.sum(c).alias("_total"),
        F.sum(F.when(src.startswith("sport"), c).otherwise(zero)).alias("_sport"),
        F.sum(F.when(src.startswith("casino"), c).otherwise(zero)).alias("_casino"),
        F.count_distinct("userid").alias("total_agents"),
    )
    return agg.select(
        F.coalesce(as_double("_total"), F.lit(0.0)).alias("total_commissions"),
        F.coalesce(as_double("_sport"), F.lit(0.0)).alias("sport_commissions"),
        F.coalesce(as_double("_casino"), F.lit(0.0)).alias("casino_commissions"),
        "total_agents",
    )


def commissions_daily(union: DataFrame) -> DataFrame:
    """Per creation day: commissions, stake and winnings summed (null as 0)."""
    stake = money("stake") if "stake" in union.columns else F.lit(0).cast("decimal(19,4)")
    agg = (
        union.where(F.col("creationdate").isNotNull())
        .groupBy(day("creationdate").alias("date"))
        .agg(
            F.sum(money("commissions")).alias("_c"),
            F.sum(stake).alias("_s"),
            F.sum(money("winnings")).alias("_w"),
        )
    )
    return agg.select(
        "date", as_double("_c").alias("commissions"), as_double("_s").alias("stake"), as_double("_w").alias("winnings")
    )


def top_agents(union: DataFrame, k: int = 10) -> DataFrame:
    """The k agents with the largest total commission, ties by smaller id."""
    return (
        union.where(F.col("userid").isNotNull())
        .groupBy(F.col("userid").alias("user_id"))
        .agg(as_double(F.sum(money("commissions"))).alias("commissions"))
        .orderBy(F.desc("commissions"), F.asc("user_id"))
        .limit(k)
    )
