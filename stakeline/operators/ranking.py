"""Exact quintile scores without sorting or shuffling the rows.

A score depends only on where a row stands among four cut positions, so it is enough to find the four rows that stand
there.  Each is found by narrowing: count the rows of an interval in many bins, go on with the bin that holds the wanted
position, and when it holds a single value, narrow the rows of that value by their key in the same way.  Every round is
one aggregation that combines map-side into a few counts per bin, and all measures and cuts share it.  Once the intervals
hold few rows together, these are ranked directly.  The scores follow by comparison with the four rows, in place.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakeline.sources.staging import staged

BINS = 4096
FEW = 20_000


@dataclass(frozen=True)
class _Cut:
    """A wanted position: its group, measure and score, and the interval of values, then of keys, that holds it.

    ``rank`` counts within the interval, which holds ``size`` rows.
    """

    group: object
    measure: int
    score: int
    rank: int
    low: float
    high: float
    size: int
    value: float | None = None

    @property
    def interval(self) -> tuple:
        return self.group, self.measure, self.value, self.low, self.high


def _bin(x: Column) -> Column:
    width = F.col("high") - F.col("low")
    return F.when(width > 0, F.least(F.lit(BINS - 1), F.floor((x - F.col("low")) / width * BINS))).otherwise(0)


def _narrowed(cuts: list[_Cut], bins: pd.DataFrame, keys: dict) -> list[_Cut]:
    """The cuts with the bin that holds each position; a cut whose value is found goes on over all keys."""
    by_interval = {i: x.sort_values("bin") for i, x in bins.groupby("interval")}
    order = list(dict.fromkeys(c.interval for c in cuts))
    out = []
    for cut in cuts:
        held = by_interval[order.index(cut.interval)]
        total = np.cumsum(held["n"].to_numpy())
        at = int(np.searchsorted(total, cut.rank))
        low, high = float(held["least"].iloc[at]), float(held["most"].iloc[at])
        size = int(held["n"].iloc[at])
        cut = replace(cut, rank=cut.rank - int(total[at]) + size, low=low, high=high, size=size)
        out.append(replace(cut, value=low, low=keys[cut.group][0], high=keys[cut.group][1]) if cut.value is None and low == high else cut)
    return out


def _ranked(cuts: list[_Cut], rows: pd.DataFrame) -> list[_Cut]:
    """The cuts with the value and key of the row at each position, out of all rows of their intervals."""
    by_interval = {i: x.sort_values(["at", "key"]) for i, x in rows.groupby("interval")}
    order = list(dict.fromkeys(c.interval for c in cuts))
    found = [by_interval[order.index(c.interval)].iloc[c.rank - 1] for c in cuts]
    return [replace(c, value=float(x["at"]), low=float(x["key"]), high=float(x["key"])) for c, x in zip(cuts, found)]


def quintile_scores(df: DataFrame, key: str, measures: dict[str, tuple[str, bool]], by: str | None = None) -> DataFrame:
    """Adds one 1..5 score column per measure; with ``by``, every group of that column is scored by itself.

    ``measures`` maps an output name to ``(column, larger_is_better)``.  Rows stand from worst to best, ties by ``key``
    ascending; ``key`` is an integer below 2**53 and unique, within its group if there is one.  Position r of n scores
    ``greatest(1, (5(r-1) + n - 2) div (n-1))``, i.e. equal-frequency quintiles of the positions with the best scoring 5.  A
    null stands before all values if larger ones are better and after them if not.  A measure with a single distinct
    value, or a group of one row, scores 3 everywhere.

    The Spark driver holds up to ``BINS`` counts per cut and ``FEW`` rows, so groups are meant to be few, such as the dates of a history.
    """
    spark = df.sparkSession
    base = staged(df, "scored-rows")
    group = F.lit("") if by is None else F.col(by)
    values = [F.col(x).cast("double") * (1 if better else -1) for x, better in measures.values()]
    stats = base.groupBy(group.alias("of")).agg(
        F.count(F.lit(1)).alias("n"), F.min(F.col(key).cast("double")).alias("first"), F.max(F.col(key).cast("double")).alias("last"),
        *[f(v).alias(f"{name}{i}") for i, v in enumerate(values) for name, f in (("low", F.min), ("high", F.max))],
    ).collect()
    cuts, keys = [], {s["of"]: (s["first"], s["last"]) for s in stats}
    for s in stats:
        for i in range(len(values)):
            low, high, n = s[f"low{i}"], s[f"high{i}"], s["n"]
            if n > 1 and low is not None and low != high:
                # Nulls stand one below the least value or, where smaller ones are better, one above the greatest.
                cuts += [_Cut(s["of"], i, score, math.ceil((score * (n - 1) - n + 2) / 5) + 1, low - 1, high + 1, n) for score in range(2, 6)]
    bounds = {(c.group, c.measure): (c.low, c.high) for c in cuts}
    filled = [F.coalesce(v, _of_group(group, {g: x[0 if better else 1] for (g, m), x in bounds.items() if m == i})) for i, (v, (_, better)) in enumerate(zip(values, measures.values()))]
    rows = base.select(group.alias("of"), F.col(key).cast("double").alias("key"), F.array(*filled).alias("values"))
    while any(c.value is None or c.low != c.high for c in cuts):
        intervals = list(dict.fromkeys(c.interval for c in cuts))
        kind = next(t for n, t in rows.dtypes if n == "of")
        wanted = spark.createDataFrame([(i, *x) for i, x in enumerate(intervals)], f"interval int, of {kind}, measure int, value double, low double, high double")
        value = F.col("values")[F.col("measure")]
        x = F.when(F.col("value").isNull(), value).otherwise(F.col("key"))
        inside = x.between(F.col("low"), F.col("high")) & (F.col("value").isNull() | (value == F.col("value")))
        found = rows.join(F.broadcast(wanted), "of").where(inside)
        if sum({c.interval: c.size for c in cuts}.values()) <= FEW:
            cuts = _ranked(cuts, found.select("interval", value.alias("at"), "key").toPandas())
            break
        found = found.select("interval", _bin(x).alias("bin"), x.alias("x"))
        cuts = _narrowed(cuts, found.groupBy("interval", "bin").agg(F.count("*").alias("n"), F.min("x").alias("least"), F.max("x").alias("most")).toPandas(), keys)

    scores = {}
    for i, name in enumerate(measures):
        reached = F.lit(1)
        for score in range(2, 6):
            of_cut = {c.group: c for c in cuts if c.measure == i and c.score == score}
            cut_value, cut_key = (_of_group(group, {g: getattr(c, x) for g, c in of_cut.items()}) for x in ("value", "low"))
            reached += F.when((filled[i] > cut_value) | ((filled[i] == cut_value) & (F.col(key) >= cut_key)), 1).otherwise(0)
        scores[name] = F.when(_of_group(group, {g: 1.0 for g, m in bounds if m == i}).isNull(), 3).otherwise(reached).cast("int")
    return base.withColumns(scores)


def _of_group(group: Column, values: dict) -> Column:
    """The value of each row's group as a literal; null for groups without one."""
    if list(values) == [""]:
        return F.lit(values[""])
    if not values:
        return F.lit(None).cast("double")
    return F.create_map(*[F.lit(x) for pair in values.items() for x in pair])[group]
