"""Mixing sources to target weights by iterative proportional fitting.

The tokens of every combination of source, language and topic are raked: scaled to the target shares of each dimension
in turn until all of them hold at once and the mixture has its budget of tokens.  A combination's share of its own
tokens in that mixture is the probability with which each of its documents stays.  Combinations that would need more
tokens than they have are kept whole, and the others are raked again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stakeline.sources.staging import staged

DIMENSIONS = ("source", "lang", "topic")
# Exponents of the natural shares: below 1 a dimension is evened out, at 1 it keeps its shares.
POWERS = {"source": 0.9, "lang": 0.9, "topic": 1.0}
# Share of all tokens that the mixture keeps.
BUDGET = 0.9


def topic_of(text: Column) -> Column:
    """A coarse topic by marks of the text: licensed, contact, tabular or prose."""
    return (
        F.when(text.contains("License") | text.contains("Copyright"), "licensed")
        .when(text.contains("@"), "contact").when(text.contains(" | "), "tabular").otherwise("prose")
    )


def tempered_targets(cells: DataFrame, dimension: str, power: float) -> DataFrame:
    """``dimension, share``: the shares of tokens raised to ``power`` and scaled to one; below 1 it lifts rare values."""
    sums = cells.groupBy(dimension).agg(F.sum("tokens").alias("sum")).withColumn("raised", F.pow("sum", F.lit(power)))
    whole = sums.agg(F.sum("raised").alias("whole"))
    return sums.select(dimension, (F.col("raised") / whole.scalar()).alias("share"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = 1e-4, rounds: int = 20) -> DataFrame:
    """The cells with ``rate``: what each one's tokens are scaled by to reach all target shares.

    ``cells`` holds the dimensions and ``tokens``; ``targets`` has ``value, share`` of each dimension.  Values without
    a target keep no tokens.  Each round scales to every dimension four times and is stored; fitting ends when all
    shares are within ``tolerance`` of their targets, or after ``rounds``.
    """
    for name, target in targets.items():
        target = target.select(F.col(name).alias("_value"), F.col("share").alias(f"{name}_share"))
        cells = cells.join(target, F.col(name).eqNullSafe(F.col("_value")), "left").drop("_value")
    whole = cells.agg(F.sum("tokens").alias("whole"))
    cells = cells.withColumn("weight", F.col("tokens") / whole.scalar())
    for _ in range(rounds):
        for _ in range(4):
            for name in targets:
                now = F.sum("weight").over(Window.partitionBy(name))
                cells = cells.withColumn("weight", F.when(now > 0, F.col("weight") * F.coalesce(f"{name}_share", F.lit(0.0)) / now).otherwise(0.0))
        cells = staged(cells, "raked")
        off = [
            cells.groupBy(name).agg(F.abs(F.sum("weight") - F.first(f"{name}_share")).alias("off")) for name in targets
        ]
        worst = off[0].select("off")
        for more in off[1:]:
            worst = worst.union(more.select("off"))
        if (worst.agg(F.max("off")).first()[0] or 0) <= tolerance:
            break
    return cells.withColumn("rate", F.when(F.col("tokens") > 0, F.col("weight") / F.col("tokens")))


def chosen_targets(cells: DataFrame, dimension: str, shares: dict[str | None, float]) -> DataFrame:
    """``dimension, share``: the given shares of the values that occur, scaled to one."""
    given = cells.sparkSession.createDataFrame(list(shares.items()), "value string, wish double").where("wish > 0")
    found = cells.where("tokens > 0").select(dimension).distinct().join(given, F.col(dimension).eqNullSafe(F.col("value")))
    return found.select(dimension, (F.col("wish") / found.agg(F.sum("wish").alias("all")).scalar()).alias("share"))


def mixing_rates(documents: DataFrame, powers: dict[str, float] = POWERS, budget: float = BUDGET, tolerance: float = 1e-3,
                 shares: dict[str, dict[str | None, float]] | None = None) -> DataFrame:
    """``source, lang, topic, probability`` of every combination in ``documents``, which has ``tokens`` too.

    The target shares of a dimension are those in ``shares``; values that it does not name get none.  Dimensions that
    are not in ``shares`` have their natural shares tempered by ``powers``.  The mixture has the share ``budget`` of all tokens.  Combinations
    too small for their part stay whole, and what they lack goes to the others, until less than ``tolerance`` of the
    budget is lacking.
    """
    cells = staged(documents.groupBy(*DIMENSIONS).agg(F.sum("tokens").cast("double").alias("tokens")), "cells")
    targets = {x: tempered_targets(cells, x, power) for x, power in powers.items()}
    targets |= {x: staged(chosen_targets(cells, x, wishes), "targets") for x, wishes in (shares or {}).items()}
    left = budget * (cells.agg(F.sum("tokens")).first()[0] or 0.0)
    most, free, done = tolerance * left, cells.where("tokens > 0"), cells.where("coalesce(tokens, 0) <= 0").withColumn("wanted", F.lit(None).cast("double"))
    while True:
        raked = rake(free, targets).select(*DIMENSIONS, "tokens", (F.col("weight") * left).alias("wanted"))
        raked = staged(raked.withColumn("whole", F.col("wanted") >= F.col("tokens")), "wanted")
        kept, lacking = raked.where("whole").agg(F.sum("tokens"), F.sum(F.col("wanted") - F.col("tokens"))).first()
        if (lacking or 0.0) <= most:
            break
        done = done.unionByName(raked.where("whole").drop("whole"))
        left -= kept
        free = raked.where("not whole").select(*DIMENSIONS, "tokens")
        targets = {x: _remaining_targets(raked, x) for x in targets}
    share = F.when(F.col("wanted") < F.col("tokens"), F.col("wanted") / F.col("tokens")).otherwise(1.0)
    return staged(done.unionByName(raked.drop("whole")).select(*DIMENSIONS, share.alias("probability")), "rates")


def _remaining_targets(raked: DataFrame, dimension: str) -> DataFrame:
    """``dimension, share``: what its values still want beside the combinations kept whole; values without others drop out."""
    sums = raked.groupBy(dimension).agg(
        F.sum(F.col("wanted") - F.when(F.col("whole"), F.col("tokens")).otherwise(0.0)).alias("wanted"), F.bool_and("whole").alias("whole")
    ).where("not whole")
    return sums.select(dimension, (F.col("wanted") / sums.agg(F.sum("wanted").alias("all")).scalar()).alias("share"))


def draw(key: Column, seed: int = 17) -> Column:
    """A number from 0 to 1 that depends on the key alone, so repeated runs and rows decide alike."""
    return F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1 << 40)) / float(1 << 40)


def described(docs: DataFrame) -> DataFrame:
    """``doc_id, source, lang, topic, tokens`` of every document; texts that are null count as empty."""
    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", "source", "lang", topic_of(text).alias("topic"), F.regexp_count(text, F.lit(r"\S+")).alias("tokens"))


def with_probability(documents: DataFrame, rates: DataFrame) -> DataFrame:
    """Add the probability of each row's combination; null is a value like any other."""
    renamed = rates.select(*[F.col(x).alias(f"_{x}") for x in DIMENSIONS], "probability")
    same = [F.col(x).eqNullSafe(F.col(f"_{x}")) for x in DIMENSIONS]
    return documents.join(renamed, same).drop(*[f"_{x}" for x in DIMENSIONS])


def sample_to_targets(docs: DataFrame, powers: dict[str, float] = POWERS, budget: float = BUDGET,
                      shares: dict[str, dict[str | None, float]] | None = None) -> DataFrame:
    """Every document's topic, tokens and ``probability`` to stay in the mixture, and whether it does (``kept``).

    ``shares`` sets the target weights, such as ``{"source": {"web": 0.6, "books": 0.4}}``; see ``mixing_rates``.
    ``reached_shares`` tells how near the mixture comes to them.
    """
    documents = staged(described(docs), "documents-described")
    found = with_probability(documents, mixing_rates(documents, powers, budget, shares=shares))
    return found.withColumn("kept", draw(F.col("doc_id")) < F.col("probability"))


def reached_shares(mixture: DataFrame, shares: dict[str, dict[str | None, float]]) -> DataFrame:
    """``dimension, value, target, share`` of every value: the share of tokens that was asked for and that is expected.

    They differ where a value has too few tokens for its target, or where the targets contradict each other.
    """
    rows = mixture.sparkSession.createDataFrame(
        [(name, value, share / sum(wishes.values())) for name, wishes in shares.items() for value, share in wishes.items()], "dimension string, value string, target double"
    )
    values = F.explode(F.array(*[F.struct(F.lit(x).alias("dimension"), F.col(x).alias("value")) for x in shares])).alias("x")
    kept = F.col("tokens") * F.col("probability")
    whole = mixture.agg(F.sum(kept).alias("whole"))
    reached = mixture.select(values, kept.alias("kept")).groupBy("x.dimension", "x.value").agg(F.sum("kept").alias("kept"))
    both = rows.unionByName(reached.select("dimension", "value", (F.col("kept") / whole.scalar()).alias("share")), allowMissingColumns=True)
    return both.groupBy("dimension", "value").agg(*[F.coalesce(F.sum(x), F.lit(0.0)).alias(x) for x in ("target", "share")])
