"""Current state of change logs.

A change log holds one row per landed version of a key; batches may land
twice, and versions may land late.  The current state keeps, per key, the
version with the greatest order value.  A null order value loses to any value,
exact repeated rows collapse to one, and ties left after the order columns are
broken by the remaining columns (descending, nulls last) so that the result is
the same on every run and every partitioning.

Spark plans ``row_number() == 1`` over a key window as a partial
``WindowGroupLimit`` before the shuffle on the key, so only one row per key and
map task crosses the network.  Project the columns you need *before* calling
these functions so that the tie-break does not keep unused columns alive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__version_rank"


def _ordering(df: DataFrame, keys: Sequence[str], order: Sequence[str], descending: bool,
              nulls_win: bool = False) -> list[Column]:
    rest = [c for c in df.columns if c not in keys and c not in order]
    if descending:
        primary = [F.col(c).desc_nulls_first() if nulls_win else F.col(c).desc_nulls_last() for c in order]
    else:
        primary = [F.col(c).asc_nulls_last() for c in order]
    return primary + [F.col(c).desc_nulls_last() for c in rest]


def latest_by_key(df: DataFrame, key: str | Sequence[str], order: Sequence[str], nulls_win: bool = False) -> DataFrame:
    """Newest version per key: greatest ``order`` (first column first), null loses.

    ``nulls_win=True`` reproduces a keep-last sort in which a null order value
    sorts last and therefore wins; it exists for comparison with that
    behaviour only.
    """
    keys = [key] if isinstance(key, str) else list(key)
    present = [c for c in order if c in df.columns]
    w = Window.partitionBy(*keys).orderBy(*_ordering(df, keys, present, descending=True, nulls_win=nulls_win))
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def earliest_by_key(df: DataFrame, key: str | Sequence[str], order: Sequence[str]) -> DataFrame:
    """First version per key: least ``order`` among rows where the first order column is set."""
    keys = [key] if isinstance(key, str) else list(key)
    present = [c for c in order if c in df.columns]
    dated = df.where(F.col(present[0]).isNotNull())
    w = Window.partitionBy(*keys).orderBy(*_ordering(dated, keys, present, descending=False))
    return dated.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def first_and_last_by_key(df: DataFrame, key: str, first: Sequence[str], last: Sequence[str]) -> DataFrame:
    """Per key the rows that ``earliest_by_key`` by ``first`` and ``latest_by_key`` by ``last`` pick, found in one shuffle.

    Both give the same over these rows as over all of ``df``.  A key without any value in the first column of ``first``
    keeps a row too.
    """
    orders = [([c for c in order if c in df.columns], descending) for order, descending in ((first, False), (last, True))]
    ranks = [F.row_number().over(Window.partitionBy(key).orderBy(*_ordering(df, [key], order, descending))) for order, descending in orders]
    return df.withColumn(_RANK, F.least(*ranks)).where(F.col(_RANK) == 1).drop(_RANK)


def earliest_time(df: DataFrame, key: str, ts: str, alias: str | None = None) -> DataFrame:
    """Earliest non-null time per key, as an aggregate (combined map-side before the shuffle)."""
    return df.where(F.col(key).isNotNull() & F.col(ts).isNotNull()).groupBy(key).agg(
        F.min(ts).alias(alias or ts)
    )


def current_state(
    df: DataFrame, key: str, order: Sequence[str], columns: Sequence[str] | None = None, nulls_win: bool = False
) -> DataFrame:
    """Newest version per key over ``order``, keeping all columns or only ``columns``.

    ``order`` is the table's canonical version order; it should name every
    column a caller reads, so that a projected read and a full read pick the
    same version even when versions tie on the landing cursor.
    """
    ordered = [c for c in order if c in df.columns and c != key]
    if columns is None:
        out_cols = list(df.columns)
    else:
        out_cols = [c for c in dict.fromkeys([key, *columns]) if c in df.columns]
    rest = [c for c in out_cols if c not in ordered and c != key]
    projected = df.select(key, *ordered, *rest)
    return latest_by_key(projected, key, ordered, nulls_win).select(*out_cols)
