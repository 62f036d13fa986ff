"""Sportsbook marts over the betslip change log.

A betslip is placed on one day and, once settled, paid on another.  Activity
measures are dated by placement, settled results by payment, and the daily
mart lines both calendars up.  All marts read the *current* slips: the newest
landed version of each betslip id, so a slip that moves from open to paid is
counted only in its final state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stakeline.functions.columns import (
    CANCELLED_OUTCOME,
    OPEN_STATUS,
    SETTLED_STATUS,
    WINNING_OUTCOME,
    as_double,
    day,
    money,
    pct,
    safe_ratio,
)
from stakeline.operators.versions import current_state

KEY = "betslipid"
# Version order of a betslip: the landing cursor first, then columns that
# break rare ties between versions landed with the same cursor.
VERSION_ORDER = [
    "__cursor__",
    "dateversion",
    "detaildateversion",
    "paymentdate",
    "placementdate",
    "betslipstatus",
    "outcometype",
    "stake",
    "winnings",
    "userid",
    "betsliptype",
]
MART_COLUMNS = ["userid", "placementdate", "paymentdate", "stake", "winnings", "betslipstatus", "outcometype"]

PLACED_COLUMNS = ["actives_sports", "betslips_count", "placed_stake", "open_exposure_stake"]
SETTLED_COLUMNS = [
    "settled_stake",
    "settled_winnings",
    "ggr",
    "hold_pct",
    "win_rate",
    "cancel_rate",
    "betslips_settled_count",
    "betslips_won_count",
    "betslips_cancelled_count",
]
DAILY_COLUMNS = ["date", *PLACED_COLUMNS, *SETTLED_COLUMNS]


def current_betslips(betslips: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Newest landed version of every betslip id (all columns, or ``columns``)."""
    return current_state(betslips, KEY, VERSION_ORDER, columns)


def _mart_slips(betslips: DataFrame) -> DataFrame:
    return current_betslips(betslips, [c for c in MART_COLUMNS if c in betslips.columns])


def _status(df: DataFrame) -> F.Column:
    return F.col("betslipstatus") if "betslipstatus" in df.columns else F.lit(None).cast("string")


def _outcome(df: DataFrame) -> F.Column:
    return F.col("outcometype") if "outcometype" in df.columns else F.lit(None).cast("string")


def _settled_aggs(has_outcome: bool, is_settled: F.Column) -> list[F.Column]:
    stake = money("stake")
    zero = F.lit(0).cast("decimal(19,4)")
    won = F.col("outcometype") == WINNING_OUTCOME if has_outcome else F.lit(False)
    cancelled = F.col("outcometype") == CANCELLED_OUTCOME if has_outcome else F.lit(False)
    count_if = (lambda cond: F.count_if(is_settled & cond)) if has_outcome else (lambda cond: F.lit(0).cast("long"))
    return [
        F.sum(F.when(is_settled, stake).otherwise(zero)).alias("_settled_stake"),
        F.sum(F.when(is_settled, money("winnings")).otherwise(zero)).alias("_settled_winnings"),
        F.sum(F.when(is_settled & won, stake).otherwise(zero)).alias("_won_stake"),
        F.sum(F.when(is_settled & cancelled, stake).otherwise(zero)).alias("_cancelled_stake"),
        (F.count_if(is_settled) if has_outcome else F.lit(0).cast("long")).alias("betslips_settled_count"),
        count_if(won).alias("betslips_won_count"),
        count_if(cancelled).alias("betslips_cancelled_count"),
    ]


def with_settled_rates(df: DataFrame, has_outcome: bool = True) -> DataFrame:
    """The settled columns of the mart out of exact sums per day."""
    ggr = F.col("_settled_stake") - F.col("_settled_winnings")
    rate = (lambda c: safe_ratio(c, "_settled_stake")) if has_outcome else (lambda c: F.lit(0.0))
    return (
        df.withColumn("settled_stake", as_double("_settled_stake"))
        .withColumn("settled_winnings", as_double("_settled_winnings"))
        .withColumn("ggr", as_double(ggr))
        .withColumn("hold_pct", safe_ratio(ggr, "_settled_stake"))
        .withColumn("win_rate", rate("_won_stake"))
        .withColumn("cancel_rate", rate("_cancelled_stake"))
    )


def betslips_placed_daily(betslips: DataFrame) -> DataFrame:
    """Per placement day: distinct bettors, slips, stake and open exposure."""
    return placed_from_current(_mart_slips(betslips))


def placed_from_current(cur: DataFrame) -> DataFrame:
    """The placement-day half of the mart from rows that are already current versions."""
    stake = money("stake")
    is_open = _status(cur) == OPEN_STATUS
    return (
        cur.where(F.col("placementdate").isNotNull())
        .groupBy(day("placementdate").alias("date"))
        .agg(
            F.count_distinct("userid").alias("actives_sports"),
            F.count(F.lit(1)).alias("betslips_count"),
            as_double(F.sum(stake)).alias("placed_stake"),
            as_double(F.sum(F.when(is_open, stake).otherwise(F.lit(0).cast("decimal(19,4)")))).alias(
                "open_exposure_stake"
            ),
        )
    )


def betslips_settled_daily(betslips: DataFrame) -> DataFrame:
    """Per payment day, over slips whose status is exactly 'Paid - Closed'."""
    cur = _mart_slips(betslips)
    if "paymentdate" not in cur.columns:
        return betslips.sparkSession.createDataFrame([], _settled_schema())
    return settled_from_current(cur)


def settled_from_current(cur: DataFrame) -> DataFrame:
    """The payment-day half of the mart from rows that are already current versions."""
    has_outcome = "outcometype" in cur.columns
    settled = cur.where((_status(cur) == SETTLED_STATUS) & F.col("paymentdate").isNotNull())
    agg = settled.groupBy(day("paymentdate").alias("date")).agg(*_settled_aggs(has_outcome, F.lit(True)))
    return with_settled_rates(agg, has_outcome).select("date", *SETTLED_COLUMNS)


def _settled_schema() -> str:
    return (
        "date date, settled_stake double, settled_winnings double, ggr double, hold_pct double, "
        "win_rate double, cancel_rate double, betslips_settled_count bigint, "
        "betslips_won_count bigint, betslips_cancelled_count bigint"
    )


def betslips_daily(betslips: DataFrame, dedup: bool = True) -> DataFrame:
    """Placement-day activity and payment-day results on the union of both calendars.

    Each current slip emits a *placed* event on its placement day and, when
    settled, a *settled* event on its payment day; one aggregation over the
    events gives both halves, so there is one shuffle and no join.  Pass
    ``dedup=False`` when ``betslips`` already holds current versions only.
    """
    return daily_from_current(_mart_slips(betslips) if dedup else betslips)


def daily_from_current(cur: DataFrame) -> DataFrame:
    """The daily sportsbook mart from rows that are already current versions."""
    has_outcome = "outcometype" in cur.columns
    has_payment = "paymentdate" in cur.columns
    settled_day = (
        F.when(_status(cur) == SETTLED_STATUS, day("paymentdate")) if has_payment else F.lit(None).cast("date")
    )
    events = cur.select(
        "userid",
        "stake",
        "winnings",
        _status(cur).alias("betslipstatus"),
        _outcome(cur).alias("outcometype"),
        F.explode(
            F.array(
                F.struct(F.lit(True).alias("placed"), day("placementdate").alias("date")),
                F.struct(F.lit(False).alias("placed"), settled_day.alias("date")),
            )
        ).alias("ev"),
    ).where(F.col("ev.date").isNotNull())
    placed = F.col("ev.placed")
    settled = ~placed
    stake = money("stake")
    zero = F.lit(0).cast("decimal(19,4)")
    agg = events.groupBy(F.col("ev.date").alias("date")).agg(
        F.count_distinct(F.when(placed, F.col("userid"))).alias("actives_sports"),
        F.count_if(placed).alias("betslips_count"),
        as_double(F.sum(F.when(placed, stake).otherwise(zero))).alias("placed_stake"),
        as_double(F.sum(F.when(placed & (F.col("betslipstatus") == OPEN_STATUS), stake).otherwise(zero))).alias(
            "open_exposure_stake"
        ),
        *_settled_aggs(has_outcome, settled),
    )
    return with_settled_rates(agg, has_outcome).select(*DAILY_COLUMNS)


def daily_placement_basis(betslips: DataFrame) -> DataFrame:
    """Every current slip on its placement day, whatever its status: bettors, turnover, GGR."""
    cur = _mart_slips(betslips)
    return (
        cur.where(F.col("placementdate").isNotNull())
        .groupBy(day("placementdate").alias("date"))
        .agg(
            F.count_distinct("userid").alias("actives_sports"),
            F.sum(money("stake")).alias("_stake"),
            F.sum(money("winnings")).alias("_winnings"),
        )
        .select(
            "date",
            "actives_sports",
            as_double("_stake").alias("turnover"),
            as_double(F.col("_stake") - F.col("_winnings")).alias("ggr"),
        )
    )


def placed_in_range(betslips: DataFrame, start: str | None, end: str | None, columns: list[str]) -> DataFrame:
    """Current slips whose placement date lies in [start, end] (either bound optional).

    The range is applied after deduplication: filtering first would let an
    older version of a slip stand in for a newer one outside the range.
    """
    cur = current_betslips(betslips, columns)
    d = day("placementdate")
    if start is not None:
        cur = cur.where(d >= F.to_date(F.lit(start)))
    if end is not None:
        cur = cur.where(d <= F.to_date(F.lit(end)))
    if start is None and end is None:
        cur = cur.where(F.col("placementdate").isNotNull())
    return cur


def betslips_by_status(betslips: DataFrame, start: str | None = None, end: str | None = None,
                       compat: bool = False) -> DataFrame:
    """Current slips placed in a range, counted per stored status, largest first.

    ``compat=True`` counts every landed version and ignores the range, for
    reconciliation with counts built that way.
    """
    cur = betslips if compat else placed_in_range(betslips, start, end, ["betslipstatus", "betslipstatusid"])
    status_id = F.col("betslipstatusid").cast("int") if "betslipstatusid" in cur.columns else F.lit(None).cast("int")
    grouped = cur.where(F.col("betslipstatus").isNotNull()).groupBy(F.col("betslipstatus").alias("status"))
    out = grouped.agg(F.min(status_id).alias("status_id"), F.count(F.lit(1)).alias("count"))
    return out.orderBy(F.desc("count"), F.asc("status"))


def betslips_by_type(betslips: DataFrame, start: str | None = None, end: str | None = None,
                     compat: bool = False) -> DataFrame:
    """Current slips placed in a range, counted per stored bet type, largest first.

    ``compat=True`` counts every landed version and ignores the range.
    """
    cur = betslips if compat else placed_in_range(betslips, start, end, ["betsliptype", "betsliptypeid"])
    type_id = F.col("betsliptypeid").cast("int") if "betsliptypeid" in cur.columns else F.lit(None).cast("int")
    grouped = cur.where(F.col("betsliptype").isNotNull()).groupBy(F.col("betsliptype").alias("type"))
    out = grouped.agg(F.min(type_id).alias("type_id"), F.count(F.lit(1)).alias("count"))
    return out.orderBy(F.desc("count"), F.asc("type"))


def dimension_breakdown(rows: DataFrame, dim: str, label: str | None = None, k: int | None = None) -> DataFrame:
    """Slips, share, stake, settled revenue and margin per value of ``dim``; optionally the top k by slips.

    ``rows`` are current slips.  Revenue is stake - winnings of slips with
    status exactly 'Paid - Closed' and margin is 100 * revenue / their stake
    (0 when nothing settled).  Null dimension values are dropped.  The result
    has one row per category, so the share's total is a window over that
    small result; the top k is a bounded sort.
    """
    settled = F.col("betslipstatus") == SETTLED_STATUS
    zero = F.lit(0).cast("decimal(19,4)")
    name = label or dim
    grouped = (
        rows.where(F.col(dim).isNotNull())
        .groupBy(F.col(dim).alias(name))
        .agg(
            F.count(F.lit(1)).alias("count"),
            F.sum(money("stake")).alias("_stake"),
            F.sum(F.when(settled, money("stake") - money("winnings")).otherwise(zero)).alias("_revenue"),
            F.sum(F.when(settled, money("stake")).otherwise(zero)).alias("_settled"),
        )
    )
    total = F.sum("count").over(Window.partitionBy())
    out = grouped.select(
        name,
        "count",
        pct("count", total).alias("pct"),
        as_double("_stake").alias("stake"),
        as_double("_revenue").alias("revenue"),
        pct("_revenue", "_settled").alias("margin_pct"),
    ).orderBy(F.desc("count"), F.asc(name))
    return out.limit(k) if k is not None else out


def bet_type_breakdown(
    betslips: DataFrame, start: str | None = None, end: str | None = None, k: int | None = 10
) -> DataFrame:
    """Slips, share, stake, settled revenue and margin per bet type in a placement range; top k by count."""
    cur = placed_in_range(betslips, start, end, ["betsliptype", "stake", "winnings", "betslipstatus"])
    return dimension_breakdown(cur, "betsliptype", "type", k)


def betslips_of_users(betslips: DataFrame, users: DataFrame) -> DataFrame:
    """Current slips whose player is in ``users`` (a semi join on userid)."""
    cur = current_betslips(betslips)
    return cur.join(users.select("userid"), "userid", "left_semi").select(*cur.columns)
