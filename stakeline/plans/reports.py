"""Date-range reports over the daily marts.

Daily marts have one row per day, so every report here works on inputs whose
size is bounded by the calendar.  Range sums of money re-enter decimal before
summing, which makes the totals exact and independent of partitioning; they
are cast back to double at the end.  Active players and unique depositors over
a range are sums of daily distinct counts, i.e. player-days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stakeline.functions.columns import as_double, pct, round_half_up
from stakeline.operators.calendar import align_daily, calendar_window, day_range, densify, in_range, regrain
from stakeline.operators.scalars import side_by_side, with_values

SUM_TYPE = "decimal(38,4)"


def dsum(c: str | Column) -> Column:
    """Exact range sum of a money column held as double; 0 on an empty range."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(col.cast(SUM_TYPE)), F.lit(0).cast(SUM_TYPE)).cast("double")


def exact(c: str) -> Column:
    """A money total held as double, back in decimal so that further arithmetic is exact."""
    return F.col(c).cast(SUM_TYPE)


def isum(c: str) -> Column:
    """Range sum of a count column; 0 on an empty range."""
    return F.coalesce(F.sum(F.col(c)), F.lit(0)).cast("long")


def overview_kpis(
    registrations: DataFrame,
    betslips_daily: DataFrame,
    casino_daily: DataFrame,
    transactions_daily: DataFrame | None,
    bonus_daily: DataFrame | None,
    ftd_daily: DataFrame,
    start: str | None,
    end: str | None,
) -> DataFrame:
    """One row of range totals over the six daily marts; without a cash flow or bonus mart those totals are 0.

    Turnover, winnings and GGR are sportsbook (settled) plus casino; NGR is GGR
    less bonus credited.  Sportsbook turnover falls back to placed stake when
    nothing was settled in the range.  ``registrations`` may be the plain
    daily registrations or a filtered version of them.
    """
    spark = registrations.sparkSession
    if transactions_daily is None:
        transactions_daily = spark.createDataFrame([], "date date, deposits double, withdrawals double, net_deposits double")
    if bonus_daily is None:
        bonus_daily = spark.createDataFrame([], "date date, bonus_credited double")
    reg = in_range(registrations, start, end).agg(isum("registrations").alias("registrations"))
    sb = in_range(betslips_daily, start, end).agg(
        isum("actives_sports").alias("sports_actives"),
        dsum("settled_stake").alias("_settled"),
        dsum("placed_stake").alias("_placed"),
        dsum("settled_winnings").alias("sportsbook_winnings"),
        dsum("ggr").alias("sportsbook_ggr"),
    )
    cas = in_range(casino_daily, start, end).agg(
        isum("casino_actives").alias("casino_actives"),
        dsum("casino_stake").alias("casino_turnover"),
        dsum("casino_winnings").alias("casino_winnings"),
        dsum("casino_ggr").alias("casino_ggr"),
    )
    tx = in_range(transactions_daily, start, end).agg(
        dsum("deposits").alias("deposits"),
        dsum("withdrawals").alias("withdrawals"),
        dsum("net_deposits").alias("net_deposits"),
        (F.count(F.lit(1)) > 0).alias("has_transactions_data"),
    )
    bon = in_range(bonus_daily, start, end).agg(dsum("bonus_credited").alias("bonus_spent"))
    ftd = in_range(ftd_daily, start, end).agg(isum("ftds").alias("ftds"))
    row = side_by_side(reg, sb, cas, tx, bon, ftd)
    sb_turnover = F.when(F.col("_settled") == 0, F.col("_placed")).otherwise(F.col("_settled"))
    turnover = exact("sportsbook_turnover") + exact("casino_turnover")
    winnings = exact("sportsbook_winnings") + exact("casino_winnings")
    ggr = exact("sportsbook_ggr") + exact("casino_ggr")
    row = row.withColumn("sportsbook_turnover", sb_turnover)
    return row.select(
        "registrations",
        (F.col("sports_actives") + F.col("casino_actives")).alias("actives"),
        "sports_actives",
        "casino_actives",
        as_double(turnover).alias("turnover"),
        as_double(winnings).alias("winnings"),
        as_double(ggr).alias("ggr"),
        as_double(ggr - exact("bonus_spent")).alias("ngr"),
        "sportsbook_turnover",
        "sportsbook_winnings",
        "sportsbook_ggr",
        "casino_turnover",
        "casino_winnings",
        "casino_ggr",
        "ftds",
        "deposits",
        "withdrawals",
        "net_deposits",
        "bonus_spent",
        "has_transactions_data",
    )


def headline_ratios(overview: DataFrame) -> DataFrame:
    """Margin and registration-to-deposit conversion, in percent, of an overview row."""
    margin = F.col("turnover").cast(SUM_TYPE) - F.col("winnings").cast(SUM_TYPE)
    return overview.select(
        pct(margin, "turnover").alias("margin_pct"),
        pct("ftds", "registrations").alias("conversion_pct"),
    )


def sportsbook_kpis(betslips_daily: DataFrame, start: str | None, end: str | None) -> DataFrame:
    """Sportsbook range totals; hold is a percent of the totals, win and cancel rates plain daily means."""
    agg = in_range(betslips_daily, start, end).agg(
        isum("betslips_count").alias("betslips"),
        isum("actives_sports").alias("actives"),
        dsum("placed_stake").alias("placed_stake"),
        dsum("settled_stake").alias("settled_stake"),
        dsum("settled_winnings").alias("winnings"),
        dsum("ggr").alias("ggr"),
        F.avg("win_rate").alias("win_rate"),
        F.avg("cancel_rate").alias("cancel_rate"),
    )
    return agg.select(
        "betslips", "actives", "placed_stake", "settled_stake", "winnings", "ggr",
        pct("ggr", "settled_stake").alias("hold_pct"), "win_rate", "cancel_rate",
    )


def casino_kpis(casino_daily: DataFrame, start: str | None, end: str | None) -> DataFrame:
    """Casino range totals with hold percent = 100 * GGR / max(stake, 1)."""
    agg = in_range(casino_daily, start, end).agg(
        dsum("casino_stake").alias("casino_stake"),
        dsum("casino_winnings").alias("casino_winnings"),
        dsum("casino_ggr").alias("casino_ggr"),
        isum("casino_bets").alias("casino_bets"),
        isum("casino_actives").alias("casino_actives"),
    )
    return agg.withColumn(
        "hold_pct", F.lit(100.0) * F.col("casino_ggr") / F.greatest(F.col("casino_stake"), F.lit(1.0))
    )


def transactions_kpis(transactions_daily: DataFrame, start: str | None, end: str | None) -> DataFrame:
    """Cash-flow range totals and whether any mart day lies in the range."""
    return in_range(transactions_daily, start, end).agg(
        dsum("deposits").alias("deposits"),
        dsum("withdrawals").alias("withdrawals"),
        dsum("net_deposits").alias("net_deposits"),
        isum("tx_count").alias("tx_count"),
        isum("unique_depositors").alias("unique_depositors"),
        isum("tx_count_accepted").alias("tx_count_accepted"),
        isum("tx_count_pending").alias("tx_count_pending"),
        isum("tx_count_system").alias("tx_count_system"),
        isum("tx_count_other_status").alias("tx_count_other_status"),
        (F.count(F.lit(1)) > 0).alias("has_data"),
    )


def bonus_range_kpis(bonus_daily: DataFrame, start: str | None, end: str | None) -> DataFrame:
    """Credited amount, bonused player-days and average credit per bonused player-day."""
    agg = in_range(bonus_daily, start, end).agg(
        dsum("bonus_credited").alias("bonus_credited"), isum("unique_bonus_users").alias("players_bonused")
    )
    return agg.withColumn(
        "avg_bonus_per_user",
        F.coalesce(F.try_divide(F.col("bonus_credited"), F.col("players_bonused").cast("double")), F.lit(0.0)),
    )


def outcome_mix(betslips_daily: DataFrame, start: str | None, end: str | None) -> DataFrame:
    """Estimated open, won, lost and cancelled slips in a range.

    Open slips are the slip count scaled by open exposure's share of
    exposure + settled stake.  With settled counts, won and cancelled are the
    counts and lost the rest; without them, stake-weighted mean rates are
    applied to the slips that are not open.
    """
    agg = in_range(betslips_daily, start, end).agg(
        isum("betslips_count").alias("n"),
        dsum("open_exposure_stake").alias("e"),
        dsum("settled_stake").alias("s"),
        isum("betslips_settled_count").alias("sc"),
        isum("betslips_won_count").alias("wc"),
        isum("betslips_cancelled_count").alias("cc"),
        F.coalesce(F.sum(F.col("win_rate") * F.col("settled_stake")), F.lit(0.0)).alias("ws"),
        F.coalesce(F.sum(F.col("cancel_rate") * F.col("settled_stake")), F.lit(0.0)).alias("cs"),
    )
    n, e, s = F.col("n"), F.col("e"), F.col("s")
    open_ = F.when(s + e == 0, F.lit(0)).otherwise(round_half_up(n * e / (s + e))).cast("long")
    w = F.coalesce(F.try_divide(F.col("ws"), s), F.lit(0.0))
    c = F.coalesce(F.try_divide(F.col("cs"), s), F.lit(0.0))
    by_counts = F.col("sc") > 0
    rest = n - F.col("open")
    won = F.when(by_counts, F.col("wc")).otherwise(round_half_up(w * rest)).cast("long")
    cancelled = F.when(by_counts, F.col("cc")).otherwise(round_half_up(c * rest)).cast("long")
    stage = agg.withColumn("open", open_).withColumn("won", won).withColumn("cancelled", cancelled)
    lost = F.when(by_counts, F.col("sc") - F.col("won") - F.col("cancelled")).otherwise(
        rest - F.col("won") - F.col("cancelled")
    )
    stage = stage.withColumn("lost", lost)
    rows = stage.select(
        F.explode(
            F.array(
                F.struct(F.lit("Open").alias("status"), F.lit(1).alias("status_id"), F.col("open").alias("count")),
                F.struct(F.lit("Won").alias("status"), F.lit(5).alias("status_id"), F.col("won").alias("count")),
                F.struct(F.lit("Lost").alias("status"), F.lit(6).alias("status_id"), F.col("lost").alias("count")),
                F.struct(
                    F.lit("Cancelled").alias("status"), F.lit(4).alias("status_id"), F.col("cancelled").alias("count")
                ),
            )
        ).alias("r")
    ).select(
        "r.status", "r.status_id", F.greatest(F.col("r.count"), F.lit(0)).cast("long").alias("count")
    )
    return rows.where(F.col("count") > 0)


def revenue_trend(betslips_daily: DataFrame, casino_daily: DataFrame, bonus_daily: DataFrame) -> DataFrame:
    """Per day on the union of three calendars: settled sportsbook + casino turnover, winnings, GGR, NGR."""
    d = align_daily(
        betslips_daily.select("date", "settled_stake", "settled_winnings"),
        casino_daily.select("date", "casino_stake", "casino_winnings"),
        bonus_daily.select("date", "bonus_credited"),
    )
    ex = exact
    turnover = ex("settled_stake") + ex("casino_stake")
    winnings = ex("settled_winnings") + ex("casino_winnings")
    return d.select(
        "date",
        as_double(turnover).alias("turnover"),
        as_double(winnings).alias("winnings"),
        as_double(turnover - winnings).alias("ggr"),
        as_double(turnover - winnings - ex("bonus_credited")).alias("ngr"),
    )


def revenue_trend_regrained(trend: DataFrame, grains: Sequence[str] = ("week", "month")) -> DataFrame:
    """The daily trend summed into Monday-start weeks and calendar months, one row per bucket."""
    exact = trend.select(
        "date", *[F.col(c).cast(SUM_TYPE).alias(c) for c in ("turnover", "winnings", "ggr", "ngr")]
    )
    parts = [
        regrain(exact, g).select(
            F.lit(g).alias("grain"),
            "period_start",
            "days",
            *[as_double(c).alias(c) for c in ("turnover", "winnings", "ggr", "ngr")],
        )
        for g in grains
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def combined_actives_daily(betslips_daily: DataFrame, casino_daily: DataFrame) -> DataFrame:
    """Sportsbook plus casino actives per day (a player active in both counts twice)."""
    d = align_daily(betslips_daily.select("date", "actives_sports"), casino_daily.select("date", "casino_actives"))
    return d.select("date", (F.col("actives_sports") + F.col("casino_actives")).cast("long").alias("actives"))


def bonus_coverage(bonus_daily: DataFrame, start: str, end: str) -> DataFrame:
    """Days of a range with bonus data, against the calendar days in the range (at least 1)."""
    total = F.greatest(F.abs(F.datediff(F.to_date(F.lit(end)), F.to_date(F.lit(start)))) + 1, F.lit(1))
    lo, hi = sorted([start, end])
    return in_range(bonus_daily, lo, hi).agg(
        F.count_distinct("date").alias("covered_days"), total.cast("long").alias("total_days")
    )


def registrations_with_ftds(registrations: DataFrame, ftd_daily: DataFrame, start: str, end: str,
                            reg_start: str | None = None) -> DataFrame:
    """One row per calendar day of the range with registrations and first depositors (0 when none).

    With ``reg_start`` the calendar starts there instead, so registrations
    reach further back than the first-deposit window.
    """
    spark = registrations.sparkSession
    cal = day_range(spark, reg_start or start, end)
    d = densify(align_daily(registrations, ftd_daily), cal)
    return d.select("date", "registrations", "ftds")


def acquisition_monthly(kpis: DataFrame, ftd_daily: DataFrame, months: int = 12) -> DataFrame:
    """Monthly registrations and FTDs over the last ``months`` months of the KPI calendar.

    FTDs are attached to the KPI mart's days, so first-deposit days absent from
    it are not counted.  Two fixed-ratio estimates follow the FTD count.
    """
    series = kpis.select("date", "registrations").join(ftd_daily, "date", "left").fillna(0, ["ftds"])
    newest = kpis.agg(F.trunc(F.max("date"), "month").alias("_newest"))
    monthly = (
        with_values(series.withColumn("month", F.trunc("date", "month")), newest)
        .where(F.col("month") >= F.add_months("_newest", -(months - 1)))
        .groupBy("month")
        .agg(isum("registrations").alias("registrations"), isum("ftds").alias("ftds"))
    )
    return monthly.select(
        "month",
        "registrations",
        "ftds",
        round_half_up(F.lit(0.12) * F.col("ftds")).cast("long").alias("vftds"),
        round_half_up(F.lit(0.04) * F.col("ftds")).cast("long").alias("top_ftds"),
    )


def month_over_month(registrations: DataFrame, ftd_daily: DataFrame, start: str, end: str) -> DataFrame:
    """Percent change of monthly registrations and FTDs from the previous month in the range.

    Partial months make a comparison meaningless: the first comparison is null
    when ``start`` is not a 1st and the last when ``end`` is not a month end.
    """
    spark = registrations.sparkSession
    months = day_range(spark, start, end).select(F.trunc("date", "month").alias("month")).distinct()
    daily = in_range(align_daily(registrations, ftd_daily), start, end)
    sums = daily.groupBy(F.trunc("date", "month").alias("month")).agg(
        isum("registrations").alias("registrations"), isum("ftds").alias("ftds")
    )
    monthly = months.join(sums, "month", "left").fillna(0, ["registrations", "ftds"])
    w = Window.orderBy("month")
    s, e = F.to_date(F.lit(start)), F.to_date(F.lit(end))
    idx = F.row_number().over(w)
    last_idx = F.count(F.lit(1)).over(Window.partitionBy())
    staged = monthly.select(
        "month",
        "registrations",
        "ftds",
        F.lag("registrations").over(w).alias("_pr"),
        F.lag("ftds").over(w).alias("_pf"),
        idx.alias("_i"),
        last_idx.alias("_n"),
    )
    partial = ((F.col("_i") == 2) & (F.dayofmonth(s) != 1)) | ((F.col("_i") == F.col("_n")) & (e != F.last_day(e)))

    def change(cur: str, prev: str) -> Column:
        return F.when(partial | (F.col(prev) <= 0), F.lit(None).cast("double")).otherwise(
            F.lit(100.0) * (F.col(cur) - F.col(prev)) / F.col(prev)
        )

    return staged.where(F.col("_i") > 1).select(
        "month", change("registrations", "_pr").alias("registrations_pct"), change("ftds", "_pf").alias("ftds_pct")
    )


KPI_HEADLINE = ("registrations", "actives_sports", "settled_stake", "ggr")


def latest_kpis(kpis: DataFrame, metrics: Sequence[str] = KPI_HEADLINE) -> DataFrame:
    """The newest mart row with selected metrics."""
    return kpis.orderBy(F.desc("date")).limit(1).select("date", *metrics)


def kpi_series_last_n(
    kpis: DataFrame,
    n: int = 30,
    metrics: Sequence[str] = KPI_HEADLINE,
    max_n: int = 400,
) -> DataFrame:
    """The last ``n`` mart rows, oldest first; an ``n`` outside 1 to ``max_n`` is refused."""
    if not 1 <= n <= max_n:
        raise ValueError(f"n must be from 1 to {max_n}, not {n}")
    return kpis.orderBy(F.desc("date")).limit(n).select("date", *metrics).orderBy("date")


def metric_series(mart: DataFrame, metrics: Sequence[str], start: str | None, end: str | None) -> DataFrame:
    """Date-ordered slice of a mart; unknown metric names in the list are ignored."""
    known = [m for m in metrics if m in mart.columns and m != "date"]
    if len(metrics) == 1 and not known:
        raise ValueError(f"unknown metric {metrics[0]!r}")
    return in_range(mart, start, end).select("date", *known).orderBy("date")


def cash_flow_monthly(transactions_daily: DataFrame) -> DataFrame:
    """Monthly deposits, withdrawals and net flow."""
    m = transactions_daily.groupBy(F.trunc("date", "month").alias("month")).agg(
        F.sum(F.col("deposits").cast(SUM_TYPE)).alias("_d"), F.sum(F.col("withdrawals").cast(SUM_TYPE)).alias("_w")
    )
    return m.select(
        "month", as_double("_d").alias("deposits"), as_double("_w").alias("withdrawals"),
        as_double(F.col("_d") - F.col("_w")).alias("net"),
    )


def moving_average(series: DataFrame, value: str, rows: int = 7) -> DataFrame:
    """``date, value, ma7``: the mean of this and up to ``rows - 1`` preceding rows."""
    w = Window.orderBy("date").rowsBetween(-(rows - 1), 0)
    return series.select("date", F.col(value).alias("value"), F.avg(value).over(w).alias(f"ma{rows}"))


def rolling_conversion(registrations: DataFrame, ftd_daily: DataFrame, start: str, end: str,
                       windows: Sequence[int] = (7, 30)) -> DataFrame:
    """Trailing FTD-to-registration percentages over calendar windows, capped at 100.

    Registrations before ``start`` count as warm-up; FTDs only from ``start`` on.
    Null when the window has no registrations.
    """
    spark = registrations.sparkSession
    warm = F.date_sub(F.to_date(F.lit(start)), max(windows) - 1)
    cal = spark.range(1).select(
        F.explode(F.when(warm <= F.to_date(F.lit(end)), F.sequence(warm, F.to_date(F.lit(end))))).alias("date")
    )
    d = densify(align_daily(registrations, ftd_daily), cal)
    d = d.withColumn("ftds", F.when(F.col("date") >= F.to_date(F.lit(start)), F.col("ftds")).otherwise(F.lit(0)))
    cols = []
    for n in windows:
        w = calendar_window(n)
        regs = F.sum("registrations").over(w)
        rate = F.when(regs > 0, F.least(F.lit(100.0), F.lit(100.0) * F.sum("ftds").over(w) / regs))
        cols.append(rate.alias(f"rate{n}d"))
    return in_range(d.select("date", *cols), start, end)


def ggr_moving_average(trend: DataFrame, start: str | None, end: str | None, rows: int = 7) -> DataFrame:
    """Daily combined GGR in a range with its mean over the last ``rows`` rows in range."""
    return moving_average(in_range(trend, start, end), "ggr", rows)


def period_comparison(
    registrations: DataFrame,
    betslips_daily: DataFrame,
    casino_daily: DataFrame,
    transactions_daily: DataFrame,
    bonus_daily: DataFrame,
    ftd_daily: DataFrame,
    start: str,
    end: str,
) -> DataFrame:
    """Headline metrics for a range, the equally long range before it and the year to ``end``."""
    spark = registrations.sparkSession
    s, e = F.to_date(F.lit(start)), F.to_date(F.lit(end))
    length = F.datediff(e, s) + 1
    bounds = [
        ("current", s, e),
        ("previous", F.date_sub(s, length), F.date_sub(s, 1)),
        ("ytd", F.trunc(e, "year"), e),
    ]
    periods = spark.createDataFrame([(name,) for name, _, _ in bounds], "period string")

    def tagged(df: DataFrame) -> DataFrame:
        # Each daily row is repeated once per period that contains it (at most three), without a join.
        d = F.col("date")
        names = F.array(*[F.when((d >= lo) & (d <= hi), F.lit(name)) for name, lo, hi in bounds])
        return df.withColumn("period", F.explode(F.filter(names, lambda x: x.isNotNull())))

    def per_period(df: DataFrame, *aggs: Column) -> DataFrame:
        return periods.select("period").join(tagged(df).groupBy("period").agg(*aggs), "period", "left")

    reg = per_period(registrations, isum("registrations").alias("registrations"))
    sb = per_period(
        betslips_daily,
        dsum("settled_stake").alias("_settled"),
        dsum("placed_stake").alias("_placed"),
        dsum("settled_winnings").alias("sportsbook_winnings"),
        dsum("ggr").alias("sportsbook_ggr"),
        isum("betslips_settled_count").alias("_settled_count"),
    )
    cas = per_period(
        casino_daily,
        dsum("casino_stake").alias("casino_turnover"),
        dsum("casino_winnings").alias("casino_winnings"),
        dsum("casino_ggr").alias("casino_ggr"),
    )
    tx = per_period(transactions_daily, dsum("deposits").alias("deposits"))
    bon = per_period(bonus_daily, dsum("bonus_credited").alias("bonus_spent"))
    ftd = per_period(ftd_daily, isum("ftds").alias("ftds"))
    p = reg.join(sb, "period").join(cas, "period").join(tx, "period").join(bon, "period").join(ftd, "period")
    zero = F.lit(0.0)

    def z(c: str) -> Column:
        return F.coalesce(F.col(c).cast(SUM_TYPE), F.lit(0).cast(SUM_TYPE))

    sb_turnover = F.when(z("_settled") == 0, z("_placed")).otherwise(z("_settled"))
    turnover = sb_turnover + z("casino_turnover")
    winnings = z("sportsbook_winnings") + z("casino_winnings")
    ggr = z("sportsbook_ggr") + z("casino_ggr")
    metrics = {
        "registrations": F.coalesce(F.col("registrations").cast("double"), zero),
        "ftds": F.coalesce(F.col("ftds").cast("double"), zero),
        "turnover": as_double(turnover),
        "ggr": as_double(ggr),
        "ngr": as_double(ggr - z("bonus_spent")),
        "deposits": as_double(z("deposits")),
        "sportsbook_turnover": as_double(sb_turnover),
        "sportsbook_ggr": as_double(z("sportsbook_ggr")),
        "casino_turnover": as_double(z("casino_turnover")),
        "casino_ggr": as_double(z("casino_ggr")),
        "margin_pct": pct(ggr, turnover),
        "avg_stake": F.coalesce(F.try_divide(as_double(z("_settled")), F.col("_settled_count").cast("double")), zero),
        "rtp_pct": pct(winnings, turnover),
    }
    long = p.select(
        "period",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(i).alias("ord"), F.lit(k).alias("metric"), v.alias("value"))
                    for i, (k, v) in enumerate(metrics.items())
                ]
            )
        ).alias("m"),
    ).select("period", "m.ord", "m.metric", "m.value")
    wide = long.groupBy("ord", "metric").pivot("period", ["current", "previous", "ytd"]).agg(F.first("value"))
    change = F.when(F.col("previous") == 0, zero).otherwise(
        F.lit(100.0) * (F.col("current") - F.col("previous")) / F.col("previous")
    )
    return wide.orderBy("ord").select("metric", "current", "previous", change.alias("change_pct"), "ytd")
