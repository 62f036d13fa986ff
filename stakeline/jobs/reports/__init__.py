"""Date-range report jobs over the daily marts.

By default the marts are computed from the raw tables under ``base``.  Given
``marts_dir`` (a folder written by the mart rebuild job), a report reads the
stored marts instead, which is how a deployment serves reports: the marts
hold one row per day, so a report no longer scans the raw logs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stakeline.jobs import DEFAULT_END, DEFAULT_START
from stakeline.plans import reports as Q
from stakeline.plans.marts import DailyMarts, StoredMarts
from stakeline.sources.tables import Tables


def _marts(spark: SparkSession, base: str, marts_dir: str | None = None) -> DailyMarts | StoredMarts:
    return StoredMarts(spark, marts_dir) if marts_dir else DailyMarts(Tables(spark, base))


def _overview(m: DailyMarts, start: str, end: str) -> DataFrame:
    return Q.overview_kpis(m.registrations, m.betslips, m.casino, m.transactions, m.bonus, m.ftd, start, end)


def overview_kpis(spark: SparkSession, base: str, start: str = DEFAULT_START, end: str = DEFAULT_END,
                  territory: str | None = None, country: str | None = None, status: str | None = None,
                  marts_dir: str | None = None) -> DataFrame:
    """The flagship one-row range report.

    Territory, country and status filters apply to registrations only (they
    count current players who pass them); the other measures are site-wide.
    """
    m = _marts(spark, base, marts_dir)
    if territory or country or status:
        from stakeline.plans import players as P

        regs = P.filtered_registrations(Tables(spark, base).players, territory=territory, status=status,
                                        country=country)
        return Q.overview_kpis(regs, m.betslips, m.casino, m.transactions, m.bonus, m.ftd, start, end)
    return _overview(m, start, end)


def headline_ratios(spark: SparkSession, base: str, start: str = DEFAULT_START, end: str = DEFAULT_END,
                    marts_dir: str | None = None) -> DataFrame:
    """Margin and conversion percentages of the range report."""
    m = _marts(spark, base, marts_dir)
    return Q.headline_ratios(Q.overview_kpis(m.registrations, m.betslips, m.casino, None, None, m.ftd, start, end))


def sportsbook_kpis(spark: SparkSession, base: str, start: str = DEFAULT_START, end: str = DEFAULT_END,
                    marts_dir: str | None = None) -> DataFrame:
    """Sportsbook range totals with hold and mean rates."""
    return Q.sportsbook_kpis(_marts(spark, base, marts_dir).betslips, start, end)


def casino_kpis(spark: SparkSession, base: str, start: str = DEFAULT_START, end: str = DEFAULT_END,
                marts_dir: str | None = None) -> DataFrame:
    """Casino range totals with hold percent."""
    return Q.casino_kpis(_marts(spark, base, marts_dir).casino, start, end)


def transactions_kpis(spark: SparkSession, base: str, start: str = DEFAULT_START, end: str = DEFAULT_END,
                      marts_dir: str | None = None) -> DataFrame:
    """Cash-flow range totals."""
    return Q.transactions_kpis(_marts(spark, base, marts_dir).transactions, start, end)


def bonus_range_kpis(spark: SparkSession, base: str, start: str = DEFAULT_START, end: str = DEFAULT_END,
                     marts_dir: str | None = None) -> DataFrame:
    """Bonus range totals."""
    return Q.bonus_range_kpis(_marts(spark, base, marts_dir).bonus, start, end)


def outcome_mix(spark: SparkSession, base: str, start: str = DEFAULT_START, end: str = DEFAULT_END,
                marts_dir: str | None = None) -> DataFrame:
    """Estimated open, won, lost and cancelled slips in the range."""
    return Q.outcome_mix(_marts(spark, base, marts_dir).betslips, start, end)


def _trend(m: DailyMarts) -> DataFrame:
    return Q.revenue_trend(m.betslips, m.casino, m.bonus)


def revenue_trend(spark: SparkSession, base: str, marts_dir: str | None = None) -> DataFrame:
    """Daily combined turnover, winnings, GGR and NGR."""
    return _trend(_marts(spark, base, marts_dir))


def revenue_trend_regrained(spark: SparkSession, base: str, marts_dir: str | None = None) -> DataFrame:
    """The revenue trend by Monday-start week and by month."""
    return Q.revenue_trend_regrained(_trend(_marts(spark, base, marts_dir)))


def ggr_moving_average(spark: SparkSession, base: str, start: str = DEFAULT_START, end: str = DEFAULT_END,
                       marts_dir: str | None = None) -> DataFrame:
    """Daily combined GGR in the range with its seven-row mean."""
    return Q.ggr_moving_average(_trend(_marts(spark, base, marts_dir)), start, end)


def combined_actives_daily(spark: SparkSession, base: str, marts_dir: str | None = None) -> DataFrame:
    """Sportsbook plus casino actives per day."""
    m = _marts(spark, base, marts_dir)
    return Q.combined_actives_daily(m.betslips, m.casino)


def bonus_coverage(spark: SparkSession, base: str, start: str = DEFAULT_START, end: str = DEFAULT_END,
                   marts_dir: str | None = None) -> DataFrame:
    """Days of the range with bonus data against calendar days."""
    return Q.bonus_coverage(_marts(spark, base, marts_dir).bonus, start, end)


def registrations_with_ftds(spark: SparkSession, base: str, start: str = DEFAULT_START,
                            end: str = DEFAULT_END, marts_dir: str | None = None) -> DataFrame:
    """Dense daily registrations and first depositors over the range."""
    m = _marts(spark, base, marts_dir)
    return Q.registrations_with_ftds(m.registrations, m.ftd, start, end)


def acquisition_monthly(spark: SparkSession, base: str, marts_dir: str | None = None) -> DataFrame:
    """Monthly registrations and FTDs over the last twelve KPI months."""
    m = _marts(spark, base, marts_dir)
    return Q.acquisition_monthly(m.kpi_days, m.ftd)


def month_over_month(spark: SparkSession, base: str, start: str = "2024-01-01", end: str = "2024-04-15",
                     marts_dir: str | None = None) -> DataFrame:
    """Month-over-month change of registrations and FTDs."""
    m = _marts(spark, base, marts_dir)
    return Q.month_over_month(m.registrations, m.ftd, start, end)


def metric_series(spark: SparkSession, base: str, start: str = DEFAULT_START, end: str = DEFAULT_END,
                  metrics: tuple[str, ...] = ("deposits", "withdrawals", "net_deposits", "nonexistent"),
                  marts_dir: str | None = None) -> DataFrame:
    """Date-ordered slice of the cash-flow mart for chosen metrics."""
    return Q.metric_series(_marts(spark, base, marts_dir).transactions, list(metrics), start, end)


def cash_flow_monthly(spark: SparkSession, base: str, marts_dir: str | None = None) -> DataFrame:
    """Monthly deposits, withdrawals and net flow."""
    return Q.cash_flow_monthly(_marts(spark, base, marts_dir).transactions)


def rolling_conversion(spark: SparkSession, base: str, start: str = "2024-02-01", end: str = "2024-03-31",
                       marts_dir: str | None = None) -> DataFrame:
    """Trailing 7- and 30-day FTD conversion per day."""
    m = _marts(spark, base, marts_dir)
    return Q.rolling_conversion(m.registrations, m.ftd, start, end)


def period_comparison(spark: SparkSession, base: str, start: str = DEFAULT_START, end: str = DEFAULT_END,
                      marts_dir: str | None = None) -> DataFrame:
    """Headline metrics for the range, the range before it and the year to date."""
    m = _marts(spark, base, marts_dir)
    return Q.period_comparison(m.registrations, m.betslips, m.casino, m.transactions, m.bonus, m.ftd, start, end)


def latest_kpis(spark: SparkSession, base: str, marts_dir: str | None = None) -> DataFrame:
    """The newest KPI-mart row."""
    return Q.latest_kpis(_marts(spark, base, marts_dir).kpi_days)


def kpi_series_last_n(spark: SparkSession, base: str, n: int = 30, marts_dir: str | None = None) -> DataFrame:
    """The last n KPI-mart rows, oldest first."""
    return Q.kpi_series_last_n(_marts(spark, base, marts_dir).kpi_days, n)
