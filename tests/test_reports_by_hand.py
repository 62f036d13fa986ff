"""Reports against small made-up marts whose answers are worked out by hand."""

from __future__ import annotations

import datetime as dt

from stakeline.plans import reports
from stakeline.plans.insights import detailed_breakdown, ggr_by_profile_monthly

D, T = dt.date, dt.datetime
SLIPS = (
    "betslipid long, userid long, placementdate timestamp_ntz, paymentdate timestamp_ntz, dateversion timestamp_ntz, "
    "stake decimal(19,4), winnings decimal(19,4), betslipstatus string, outcometype string, betsliptype string, __cursor__ timestamp_ntz"
)
PLAYERS = "userid long, testuser int, country string, userprofile string, userstatus string, creationdate timestamp_ntz, dateversion timestamp_ntz, __cursor__ timestamp_ntz"


def _registrations(spark, rows):
    return spark.createDataFrame(rows, "date date, registrations long")


def _ftds(spark, rows):
    return spark.createDataFrame(rows, "date date, ftds long")


def test_month_over_month_hides_partial_months_and_zero_bases(spark):
    regs = _registrations(spark, [(D(2024, 1, 10), 10), (D(2024, 2, 10), 15), (D(2024, 3, 10), 30), (D(2024, 4, 2), 99)])
    ftds = _ftds(spark, [(D(2024, 2, 11), 4), (D(2024, 3, 11), 2)])
    rows = [tuple(r) for r in reports.month_over_month(regs, ftds, "2024-01-01", "2024-04-15").orderBy("month").collect()]
    assert rows == [(D(2024, 2, 1), 50.0, None), (D(2024, 3, 1), 100.0, -50.0), (D(2024, 4, 1), None, None)]


def test_rolling_conversion_is_capped_at_a_hundred_percent(spark):
    regs = _registrations(spark, [(D(2024, 3, 1), 2), (D(2024, 3, 2), 2)])
    ftds = _ftds(spark, [(D(2024, 3, 1), 1), (D(2024, 3, 2), 9)])
    rows = reports.rolling_conversion(regs, ftds, "2024-03-01", "2024-03-02").orderBy("date").collect()
    assert [r[1] for r in rows] == [50.0, 100.0]


def test_acquisition_keeps_twelve_months_and_only_kpi_days(spark):
    regs = _registrations(spark, [(D(2023, 3, 31), 7), (D(2023, 4, 1), 5), (D(2024, 3, 1), 3)])
    ftds = _ftds(spark, [(D(2023, 4, 1), 50), (D(2024, 3, 2), 8)])
    rows = [tuple(r) for r in reports.acquisition_monthly(regs, ftds).orderBy("month").collect()]
    assert rows == [(D(2023, 4, 1), 5, 50, 6, 2), (D(2024, 3, 1), 3, 0, 0, 0)]


def _slip(i, user, placed, stake, won, kind="Normal"):
    return (i, user, placed, placed, placed, stake, won, "Paid - Closed", "Losing", kind, placed)


def test_breakdowns_by_chosen_dimensions_filters_and_months(spark):
    from decimal import Decimal as M

    slips = spark.createDataFrame(
        [_slip(1, 1, T(2024, 2, 28, 9), M(10), M(4)), _slip(2, 1, T(2024, 3, 1, 9), M(15), M(0), "Live"), _slip(3, 2, T(2024, 3, 1, 9), M(5), M(0))], SLIPS
    )
    born = T(2024, 1, 1)
    users = spark.createDataFrame([(1, 0, "Ghana", "VIP", "Enabled", born, born, born), (2, 0, "Kenya", "Mass", "Enabled", born, born, born)], PLAYERS)
    by_country = detailed_breakdown(users, slips, dimensions=["country"]).orderBy("country", "date").collect()
    assert [tuple(r) for r in by_country] == [
        (D(2024, 2, 28), "Ghana", 1, 10.0, None), (D(2024, 3, 1), "Ghana", 1, 15.0, 50.0), (D(2024, 3, 1), "Kenya", 1, 5.0, None)
    ]
    live = detailed_breakdown(users, slips, dimensions=["segment"], filters={"country": "GH", "bet_type": "live"}).collect()
    assert [tuple(r) for r in live] == [(D(2024, 3, 1), "VIP", 1, 15.0, None)]
    casino = spark.createDataFrame([], "casinoid long, userid long, placementdate timestamp_ntz, insertdate timestamp_ntz, stake decimal(19,4), winnings decimal(19,4), __cursor__ timestamp_ntz")
    monthly = ggr_by_profile_monthly(users, slips, casino, start="2024-03-15", end="2024-03-20").collect()
    assert [(r.month, r.vip, r.mass) for r in monthly] == [(D(2024, 3, 1), 15.0, 5.0)]
