"""Corrected defaults and their compatibility switches, on small rows built here."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from stakeline.operators.versions import latest_by_key
from stakeline.plans import casino, players, reports, rfm, sportsbook

T = dt.datetime
BETSLIPS = ("betslipid long, userid long, placementdate timestamp_ntz, paymentdate timestamp_ntz, "
            "stake decimal(19,4), winnings decimal(19,4), betslipstatus string, outcometype string, "
            "betsliptype string, __cursor__ timestamp_ntz")


def _slips(spark, rows):
    return spark.createDataFrame(
        [(a, b, c, d, Decimal(e), Decimal(f), g, h, i, j) for a, b, c, d, e, f, g, h, i, j in rows], BETSLIPS
    )


def _two_versions(spark):
    return _slips(spark, [
        (1, 7, T(2024, 6, 20), None, 10, 0, "In Progress", "In Progress", "Live", T(2024, 6, 20)),
        (1, 7, T(2024, 6, 20), T(2024, 6, 25), 10, 0, "Paid - Closed", "Losing", "Live", T(2024, 6, 25)),
        (2, 8, T(2024, 6, 21), T(2024, 6, 26), 5, 9, "Paid - Closed", "Winning", "Live", T(2024, 6, 26)),
    ])


def test_null_cursor_loses_by_default_and_wins_in_keep_last_mode(spark):
    df = spark.createDataFrame([(1, T(2024, 1, 1), "dated"), (1, None, "undated")], "k long, c timestamp_ntz, v string")
    assert latest_by_key(df, "k", ["c"]).first().v == "dated"
    assert latest_by_key(df, "k", ["c"], nulls_win=True).first().v == "undated"


def test_breakdowns_count_current_slips_in_range_or_every_version_in_compat_mode(spark):
    slips = _two_versions(spark)
    fixed = {r.status: r["count"] for r in sportsbook.betslips_by_status(slips, "2024-06-20", "2024-06-20").collect()}
    assert fixed == {"Paid - Closed": 1}
    legacy = {r.status: r["count"] for r in sportsbook.betslips_by_status(slips, "2024-06-20", "2024-06-20",
                                                                           compat=True).collect()}
    assert legacy == {"Paid - Closed": 2, "In Progress": 1}


def test_casino_breakdown_with_and_without_deduplication(spark):
    rows = spark.createDataFrame(
        [(1, 7, "Alpha", T(2024, 3, 1), Decimal(5), Decimal(1), 3, T(2024, 3, 1)),
         (1, 7, "Alpha", T(2024, 3, 1), Decimal(8), Decimal(2), 4, T(2024, 3, 2))],
        "casinoid long, userid long, providername string, placementdate timestamp_ntz, stake decimal(19,4), "
        "winnings decimal(19,4), betsnumber long, __cursor__ timestamp_ntz",
    )
    assert casino.casino_by_provider(rows, "2024-03-01", "2024-03-31").first().stake == 8.0
    assert casino.casino_by_provider(rows, "2024-03-01", "2024-03-31", dedup=False).first().stake == 13.0


def test_rfm_scores_best_five_by_default_and_best_one_in_compat_mode(spark):
    feats = spark.createDataFrame(
        [(u, "Enabled", None, 365 - u, 0, u, u, "bets", float(10 * u), 0.0, float(10 * u), float(10 * u))
         for u in range(1, 11)],
        "userid long, userstatus string, last_login_dt timestamp_ntz, recency_days int, sessions_30d long, "
        "bets_30d long, frequency_30d long, frequency_basis string, settled_stake_30d double, "
        "settled_winnings_30d double, ggr_30d double, monetary_30d double",
    )
    best = {r.userid: (r.r_score, r.f_score, r.m_score) for r in rfm.rfm_rescore(feats).collect()}
    legacy = {r.userid: (r.r_score, r.f_score, r.m_score) for r in rfm.rfm_rescore(feats, compat=True).collect()}
    assert best[10] == (5, 5, 5) and legacy[10] == (1, 1, 1)
    assert best[1] == (1, 1, 1) and legacy[1] == (5, 5, 5)


def test_rfm_features_count_versions_only_in_compat_mode(spark):
    users = spark.createDataFrame([(7, 0, "Enabled", T(2024, 6, 29), T(2024, 1, 1))],
                                  "userid long, testuser int, userstatus string, lastlogin timestamp_ntz, "
                                  "dateversion timestamp_ntz")
    slips = _slips(spark, [
        (1, 7, T(2024, 6, 20), T(2024, 6, 25), 10, 0, "Paid - Closed", "Losing", "Live", T(2024, 6, 25)),
        (1, 7, T(2024, 6, 20), T(2024, 6, 25), 10, 0, "Paid - Closed", "Losing", "Live", T(2024, 6, 26)),
    ])
    fixed = rfm.rfm_features(users, slips, None, "2024-06-30 00:00:00").first()
    legacy = rfm.rfm_features(users, slips, None, "2024-06-30 00:00:00", dedup=False).first()
    assert (fixed.bets_30d, fixed.monetary_30d) == (1, 10.0)
    assert (legacy.bets_30d, legacy.monetary_30d) == (2, 20.0)
    assert fixed.recency_days == 1 and fixed.frequency_basis == "bets"


def test_filtered_registrations_drop_test_users_unless_asked(spark):
    rows = spark.createDataFrame(
        [(1, 0, "Kenya", "Enabled", T(2024, 3, 1), T(2024, 3, 1)), (2, 1, "Kenya", "Enabled", T(2024, 3, 1), T(2024, 3, 1))],
        "userid long, testuser int, country string, userstatus string, creationdate timestamp_ntz, "
        "dateversion timestamp_ntz",
    )
    assert players.filtered_registrations(rows, "east", "active").first().registrations == 1
    assert players.filtered_registrations(rows, "east", "active", include_test_users=True).first().registrations == 2


def test_registration_calendar_can_start_before_the_deposit_window(spark):
    regs = spark.createDataFrame([(dt.date(2024, 2, 20), 3)], "date date, registrations long")
    ftds = spark.createDataFrame([(dt.date(2024, 3, 2), 1)], "date date, ftds long")
    plain = reports.registrations_with_ftds(regs, ftds, "2024-03-01", "2024-03-03")
    longer = reports.registrations_with_ftds(regs, ftds, "2024-03-01", "2024-03-03", reg_start="2024-02-20")
    assert plain.count() == 3 and sum(r.registrations for r in plain.collect()) == 0
    assert longer.count() == 13 and sum(r.registrations for r in longer.collect()) == 3


def test_long_lists_are_served_whole_or_refused(spark):
    import pytest

    from stakeline.plans.reports import kpi_series_last_n

    users = spark.range(6000).selectExpr("id as userid", "'Mid' as segment", "cast(id % 500 as int) as rfm_score", "double(id) as monetary_30d")
    assert rfm.top_rfm_users(users, limit=5500).count() == 5500
    assert rfm.top_rfm_users(users, limit=3000, by="monetary_30d").count() == 3000
    days = spark.range(450).selectExpr(
        "date_add(date'2024-01-01', int(id)) as date", "id as registrations", "id as actives_sports", "0d as settled_stake", "0d as ggr"
    )
    assert kpi_series_last_n(days, 400).count() == 400
    with pytest.raises(ValueError, match="400"):
        kpi_series_last_n(days, 450)
