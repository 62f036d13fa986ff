"""Lifetime, compliance and network jobs on small made-up rows with answers worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as M

import pytest

from stakeline.plans.compliance import exclusion_spans, self_exclusion_breaches
from stakeline.plans.lifetime import retention_cohorts, revenue_by_player_history, revenue_cube
from stakeline.plans import network
from stakeline.plans.network import agent_network, downlines
from stakeline.plans.text_export import cash_flow_from_text, unreadable_values
from tests.test_reports_by_hand import PLAYERS, SLIPS, _slip

D, T = dt.date, dt.datetime
CASINO = "casinoid long, userid long, placementdate timestamp_ntz, insertdate timestamp_ntz, stake decimal(19,4), winnings decimal(19,4), __cursor__ timestamp_ntz"
EXCLUSIONS = "userid long, status string, period_days int, startdate timestamp_ntz, enddate timestamp_ntz"


def _rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def _player(user, created, country="Ghana", profile="VIP", status="Enabled"):
    return (user, 0, country, profile, status, created, created, created)


def test_exclusions_that_overlap_or_touch_form_one_span(spark):
    rows = [
        (1, "Completed", 10, T(2024, 1, 1), T(2024, 1, 5)), (1, "In Progress", 5, T(2024, 1, 5), None), (1, " PENDING ", 5, T(2024, 1, 8), None),
        (1, None, None, T(2024, 3, 1), None), (2, "Completed", 5, T(2024, 1, 9), T(2024, 1, 8)), (2, "Completed", 5, None, T(2024, 1, 8)),
    ]
    spans = _rows(exclusion_spans(spark.createDataFrame(rows, EXCLUSIONS)), "excluded_from")
    assert spans == [(1, T(2024, 1, 1), T(2024, 1, 10)), (1, T(2024, 3, 1), T(9999, 12, 31))]


def test_breaches_take_the_start_leave_the_end_and_need_whole_casino_days(spark):
    excluded = spark.createDataFrame([(1, "Completed", None, T(2024, 1, 2, 12), T(2024, 1, 4)), (2, "Completed", 1, T(2024, 1, 2), None)], EXCLUSIONS)
    slips = spark.createDataFrame([_slip(1, 1, T(2024, 1, 2, 12), M(5), M(0)), _slip(2, 1, T(2024, 1, 4), M(7), M(0))], SLIPS)
    played = [(i, 1, T(2024, 1, d), T(2024, 1, d), M(d), M(0), T(2024, 1, d)) for i, d in enumerate((2, 3, 4))]
    moves = spark.createDataFrame(
        [(1, 1, 1, M(9), T(2024, 1, 3), T(2024, 1, 3))], "transactionid long, userid long, transactionamounttypeid int, amount decimal(19,4), date timestamp_ntz, __cursor__ timestamp_ntz"
    )
    logins = spark.createDataFrame([(1, T(2024, 1, 3), None)] * 2, "userid long, logindate timestamp_ntz, logoutdate timestamp_ntz")
    got = _rows(self_exclusion_breaches(excluded, slips, spark.createDataFrame(played, CASINO), moves, logins), "userid")
    assert got == [(1, T(2024, 1, 2, 12), T(2024, 1, 4), 1, 5.0, 3.0, 1, 1)]


def test_retention_has_a_row_for_quiet_months(spark):
    players = spark.createDataFrame([_player(1, T(2024, 1, 5)), _player(2, T(2024, 1, 6)), _player(3, T(2024, 3, 1))], PLAYERS)
    slips = spark.createDataFrame([_slip(1, 1, T(2024, 1, 9), M(1), M(0)), _slip(2, 99, T(2024, 3, 9), M(1), M(0))], SLIPS)
    got = _rows(retention_cohorts(players, slips, spark.createDataFrame([], CASINO)), "cohort_month", "activity_month")
    jan, feb, mar = (D(2024, m, 1) for m in (1, 2, 3))
    assert got == [(jan, jan, 0, 2, 1, 50.0), (jan, feb, 1, 2, 0, 0.0), (jan, mar, 2, 2, 0, 0.0), (mar, mar, 0, 1, 0, 0.0)]


def test_history_splits_revenue_by_period(spark):
    versions = [(1, T(2024, 1, 1), None, "Enabled", "VIP"), (1, T(2024, 2, 1), None, " enabled", "vip"), (1, T(2024, 3, 1), None, "Frozen", None), (1, T(2024, 4, 1), None, "Enabled", "VIP")]
    players = spark.createDataFrame(versions, "userid long, dateversion timestamp_ntz, detaildateversion timestamp_ntz, userstatus string, userprofile string")
    slips = [_slip(i, 1, t, M(10), M(4)) for i, t in enumerate((T(2023, 12, 1), T(2024, 2, 5), T(2024, 3, 1)))]
    got = _rows(revenue_by_player_history(players, spark.createDataFrame(slips, SLIPS)), "valid_from")
    assert got == [
        (1, T(2024, 1, 1), T(2024, 3, 1), "enabled", "vip", 2, 20.0, 12.0), (1, T(2024, 3, 1), T(2024, 4, 1), "frozen", None, 1, 10.0, 6.0),
        (1, T(2024, 4, 1), None, "enabled", "vip", 0, 0.0, 0.0),
    ]


def test_cube_counts_players_once_and_filters_by_status(spark):
    born = T(2024, 1, 1)
    players = spark.createDataFrame([_player(1, born), _player(2, born, "Kenya", "odd", "ENABLED "), _player(3, born, status="Frozen")], PLAYERS)
    slips = spark.createDataFrame([_slip(i, i, T(2024, 3, 2), M(10), M(1)) for i in (1, 2, 3, 4)], SLIPS)
    casino = spark.createDataFrame([(1, 1, T(2024, 3, 3), T(2024, 3, 3), M(5), M(0), T(2024, 3, 3))], CASINO)
    got = {r[1:4]: r[4:] for r in _rows(revenue_cube(players, slips, casino, "2024-04", "2024-02"), "month")}
    assert got["all", "all", "all"] == (3, 35.0, 3.0, 32.0)
    assert got["west", "vip", "all"] == (1, 15.0, 1.0, 14.0) and got["unknown", "other", "sportsbook"][0] == 1


def test_network_counts_each_account_once_even_in_loops(spark):
    tree = [(1, None, "Operator"), (2, 1, "Master Agent"), (3, 2, "SUB-AGENT "), (4, 3, "Player"), (5, 2, "player"), (6, 6, "Sub-Agent"), (7, 8, "Sub-Agent"), (8, 7, "Sub-Agent")]
    hierarchy = spark.createDataFrame(tree, "userid long, parentid long, role string")
    slips = spark.createDataFrame([_slip(1, 4, T(2024, 1, 2), M(10), M(4)), _slip(2, 5, T(2024, 1, 2), M(3), M(0))], SLIPS)
    paid = spark.createDataFrame([(2, M(7)), (2, None)], "userid long, commissions decimal(19,4)")
    got = _rows(agent_network(hierarchy, slips, spark.createDataFrame([], CASINO), paid), "agent_id")
    assert got == [(2, 2, 1, 2, 9.0, 0.0, 7.0), (3, 1, 0, 1, 6.0, 0.0, 0.0), (6, 0, 0, 0, 0.0, 0.0, 0.0), (7, 0, 1, 1, 0.0, 0.0, 0.0), (8, 0, 1, 1, 0.0, 0.0, 0.0)]


def test_text_export_lists_what_it_cannot_read(spark):
    rows = [("1", " 2024-03-01 10:00:00.000000 ", " 12.5 ", "1", "2024-03-01 10:00:00"), ("2", "unknown", "n/a", "2", "2024-03-01 10:00:00"), ("3", None, None, "1", "2024-03-01 10:00:00")]
    export = spark.createDataFrame(rows, "` TRANSACTIONID ` string, Date string, AMOUNT string, transactionamounttypeid string, __CURSOR__ string")
    assert _rows(cash_flow_from_text(export), "date") == [(None, 0.0, 0.0, 0.0, 2, 1, 1), (D(2024, 3, 1), 12.5, 0.0, 12.5, 1, 0, 0)]
    assert _rows(unreadable_values(export), "column") == [("2", "amount", "n/a"), ("2", "date", "unknown")]
    with pytest.raises(ValueError, match="amount.*found"):
        cash_flow_from_text(export.drop("AMOUNT"))


def test_a_deep_chain_takes_few_rounds(spark, monkeypatch):
    written = []
    monkeypatch.setattr(network, "staged", lambda df, label, real=network.staged: written.append(label) or real(df, label))
    chain = spark.createDataFrame([(i, i - 1, "Player") for i in range(1, 200)], "userid long, parentid long, role string")
    below = downlines(chain)
    assert below.count() == 199 * 200 // 2 and below.where("distance != userid - ancestor").count() == 0
    assert written.count("downlines") <= 9
