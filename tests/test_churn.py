"""Churn risk on small made-up logs with answers worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as M

from stakeline.plans.churn import churn_examples, churn_risk, held_out_quality

T = dt.datetime
SLIPS = "betslipid long, userid long, placementdate timestamp_ntz, stake decimal(19,4), betslipstatus string, __cursor__ timestamp_ntz"
CASINO = "casinoid long, userid long, placementdate timestamp_ntz, stake decimal(19,4), __cursor__ timestamp_ntz"
TRANSFERS = "transactionid long, userid long, date timestamp_ntz, amount decimal(19,4), __cursor__ timestamp_ntz"
LOGINS = "userid long, logindate timestamp_ntz"
AS_OF = "2024-05-31"


def _tables(spark, slips, casino=(), transfers=(), logins=()):
    parts = ((slips, SLIPS), (casino, CASINO), (transfers, TRANSFERS), (logins, LOGINS))
    return [spark.createDataFrame(list(rows), schema) for rows, schema in parts]


def _slip(number, user, placed, landed=None):
    return (number, user, placed, M(5), "Running", landed or placed)


def test_only_rows_landed_by_the_date_count(spark):
    slips = [
        _slip(1, 1, T(2024, 5, 2, 1)), _slip(2, 1, T(2024, 5, 31, 23), T(2024, 5, 31, 23, 59)), _slip(2, 1, T(2024, 5, 4), T(2024, 6, 1)),
        _slip(3, 2, T(2024, 5, 10), T(2024, 6, 1)), _slip(4, 3, T(2024, 5, 1)), _slip(5, 4, None, T(2024, 5, 9)), _slip(6, None, T(2024, 5, 9)),
        _slip(7, 5, T(2024, 5, 20)), _slip(7, 5, T(2024, 5, 20)), _slip(7, 5, T(2024, 5, 21), T(2024, 5, 22)),
    ]
    casino = [(1, 6, T(2024, 5, 5), M(1), T(2024, 5, 6)), (2, 1, T(2024, 5, 2), None, T(2024, 5, 3))]
    got = churn_risk(*_tables(spark, slips, casino, [(1, 6, None, None, T(2024, 5, 1))], [(6, None), (1, T(2024, 5, 30))]), AS_OF).collect()
    D = dt.date
    assert sorted(r[:3] for r in got) == [(1, D(2024, 5, 31), 2), (5, D(2024, 5, 21), 1), (6, D(2024, 5, 5), 1)]
    assert all(0 <= r.p_churn <= 1 for r in got)
    assert churn_risk(*_tables(spark, []), AS_OF).count() == 0


def test_players_who_play_rarely_are_at_risk_and_the_model_is_measured_on_a_later_period(spark):
    """Regular players play on each third day all the time; the others play once and, but for one in five, never again."""
    first = T(2024, 1, 10)
    slips = [_slip(1000 * user + at, user, first + dt.timedelta(3 * at)) for user in range(40) for at in range(48)]
    slips += [_slip(100_000 + user, user, first + dt.timedelta(user % 142)) for user in range(100, 500)]
    slips += [_slip(200_000 + user, user, first + dt.timedelta(user % 142 + 30)) for user in range(100, 500, 5) if user % 142 < 112]
    tables = _tables(spark, slips)
    examples, players = churn_examples(*tables, AS_OF)
    assert examples.where("userid < 40 and churned = 1").count() == 0
    quality = held_out_quality(examples)
    assert quality["all signals"] > 0.8 and quality["all signals"] > quality["last play"]
    risk = {r.userid: r.p_churn for r in churn_risk(*tables, AS_OF).collect()}
    assert len(risk) == players.count()
    assert max(p for user, p in risk.items() if user < 40) < min(p for user, p in risk.items() if user >= 100)
