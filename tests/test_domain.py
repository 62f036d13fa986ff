"""Domain rules on small rows built here, and invariants on the sf0.01 tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from stakeline.jobs import payments as payment_jobs
from stakeline.jobs import players as player_jobs
from stakeline.jobs import reports as report_jobs
from stakeline.jobs import rfm as rfm_jobs
from stakeline.plans import commissions, payments, players

T = dt.datetime


def test_filter_users_territory_code_status_and_missing_columns(spark):
    users = spark.createDataFrame(
        [(1, " kenya ", "Enabled"), (2, "UG", "enabled"), (3, "Uganda", "DISABLED"), (4, "Nigeria", "Enabled"),
         (5, None, "Enabled")],
        "userid long, country string, userstatus string",
    )

    def ids(**kw):
        return sorted(r.userid for r in players.filter_users(users, **kw).collect())

    assert ids(territory="east") == [1, 3]          # a stored code does not match a name
    assert ids(territory="east", status="active") == [1]
    assert ids(country="ng") == [4]                 # a given code maps to its name
    assert ids(territory="east", country="NG") == []  # both given: they intersect
    assert ids(territory="atlantis") == [1, 2, 3, 4, 5]  # unknown territory is ignored
    assert ids(status="inactive") == [3]
    assert ids(territory="all", status="") == [1, 2, 3, 4, 5]
    assert players.filter_users(users.drop("country"), territory="east").count() == 0


def _transfers(spark, rows):
    schema = ("transactionid long, userid long, transactionamounttypeid int, transactionamounttype string, "
              "amount decimal(19,4), transactionmanagementstatus string")
    return spark.createDataFrame([(a, b, c, d, Decimal(e) if e is not None else None, f) for a, b, c, d, e, f in rows],
                                 schema)


def test_classification_rule_is_chosen_for_the_whole_table(spark):
    by_id = _transfers(spark, [(1, 1, 1, "Cash Out", 10, "Accepted"), (2, 1, None, "Top Up", 5, None)])
    got = {r.transactionid: (r.is_deposit, r.is_withdrawal) for r in payments.classify_transfers(by_id).collect()}
    assert got == {1: (True, False), 2: (False, False)}   # one id row switches the text rule off
    by_text = _transfers(spark, [(1, 1, None, " RICARICA ", -3, "pending acceptance"),
                                 (2, 1, 3, "cashout", 4, "Accepted by System")])
    rows = payments.classify_transfers(by_text).collect()
    got = {r.transactionid: (r.is_deposit, r.is_withdrawal, r.status_bucket) for r in rows}
    assert got == {1: (True, False, "pending"), 2: (False, True, "system")}
    by_sign = _transfers(spark, [(1, 1, 3, "other", -3, "Refused"), (2, 1, None, None, 4, "ACCEPTED"),
                                 (3, 1, None, None, None, None)])
    rows = payments.classify_transfers(by_sign).collect()
    got = {r.transactionid: (r.is_deposit, r.is_withdrawal, r.status_bucket, float(r.amount_abs)) for r in rows}
    assert got == {1: (False, True, "other_status", 3.0), 2: (True, False, "accepted", 4.0),
                   3: (False, False, "other_status", 0.0)}


def test_union_commissions_aligns_views_with_different_columns(spark):
    direct = spark.createDataFrame([(1, 7, 10.0, 1.0)], "commissionid long, userid long, stake double, commissions double")
    network = spark.createDataFrame([(1, 8, 12.0, 2.0, 0.5)],
                                    "commissionid long, userid long, played double, commissions double, paidbs double")
    out = commissions.union_commissions({"sport_direct": direct, "casino_network": network})
    rows = {r._source: r for r in out.collect()}
    assert rows["casino_network"].stake is None and rows["casino_network"].played == 12.0
    assert rows["sport_direct"].paidbs is None
    summary = commissions.commissions_summary(out).first()
    assert (summary.sport_commissions, summary.casino_commissions, summary.total_agents) == (1.0, 2.0, 2)


def test_status_buckets_add_up_to_transfer_counts(spark, sf001):
    bad = payment_jobs.transactions_daily(spark, sf001).where(
        F.col("tx_count") != F.col("tx_count_accepted") + F.col("tx_count_pending") + F.col("tx_count_system")
        + F.col("tx_count_other_status")
    )
    assert bad.count() == 0


def test_cohort_counts_are_nested(spark, sf001):
    c = player_jobs.conversion_cohorts(spark, sf001)
    assert c.where((F.col("ftds_d7") > F.col("ftds_d30")) | (F.col("ftds_d30") > F.col("registrations"))).count() == 0


def test_segments_add_up_to_players(spark, sf001):
    counts = rfm_jobs.rfm_segment_counts(spark, sf001).collect()
    features = rfm_jobs.rfm_features(spark, sf001).count()
    assert sum(r.users for r in counts) == features
    assert abs(sum(r.pct for r in counts) - 100.0) < 1e-9


def test_overview_ggr_identity(spark, sf001):
    o = report_jobs.overview_kpis(spark, sf001).first()
    assert abs(o.ggr - (o.turnover - o.winnings)) < 1e-6
    assert abs(o.ngr - (o.ggr - o.bonus_spent)) < 1e-6
    assert o.actives == o.sports_actives + o.casino_actives


def test_repartitioned_input_gives_the_same_mart(spark, sf001):
    from stakeline.plans.sportsbook import betslips_daily

    raw = spark.read.parquet(f"{sf001}/betslips.parquet")
    a = sorted(tuple(r) for r in betslips_daily(raw).collect())
    b = sorted(tuple(r) for r in betslips_daily(raw.repartition(13)).collect())
    assert a == b
