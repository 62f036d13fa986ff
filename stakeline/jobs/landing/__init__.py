"""Snapshot pulls of the catalogue tables and report exports.

Each job writes below a fresh folder under the session's checkpoint folder
unless ``out`` names a target, and returns what it wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from stakeline.jobs import DEFAULT_END, DEFAULT_START
from stakeline.plans import reports as Q
from stakeline.plans import sportsbook as S
from stakeline.plans.marts import DailyMarts
from stakeline.session import scratch_dir
from stakeline.sources import exports, snapshots
from stakeline.sources.landing import scan_snapshot
from stakeline.sources.tables import Tables


def _today() -> str:
    return dt.date.today().isoformat()


# Columns that each snapshot pull takes from its source.
SNAPSHOT_COLUMNS = {
    "balances": "userid balance credit lasttransactiondate",
    "campaigns": "campaignid bookmakerid mastercampaignid bonustypeid withdrawaltypeid campaignstatusid manualbonusenabled "
                 "automaticbalancetransfer automaticbonuscredit bonustype withdrawaltype campaignstatus name code insertdate "
                 "validitystartdate validityenddate",
    "freebets": "freebetid userid campaignid creationcouponid freebetstatusid freebetstatus amount insertdate expirydate",
    "commissions": "source_view commissionid userid stake played winnings commissions paidbs paidnetwork creationdate datestart "
                   "dateend commissionproduct commissiontype commissioncategory commissionstatus",
}


def _pulled(spark: SparkSession, base: str, name: str) -> DataFrame:
    return scan_snapshot(getattr(Tables(spark, base), name), SNAPSHOT_COLUMNS[name].split(), name)


def snapshot_balances(spark: SparkSession, base: str, snapshot_id: str | None = None, out: str | None = None) -> DataFrame:
    """Dated and latest copy of the wallet balances; an empty pull keeps the old latest copy."""
    return snapshots.write_snapshot(
        _pulled(spark, base, "balances"), out or scratch_dir(spark, "balances"), snapshot_id or _today()
    )


def snapshot_campaigns(spark: SparkSession, base: str, snapshot_id: str | None = None, out: str | None = None) -> DataFrame:
    """Dated and latest copy of the campaign catalogue."""
    return snapshots.write_snapshot(
        _pulled(spark, base, "campaigns"), out or scratch_dir(spark, "campaigns"), snapshot_id or _today(),
        keep_on_empty=False,
    )


def snapshot_freebets(spark: SparkSession, base: str, snapshot_id: str | None = None, out: str | None = None) -> DataFrame:
    """Dated and latest copy of the free-bet catalogue."""
    return snapshots.write_snapshot(
        _pulled(spark, base, "freebets"), out or scratch_dir(spark, "freebets"), snapshot_id or _today(),
        keep_on_empty=False,
    )


def snapshot_commissions(spark: SparkSession, base: str, snapshot_id: str | None = None,
                         out: str | None = None) -> DataFrame:
    """Dated and latest copy of the four commission views, one latest copy per view."""
    return snapshots.write_snapshot(
        _pulled(spark, base, "commissions"), out or scratch_dir(spark, "commissions"), snapshot_id or _today(),
        by=["source_view"], keep_on_empty=False,
    )


def export_report_csv(spark: SparkSession, base: str, start: str = DEFAULT_START, end: str = DEFAULT_END,
                      out: str | None = None) -> DataFrame:
    """Summary (sportsbook, casino, cash flow, bonus) and bet-type breakdown as formatted CSV."""
    t = Tables(spark, base)
    m = DailyMarts(t)
    summary = Q.period_comparison(m.registrations, m.betslips, m.casino, m.transactions, m.bonus, m.ftd, start, end)
    breakdown = S.bet_type_breakdown(t.betslips, start, end, k=None)
    reports = {
        "summary": (summary, ["current", "previous", "ytd"], ["change_pct"]),
        "breakdown": (breakdown, ["stake", "revenue"], ["pct", "margin_pct"]),
    }
    return exports.export_report_csv(reports, out or scratch_dir(spark, "reports"))
