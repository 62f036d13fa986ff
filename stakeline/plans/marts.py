"""The daily serving marts and the main KPI mart.

``DailyMarts`` builds each mart lazily from the raw tables and reuses the
DataFrame when several reports need it, so one report is one Catalyst plan
over the raw change logs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakeline.operators.calendar import align_daily, fill_zero
from stakeline.operators.versions import first_and_last_by_key
from stakeline.plans import bonus, casino, payments, players, rfm, sportsbook
from stakeline.plans.activity import rolling_daily
from stakeline.sources.staging import staged
from stakeline.sources.tables import Tables

RFM_COLUMNS = list(rfm.SNAPSHOT_COLUMNS.values()) + ["rfm_active_7d", "rfm_active_30d", "rfm_dormant_30d"]


def daily_kpis(players_log: DataFrame, betslips: DataFrame, logins: DataFrame | None) -> DataFrame:
    """Registrations aligned with the sportsbook mart, plus RFM counts on the newest day.

    The RFM snapshot is computed as of midnight of the newest mart date and
    filled in on that date only (0 on every other date).  Test users' bets are
    kept in the sportsbook columns.  The betslip and player logs are read once.
    """
    bets = current_slips(betslips)
    players_log = player_versions(players_log)
    daily = kpi_calendar(players.registrations_daily(players_log), sportsbook.betslips_daily(bets, dedup=False))
    as_of = newest_day(daily)
    scored = rfm.rfm_rescore(rfm.rfm_features(players_log, bets, logins, as_of, dedup=False))
    return kpis_with_segments(daily, scored, as_of)


def current_slips(betslips: DataFrame) -> DataFrame:
    """The current betslips with the columns that the daily marts and the RFM features read, stored once."""
    return staged(sportsbook.current_betslips(betslips, [c for c in sportsbook.MART_COLUMNS if c in betslips.columns]), "current-betslips")


def player_versions(log: DataFrame) -> DataFrame:
    """Per non-test player the earliest and the newest version, stored once with the columns that the marts read.

    All marts read one of these two, so they give the same over these rows as over the whole log.
    """
    wanted = ["userid", "creationdate", "dateversion", "userprofileid", "userprofile", "userstatus", "detaildateversion", "lastlogin", "testuser"]
    rows = players.without_test_users(log).select(*[c for c in wanted if c in log.columns])
    return staged(first_and_last_by_key(rows, "userid", ["creationdate", "dateversion"], [*players.VERSION_ORDER, "testuser"]), "player-versions")


def kpi_calendar(registrations: DataFrame, betslips_daily: DataFrame) -> DataFrame:
    """Registrations and the sportsbook mart on the union of their calendars."""
    daily = align_daily(registrations, betslips_daily)
    return daily.select("date", "registrations", *sportsbook.DAILY_COLUMNS[1:])


def newest_day(daily: DataFrame) -> DataFrame:
    """One row: midnight of the newest mart date, as ``as_of``."""
    return daily.agg(F.max("date").cast("timestamp_ntz").alias("as_of"))


def kpis_with_segments(daily: DataFrame, scored: DataFrame, as_of: DataFrame) -> DataFrame:
    """The KPI calendar with the RFM snapshot of ``scored`` on the as-of day and zeros elsewhere."""
    snap = rfm.rfm_snapshot(scored, as_of)
    out = daily.join(F.broadcast(snap), "date", "left")
    return fill_zero(out, RFM_COLUMNS)


def daily_kpis_placement_basis(players_log: DataFrame, betslips: DataFrame) -> DataFrame:
    """Registrations aligned with placement-day turnover and GGR of every current slip."""
    out = align_daily(players.registrations_daily(players_log), sportsbook.daily_placement_basis(betslips))
    return out.select("date", "registrations", "actives_sports", "turnover", "ggr")


class DailyMarts:
    """Lazily built daily marts over one set of raw tables."""

    def __init__(self, tables: Tables, logins: bool = True):
        self.t = tables
        self._use_logins = logins

    @cached_property
    def registrations(self) -> DataFrame:
        return players.registrations_daily(self.t.players)

    @cached_property
    def betslips(self) -> DataFrame:
        return sportsbook.betslips_daily(self.t.betslips)

    @cached_property
    def casino(self) -> DataFrame:
        return casino.casino_daily(self.t.casino_play)

    @cached_property
    def transactions(self) -> DataFrame:
        return payments.transactions_daily(self.t.transfers)

    @cached_property
    def bonus(self) -> DataFrame:
        return bonus.bonus_daily(self.t.bonus_grants, self.t.get("campaigns"))

    @cached_property
    def ftd(self) -> DataFrame:
        return players.ftd_daily(self.t.first_deposits)

    @cached_property
    def kpis(self) -> DataFrame:
        return daily_kpis(self.t.players, self.t.betslips, self.t.logins if self._use_logins else None)

    @cached_property
    def kpi_days(self) -> DataFrame:
        """The KPI mart without segment counts, for reports that do not show them: no logins, no scoring."""
        return kpi_calendar(self.registrations, self.betslips)

    def all(self) -> dict[str, DataFrame]:
        """The nine serving marts by name, for a scheduled rebuild; marts whose tables are absent are left out.

        The betslip and player logs, which four marts each read, are reduced to the versions that count once.  The RFM
        scoring is shared by the KPI mart and the player table.
        """
        names = ("players", "betslips", "transfers", "casino_play", "bonus_grants", "campaigns", "first_deposits", "logins")
        have = {name: table for name in names if (table := self.t.get(name)) is not None}
        marts = {}
        if "betslips" in have:
            bets = current_slips(have["betslips"])
            marts["rfm_rolling_daily"] = rolling_daily(bets, dedup=False)
        if "players" in have:
            log = player_versions(have["players"])
            marts["users_segments_daily"] = players.registrations_by_profile(log)
            marts["users_segments_latest"] = players.users_by_profile(log)
            if "betslips" in have:
                daily = kpi_calendar(players.registrations_daily(log), sportsbook.betslips_daily(bets, dedup=False))
                as_of = newest_day(daily)
                logins = have.get("logins") if self._use_logins else None
                scored = rfm.rfm_rescore(rfm.rfm_features(log, bets, logins, as_of, dedup=False))
                marts["daily_kpis"] = kpis_with_segments(daily, scored, as_of)
                marts["rfm_users"] = scored.orderBy("segment", F.desc("rfm_score"), "userid")
        if "transfers" in have:
            marts["transactions_daily"] = self.transactions
        if "bonus_grants" in have:
            marts["bonus_daily"] = self.bonus
        if "first_deposits" in have:
            marts["ftd_daily"] = self.ftd
        if "casino_play" in have:
            marts["casino_daily"] = self.casino
        return marts


class StoredMarts:
    """The daily marts as written by a mart rebuild, with the same attributes as ``DailyMarts``.

    Range reports then read tables with one row per day instead of the raw
    logs, so serving a report costs O(days), whatever the data volume.  The
    registrations and sportsbook marts are both columns of ``daily_kpis``;
    each is recovered with the rows that carry it.
    """

    def __init__(self, spark, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}")

    @cached_property
    def kpis(self) -> DataFrame:
        return self._read("daily_kpis")

    @property
    def kpi_days(self) -> DataFrame:
        return self.kpis

    @cached_property
    def registrations(self) -> DataFrame:
        return self.kpis.where(F.col("registrations") > 0).select("date", "registrations")

    @cached_property
    def betslips(self) -> DataFrame:
        live = (F.col("betslips_count") > 0) | (F.col("betslips_settled_count") > 0)
        return self.kpis.where(live).select(*sportsbook.DAILY_COLUMNS)

    @cached_property
    def casino(self) -> DataFrame:
        return self._read("casino_daily")

    @cached_property
    def transactions(self) -> DataFrame:
        return self._read("transactions_daily")

    @cached_property
    def bonus(self) -> DataFrame:
        return self._read("bonus_daily")

    @cached_property
    def ftd(self) -> DataFrame:
        return self._read("ftd_daily")
