"""The change feeds: their key, change time and column types, and their logs read clean."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stakeline.sources.landing import read_log
from stakeline.sources.snapshots import read_latest
from stakeline.sources.tables import CHANGE_LOGS, CURSOR, Tables, conform_table, require_columns

MONEY = "decimal(19,4)"
# Columns that the marts read, by type.
FEED_COLUMNS = {
    "players": {
        "bigint": "userid", "int": "testuser userprofileid countryid", "timestamp_ntz": "creationdate lastlogin dateversion detaildateversion",
        "string": "userprofile userstatus usertype country province city",
    },
    "betslips": {
        "bigint": "betslipid userid", "timestamp_ntz": "placementdate paymentdate dateversion detaildateversion",
        MONEY: "stake winnings", "string": "betslipstatus outcometype betsliptype",
    },
    "transfers": {
        "bigint": "transactionid userid", "int": "reasonid transactionmanagementstatusid transactionamounttypeid",
        "timestamp_ntz": "date dateversion", MONEY: "amount", "string": "transactionmanagementstatus transactionamounttype",
    },
    "casino_play": {
        "bigint": "casinoid userid betsnumber", "int": "providerid casinotypeid", "timestamp_ntz": "placementdate insertdate",
        MONEY: "stake winnings bonus", "string": "providername bookmakerprovidername casinotype",
    },
    "bonus_grants": {
        "bigint": "bonusid userid campaignid", "int": "bonusstatusid", "timestamp_ntz": "insertdate dateversion", MONEY: "amount",
        "string": "bonusstatus",
    },
    "first_deposits": {"bigint": "idutente", "timestamp_ntz": "dataprimodeposito dataultimodeposito"},
}


class LandedTables(Tables):
    """The tables as their landed logs and snapshots hold them; ``base`` is the folder of the logs.

    Times that cannot be read become null and amounts 0.  A feed that never landed is absent (``get`` gives None).
    """

    def get(self, name: str) -> DataFrame | None:
        if name not in FEED_COLUMNS:
            return self.present(lambda: read_latest(f"{self.base}/{name}", self.spark))
        log = read_log(self.spark, f"{self.base.rstrip('/')}/{name}")
        if log is None:
            return None
        types = {column: kind for kind, columns in FEED_COLUMNS[name].items() for column in columns.split()}
        amounts = [column for column, kind in types.items() if kind == MONEY]
        return conform_table(log, types | {CURSOR: "timestamp_ntz"}, [CHANGE_LOGS[name][0]], table=name, money=amounts)


def check_sources(sources: dict[str, DataFrame]) -> None:
    """Fail before any landing if a feed lacks its key or change time, listing the columns found."""
    for feed, source in sources.items():
        require_columns(source, CHANGE_LOGS[feed], feed)
