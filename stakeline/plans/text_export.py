"""Money movements delivered as text: cleaning, a list of unreadable values, and the daily cash flow."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakeline.functions.columns import MONEY, as_double, day
from stakeline.plans.payments import classify_transfers, current_transfers
from stakeline.sources.tables import CURSOR, conform_columns, require_columns

TYPES = {
    "transactionid": "bigint", "userid": "bigint", "transactionamounttypeid": "int", "date": "timestamp_ntz", "dateversion": "timestamp_ntz",
    CURSOR: "timestamp_ntz", "amount": MONEY, "transactionamounttype": "string", "transactionmanagementstatus": "string",
}
REQUIRED = ["transactionid", "date", "amount", CURSOR]


def _read(name: str) -> Column:
    return F.trim(name).try_cast(TYPES[name])


def _unreadable(name: str) -> Column:
    return F.col(name).isNotNull() & (F.trim(name) != "") & _read(name).isNull()


def unreadable_values(export: DataFrame) -> DataFrame:
    """``transactionid, column, text`` of every value that is given but cannot be read as its column's type."""
    rows = conform_columns(export)
    require_columns(rows, REQUIRED, "text export")
    names = [x for x in TYPES if x in rows.columns and TYPES[x] != "string"]
    faults = F.array(*[F.when(_unreadable(x), F.struct(F.lit(x).alias("column"), F.col(x).alias("text"))) for x in names])
    return rows.select("transactionid", F.explode(F.array_compact(faults)).alias("fault")).select("transactionid", "fault.*")


def clean_transfers(export: DataFrame) -> DataFrame:
    """The export with typed columns and the flags ``bad_date`` and ``bad_amount``.

    Column names match trimmed and without case.  Unreadable times and ids become null, unreadable amounts 0.
    """
    rows = conform_columns(export)
    require_columns(rows, REQUIRED, "text export")
    typed = {x: _read(x) if kind != "string" else F.col(x) for x, kind in TYPES.items() if x in rows.columns}
    typed["amount"] = F.coalesce(typed["amount"], F.lit(0).cast(MONEY))
    flags = [_unreadable("date").alias("bad_date"), _unreadable("amount").alias("bad_amount")]
    return rows.select(*[value.alias(x) for x, value in typed.items()], *flags)


def cash_flow_from_text(export: DataFrame) -> DataFrame:
    """Deposits, withdrawals and unreadable values per day; movements without a readable date share a row without one."""
    moves = classify_transfers(current_transfers(clean_transfers(export)))
    none = F.lit(0).cast(MONEY)
    deposits, withdrawals = (F.sum(F.when(F.col(x), F.col("amount_abs")).otherwise(none)) for x in ("is_deposit", "is_withdrawal"))
    return moves.groupBy(day("date").alias("date")).agg(
        as_double(deposits).alias("deposits"), as_double(withdrawals).alias("withdrawals"), as_double(deposits - withdrawals).alias("net_deposits"),
        F.count("*").alias("tx_count"), F.count_if("bad_date").alias("bad_dates"), F.count_if("bad_amount").alias("bad_amounts"),
    )


def load_text_export(export: DataFrame, out: str) -> DataFrame:
    """Writes the daily cash flow of an export and its list of unreadable values below ``out``; returns the cash flow."""
    unreadable_values(export).write.mode("overwrite").parquet(f"{out}/unreadable_values")
    report = cash_flow_from_text(export)
    report.write.mode("overwrite").parquet(f"{out}/cash_flow")
    return export.sparkSession.read.schema(report.schema).parquet(f"{out}/cash_flow")
