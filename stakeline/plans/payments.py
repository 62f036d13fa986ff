"""Money movements: deposit and withdrawal classification and the cash-flow mart.

The transfer feed does not always carry a clean type id, so the rule that
decides what is a deposit is chosen once for the whole current table: the type
id when any row has id 1 or 2; otherwise the type text patterns when any row
matches them; otherwise the sign of the amount.  The choice is a one-row
aggregate joined back to every row, so the plan stays lazy and distributed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakeline.functions.columns import (
    DEPOSIT_PATTERN,
    DEPOSIT_TYPE_ID,
    WITHDRAWAL_PATTERN,
    WITHDRAWAL_TYPE_ID,
    as_double,
    day,
    money,
    norm_text,
    status_bucket,
)
from stakeline.operators.scalars import with_values
from stakeline.operators.versions import current_state

KEY = "transactionid"
# Version order of a transfer: landing cursor, then change times and the business date.
VERSION_ORDER = [
    "__cursor__",
    "dateversion",
    "date",
    "transactionmanagementstatus",
    "transactionamounttypeid",
    "transactionamounttype",
    "amount",
    "userid",
    "reasonid",
]
STATUS_BUCKETS = ["accepted", "pending", "system", "other_status"]


def current_transfers(transfers: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Newest landed version of each transaction id."""
    return current_state(transfers, KEY, VERSION_ORDER, columns)


def classify_transfers(current: DataFrame, rule: str = "auto") -> DataFrame:
    """Adds ``is_deposit, is_withdrawal, amount_abs, status_bucket`` to current transfers.

    ``rule`` is ``auto`` (chosen from the whole table as described above),
    ``type_id``, ``text`` or ``sign``.  A streaming caller should fix the rule,
    because a global choice can change as data arrives.
    """
    has_id = "transactionamounttypeid" in current.columns
    has_text = "transactionamounttype" in current.columns
    type_id = F.col("transactionamounttypeid") if has_id else F.lit(None).cast("int")
    text = norm_text("transactionamounttype") if has_text else F.lit(None).cast("string")
    dep_text = F.coalesce(text.rlike(DEPOSIT_PATTERN), F.lit(False))
    wd_text = F.coalesce(text.rlike(WITHDRAWAL_PATTERN), F.lit(False))
    amount = money("amount")

    by_id = (type_id == DEPOSIT_TYPE_ID, type_id == WITHDRAWAL_TYPE_ID)
    by_text = (dep_text, wd_text)
    by_sign = (amount > 0, amount < 0)

    if rule == "auto":
        choice = current.agg(
            F.coalesce(F.bool_or(type_id.isin(DEPOSIT_TYPE_ID, WITHDRAWAL_TYPE_ID)), F.lit(False)).alias("_use_id"),
            F.coalesce(F.bool_or(dep_text | wd_text), F.lit(False)).alias("_use_text"),
        )
        with_rule = with_values(current, choice)
        use_id, use_text = F.col("_use_id"), F.col("_use_text")

        def pick(i: int) -> F.Column:
            return F.when(use_id, by_id[i]).when(use_text, by_text[i]).otherwise(by_sign[i])

        out = with_rule.withColumn("is_deposit", F.coalesce(pick(0), F.lit(False))).withColumn(
            "is_withdrawal", F.coalesce(pick(1), F.lit(False))
        ).drop("_use_id", "_use_text")
    else:
        chosen = {"type_id": by_id, "text": by_text, "sign": by_sign}[rule]
        out = current.withColumn("is_deposit", F.coalesce(chosen[0], F.lit(False))).withColumn(
            "is_withdrawal", F.coalesce(chosen[1], F.lit(False))
        )
    status = F.col("transactionmanagementstatus") if "transactionmanagementstatus" in current.columns else F.lit(None)
    return out.withColumn("amount_abs", F.abs(amount)).withColumn("status_bucket", status_bucket(status))


def chosen_rule(transfers: DataFrame) -> str:
    """The rule that ``classify_transfers`` chooses from the whole current table."""
    current = current_transfers(transfers, ["transactionamounttypeid", "transactionamounttype"])
    text = norm_text("transactionamounttype")
    found = current.agg(
        F.bool_or(F.col("transactionamounttypeid").isin(DEPOSIT_TYPE_ID, WITHDRAWAL_TYPE_ID)).alias("type_id"),
        F.bool_or(text.rlike(DEPOSIT_PATTERN) | text.rlike(WITHDRAWAL_PATTERN)).alias("text"),
    ).first()
    return "type_id" if found["type_id"] else "text" if found["text"] else "sign"


def classified_transfers(transfers: DataFrame) -> DataFrame:
    """Every current transfer with its deposit/withdrawal marks, absolute amount and status bucket."""
    return classify_transfers(current_transfers(transfers))


def _bucket_counts() -> list[F.Column]:
    return [F.count_if(F.col("status_bucket") == b).alias(f"tx_count_{b}") for b in STATUS_BUCKETS]


def transactions_daily(transfers: DataFrame, rule: str = "auto", dedup: bool = True) -> DataFrame:
    """Per business day: deposits, withdrawals, net deposits, counts, depositors and status counts.

    Pass ``dedup=False`` when ``transfers`` already holds current versions only.
    """
    cols = ["date", "userid", "amount", "transactionamounttypeid", "transactionamounttype", "transactionmanagementstatus"]
    rows = current_transfers(transfers, cols) if dedup else transfers.select(*[c for c in cols if c in transfers.columns])
    cur = classify_transfers(rows, rule)
    zero = F.lit(0).cast("decimal(19,4)")
    agg = (
        cur.where(F.col("date").isNotNull())
        .groupBy(day("date").alias("date"))
        .agg(
            F.sum(F.when(F.col("is_deposit"), F.col("amount_abs")).otherwise(zero)).alias("_dep"),
            F.sum(F.when(F.col("is_withdrawal"), F.col("amount_abs")).otherwise(zero)).alias("_wd"),
            F.count(F.lit(1)).alias("tx_count"),
            F.count_distinct(F.when(F.col("is_deposit"), F.col("userid"))).alias("unique_depositors"),
            *_bucket_counts(),
        )
    )
    return agg.select(
        "date",
        as_double("_dep").alias("deposits"),
        as_double("_wd").alias("withdrawals"),
        as_double(F.col("_dep") - F.col("_wd")).alias("net_deposits"),
        "tx_count",
        "unique_depositors",
        *[f"tx_count_{b}" for b in STATUS_BUCKETS],
    )


def transaction_status_daily(transfers: DataFrame) -> DataFrame:
    """Current transfers per business day and status bucket; all four columns always present."""
    cur = current_transfers(transfers, ["date", "transactionmanagementstatus"])
    status = F.col("transactionmanagementstatus") if "transactionmanagementstatus" in cur.columns else F.lit(None)
    return (
        cur.where(F.col("date").isNotNull())
        .withColumn("status_bucket", status_bucket(status))
        .groupBy(day("date").alias("date"))
        .agg(*_bucket_counts())
    )


def transfers_by_reason(transfers: DataFrame) -> DataFrame:
    """Volume (absolute amounts), count and average per reason id; null is its own group."""
    cur = current_transfers(transfers, ["reasonid", "amount"])
    return (
        cur.groupBy(F.col("reasonid").cast("int").alias("reasonid"))
        .agg(F.sum(F.abs(money("amount"))).alias("_amount"), F.count(F.lit(1)).alias("count"))
        .select(
            "reasonid",
            as_double("_amount").alias("amount"),
            "count",
            (as_double("_amount") / F.col("count")).alias("avg_amount"),
        )
    )
