"""Cash-flow jobs over the transfers change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stakeline.plans import payments as M
from stakeline.sources.tables import Tables


def classified_transfers(spark: SparkSession, base: str) -> DataFrame:
    """Current transfers marked deposit / withdrawal with absolute amount and status bucket."""
    return M.classified_transfers(Tables(spark, base).transfers)


def transactions_daily(spark: SparkSession, base: str) -> DataFrame:
    """The daily cash-flow mart."""
    return M.transactions_daily(Tables(spark, base).transfers)


def transaction_status_daily(spark: SparkSession, base: str) -> DataFrame:
    """Current transfers per day and status bucket."""
    return M.transaction_status_daily(Tables(spark, base).transfers)


def transfers_by_reason(spark: SparkSession, base: str) -> DataFrame:
    """Volume, count and average amount per reason id."""
    return M.transfers_by_reason(Tables(spark, base).transfers)
