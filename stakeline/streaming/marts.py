"""Streaming upkeep of the daily sportsbook mart by signed changes.

Spark's state store holds the versions of every slip with the micro-batch that brought them.  When a slip's newest
version changes, the old one is taken out of its days and the new one put into its days, so a slip that moves from open
to paid leaves no trace of its old state.  The signed sums are kept per day and player, because a day's distinct
bettors are the players with a slip left on it.

A micro-batch thus derives and writes only the days on which its slips were or are placed or settled.  Its changes and
its mart rows lie in partitions of their own, named by epoch, and mart rows are always derived from the changes: a
micro-batch that is replayed after a failure writes the same partitions again.  The changes are sorted by day, so that a
read of some days skips the rest, and a micro-batch writes few files however many days it touches.  The newest epoch of
a day holds its valid mart row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from stakeline.functions.columns import CANCELLED_OUTCOME, OPEN_STATUS, SETTLED_STATUS, WINNING_OUTCOME, as_double, day, money
from stakeline.plans import sportsbook
from stakeline.streaming.state import StateSpec, read_changes, start_upkeep

BETSLIP_VERSIONS = StateSpec(
    key=sportsbook.KEY,
    order=sportsbook.VERSION_ORDER,
    columns=[sportsbook.KEY, *dict.fromkeys([*sportsbook.VERSION_ORDER, *sportsbook.MART_COLUMNS])],
)
_AMOUNTS = ["placed_stake", "open_exposure_stake", "_settled_stake", "_settled_winnings", "_won_stake", "_cancelled_stake"]
_COUNTS = ["betslips_count", "betslips_settled_count", "betslips_won_count", "betslips_cancelled_count"]


def changed_slips(log: DataFrame, spec: StateSpec = BETSLIP_VERSIONS) -> DataFrame:
    """``key, old, new`` of every key whose newest version a micro-batch changed; ``old`` is null for a new key.

    The state grows by one row per landed version, and a key seldom has more than two or three.
    """
    now = F.current_timestamp()  # one value per micro-batch, also when it is replayed
    brought = log.select(spec.key, F.struct(spec.version().alias("slip"), now.alias("seen")).alias("version"))
    versions = brought.groupBy(spec.key).agg(F.collect_set("version").alias("versions"))
    earlier = F.filter("versions", lambda x: x["seen"] != now)
    found = versions.select(spec.key, F.array_max(earlier)["slip"].alias("old"), F.array_max("versions")["slip"].alias("new"))
    return found.where(~F.col("old").eqNullSafe(F.col("new")))


def signed_sums(changes: DataFrame) -> DataFrame:
    """What the changed slips add to or take from every day and player."""
    both = F.array(F.struct(F.lit(1).alias("sign"), F.col("new").alias("slip")), F.struct(F.lit(-1).alias("sign"), F.col("old").alias("slip")))
    slips = changes.select(F.explode(both).alias("x")).where("x.slip is not null").select("x.sign", "x.slip.*")
    settled_day = F.when(F.col("betslipstatus") == SETTLED_STATUS, day("paymentdate"))
    events = F.array(
        F.struct(F.lit(True).alias("placed"), day("placementdate").alias("date")), F.struct(F.lit(False).alias("placed"), settled_day.alias("date"))
    )
    rows = slips.withColumn("event", F.explode(events)).where("event.date is not null")
    placed, stake = F.col("event.placed"), money("stake")
    open_one, won, cancelled = (
        F.col("betslipstatus") == OPEN_STATUS, F.col("outcometype") == WINNING_OUTCOME, F.col("outcometype") == CANCELLED_OUTCOME
    )
    amounts = [(placed, stake), (placed & open_one, stake), (~placed, stake), (~placed, money("winnings")), (~placed & won, stake), (~placed & cancelled, stake)]
    counts = [placed, ~placed, ~placed & won, ~placed & cancelled]
    none = F.lit(0).cast("decimal(19,4)")
    return rows.groupBy(F.col("event.date").alias("date"), "userid").agg(
        *[F.sum(F.when(when, F.col("sign") * x).otherwise(none)).cast("decimal(38,4)").alias(name) for name, (when, x) in zip(_AMOUNTS, amounts)],
        *[F.sum(F.when(when, F.col("sign")).otherwise(0)).alias(name) for name, when in zip(_COUNTS, counts)],
    )


def days_from_sums(sums: DataFrame) -> DataFrame:
    """Mart rows of the days in ``sums``; a day without any slip left has zeros only."""
    players = sums.groupBy("date", "userid").agg(*[F.sum(x).alias(x) for x in (*_AMOUNTS, *_COUNTS)])
    bettor = F.col("userid").isNotNull() & (F.col("betslips_count") > 0)
    days = players.groupBy("date").agg(
        F.count_if(bettor).alias("actives_sports"), *[F.sum(x).alias(x) for x in _AMOUNTS], *[F.sum(x).alias(x) for x in _COUNTS]
    )
    days = days.withColumns({x: as_double(x) for x in ("placed_stake", "open_exposure_stake")})
    return sportsbook.with_settled_rates(days).select(*sportsbook.DAILY_COLUMNS)


def apply_changes(changes: DataFrame, epoch: int, root: str) -> None:
    """Store a micro-batch's signed sums below ``root`` and write the mart rows of the days it touched anew."""
    spark = changes.sparkSession
    brought_by = F.lit(epoch).cast("long")

    def write(rows: DataFrame, name: str) -> None:
        by_day = rows.withColumn("epoch", brought_by).sortWithinPartitions("epoch", "date")
        by_day.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("epoch").parquet(f"{root}/{name}")

    sums = signed_sums(changes)
    write(sums, "changes")
    stored = spark.read.schema(sums.withColumn("epoch", brought_by).schema).parquet(f"{root}/changes")
    # Touched days are bounded by the calendar, so the list and the mart rows are few.
    days = [r.date for r in stored.where(F.col("epoch") == epoch).select("date").distinct().collect()]
    if days:
        write(days_from_sums(stored.where(F.col("date").isin(days))).coalesce(1), "mart")


def stream_betslips_daily(spark: SparkSession, log_path: str, log_schema: StructType, root: str, checkpoint: str,
                          max_files_per_trigger: int | None = None, partitions: int | None = None) -> StreamingQuery:
    """Start (or resume) the stream that maintains the daily mart below ``root``.

    ``partitions`` is the number of state partitions of a new stream, see ``start_upkeep``.
    """
    changes = changed_slips(read_changes(spark, log_path, log_schema, max_files_per_trigger))
    return start_upkeep(spark, changes, checkpoint, lambda writer: writer.foreachBatch(lambda batch, epoch: apply_changes(batch, epoch, root)), partitions)


def read_daily_mart(spark: SparkSession, root: str) -> DataFrame:
    """The maintained mart without days that no longer hold any slip."""
    versions = spark.read.parquet(f"{root}/mart")
    mart = versions.groupBy("date").agg(F.max_by(F.struct(*sportsbook.DAILY_COLUMNS[1:]), "epoch").alias("newest")).select("date", "newest.*")
    live = (F.col("betslips_count") > 0) | (F.col("betslips_settled_count") > 0)
    return mart.where(live).select(*sportsbook.DAILY_COLUMNS)
