"""Streaming upkeep of the current state of a change log, held in Spark's own state store.

New batches of the landed log arrive as files.  A stateful aggregation keeps the greatest version of every key, so a
late older version changes nothing and a restart resumes from the checkpoint.  The table is read straight from the
state of the last committed micro-batch.

The state lies on the executors' disks, in Spark's RocksDB provider, so it may outgrow their memory.  Another provider that
the session names in ``spark.sql.streaming.stateStore.providerClass`` before the first start is kept.

Every micro-batch opens and commits each partition of the state, however few rows it brings.  A new stream therefore gets
one partition per core, not one per shuffle partition of the session, unless the caller asks for another number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
COUNT_ROWS = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
PARTITIONS = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class StateSpec:
    """Key, canonical version order and kept columns of a current-state table."""

    key: str
    order: Sequence[str]
    columns: Sequence[str]

    def version(self, *more: Column) -> Column:
        """All kept columns but the key as one value that compares as versions do; a null loses."""
        first = [c for c in self.order if c in self.columns and c != self.key]
        rest = [c for c in self.columns if c not in first and c != self.key]
        return F.struct(*first, *rest, *more)


def read_changes(spark: SparkSession, log_path: str, log_schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed log as a stream of its files."""
    reader = spark.readStream.schema(log_schema).option("basePath", log_path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(log_path)


@contextmanager
def session_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Hold session settings for a while and put the former ones back."""
    former = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in former.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def start_upkeep(spark: SparkSession, changes: DataFrame, checkpoint: str,
                 sink: Callable[[DataStreamWriter], DataStreamWriter], partitions: int | None = None) -> StreamingQuery:
    """Start a stream that brings everything landed so far into its state and stops.

    Without ``max_files_per_trigger`` on its source that is one micro-batch, however many files have landed.  Every
    micro-batch commits all partitions of the state, so many small ones cost far more than a few large ones.

    The first start on a ``checkpoint`` fixes the number of ``partitions`` for good: by default the session's default
    parallelism, which is the number of cores unless ``spark.default.parallelism`` is set.  Ask for more where the
    cluster is to grow or has only some of its executors at the first start.
    """
    writer = changes.writeStream.outputMode("update").option("checkpointLocation", checkpoint).trigger(availableNow=True)
    settings = {
        PROVIDER: spark.conf.get(PROVIDER, None) or ON_DISK,
        COUNT_ROWS: spark.conf.get(COUNT_ROWS, None) or "false",  # the count costs a lookup for every row written
        PARTITIONS: str(partitions or spark.sparkContext.defaultParallelism),
    }
    with session_settings(spark, settings):  # a stream copies the session's settings when it starts
        return sink(writer).start()


def stream_current_state(spark: SparkSession, log_path: str, log_schema: StructType, spec: StateSpec, checkpoint: str,
                         max_files_per_trigger: int | None = None,
                         publish: Callable[[DataFrame, int], None] | None = None, partitions: int | None = None) -> StreamingQuery:
    """Start a stream that keeps the newest version of every key of the landed log.

    It processes everything landed so far and stops; started again on the same ``checkpoint`` it resumes after the last
    committed micro-batch without losing or repeating one.  ``publish(rows, epoch)``, if given, receives the current
    rows of the keys that a micro-batch brought; after a failure it can receive the same ones again.  ``partitions`` is
    the number of state partitions of a new stream, see ``start_upkeep``.
    """
    log = read_changes(spark, log_path, log_schema, max_files_per_trigger)
    newest = log.groupBy(spec.key).agg(F.max(spec.version()).alias("newest"))
    current = newest.select(spec.key, "newest.*").select(*spec.columns)
    return start_upkeep(spark, current, checkpoint, lambda writer: writer.foreachBatch(publish) if publish else writer.format("noop"), partitions)


def current_table(spark: SparkSession, checkpoint: str, log_schema: StructType, spec: StateSpec) -> DataFrame:
    """The maintained table, as of the last committed micro-batch; empty before the first."""
    try:
        state = spark.read.format("statestore").load(checkpoint)
    except PySparkException as error:
        if not (error.getCondition() or "").startswith("STDS_"):
            raise
        return spark.createDataFrame([], StructType([log_schema[c] for c in spec.columns]))
    # The value holds one column, the greatest version.
    return state.select("key.*", "value.*").toDF(spec.key, "newest").select(spec.key, "newest.*").select(*spec.columns)


def feed_spec(feed: str, columns: Sequence[str]) -> StateSpec:
    """The current-state spec of a change feed: its key and canonical version order from its mart module."""
    from stakeline.plans import bonus, casino, payments, players, sportsbook

    keys_and_orders = {
        "betslips": (sportsbook.KEY, sportsbook.VERSION_ORDER),
        "transfers": (payments.KEY, payments.VERSION_ORDER),
        "casino_play": (casino.KEY, casino.VERSION_ORDER),
        "bonus_grants": (bonus.KEY, bonus.VERSION_ORDER),
        "players": ("userid", players.VERSION_ORDER),
    }
    key, order = keys_and_orders[feed]
    return StateSpec(key=key, order=order, columns=list(columns))
