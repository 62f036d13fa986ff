"""Incremental landing of change feeds.

A change feed is any DataFrame over the source view (a JDBC read, a file
table, ...) with a change cursor column.  Each pull takes the rows whose
cursor is strictly greater than the stored cursor, copies the cursor into
``__cursor__`` and lands them as one immutable ``batch_id`` partition of an
append-only Parquet log.  A small cursor table beside the log records the
interval that each batch pulled; the stored cursor is the greatest end of any
interval.  Repeating a recorded batch pulls exactly its interval again and
overwrites that partition only (dynamic partition overwrite), so a repeated
batch neither loses nor duplicates rows, whatever the source gained since.

The cursor filter is a plain ``where`` on the source DataFrame, so a JDBC or
Parquet source receives it as a pushed-down predicate.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from stakeline.sources.tables import CURSOR, read_if_present, require_columns

CURSOR_TABLE = "_cursor"
SENTINEL_YEARS = (1900, 1970)


def _ts(value: str | dt.datetime) -> dt.datetime:
    return value if isinstance(value, dt.datetime) else dt.datetime.fromisoformat(str(value))


def cursor_path(log_path: str) -> str:
    return f"{log_path.rstrip('/')}/{CURSOR_TABLE}"


CURSOR_SCHEMA = (
    "cursor timestamp_ntz, batch_id string, recorded_at timestamp_ntz, after timestamp_ntz, inclusive boolean"
)


def stored_cursor(spark: SparkSession, log_path: str) -> dt.datetime | None:
    """The newest cursor recorded for a log, or None before the first landing."""
    return read_if_present(spark, cursor_path(log_path), CURSOR_SCHEMA).agg(F.max("cursor").alias("c")).first()["c"]


def recorded_interval(spark: SparkSession, log_path: str, batch_id: str) -> Row | None:
    """What a landed batch pulled: ``after``, ``inclusive`` and ``cursor`` (its end), or None for a new batch."""
    known = read_if_present(spark, cursor_path(log_path), CURSOR_SCHEMA).where(F.col("batch_id") == batch_id)
    return known.orderBy("recorded_at").select("after", "inclusive", "cursor").first()


def record_cursor(spark: SparkSession, log_path: str, value: dt.datetime, batch_id: str, after: dt.datetime | None,
                  inclusive: bool) -> None:
    """Record that a batch holds the changes after ``after`` (with it if ``inclusive``) up to ``value``."""
    row = spark.createDataFrame([(value, batch_id, _now(), after, inclusive)], CURSOR_SCHEMA)
    row.coalesce(1).write.mode("append").parquet(cursor_path(log_path))


def pull_lower_bound(stored: dt.datetime | None, now: str | dt.datetime, initial_days: int = 90) -> dt.datetime:
    """The cursor to pull after: the stored one, or ``now - initial_days`` on a first run or a sentinel."""
    if stored is None or stored.year in SENTINEL_YEARS:
        return _ts(now) - dt.timedelta(days=initial_days)
    return stored


def scan_changes(source: DataFrame, cursor: str, after: dt.datetime | None, inclusive: bool = False) -> DataFrame:
    """Rows with ``cursor > after`` (or ``>=``), null cursors excluded; the cursor copied to ``__cursor__``."""
    c = F.col(cursor)
    rows = source.where(c.isNotNull())
    if after is not None:
        bound = F.lit(after).cast("timestamp_ntz")
        rows = rows.where(c >= bound if inclusive else c > bound)
    return rows.withColumn(CURSOR, c.cast("timestamp_ntz"))


def scan_snapshot(source: DataFrame, columns: Iterable[str], feed: str = "source") -> DataFrame:
    """A full projected read of a snapshot source; fails listing the columns found when one is missing."""
    cols = list(columns)
    require_columns(source, cols, feed)
    return source.select(*cols)


def append_increment(batch: DataFrame, log_path: str, batch_id: str) -> DataFrame:
    """Land a batch as partition ``batch_id`` of the log (replacing an earlier try); returns it read back."""
    spark = batch.sparkSession
    tagged = batch.withColumn("batch_id", F.lit(batch_id))
    (
        tagged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(log_path)
    )
    return read_batch(spark, log_path, batch_id, tagged.schema)


def read_batch(spark: SparkSession, log_path: str, batch_id: str, schema=None) -> DataFrame:
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.option("basePath", log_path).parquet(f"{log_path.rstrip('/')}/batch_id={batch_id}")


def read_log(spark: SparkSession, log_path: str, schema: StructType | None = None) -> DataFrame | None:
    """Every landed batch of a log, columns aligned by name across batches.

    A log that never landed gives an empty table of ``schema``, or None without one.
    """
    try:
        landed = spark.read.option("mergeSchema", True).parquet(log_path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None if schema is None else spark.createDataFrame([], schema)
    return landed.where(F.col("batch_id").isNotNull())


RUN_SCHEMA = (
    "feed string, batch_id string, started_at timestamp_ntz, duration_s double, status string, rows bigint"
)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def record_run(spark: SparkSession, run_log: str, feed: str, batch_id: str, started: dt.datetime,
               status: str, rows: int) -> None:
    """Append one landing run (status success, empty or failed) to a run log table."""
    duration = (_now() - started).total_seconds()
    row = spark.createDataFrame([(feed, batch_id, started, duration, status, rows)], RUN_SCHEMA)
    row.coalesce(1).write.mode("append").parquet(run_log)


def _land(source: DataFrame, log_path: str, cursor: str, batch_id: str, after: dt.datetime | None,
          inclusive: bool, required: Iterable[str], feed: str, run_log: str | None = None) -> DataFrame:
    spark = source.sparkSession
    started = _now()
    try:
        require_columns(source, [cursor, *required], feed)
        known = recorded_interval(spark, log_path, batch_id)
        if known is not None:
            after, inclusive = known["after"], known["inclusive"]
        batch = scan_changes(source, cursor, after, inclusive)
        if known is not None:
            batch = batch.where(F.col(CURSOR) <= F.lit(known["cursor"]).cast("timestamp_ntz"))
        if batch.isEmpty():
            if run_log:
                record_run(spark, run_log, feed, batch_id, started, "empty", 0)
            return spark.createDataFrame([], batch.withColumn("batch_id", F.lit(batch_id)).schema)
        landed = append_increment(batch, log_path, batch_id)
        # Read from the landed files, one column. An Observation would leave the session unable to apply fitted forests.
        stats = landed.agg(F.max(CURSOR).alias("c"), F.count(F.lit(1)).alias("n")).first()
        if known is None:
            record_cursor(spark, log_path, stats["c"], batch_id, after, inclusive)
    except Exception:
        if run_log:
            record_run(spark, run_log, feed, batch_id, started, "failed", 0)
        raise
    if run_log:
        record_run(spark, run_log, feed, batch_id, started, "success", stats["n"])
    return landed


def ingest_incremental(source: DataFrame, log_path: str, cursor: str, batch_id: str,
                       now: str | dt.datetime, initial_days: int = 90, required: Iterable[str] = (),
                       feed: str = "source", run_log: str | None = None) -> DataFrame:
    """Pull the changes after the stored cursor and land them as one batch.

    A first run, or a stored sentinel cursor (years 1900 and 1970), starts
    ``initial_days`` before ``now``.  An empty pull writes nothing and keeps
    the cursor.  A batch id that landed before pulls its recorded interval
    again.  Missing required columns fail before anything is read,
    listing the columns found.  With ``run_log``, the run's status, duration
    and row count are appended there.  Returns the landed rows read back.
    """
    spark = source.sparkSession
    after = pull_lower_bound(stored_cursor(spark, log_path), now, initial_days)
    return _land(source, log_path, cursor, batch_id, after, False, required, feed, run_log)


def backfill(source: DataFrame, log_path: str, cursor: str, batch_id: str, since: str | dt.datetime,
             required: Iterable[str] = (), feed: str = "source", run_log: str | None = None) -> DataFrame:
    """Land again every row changed at or after ``since`` as its own batch.

    Overlap with earlier batches is expected: current-state reads keep the
    newest version per key, so repeated versions change nothing.  The stored
    cursor becomes the greater of the old one and the batch maximum.
    """
    return _land(source, log_path, cursor, batch_id, _ts(since), True, required, feed, run_log)
