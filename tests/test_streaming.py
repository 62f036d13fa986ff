"""Streaming upkeep equals the batch result, with late older versions and a restart."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F

from stakeline.plans.sportsbook import betslips_daily, current_betslips
from stakeline.sources import landing
from stakeline.streaming import marts as stream_marts
from stakeline.streaming import state as stream_state

T = dt.datetime
SCHEMA = ("betslipid long, userid long, placementdate timestamp_ntz, paymentdate timestamp_ntz, "
          "dateversion timestamp_ntz, detaildateversion timestamp_ntz, stake decimal(19,4), "
          "winnings decimal(19,4), betslipstatus string, outcometype string, betsliptype string, "
          "__cursor__ timestamp_ntz")


def _row(bid, uid, placed, paid, cursor, stake, win, status, outcome):
    return (bid, uid, placed, paid, cursor, None, Decimal(stake), Decimal(win), status, outcome, "Normal", cursor)


WAVES = [
    # wave 1: the newest version of slip 1 arrives first
    [_row(1, 7, T(2024, 3, 1), T(2024, 3, 5), T(2024, 3, 5), 10, 0, "Paid - Closed", "Losing"),
     _row(2, 8, T(2024, 3, 2), None, T(2024, 3, 2), 4, 0, "In Progress", "In Progress")],
    # wave 2: an older version of slip 1 arrives late; slip 2 settles, which empties 2024-03-02's open exposure
    [_row(1, 7, T(2024, 3, 1), None, T(2024, 3, 1), 10, 0, "In Progress", "In Progress"),
     _row(2, 8, T(2024, 3, 2), T(2024, 3, 9), T(2024, 3, 9), 4, 8, "Paid - Closed", "Winning"),
     _row(3, 9, T(2024, 3, 3), None, T(2024, 3, 3), 1, 0, "Cancelled", "Cancelled")],
]


def _land(spark, log, waves, first=0):
    for i, rows in enumerate(waves, start=first):
        landing.append_increment(spark.createDataFrame(rows, SCHEMA), log, f"b{i}")


def _log_schema(frame):
    return frame.withColumn("batch_id", F.lit("")).schema


def _rows(frame):
    return sorted(map(tuple, frame.collect()), key=str)


def _stream_both(spark, root, waves):
    schema = _log_schema(spark.createDataFrame([], SCHEMA))
    spec = stream_state.feed_spec("betslips", schema.fieldNames()[:-1])
    for i, wave in enumerate(waves):
        _land(spark, f"{root}/log", [wave], first=i)
        stream_state.stream_current_state(spark, f"{root}/log", schema, spec, f"{root}/state").awaitTermination()
        stream_marts.stream_betslips_daily(spark, f"{root}/log", schema, root, f"{root}/days").awaitTermination()
    return _rows(stream_state.current_table(spark, f"{root}/state", schema, spec)), _rows(stream_marts.read_daily_mart(spark, root))


def test_streams_equal_batch_after_restarts_and_late_versions(spark):
    for waves in (WAVES, WAVES[::-1], [WAVES[0], WAVES[0], WAVES[1]], [[WAVES[0][1]], [WAVES[1][1]]]):
        everything = spark.createDataFrame([r for w in waves for r in w], SCHEMA)
        state, mart = _stream_both(spark, tempfile.mkdtemp(prefix="stakeline-stream-"), waves)
        assert state == _rows(current_betslips(everything))
        assert mart == _rows(betslips_daily(everything))


def test_a_slip_that_changes_its_player_and_day_leaves_no_trace(spark):
    first = [_row(1, 7, T(2024, 3, 1), None, T(2024, 3, 1), 10, 0, "In Progress", "In Progress")]
    moved = [_row(1, 8, T(2024, 3, 2), T(2024, 3, 2), T(2024, 3, 2), 11, 0, "Paid - Closed", "Losing")]
    _, mart = _stream_both(spark, tempfile.mkdtemp(prefix="stakeline-stream-move-"), [first, moved])
    assert mart == _rows(betslips_daily(spark.createDataFrame(first + moved, SCHEMA)))
    assert len(mart) == 1


def test_any_feed_state_streams_to_its_batch_current_state(spark, sf001):
    from stakeline.plans.payments import current_transfers
    from stakeline.sources.tables import read_table

    root = tempfile.mkdtemp(prefix="stakeline-stream-tx-")
    transfers = read_table(spark, sf001, "transfers")
    part = F.pmod(F.xxhash64(*[F.col(c) for c in transfers.columns]), F.lit(3))
    for b in (2, 0, 1):
        landing.append_increment(transfers.where(part == b), f"{root}/log", f"b{b}")
    spec = stream_state.feed_spec("transfers", transfers.columns)
    schema = _log_schema(transfers)
    assert stream_state.current_table(spark, f"{root}/ckpt", schema, spec).count() == 0
    stream_state.stream_current_state(spark, f"{root}/log", schema, spec, f"{root}/ckpt", 1).awaitTermination()
    got = stream_state.current_table(spark, f"{root}/ckpt", schema, spec)
    assert _rows(got) == _rows(current_transfers(transfers))


def test_a_replayed_micro_batch_counts_once_and_reads_only_its_days(spark):
    root = tempfile.mkdtemp(prefix="stakeline-stream-replay-")
    spec = stream_marts.BETSLIP_VERSIONS
    slips = [current_betslips(spark.createDataFrame(w, SCHEMA)) for w in WAVES]
    brought = [s.select(spec.key, F.lit(None).cast(s.select(spec.version().alias("v")).schema["v"].dataType).alias("old"), spec.version().alias("new")) for s in slips]
    other_days = brought[0].where("betslipid = 1")
    stream_marts.apply_changes(other_days, 0, root)
    before = _rows(stream_marts.read_daily_mart(spark, root))
    for _ in range(3):
        stream_marts.apply_changes(brought[1].where("betslipid = 3"), 1, root)
    after = _rows(stream_marts.read_daily_mart(spark, root))
    assert len(after) == len(before) + 1 and set(before) < set(after)


def test_an_unreadable_table_is_not_taken_for_a_new_one(spark):
    import pytest

    from stakeline.sources.tables import read_if_present

    root = tempfile.mkdtemp(prefix="stakeline-broken-")
    assert read_if_present(spark, f"{root}/none", "v long").count() == 0
    with open(f"{root}/part.parquet", "w") as f:
        f.write("no parquet at all")
    with pytest.raises(Exception, match="(?i)parquet"):
        read_if_present(spark, root, "v long").count()


def test_state_lies_on_disk_unless_the_session_names_a_provider(spark):
    schema = _log_schema(spark.createDataFrame([], SCHEMA))
    spec = stream_state.feed_spec("betslips", schema.fieldNames()[:-1])
    in_memory = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    for named, used in ((None, stream_state.ON_DISK), (in_memory, in_memory)):
        root = tempfile.mkdtemp(prefix="stakeline-stream-disk-")
        _land(spark, f"{root}/log", WAVES)
        if named:
            spark.conf.set(stream_state.PROVIDER, named)
        try:
            stream_state.stream_current_state(spark, f"{root}/log", schema, spec, f"{root}/state").awaitTermination()
            assert spark.conf.get(stream_state.PROVIDER, None) == named
        finally:
            spark.conf.unset(stream_state.PROVIDER)
        with open(f"{root}/state/offsets/0") as offsets:
            assert used in offsets.read()
        assert stream_state.current_table(spark, f"{root}/state", schema, spec).count() == 3


def test_a_new_state_has_one_partition_per_core_unless_told_otherwise(spark):
    schema = _log_schema(spark.createDataFrame([], SCHEMA))
    spec = stream_state.feed_spec("betslips", schema.fieldNames()[:-1])
    cores, before = spark.sparkContext.defaultParallelism, spark.conf.get(stream_state.PARTITIONS)
    many = str(cores + 5)
    spark.conf.set(stream_state.PARTITIONS, many)
    try:
        for asked, expected in ((None, cores), (3, 3)):
            root = tempfile.mkdtemp(prefix="stakeline-stream-partitions-")
            for i, wave in enumerate(WAVES):
                _land(spark, f"{root}/log", [wave], first=i)
                # Only the first start decides; a later one keeps the partitions that hold the state.
                stream_state.stream_current_state(
                    spark, f"{root}/log", schema, spec, f"{root}/state", partitions=asked if i == 0 else None
                ).awaitTermination()
            assert len([x for x in os.listdir(f"{root}/state/state/0") if x.isdigit()]) == expected
            assert stream_state.current_table(spark, f"{root}/state", schema, spec).count() == 3
            assert spark.conf.get(stream_state.PARTITIONS) == many
    finally:
        spark.conf.set(stream_state.PARTITIONS, before)


def test_a_micro_batch_of_many_days_writes_few_files(spark):
    root = tempfile.mkdtemp(prefix="stakeline-stream-files-")
    days = [T(2024, 3, 1) + dt.timedelta(days=i) for i in range(40)]
    slips = [_row(i, i % 7, d, d, d, 10, 4, "Paid - Closed", "Winning") for i, d in enumerate(days)]
    _land(spark, f"{root}/log", [slips])
    schema = _log_schema(spark.createDataFrame([], SCHEMA))
    stream_marts.stream_betslips_daily(spark, f"{root}/log", schema, root, f"{root}/days", partitions=2).awaitTermination()
    assert _rows(stream_marts.read_daily_mart(spark, root)) == _rows(betslips_daily(spark.createDataFrame(slips, SCHEMA)))
    assert len(glob.glob(f"{root}/changes/**/*.parquet", recursive=True)) <= 2
    assert len(glob.glob(f"{root}/mart/**/*.parquet", recursive=True)) == 1
