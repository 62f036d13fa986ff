"""Incremental landing, backfill, snapshots and exports on small rows built here."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
from decimal import Decimal

import pytest

from stakeline.plans.sportsbook import current_betslips
from stakeline.sources import exports, landing, snapshots

T = dt.datetime
SOURCE_SCHEMA = "betslipid long, userid long, stake decimal(19,4), betslipstatus string, dateversion timestamp_ntz"


def _source(spark, rows):
    return spark.createDataFrame([(a, b, Decimal(c), d, e) for a, b, c, d, e in rows], SOURCE_SCHEMA)


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="stakeline-landing-")


def test_first_pull_starts_ninety_days_back_and_skips_null_cursors(spark):
    log = _fresh() + "/log"
    src = _source(spark, [
        (1, 10, 5, "In Progress", T(2024, 1, 1)),       # older than 90 days before now
        (2, 10, 7, "In Progress", T(2024, 6, 1)),
        (2, 10, 7, "In Progress", T(2024, 6, 1)),       # a repeated source row stays repeated
        (3, 11, 9, "In Progress", None),                # no cursor: never taken
    ])
    landed = landing.ingest_incremental(src, log, "dateversion", "b1", "2024-07-01 00:00:00")
    assert sorted(r.betslipid for r in landed.collect()) == [2, 2]
    assert landed.columns[-2:] == ["__cursor__", "batch_id"]
    assert landing.stored_cursor(spark, log) == T(2024, 6, 1)


def test_retry_replaces_its_partition_and_later_pull_takes_only_newer_rows(spark):
    log = _fresh() + "/log"
    src = _source(spark, [(1, 10, 5, "In Progress", T(2024, 6, 1))])
    landing.ingest_incremental(src, log, "dateversion", "b1", "2024-07-01")
    landing.append_increment(landing.scan_changes(src, "dateversion", None), log, "b1")
    assert landing.read_log(spark, log).count() == 1
    newer = _source(spark, [(1, 10, 5, "Paid - Closed", T(2024, 6, 2)), (1, 10, 5, "In Progress", T(2024, 6, 1))])
    second = landing.ingest_incremental(newer, log, "dateversion", "b2", "2024-07-01")
    assert [r.betslipstatus for r in second.collect()] == ["Paid - Closed"]
    assert landing.stored_cursor(spark, log) == T(2024, 6, 2)


def test_empty_pull_writes_nothing_and_keeps_the_cursor(spark):
    log = _fresh() + "/log"
    src = _source(spark, [(1, 10, 5, "In Progress", T(2024, 6, 1))])
    landing.ingest_incremental(src, log, "dateversion", "b1", "2024-07-01")
    empty = landing.ingest_incremental(src, log, "dateversion", "b2", "2024-07-01")
    assert empty.count() == 0
    assert sorted(landing.read_log(spark, log).select("batch_id").distinct().toPandas()["batch_id"]) == ["b1"]
    assert landing.stored_cursor(spark, log) == T(2024, 6, 1)


def test_sentinel_cursor_restarts_from_the_lookback():
    assert landing.pull_lower_bound(T(1970, 1, 1), "2024-07-01") == T(2024, 4, 2)
    assert landing.pull_lower_bound(T(1900, 1, 1), "2024-07-01") == T(2024, 4, 2)
    assert landing.pull_lower_bound(T(2024, 5, 5), "2024-07-01") == T(2024, 5, 5)


def test_missing_required_column_fails_listing_found_columns(spark):
    src = _source(spark, [(1, 10, 5, "In Progress", T(2024, 6, 1))]).drop("userid")
    with pytest.raises(ValueError, match="found"):
        landing.ingest_incremental(src, _fresh() + "/log", "dateversion", "b1", "2024-07-01", required=["userid"])


def test_backfill_overlap_leaves_current_state_unchanged(spark):
    log = _fresh() + "/log"
    rows = [(1, 10, 5, "In Progress", T(2024, 6, 1)), (1, 10, 5, "Paid - Closed", T(2024, 6, 20)),
            (2, 11, 3, "In Progress", T(2024, 6, 18))]
    src = _source(spark, rows)
    landing.ingest_incremental(src, log, "dateversion", "b1", "2024-07-01")
    before = sorted(tuple(r) for r in current_betslips(landing.read_log(spark, log).drop("batch_id")).collect())
    back = landing.backfill(src, log, "dateversion", "back1", "2024-06-16")
    assert back.count() == 2
    after = sorted(tuple(r) for r in current_betslips(landing.read_log(spark, log).drop("batch_id")).collect())
    assert before == after
    assert landing.stored_cursor(spark, log) == T(2024, 6, 20)


def test_run_log_records_success_and_empty_runs(spark):
    from stakeline.sources.profiles import import_status

    root = _fresh()
    src = _source(spark, [(1, 10, 5, "In Progress", T(2024, 6, 1))])
    landing.ingest_incremental(src, root + "/log", "dateversion", "b1", "2024-07-01", feed="betslips",
                               run_log=root + "/runs")
    landing.ingest_incremental(src, root + "/log", "dateversion", "b2", "2024-07-01", feed="betslips",
                               run_log=root + "/runs")
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None).isoformat(sep=" ")
    row = import_status(spark.read.parquet(root + "/runs"), now).first()
    assert (row.feed, row.last_status, row.runs_24h, row.successes_24h) == ("betslips", "empty", 2, 2)


def test_snapshot_keeps_dated_copies_and_an_empty_pull_keeps_latest(spark):
    root = _fresh()
    day1 = spark.createDataFrame([(1, 5.0), (2, 6.0)], "userid long, balance double")
    day2 = spark.createDataFrame([(1, 7.0)], "userid long, balance double")
    snapshots.write_snapshot(day1, root, "2024-06-30")
    snapshots.write_snapshot(day2, root, "2024-07-01")
    snapshots.write_snapshot(day2.limit(0), root, "2024-07-02")
    latest = spark.read.parquet(root + "/latest").collect()
    assert [(r.userid, r.balance) for r in latest] == [(1, 7.0)]
    dated = spark.read.parquet(root + "/history").groupBy("snapshot_id").count().collect()
    assert {str(r.snapshot_id): r["count"] for r in dated} == {"2024-06-30": 2, "2024-07-01": 1}


def test_series_json_keeps_nulls_and_date_order(spark):
    mart = spark.createDataFrame(
        [(dt.date(2024, 3, 2), 2, None), (dt.date(2024, 3, 1), 1, 1.5)], "date date, a long, b double"
    )
    path = _fresh() + "/series"
    back = {r.metric: r.points for r in exports.export_series_json(mart, path).collect()}
    assert [p.date for p in back["a"]] == [dt.date(2024, 3, 1), dt.date(2024, 3, 2)]
    assert [p.value for p in back["b"]] == [1.5, None]
    text = "".join(open(os.path.join(path, f)).read() for f in os.listdir(path) if f.endswith(".json"))
    docs = [json.loads(line) for line in text.splitlines() if line]
    assert any(p["value"] is None for d in docs for p in d["points"])


def test_compact_amounts_and_signed_percents(spark):
    df = spark.createDataFrame([(1234.0, 12.34), (-3456789.0, -1.0), (12.5, 0.0), (None, None)], "a double, p double")
    out = [tuple(r) for r in exports.format_report(df, ["a"], ["p"]).collect()]
    assert out == [("1.2K", "+12.3%"), ("-3.5M", "-1.0%"), ("12.5", "+0.0%"), ("", "")]


def test_repeated_batch_pulls_its_own_interval_again(spark):
    log = tempfile.mkdtemp(prefix="stakeline-retry-") + "/log"
    rows = [(i, dt.datetime(2024, 6, i)) for i in range(1, 6)]
    source = lambda n: spark.createDataFrame(rows[:n], "id long, changed timestamp_ntz")
    pull = lambda n, batch: landing.ingest_incremental(source(n), log, "changed", batch, "2024-06-30")
    pull(2, "b1")
    assert sorted(r.id for r in pull(3, "b1").collect()) == [1, 2]
    assert sorted(r.id for r in pull(4, "b2").collect()) == [3, 4]
    pull(5, "b1")
    pull(5, "b3")
    pull(5, "b2")
    assert sorted((r.id, r.batch_id) for r in landing.read_log(spark, log).collect()) == [
        (1, "b1"), (2, "b1"), (3, "b2"), (4, "b2"), (5, "b3")
    ]


def test_latest_copy_drops_a_part_that_became_empty(spark):
    from stakeline.sources import snapshots

    root = tempfile.mkdtemp(prefix="stakeline-snap-")
    both = spark.createDataFrame([("a", 1), ("b", 2)], "source_view string, id long")
    snapshots.write_snapshot(both, root, "1", by=["source_view"])
    snapshots.write_snapshot(both.where("id = 1"), root, "2", by=["source_view"])
    assert [r.id for r in snapshots.read_latest(root, spark).collect()] == [1]


def test_marts_are_built_from_landed_logs_and_absent_domains_are_skipped(spark, sf001):
    from stakeline.plans.refresh import daily_from_logs, land_sources
    from stakeline.plans.sportsbook import betslips_daily
    from stakeline.sources.tables import CURSOR, read_table

    root = tempfile.mkdtemp(prefix="stakeline-refresh-")
    sources = {x: read_table(spark, sf001, x).drop(CURSOR) for x in ("players", "betslips")}
    land_sources(spark, sources, root, "b1", "2024-07-01", initial_days=10_000)
    daily = daily_from_logs(spark, root)
    got = {r.date: (r.settled_stake, r.ggr) for r in daily.where("settled_stake > 0").collect()}
    direct = betslips_daily(read_table(spark, sf001, "betslips")).where("settled_stake > 0").collect()
    assert got == {r.date: (r.settled_stake, r.ggr) for r in direct}
    assert daily.agg({"deposits": "sum"}).first()[0] == 0


def test_fitted_forests_still_apply_in_a_session_that_landed_a_batch(spark):
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.functions import array_to_vector

    day = dt.datetime(2024, 6, 1)
    source = spark.createDataFrame([(1, day), (2, day)], "id long, changed timestamp_ntz")
    landed = landing.ingest_incremental(source, tempfile.mkdtemp(prefix="stakeline-forest-") + "/log", "changed", "b1", "2024-07-01")
    assert landed.count() == 2
    points = spark.range(40).selectExpr("array(double(id)) AS x", "double(id >= 20) AS label").select(array_to_vector("x").alias("features"), "label")
    forest = RandomForestClassifier(numTrees=3, seed=1).fit(points)
    assert forest.transform(points).where("prediction = label").count() > 30
