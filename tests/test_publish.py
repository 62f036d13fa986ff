"""Marts brought up to date day by day, log audits and the takeover of earlier exports."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import threading
from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stakeline.plans import publish
from stakeline.plans.publish import MARTS, publish_marts, read_mart, refresh_marts
from stakeline.sources import landing
from stakeline.sources.existing_exports import chosen_exports, load_exports
from stakeline.sources.reconcile import reconcile_log
from stakeline.sources.snapshots import read_latest
from stakeline.sources.tables import CURSOR, read_table

T = dt.datetime


def _rows(frame):
    return sorted(map(tuple, frame.collect()), key=str)


def test_refreshed_marts_equal_a_full_build_and_only_changed_days_are_written(spark, odd):
    base, root = odd, tempfile.mkdtemp(prefix="stakeline-publish-")
    late = F.coalesce(F.col(CURSOR) >= "2024-06-24", F.lit(True))
    logs = {mart.feed: read_table(spark, base, mart.feed) for mart in MARTS.values()}
    for feed, rows in logs.items():
        landing.append_increment(rows.where(~late), f"{root}/{feed}", "b1")
    publish_marts(spark, root, f"{root}/marts")
    before = {name: {r["date"]: r for r in read_mart(spark, f"{root}/marts", name).collect()} for name in MARTS}
    written = {(name, x): os.stat(f"{root}/marts/{name}/{x}").st_mtime_ns for name in MARTS for x in os.listdir(f"{root}/marts/{name}") if "=" in x}

    for feed, rows in logs.items():
        landing.append_increment(rows.where(late), f"{root}/{feed}", "b2")
    figures = refresh_marts(spark, root, f"{root}/marts", "b2").collect()
    publish_marts(spark, root, f"{root}/full")
    restated = set()
    for name, mart in MARTS.items():
        assert _rows(read_mart(spark, f"{root}/marts", name)) == _rows(read_mart(spark, f"{root}/full", name)), name
        after = {r["date"]: r for r in read_mart(spark, f"{root}/full", name).collect()}
        for date in before[name].keys() | after.keys():
            old, new = before[name].get(date), after.get(date)
            if old == new:
                path = f"date={date}"
                assert os.stat(f"{root}/marts/{name}/{path}").st_mtime_ns == written[name, path]
            for metric in mart.metrics:
                values = [float(x[metric]) if x else 0.0 for x in (old, new)]
                if values[0] != values[1]:
                    restated.add((date, metric, *values))
    assert {tuple(r) for r in figures} == restated and len(figures) == len(restated) > 0

    for feed, rows in logs.items():
        landing.append_increment(rows.where(late), f"{root}/{feed}", "b2")
    assert refresh_marts(spark, root, f"{root}/marts", "b2").count() == 0


def test_a_day_that_loses_its_last_row_disappears(spark):
    root = tempfile.mkdtemp(prefix="stakeline-gone-")
    schema = "bonusid long, userid long, bonusstatusid int, amount decimal(19,4), insertdate timestamp_ntz, dateversion timestamp_ntz, __cursor__ timestamp_ntz"

    def land(batch, status, amount, cursor):
        row = (1, 7, status, amount, T(2024, 3, 1), cursor, cursor)
        landing.append_increment(spark.createDataFrame([row], schema), f"{root}/bonus_grants", batch)

    land("b1", 5, Decimal(10), T(2024, 3, 1))
    publish_marts(spark, root, f"{root}/marts")
    land("b2", 7, Decimal(10), T(2024, 3, 9))
    assert _rows(refresh_marts(spark, root, f"{root}/marts", "b2")) == [(dt.date(2024, 3, 1), "bonus_credited", 10.0, 0.0)]
    assert read_mart(spark, f"{root}/marts", "bonus").count() == 0


def test_marts_are_built_and_refreshed_side_by_side(spark, monkeypatch):
    root, together = tempfile.mkdtemp(prefix="stakeline-together-"), threading.Barrier(2, timeout=60)

    def build(log, campaigns, rule):
        together.wait()  # fails unless the other mart is being built too
        return MARTS["bonus"].build(log, campaigns, rule)

    monkeypatch.setattr(publish, "MARTS", dict.fromkeys(("one", "other"), replace(MARTS["bonus"], build=build)))
    schema = "bonusid long, userid long, bonusstatusid int, amount decimal(19,4), insertdate timestamp_ntz, dateversion timestamp_ntz, __cursor__ timestamp_ntz"
    for batch, day in (("b1", T(2024, 3, 1)), ("b2", T(2024, 3, 2))):
        landing.append_increment(spark.createDataFrame([(day.day, 7, 5, Decimal(10), day, day, day)], schema), f"{root}/bonus_grants", batch)
        if batch == "b1":
            publish_marts(spark, root, f"{root}/marts")
    assert _rows(refresh_marts(spark, root, f"{root}/marts", "b2")) == [(dt.date(2024, 3, 2), "bonus_credited", 0.0, 10.0)] * 2
    assert read_mart(spark, f"{root}/marts", "one").count() == read_mart(spark, f"{root}/marts", "other").count() == 2


def test_audit_lands_exactly_the_missing_rows_once(spark):
    log = tempfile.mkdtemp(prefix="stakeline-audit-") + "/log"
    rows = [(1, "a", T(2024, 3, 1)), (1, "a", T(2024, 3, 1)), (1, "a", T(2024, 3, 1)), (2, None, T(2024, 3, 1)), (3, "c", T(2024, 3, 2)), (4, "d", None)]
    source = spark.createDataFrame(rows, "id long, v string, changed timestamp_ntz")
    landed = spark.createDataFrame([rows[0], rows[4]], source.schema).withColumn(CURSOR, F.col("changed"))
    landing.append_increment(landed, log, "b1")
    found = reconcile_log(source, log, "changed", "repair-1", "feed")
    assert _rows(found) == [("feed", None, 1, 0, 1), ("feed", dt.date(2024, 3, 1), 4, 1, 3)]
    whole = landing.read_log(spark, log)
    assert _rows(whole.select(source.columns)) == _rows(source)
    assert whole.where("batch_id = 'b1'").count() == 2 and whole.where("__cursor__ is distinct from changed").count() == 0
    assert reconcile_log(source, log, "changed", "repair-2", "feed").count() == 0
    assert landing.read_log(spark, log).where("batch_id = 'repair-2'").count() == 0
    with pytest.raises(ValueError, match="has landed before"):
        reconcile_log(source, log, "changed", "repair-1", "feed")


def test_exports_are_chosen_by_layout(spark):
    times = {f"x_{name}.parquet": T(2024, 1, day) for name, day in (("full", 1), ("latest_2", 2), ("latest_1", 3), ("increment_1", 4), ("increment_2", 5))}
    assert chosen_exports(times, "x", log=True) == ["x_increment_1.parquet", "x_increment_2.parquet"]
    assert chosen_exports(times, "x", log=False) == ["x_latest_1.parquet"]
    no_increments = {k: v for k, v in times.items() if "increment" not in k}
    assert chosen_exports(no_increments, "x", log=True) == ["x_latest_2.parquet"]
    assert chosen_exports({"x_full.parquet": T(2024, 1, 1), "other.parquet": T(2024, 1, 1)}, "x", log=True) == ["x_full.parquet"]
    assert chosen_exports({"other.parquet": T(2024, 1, 1)}, "x", log=True) == ["other.parquet"]
    assert chosen_exports({"other.parquet": T(2024, 1, 1)}, "x", log=False) == []


def test_feeds_without_exports_get_empty_tables_and_pulls_go_on_after_loaded_ones(spark):
    root = tempfile.mkdtemp(prefix="stakeline-exports-")
    log = spark.createDataFrame([(1, T(2024, 3, 1), T(2024, 3, 1))], "id long, changed timestamp_ntz, __cursor__ timestamp_ntz")
    nothing = load_exports(spark, f"{root}/none", f"{root}/a", {"slips": log.schema}, {"offers": log.schema})
    assert _rows(nothing) == [("offers", 0, 0), ("slips", 0, 0)]
    assert read_latest(f"{root}/a/offers", spark).columns == log.columns
    log.write.parquet(f"{root}/in/slips_full.parquet")
    assert _rows(load_exports(spark, f"{root}/in", f"{root}/b", {"slips": log.schema}, {})) == [("slips", 1, 1)]
    newer = spark.createDataFrame([(1, T(2024, 3, 1)), (2, T(2024, 3, 2))], "id long, changed timestamp_ntz")
    assert landing.ingest_incremental(newer, f"{root}/b/slips", "changed", "b1", "2024-07-01").count() == 1
