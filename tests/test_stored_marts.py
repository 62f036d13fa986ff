"""Reports served from stored marts equal the reports computed from the raw logs."""

from __future__ import annotations

import inspect

import pytest

from stakeline.jobs import marts as mart_jobs
from stakeline.jobs import reports as report_jobs
from tests.compare import assert_same_rows

REPORTS = [
    name for name, fn in inspect.getmembers(report_jobs, inspect.isfunction)
    if fn.__module__ == report_jobs.__name__ and not name.startswith("_")
]


@pytest.fixture(scope="module")
def stored(spark, sf001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("marts"))
    written = {r.mart: r.rows for r in mart_jobs.build_marts(spark, sf001, out=folder).collect()}
    assert len(written) == 9
    return folder


@pytest.mark.parametrize("name", REPORTS)
def test_report_from_stored_marts_equals_report_from_raw_logs(spark, sf001, stored, name):
    job = getattr(report_jobs, name)
    from_raw = job(spark, sf001)
    from_marts = job(spark, sf001, marts_dir=stored)
    assert_same_rows(from_marts, from_raw.collect(), columns=from_raw.columns)


def test_rebuilt_kpi_mart_equals_the_kpi_job(spark, sf001, stored):
    direct = mart_jobs.daily_kpis(spark, sf001)
    assert_same_rows(spark.read.parquet(f"{stored}/daily_kpis"), direct.collect(), columns=direct.columns)


def test_rebuilt_player_scores_equal_a_direct_scoring_as_of_the_newest_day(spark, sf001, stored):
    from pyspark.sql import functions as F

    from stakeline.plans import rfm
    from stakeline.sources.tables import Tables

    t = Tables(spark, sf001)
    newest = spark.read.parquet(f"{stored}/daily_kpis").agg(F.max("date").cast("timestamp_ntz").alias("as_of"))
    direct = rfm.rfm_rescore(rfm.rfm_features(t.players, t.betslips, t.logins, newest))
    assert_same_rows(spark.read.parquet(f"{stored}/rfm_users"), direct.collect(), columns=direct.columns)
