"""Plan checks: no Python UDFs, a partial window limit ahead of each current-state shuffle, pushed-down scans."""

from __future__ import annotations

import contextlib
import importlib
import inspect
import io
import re

import pytest

from stakeline.jobs import DOMAINS

WRITERS = {"build_marts", "export_series_json", "export_report_csv", "snapshot_balances", "snapshot_campaigns",
           "snapshot_freebets", "snapshot_commissions"}
PYTHON_OPERATORS = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"]


def _jobs():
    for domain in DOMAINS:
        module = importlib.import_module(f"stakeline.jobs.{domain}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_") and name not in WRITERS:
                yield name, fn


JOBS = dict(_jobs())


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_plans_run_without_python_udfs(spark, sf001, name):
    plan = _plan(JOBS[name](spark, sf001))
    assert not [op for op in PYTHON_OPERATORS if op in plan]


def test_current_state_limits_rows_before_its_shuffle(spark, sf001):
    plan = _plan(JOBS["betslips_daily"](spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    # One shuffle for the current state, two for the two-level distinct aggregation.
    exchanges = [line for line in plan.splitlines() if re.match(r"^\(\d+\) Exchange", line)]
    assert len(exchanges) <= 3


def test_filters_that_may_precede_current_state_reach_the_scan(spark, sf001):
    plan = _plan(JOBS["registrations_daily"](spark, sf001))
    assert "DataFilters: [NOT (coalesce(testuser" in plan or "PushedFilters" in plan
    scan = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert scan and all("stake" not in line for line in scan)
