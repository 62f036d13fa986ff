"""Each job that ships reference SQL returns the same rows as that SQL in DuckDB."""

from __future__ import annotations

import importlib

import pytest

from stakeline.jobs import DOMAINS, all_reference_sql
from tests.compare import assert_same_rows, duck_rows

REFERENCE = all_reference_sql()


def job_named(name: str):
    for domain in DOMAINS:
        module = importlib.import_module(f"stakeline.jobs.{domain}")
        fn = getattr(module, name, None)
        if callable(fn) and fn.__module__ == module.__name__:
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_job_matches_reference_sql(spark, duck, sf001, name):
    cols, rows = duck_rows(duck, REFERENCE[name])
    result = job_named(name)(spark, sf001)
    assert_same_rows(result, rows, columns=cols)


@pytest.mark.parametrize("name", sorted(REFERENCE))
def test_job_matches_reference_sql_on_odd_rows(spark, duck_odd, odd, name):
    cols, rows = duck_rows(duck_odd, REFERENCE[name])
    result = job_named(name)(spark, odd)
    assert_same_rows(result, rows, columns=cols)
