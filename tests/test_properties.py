"""Property tests: current state against a plain-Python model on generated version logs."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stakeline.operators.versions import current_state

BASE = dt.datetime(2024, 1, 1)
version = st.tuples(
    st.integers(min_value=1, max_value=6),                                   # key
    st.one_of(st.none(), st.integers(min_value=0, max_value=4)),              # cursor offset in days (ties likely)
    st.sampled_from(["In Progress", "Paid - Closed", None]),                 # status
    st.integers(min_value=0, max_value=3),                                   # amount
)


def _expected(rows):
    best = {}
    for key, cursor, status, amount in rows:
        # Greatest cursor wins, null loses; ties break on status then amount, descending with nulls last.
        rank = (cursor is not None, cursor or 0, status is not None, status or "", amount)
        if key not in best or rank > best[key][0]:
            best[key] = (rank, (key, cursor, status, amount))
    return sorted(v[1] for v in best.values())


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(version, min_size=1, max_size=30), parts=st.integers(min_value=1, max_value=5))
def test_current_state_matches_model_for_any_partitioning(spark, rows, parts):
    data = [(k, None if c is None else BASE + dt.timedelta(days=c), s, a) for k, c, s, a in rows]
    df = spark.createDataFrame(data, "k long, c timestamp_ntz, status string, amount long").repartition(parts)
    got = sorted(
        (r.k, None if r.c is None else (r.c - BASE).days, r.status, r.amount)
        for r in current_state(df, "k", ["c", "status", "amount"]).collect()
    )
    assert got == _expected(rows)
