"""Generic operators on small rows built here: current state, ranking, rolling distinct, calendars."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from stakeline.functions.columns import quintile_score
from stakeline.operators import ranking
from stakeline.operators.calendar import day_range, regrain
from stakeline.operators.ranking import quintile_scores
from stakeline.operators.rolling import rolling_distinct
from stakeline.operators.scalars import side_by_side, with_values
from stakeline.operators.versions import current_state, earliest_by_key, first_and_last_by_key, latest_by_key

T = dt.datetime


def test_latest_by_key_null_cursor_loses_and_repeats_collapse(spark):
    rows = [
        (1, None, "a"),
        (1, T(2024, 1, 1), "b"),
        (1, T(2024, 1, 1), "b"),
        (2, None, "x"),
        (3, T(2024, 1, 2), "old"),
        (3, T(2024, 1, 3), "new"),
    ]
    df = spark.createDataFrame(rows, "k long, c timestamp_ntz, v string")
    out = {r.k: r.v for r in latest_by_key(df, "k", ["c"]).collect()}
    assert out == {1: "b", 2: "x", 3: "new"}


def test_ties_on_cursor_break_on_remaining_columns_the_same_way_every_time(spark):
    rows = [(1, T(2024, 1, 1), "In Progress", None), (1, T(2024, 1, 1), "Paid - Closed", T(2024, 1, 2))]
    df = spark.createDataFrame(rows, "k long, c timestamp_ntz, status string, paid timestamp_ntz")
    order = ["c", "paid", "status"]
    for parts in (1, 3):
        got = current_state(df.repartition(parts), "k", order).collect()
        assert [r.status for r in got] == ["Paid - Closed"]


def test_earliest_by_key_ignores_undated_rows(spark):
    rows = [(1, None, "p0"), (1, T(2024, 2, 1), "p2"), (1, T(2024, 1, 1), "p1"), (2, None, "q")]
    df = spark.createDataFrame(rows, "k long, t timestamp_ntz, v string")
    out = {r.k: r.v for r in earliest_by_key(df, "k", ["t"]).collect()}
    assert out == {1: "p1"}


def _ranked_python(rows, larger_is_better):
    ordered = sorted(rows, key=lambda r: ((r[1] if larger_is_better else -r[1]), r[0]))
    return {r[0]: i + 1 for i, r in enumerate(ordered)}


@pytest.mark.parametrize("few", [0, 30, 20_000])
def test_scores_within_groups_equal_scores_of_each_group(spark, monkeypatch, few):
    monkeypatch.setattr(ranking, "FEW", few)
    rng = random.Random(8)
    rows = [(T(2024, 1, d), uid, rng.choice([0, 0, 0, 1, rng.randint(0, 10**6)]) / 4, 7 if d == 2 else uid % 5) for d in (1, 2, 3) for uid in range(1, 40 * d)]
    rows.append((T(2024, 1, 4), 1, 5.0, 5))
    df = spark.createDataFrame(rows, "day timestamp_ntz, userid long, m double, r int")
    measures = {"ms": ("m", True), "rs": ("r", False)}
    together = quintile_scores(df, "userid", measures, by="day").collect()
    alone = [x for d in (1, 2, 3, 4) for x in quintile_scores(df.where(F.col("day") == T(2024, 1, d)), "userid", measures).collect()]
    assert sorted(map(tuple, together)) == sorted(map(tuple, alone)) and len(together) == len(rows)


def test_quintile_scores_match_the_formula_and_constant_columns_score_three(spark):
    rng = random.Random(3)
    rows = [(uid, float(rng.randint(0, 9)), 5.0) for uid in range(1, 123)]
    df = spark.createDataFrame(rows, "userid long, m double, c double")
    scored = quintile_scores(df, "userid", {"m_score": ("m", True), "c_score": ("c", True)})
    n = len(rows)
    pos = _ranked_python([(u, m) for u, m, _ in rows], True)
    expected = {u: max(1, (5 * (pos[u] - 1) + n - 2) // (n - 1)) for u in pos}
    got = {r.userid: (r.m_score, r.c_score) for r in scored.collect()}
    assert {u: s[0] for u, s in got.items()} == expected
    assert {s[1] for s in got.values()} == {3}
    # Equal-frequency bins: every score from 1 to 5 is used, at most one apart in size.
    sizes = [list(expected.values()).count(k) for k in range(1, 6)]
    assert max(sizes) - min(sizes) <= 1


@pytest.mark.parametrize("few", [0, 20_000])
def test_quintile_scores_rank_mixed_types_directions_and_nulls_in_one_pass(spark, monkeypatch, few):
    monkeypatch.setattr(ranking, "FEW", few)
    from decimal import Decimal

    rng = random.Random(5)
    rows = []
    for uid in range(1, 158):
        r = None if rng.random() < 0.15 else rng.randint(0, 40)
        f = rng.randint(0, 6)
        m = None if rng.random() < 0.2 else Decimal(rng.randint(-500, 5000)) / 100
        rows.append((uid, r, f, m))
    df = spark.createDataFrame(rows, "userid long, r int, f long, m decimal(19,4)")
    scored = quintile_scores(df, "userid", {"rs": ("r", False), "fs": ("f", True), "ms": ("m", True)})
    n = len(rows)

    def expected(idx, larger_is_better):
        if larger_is_better:   # worst first: nulls, then ascending values
            key = lambda t: (t[idx] is not None, t[idx] if t[idx] is not None else 0, t[0])
        else:                  # worst first: descending values, nulls last (best)
            key = lambda t: (t[idx] is None, -t[idx] if t[idx] is not None else 0, t[0])
        order = sorted(rows, key=key)
        return {t[0]: max(1, (5 * i + n - 2) // (n - 1)) for i, t in enumerate(order)}

    want = {"rs": expected(1, False), "fs": expected(2, True), "ms": expected(3, True)}
    got = scored.collect()
    assert len(got) == n
    for name in want:
        assert {row.userid: row[name] for row in got} == want[name], name
    # The input columns come back unchanged.
    assert sorted((row.userid, row.r, row.f, row.m) for row in got) == sorted(rows)


def test_quintile_score_formula_for_two_rows(spark):
    row = spark.range(1).select(
        quintile_score(F.lit(1), F.lit(2)).alias("lo"), quintile_score(F.lit(2), F.lit(2)).alias("hi")
    ).first()
    assert (row.lo, row.hi) == (1, 5)


def test_single_row_scores_three(spark):
    df = spark.createDataFrame([(1, 4.0)], "userid long, m double")
    assert quintile_scores(df, "userid", {"s": ("m", True)}).first().s == 3


def test_rolling_distinct_equals_brute_force(spark):
    rng = random.Random(11)
    start = dt.date(2024, 1, 1)
    rows = []
    for _ in range(600):
        rows.append((rng.randint(1, 40), start + dt.timedelta(days=rng.choice([rng.randint(0, 20), rng.randint(0, 120)]))))
    rows.append((None, start))  # a row without a user is ignored
    df = spark.createDataFrame(rows, "u long, d date")
    got = {r.date: r.active for r in rolling_distinct(df, "u", "d", 30).collect()}
    days = sorted({d for u, d in rows if u is not None})
    cal = [days[0] + dt.timedelta(days=i) for i in range((days[-1] - days[0]).days + 1)]
    for d in cal:
        lo = d - dt.timedelta(days=29)
        expected = len({u for u, x in rows if u is not None and lo <= x <= d})
        assert got[d] == expected, d
    assert set(got) == set(cal)


def test_day_range_is_empty_when_reversed(spark):
    assert day_range(spark, "2024-03-05", "2024-03-01").count() == 0
    assert day_range(spark, "2024-03-01", "2024-03-05").count() == 5


def test_regrain_keeps_sums_and_starts_weeks_on_monday(spark):
    rows = [(dt.date(2024, 3, d), d * 1.5, d) for d in range(1, 32)]
    df = spark.createDataFrame(rows, "date date, x double, n long")
    weeks = regrain(df, "week").collect()
    assert all(r.period_start.weekday() == 0 for r in weeks)
    assert sum(r.n for r in weeks) == sum(r[2] for r in rows)
    assert sum(r.days for r in weeks) == 31
    months = regrain(df, "month").collect()
    assert [(r.period_start, r.days) for r in months] == [(dt.date(2024, 3, 1), 31)]


def test_with_values_attaches_one_row_to_every_row(spark):
    rows = spark.createDataFrame([(1, 2.0), (2, None), (3, 7.0)], "userid long, v double")
    totals = rows.agg(F.sum("v").alias("total"), F.count(F.lit(1)).alias("n"))
    got = with_values(rows, totals).orderBy("userid").collect()
    assert [(r.userid, r.total, r.n) for r in got] == [(1, 9.0, 3), (2, 9.0, 3), (3, 9.0, 3)]
    # An empty frame gives nulls and keeps every row.
    empty = rows.where(F.lit(False)).select(F.col("v").alias("w"))
    assert [r.w for r in with_values(rows, empty).collect()] == [None, None, None]


def test_with_values_rejects_more_than_one_row(spark):
    rows = spark.createDataFrame([(1,), (2,)], "userid long")
    with pytest.raises(Exception):
        with_values(rows, rows.select(F.col("userid").alias("other"))).collect()


def test_side_by_side_keeps_each_part_value_including_nulls(spark):
    rows = spark.createDataFrame([(1, 2.0), (2, 5.0)], "userid long, v double")
    a = rows.agg(F.sum("v").alias("total"), F.count(F.lit(1)).alias("n"))
    b = rows.where(F.lit(False)).agg(F.sum("v").alias("empty_total"), (F.count(F.lit(1)) > 0).alias("any_rows"))
    got = side_by_side(a, b).collect()
    assert [tuple(r) for r in got] == [(7.0, 2, None, False)]
    with pytest.raises(ValueError):
        side_by_side(a, a)


def test_first_and_last_versions_stand_for_the_whole_log(spark, odd):
    log = spark.read.parquet(f"{odd}/players.parquet").select("userid", "creationdate", "dateversion", "userstatus")
    early, late = ["creationdate", "dateversion"], ["dateversion", "creationdate"]
    few = first_and_last_by_key(log, "userid", early, late)
    assert few.count() < log.count()
    for pick, order in ((earliest_by_key, early), (latest_by_key, late)):
        whole, reduced = (sorted(map(str, pick(x, "userid", order).collect())) for x in (log, few))
        assert whole == reduced
