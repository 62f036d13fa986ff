"""Segments of past dates equal those computed at each date from the logs as they were then."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stakeline.jobs.rfm import segment_migration
from stakeline.plans.rfm import rfm_features, rfm_rescore
from stakeline.sources.tables import Tables


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_migration_equals_segments_of_each_date(spark, request, folder):
    base, dates = request.getfixturevalue(folder), ["2024-02-29", "2024-03-31", "2024-06-30"]
    t = Tables(spark, base)
    segments = {}
    for d in dates:
        end = F.date_add(F.lit(d).cast("date"), 1).cast("timestamp_ntz")
        logs = [t.players.where(F.col("__cursor__") <= end), t.betslips.where(F.col("__cursor__") <= end), t.logins.where(F.col("logindate") <= end)]
        segments[d] = {x.userid: (x.segment, x.ggr_30d) for x in rfm_rescore(rfm_features(*logs, f"{d} 00:00:00")).collect()}
    expected = {}
    for old, new in zip(dates, dates[1:]):
        for user, (segment, ggr) in segments[new].items():
            before = segments[old].get(user, ("New", 0.0))
            players, a, b = expected.get((old, new, before[0], segment), (0, 0.0, 0.0))
            expected[old, new, before[0], segment] = (players + 1, a + before[1], b + ggr)
    got = {(str(x.from_date), str(x.to_date), x.from_segment, x.to_segment): (x.players, x.ggr_before, x.ggr_after) for x in segment_migration(spark, base, dates).collect()}
    assert got.keys() == expected.keys()
    for key, (players, *amounts) in expected.items():
        assert got[key][0] == players and got[key][1:] == pytest.approx(amounts, abs=1e-6)
