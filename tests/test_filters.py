"""Range and dimension filters, table conforming and layout reading on rows built here."""

from __future__ import annotations

import datetime as dt

from stakeline.plans.filters import DIMENSION_LABELS, filter_date_range, filter_dimensions, filter_month_range
from stakeline.plans.sportsbook import dimension_breakdown
from stakeline.sources.tables import conform_table

D = dt.date


def _dates(spark):
    return spark.createDataFrame(
        [(1, D(2024, 2, 28)), (2, D(2024, 3, 1)), (3, D(2024, 3, 31)), (4, D(2024, 4, 1)), (5, None)],
        "id long, d date",
    )


def _ids(df):
    return sorted(r.id for r in df.collect())


def test_strict_and_lenient_date_ranges(spark):
    df = _dates(spark)
    assert _ids(filter_date_range(df, "d", "2024-03-01", "2024-03-31")) == [2, 3]
    assert _ids(filter_date_range(df, "d", None, "2024-03-01")) == [1, 2]
    assert _ids(filter_date_range(df, "d", "2024-03-31", "2024-03-01", lenient=True)) == [2, 3, 5]
    assert _ids(filter_date_range(df, "d", None, "2024-03-01", lenient=True)) == [1, 2, 3, 4, 5]


def test_month_range_keeps_whole_touched_months(spark):
    assert _ids(filter_month_range(_dates(spark), "d", "2024-03-15", "2024-02-20")) == [1, 2, 3, 5]


def test_dimension_filters_map_codes_and_pass_rows_without_a_value(spark):
    rows = spark.createDataFrame(
        [(1, "North Star", "Nigeria", "Organic"), (2, "south-star", "Ghana", "Paid"), (3, None, "nigeria ", None),
         (4, "North Star", "Kenya", "Organic")],
        "id long, brand string, country string, traffic_source string",
    )
    assert _ids(filter_dimensions(rows, {"brand": "ns", "country": "NG"}, {**DIMENSION_LABELS, "brand": {"ns": "North Star"}})) == [1, 3]
    assert _ids(filter_dimensions(rows, {"brand": "all", "traffic_source": "organic", "segment": "vip"})) == [1, 3, 4]


def test_conform_table_aliases_casts_and_required(spark):
    raw = spark.createDataFrame(
        [(" 7 ", "2024-03-01 10:00:00", "12.5"), ("x", "not a time", "oops")],
        "` UserID ` string, PlacementDate string, Amount string",
    )
    out = conform_table(raw, {"userid": "bigint", "placementdate": "timestamp_ntz", "stake": "decimal(19,4)"},
                        required=["userid"], aliases={"stake": ["amount"]}, money=["stake"])
    rows = [tuple(r) for r in out.collect()]
    assert rows[0][0] == 7 and rows[0][1] == dt.datetime(2024, 3, 1, 10) and float(rows[0][2]) == 12.5
    assert rows[1][0] is None and rows[1][1] is None and float(rows[1][2]) == 0.0


def test_dimension_breakdown_shares_margin_and_top_k(spark):
    rows = spark.createDataFrame(
        [("Live", 10.0, 4.0, "Paid - Closed"), ("Live", 5.0, 0.0, "In Progress"), ("Normal", 2.0, 3.0, "Paid - Closed"),
         (None, 1.0, 0.0, "Paid - Closed")],
        "sport string, stake double, winnings double, betslipstatus string",
    )
    out = [tuple(r) for r in dimension_breakdown(rows, "sport", k=1).collect()]
    assert out == [("Live", 2, 100.0 * 2 / 3, 15.0, 6.0, 60.0)]
