"""Report filters: date ranges, month ranges and dimension filters.

The strict range filter serves the server-side reports; the lenient forms
serve interactive views, where bounds may arrive reversed and undated rows
must not silently disappear.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Filter codes accepted for each dimension, mapped to the label stored in rows.
TERRITORY_LABELS = {
    "west_africa": "West Africa",
    "east_africa": "East Africa",
    "southern_africa": "Southern Africa",
}
COUNTRY_LABELS = {
    "NG": "Nigeria",
    "GH": "Ghana",
    "ZM": "Zambia",
    "UG": "Uganda",
    "KE": "Kenya",
    "ZA": "South Africa",
}
TRAFFIC_LABELS = {
    "organic": "Organic",
    "paid": "Paid",
    "affiliate": "Affiliate",
    "direct": "Direct",
    "social": "Social",
}
DIMENSION_LABELS = {
    "brand": {},
    "territory": TERRITORY_LABELS,
    "country": COUNTRY_LABELS,
    "traffic_source": TRAFFIC_LABELS,
    "segment": {},
    "status": {},
}


def _date(c: str) -> Column:
    return F.to_date(F.col(c))


def filter_date_range(df: DataFrame, col: str, start: str | None, end: str | None,
                      lenient: bool = False) -> DataFrame:
    """Rows whose calendar date of ``col`` lies in [start, end].

    Strict form: either bound may be absent; undated rows are dropped.  Lenient
    form: without both bounds nothing is filtered, reversed bounds are swapped
    and undated rows are kept.
    """
    d = _date(col)
    if not lenient:
        out = df
        if start is not None:
            out = out.where(d >= F.to_date(F.lit(start)))
        if end is not None:
            out = out.where(d <= F.to_date(F.lit(end)))
        return out
    if start is None or end is None:
        return df
    lo, hi = sorted([start, end])
    return df.where(d.isNull() | d.between(F.to_date(F.lit(lo)), F.to_date(F.lit(hi))))


def filter_month_range(df: DataFrame, col: str, start: str | None, end: str | None) -> DataFrame:
    """Rows in any calendar month the range touches, bounds in either order; undated rows kept."""
    if start is None or end is None:
        return df
    lo, hi = sorted([start, end])
    month = F.trunc(_date(col), "month")
    return df.where(
        month.isNull() | month.between(F.trunc(F.to_date(F.lit(lo)), "month"), F.trunc(F.to_date(F.lit(hi)), "month"))
    )


def _normalized(c: Column) -> Column:
    return F.regexp_replace(F.lower(F.trim(c)), "[^a-z0-9]+", "")


def _normalized_value(v: str) -> str:
    return "".join(ch for ch in v.strip().lower() if ch.isascii() and ch.isalnum())


def filter_dimensions(df: DataFrame, filters: Mapping[str, str | None],
                      labels: Mapping[str, Mapping[str, str]] = DIMENSION_LABELS) -> DataFrame:
    """AND of dimension filters (brand, territory, country, traffic_source, segment, status).

    ``labels`` maps filter codes to labels per dimension; pass your own brands there.  A filter value ``all`` (or empty) passes everything.  A filter code maps to
    its label first; values then compare as lower-case letters and digits only.
    A row with no value in a filtered column passes, and a filter on a column
    the table lacks is ignored.
    """
    out = df
    for dim, value in filters.items():
        if value is None or value == "" or value == "all" or dim not in df.columns:
            continue
        wanted = _normalized_value(labels.get(dim, {}).get(value, value))
        c = F.col(dim)
        out = out.where(c.isNull() | (F.trim(c) == "") | (_normalized(c) == F.lit(wanted)))
    return out
