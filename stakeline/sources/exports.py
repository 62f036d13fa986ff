"""Sinks: mart tables, JSON metric series and formatted CSV reports.

Writers run one Spark write per output and return what was written, read
back, so a caller (or a test) sees exactly the stored result.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

SERIES_SCHEMA = "metric string, points array<struct<date:date,value:double>>"


def write_marts(spark: SparkSession, marts: Mapping[str, DataFrame], target: str) -> DataFrame:
    """Overwrite each mart under ``target/<name>``; returns ``mart, rows`` read back from storage."""
    counts = []
    for name, df in marts.items():
        path = f"{target.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(path)
        counts.append(
            spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("mart"), "rows")
        )
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def series_documents(mart: DataFrame, metrics: Sequence[str] | None = None, date_col: str = "date") -> DataFrame:
    """One row per metric: ``metric, points`` with points as date-ordered ``{date, value}``, nulls kept.

    Each document holds one point per mart day, so its size is bounded by the
    calendar, not by the raw data.
    """
    if metrics is None:
        metrics = [
            f.name for f in mart.schema.fields if f.name != date_col and isinstance(f.dataType, NumericType)
        ]
    long = mart.select(
        F.col(date_col).alias("date"),
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
        ).alias("p"),
    )
    return long.groupBy(F.col("p.metric").alias("metric")).agg(
        F.sort_array(F.collect_list(F.struct(F.col("date"), F.col("p.value").alias("value")))).alias("points")
    )


def export_series_json(mart: DataFrame, path: str, metrics: Sequence[str] | None = None) -> DataFrame:
    """Write one JSON document per metric with null values written out; returns them read back."""
    spark = mart.sparkSession
    series_documents(mart, metrics).write.mode("overwrite").option("ignoreNullFields", False).json(path)
    return spark.read.schema(SERIES_SCHEMA).json(path)


def compact_amount(c: str | Column) -> Column:
    """Compact money text: 1.2K, 3.4M (one decimal), with the sign in front; small values as they are."""
    x = F.col(c) if isinstance(c, str) else c
    a = F.abs(x)
    sign = F.when(x < 0, F.lit("-")).otherwise(F.lit(""))
    body = (
        F.when(a >= 1_000_000, F.format_string("%.1fM", a / 1_000_000))
        .when(a >= 1_000, F.format_string("%.1fK", a / 1_000))
        .otherwise(F.regexp_replace(F.format_string("%.2f", a), r"\.?0+$", ""))
    )
    return F.when(x.isNull(), F.lit("")).otherwise(F.concat(sign, body))


def signed_percent(c: str | Column, decimals: int = 1) -> Column:
    """Percent text with an explicit sign for non-negative values: +4.2%, -1.0%."""
    x = F.col(c) if isinstance(c, str) else c
    body = F.format_string(f"%.{decimals}f%%", x)
    return F.when(x.isNull(), F.lit("")).otherwise(F.concat(F.when(x >= 0, F.lit("+")).otherwise(F.lit("")), body))


def format_report(df: DataFrame, amounts: Sequence[str] = (), percents: Sequence[str] = ()) -> DataFrame:
    """Render amount columns compactly and percent columns with a sign; other columns as text."""
    cols = []
    for c in df.columns:
        if c in amounts:
            cols.append(compact_amount(c).alias(c))
        elif c in percents:
            cols.append(signed_percent(c).alias(c))
        else:
            cols.append(F.col(c).cast("string").alias(c))
    return df.select(*cols)


def export_report_csv(reports: Mapping[str, tuple[DataFrame, Sequence[str], Sequence[str]]], path: str) -> DataFrame:
    """Write each report as one CSV with a header; returns ``report, line`` of what was written.

    ``reports`` maps a name to ``(frame, amount_columns, percent_columns)``.
    Reports are small (one row per metric or category), so each is written as
    a single file in its row order.
    """
    spark = None
    out = None
    for name, (df, amounts, percents) in reports.items():
        spark = df.sparkSession
        target = f"{path.rstrip('/')}/{name}"
        format_report(df, amounts, percents).coalesce(1).write.mode("overwrite").option("header", True).csv(target)
        lines = spark.read.text(target).select(F.lit(name).alias("report"), F.col("value").alias("line"))
        out = lines if out is None else out.unionByName(lines)
    if out is None:
        raise ValueError("no reports given")
    return out
