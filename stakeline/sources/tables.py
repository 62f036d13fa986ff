"""Reading the raw tables.

Each raw table lives as Parquet under a base folder, one table per
``<name>.parquet`` file or folder.  Column names are matched trimmed and
without case, and a missing required column fails with the list of columns
that were found, before any work is scheduled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

# Key and change cursor of each change log.  The cursor orders versions of a key.
CHANGE_LOGS = {
    "players": ("userid", "dateversion"),
    "betslips": ("betslipid", "dateversion"),
    "transfers": ("transactionid", "dateversion"),
    "casino_play": ("casinoid", "insertdate"),
    "bonus_grants": ("bonusid", "dateversion"),
    "first_deposits": ("idutente", "dataprimodeposito"),
}

CURSOR = "__cursor__"


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_if_present(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The Parquet table at ``path``, or an empty one of the same schema if the path does not exist.

    Any other failure is raised, so that a table that cannot be read is never taken for a new one.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def conform_columns(df: DataFrame) -> DataFrame:
    """Trim and lower-case column names; the first of duplicate names wins."""
    seen: set[str] = set()
    cols = []
    for c in df.columns:
        clean = c.strip().lower()
        if clean in seen:
            continue
        seen.add(clean)
        cols.append(F.col(f"`{c}`").alias(clean) if clean != c else F.col(f"`{c}`"))
    return df.select(*cols)


def require_columns(df: DataFrame, required: Iterable[str], table: str) -> None:
    """Fail with the columns found when any required column is missing."""
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(
            f"{table}: missing required column(s) {missing}; found {sorted(df.columns)}"
        )


def read_table(spark: SparkSession, base: str, name: str, required: Iterable[str] = ()) -> DataFrame:
    """Load one raw table with conformed names and check required columns."""
    df = conform_columns(spark.read.parquet(table_path(base, name)))
    require_columns(df, required, name)
    return df


class Tables:
    """Lazy access to the raw tables under one base folder: ``Tables(spark, base).betslips``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        found = self.get(name)
        if found is None:
            raise FileNotFoundError(f"no table {name} below {self.base}")
        return found

    def get(self, name: str) -> DataFrame | None:
        """The table, or None if the folder has none of that name."""
        return self.present(lambda: read_table(self.spark, self.base, name))

    @staticmethod
    def present(read: Callable[[], DataFrame]) -> DataFrame | None:
        try:
            return read()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None


def conform_table(df: DataFrame, schema: dict[str, str], required: Iterable[str] = (),
                  aliases: dict[str, list[str]] | None = None, table: str = "table",
                  money: Iterable[str] = ()) -> DataFrame:
    """Clean a raw table into ``schema`` (column name -> Spark type) in one projection.

    Names are trimmed and matched without case; each target column takes the
    first of its aliases that is present.  Values that do not parse become
    null (timestamps, ids) or 0 (``money`` columns).  Missing required
    columns fail with the columns found; other missing columns are dropped.
    """
    conformed = conform_columns(df)
    aliases = aliases or {}
    money = set(money)
    cols = []
    found = set(conformed.columns)
    for name, dtype in schema.items():
        source = next((c for c in [name, *aliases.get(name, [])] if c.lower() in found), None)
        if source is None:
            continue
        value = F.col(source.lower()).try_cast(dtype)
        if name in money:
            value = F.coalesce(value, F.lit(0).cast(dtype))
        cols.append(value.alias(name))
    out = conformed.select(*cols)
    require_columns(out, required, table)
    return out
