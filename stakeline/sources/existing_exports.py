"""Taking over a folder of earlier exports as first content of the logs and snapshots.

A feed's exports are Parquet files or folders named ``<feed>_increment_*``, ``<feed>_latest*`` or ``<feed>_full``.
"""

from __future__ import annotations

import datetime as dt
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stakeline.sources.landing import append_increment, record_cursor
from stakeline.sources.snapshots import write_snapshot
from stakeline.sources.tables import CURSOR, Tables, conform_columns

EXPORTED = "existing-exports"


def list_exports(spark: SparkSession, folder: str) -> dict[str, dt.datetime]:
    """Names right below ``folder`` that hold Parquet files, with the time of their newest file; empty without the folder."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet")
    listed = Tables.present(lambda: reader.load(folder).select("path", "modificationTime"))
    root = urlparse(folder).path.strip("/") + "/"
    found: dict[str, dt.datetime] = {}
    for path, modified in listed.collect() if listed is not None else []:
        name = urlparse(path).path.strip("/").removeprefix(root).split("/")[0]
        found[name] = max(modified, found.get(name, modified))
    return found


def chosen_exports(exports: dict[str, dt.datetime], feed: str, log: bool) -> list[str]:
    """The exports that hold a feed's content, in the first layout that exists.

    For a log: all increments, else the latest export by name, the full one, or all that there are.  For a catalogue:
    the latest export that was written last, else the full one.
    """
    names = sorted(exports)
    increments = [x for x in names if x.startswith(f"{feed}_increment_")]
    latest = [x for x in names if x.startswith(f"{feed}_latest")]
    full = [x for x in names if x == f"{feed}_full.parquet"]
    if log:
        return increments or latest[-1:] or full or names
    return [max(latest, key=lambda x: (exports[x], x))] if latest else full


def read_exports(spark: SparkSession, folder: str, names: list[str], schema: StructType) -> DataFrame:
    """The rows of the named exports, columns aligned by name; without any, an empty table of ``schema``."""
    if not names:
        return spark.createDataFrame([], schema)
    return conform_columns(spark.read.option("mergeSchema", True).parquet(*[f"{folder.rstrip('/')}/{x}" for x in names]))


def load_exports(spark: SparkSession, folder: str, root: str, logs: dict[str, StructType], catalogues: dict[str, StructType]) -> DataFrame:
    """Fill the logs and snapshots below ``root`` from the exports in ``folder``; returns ``feed, files, rows``.

    The values of ``logs`` and ``catalogues`` are the usual columns of each feed, which a feed without exports gets with
    no rows.  Later pulls of a log go on after its greatest cursor.
    """
    exports = list_exports(spark, folder)
    loaded = []
    for feed, schema in (logs | catalogues).items():
        names = chosen_exports(exports, feed, feed in logs)
        rows = read_exports(spark, folder, names, schema)
        if feed in logs:
            landed = append_increment(rows, f"{root}/{feed}", EXPORTED) if names else rows
            found = landed.agg(F.count("*").alias("rows"), F.max(CURSOR).alias("cursor")).first()
            if found["cursor"] is not None:
                record_cursor(spark, f"{root}/{feed}", found["cursor"], EXPORTED, None, False)
            count = found["rows"]
        else:
            count = write_snapshot(rows, f"{root}/{feed}", EXPORTED, keep_on_empty=False).count()
        loaded.append((feed, len(names), count))
    return spark.createDataFrame(loaded, "feed string, files int, rows long")
