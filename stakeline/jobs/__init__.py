"""Report jobs over a folder of raw tables.

Every job has the signature ``job(spark, base, **parameters)``: ``base`` is
the folder holding one ``<table>.parquet`` per raw table, and the result is a
lazy DataFrame (jobs that write return what they wrote, read back).  Some
jobs ship a reference SQL statement beside their code, ``<job>.sql``, which
states the same result over views named after the raw tables; it serves as
an independent check of the Spark plan.
"""

from __future__ import annotations

from importlib import resources

# Default report window, as-of time and extraction time of the scheduled reports.
DEFAULT_START = "2024-03-01"
DEFAULT_END = "2024-03-31"
DEFAULT_AS_OF = "2024-06-30 00:00:00"
DEFAULT_NOW = "2024-07-01 00:00:00"

DOMAINS = [
    "players",
    "sportsbook",
    "payments",
    "casino",
    "bonus",
    "commissions",
    "rfm",
    "marts",
    "reports",
    "activity",
    "insights",
    "landing",
    "lifetime",
    "compliance",
]


def reference_sql(name: str) -> str | None:
    """The reference SQL of job ``name``, if one ships with it."""
    for domain in DOMAINS:
        f = resources.files(f"stakeline.jobs.{domain}").joinpath(f"{name}.sql")
        if f.is_file():
            return f.read_text()
    return None


def all_reference_sql() -> dict[str, str]:
    """Every shipped reference SQL statement by job name."""
    out: dict[str, str] = {}
    for domain in DOMAINS:
        for f in resources.files(f"stakeline.jobs.{domain}").iterdir():
            if f.name.endswith(".sql"):
                out[f.name[: -len(".sql")]] = f.read_text()
    return out
