"""Command-line runner: ``python -m stakeline <job> --base <folder> [options]``.

Runs one job over a folder of raw tables and shows, or writes, its result.
Examples::

    python -m stakeline overview_kpis --base /data/landed --param start=2024-03-01 --param end=2024-03-31
    python -m stakeline betslips_daily --base /data/landed --out /data/marts/betslips_daily --format parquet
    python -m stakeline --list
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

from stakeline.jobs import DOMAINS


def available_jobs() -> dict:
    jobs = {}
    for domain in DOMAINS:
        module = importlib.import_module(f"stakeline.jobs.{domain}")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                jobs[name] = fn
    return jobs


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return text


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m stakeline", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, e.g. overview_kpis")
    parser.add_argument("--base", help="folder holding <table>.parquet for each raw table")
    parser.add_argument("--param", action="append", default=[], help="job parameter as name=value")
    parser.add_argument("--out", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--rows", type=int, default=50, help="rows to show when not writing")
    parser.add_argument("--list", action="store_true", help="list the available jobs")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs or not args.base:
        parser.error(f"unknown job {args.job!r} or missing --base")
    from stakeline.session import local_session
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession() or local_session()
    params = dict(p.split("=", 1) for p in args.param)
    result = jobs[args.job](spark, args.base, **{k: _value(v) for k, v in params.items()})
    if args.out:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer = writer.option("header", True)
        getattr(writer, args.format)(args.out)
    else:
        result.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
