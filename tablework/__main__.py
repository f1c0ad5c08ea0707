"""Run a job from the command line.

    python -m tablework list
    python -m tablework run JOB DATA_DIR OUTPUT [--format parquet|csv|orc] [--mode overwrite]

``DATA_DIR`` holds the input tables as ``<table>.parquet``; the job's result is written to
``OUTPUT``. Run it with ``python -m tablework`` where PySpark is installed and the package is on
``PYTHONPATH``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tablework.plans import cities, driving_profiles, gazetteer, mileage, mileage_incremental, mileage_restatement, mileage_versions
from tablework.plans import quality, ratings, registry, sheets, surveys, surveys_merge, tournament

_MODULES = [mileage, mileage_incremental, mileage_restatement, mileage_versions, driving_profiles, registry, cities, gazetteer,
            sheets, tournament, ratings, surveys, surveys_merge, quality]


def jobs() -> dict[str, object]:
    """Public functions of the plan modules whose first parameters are ``(spark, data_dir)``."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tablework")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("output")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "orc"])
    run.add_argument("--mode", default="errorifexists")
    args = parser.parse_args(argv)
    available = jobs()
    if args.command == "list":
        for name, fn in available.items():
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:32} {doc[0] if doc else ''}")
        return 0
    if args.job not in available:
        print(f"unknown job {args.job!r}; see 'python -m tablework list'", file=sys.stderr)
        return 2
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"tablework-{args.job}").getOrCreate()
    result = available[args.job](spark, args.data_dir)
    writer = result.write.mode(args.mode).format(args.format)
    if args.format == "csv":
        writer = writer.option("header", True)
    writer.save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
