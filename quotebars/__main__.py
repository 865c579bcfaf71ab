"""Run one job over a folder of tables and write its result as Parquet.

    python -m quotebars public_spread_bars /data/feeds /data/out/spread_bars
    python -m quotebars --list

The job names are the ``run_*`` functions of :mod:`quotebars.plans`; jobs that
keep their own stores or exports write them under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quotebars.config import TimeRange
from quotebars.plans import feeds, public, quality, reports, store, terminal

MODULES = [public, terminal, store, feeds, quality, reports]


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job of :mod:`quotebars.plans` by name."""
    found: dict[str, Callable[[SparkSession, str], DataFrame]] = {}
    for module in MODULES:
        for name in dir(module):
            if name.startswith("run_"):
                found.setdefault(name[4:], getattr(module, name))
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m quotebars", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, e.g. public_spread_bars")
    parser.add_argument("root", nargs="?", help="folder holding the tables as <name>.parquet")
    parser.add_argument("output", nargs="?", help="where to write the result (Parquet)")
    parser.add_argument("--mode", default="errorifexists", choices=["errorifexists", "overwrite", "append", "ignore"])
    parser.add_argument("--start", help="range start (UTC), e.g. 2024-01-01 00:00:00, for jobs over a range")
    parser.add_argument("--end", help="range end (UTC, inclusive), for jobs over a range")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)

    registry = jobs()
    if args.list:
        for name, fn in sorted(registry.items()):
            summary = (fn.__doc__ or "").strip().splitlines()[0] if fn.__doc__ else ""
            print(f"{name:32s} {summary}")
        return 0
    if not (args.job and args.root and args.output):
        parser.error("job, root and output are required")
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see --list")

    run = registry[args.job]
    kwargs = {}
    if args.start or args.end:
        if "rng" not in inspect.signature(run).parameters or not (args.start and args.end):
            parser.error("--start and --end go together, for jobs over a range")
        kwargs["rng"] = TimeRange.of(args.start, args.end)

    spark = SparkSession.builder.appName(f"quotebars-{args.job}").getOrCreate()
    try:
        run(spark, args.root, **kwargs).write.mode(args.mode).parquet(args.output)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
