"""Command line: run a named job over a data folder and write its result.

    python -m eventide list
    python -m eventide run hourly_tips_job /data/feeds /out/hourly_best [--format parquet]

The session comes from ``spark-submit`` settings (or local defaults);
``spark.checkpoint.dir`` must be set for the iterative graph jobs.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from .plans import fares, graphs, payments, quality, rides, streams, taxi, text

_MODULES = [fares, rides, taxi, payments, text, quality, graphs, streams]


def jobs() -> dict:
    """Every named job taking ``(spark, data_dir)``, by function name."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            required = [p.name for p in inspect.signature(fn).parameters.values()
                        if p.default is inspect.Parameter.empty]
            if fn.__module__ == module.__name__ and required == ["spark", "data_dir"] and not name.startswith("_"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="eventide")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job and write its result")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("out")
    run.add_argument("--format", default="parquet", choices=["parquet", "json", "csv", "noop"])
    args = parser.parse_args(argv)
    registry = jobs()
    if args.command == "list":
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name:28s} {doc[0] if doc else ''}")
        return 0
    if args.job not in registry:
        print(f"unknown job {args.job!r}; see 'eventide list'", file=sys.stderr)
        return 2
    from .session import build_session
    spark = build_session()
    result = registry[args.job](spark, args.data_dir)
    writer = result.write.mode("errorifexists").format(args.format)
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.save(args.out)
    return 0
