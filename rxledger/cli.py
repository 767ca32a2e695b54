"""Command line: run one job over a folder of registry tables.

    python -m rxledger JOB TABLES_DIR [--out DIR] [--master local[*]]
    python -m rxledger --list

The job's result is written as Parquet to ``--out`` (default: the job's own
output folder under the session's output root) and its row count printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from rxledger.plans import (
    analytics,
    approximate,
    distributions,
    dosing,
    drug_table,
    evidence,
    gaps,
    graph,
    models,
    patterns,
    reports,
    search,
    study_jobs,
    timelines,
    versions,
)
from rxledger.session import build_session
from rxledger.sources.sinks import write_parquet
from rxledger.streaming import alerts, corrections, events, monthly, studies

_MODULES = (
    study_jobs, drug_table, evidence, gaps, reports, distributions, analytics, timelines, dosing, patterns, search, versions, approximate, graph, models,
    events, monthly, studies, alerts, corrections,
)


def jobs() -> dict[str, object]:
    """Every public job: a function of (session, tables folder) returning a DataFrame."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith(("_", "run_")):
                continue
            signature = inspect.signature(fn)
            if [*signature.parameters][:2] == ["spark", "root"] and signature.return_annotation == "DataFrame":
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="rxledger", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        for name, fn in registry.items():
            summary = (fn.__doc__ or "").strip().split("\n")[0]
            print(f"{name:40s} {summary}")
        return 0
    if args.job not in registry or not args.tables:
        parser.error("give a job from --list and a tables folder")
    spark = build_session(args.master)
    result = registry[args.job](spark, args.tables)
    if args.out:
        write_parquet(result, args.out)
        result = spark.read.parquet(args.out)
    print(f"{args.job}: {result.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
