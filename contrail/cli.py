"""Command line: list the jobs and run one over a tables folder.

    python -m contrail list
    python -m contrail run top_delayed_airports /data/ontime --show 25
    python -m contrail run carrier_summary /data/ontime --out /data/reports/carriers
"""

from __future__ import annotations

import argparse
import importlib
import inspect

PLAN_MODULES = ["analytics", "cancellations", "line_jobs", "history", "requests", "network", "models",
                "streams"]


def jobs() -> dict:
    """Every public job ``name(spark, tables_dir, ...)`` in the plan modules."""
    found = {}
    for short in PLAN_MODULES:
        mod = importlib.import_module(f"contrail.plans.{short}")
        for name, fn in vars(mod).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != mod.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="contrail", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("tables_dir")
    run.add_argument("--out", help="write the result as Parquet here")
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    run.add_argument("--master", help="Spark master, e.g. local[*]; default from the environment")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.command == "list":
        for name in sorted(registry):
            doc = (inspect.getdoc(registry[name]) or "").split("\n")[0]
            print(f"{name:40s} {doc}")
        return
    from contrail.session import build_session

    spark = build_session(args.master)
    result = registry[args.job](spark, args.tables_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
