"""Run a job from the command line, for schedulers and ad-hoc checks.

    python -m atmoslake list
    python -m atmoslake run refresh_averages --data /data/tables
    python -m atmoslake run status_code_counts --data /data/tables --out /data/reports/status
    python -m atmoslake run most_polluted_cities --data /data/tables --show 10

``--out`` writes the result as Parquet (replacing that folder); otherwise the
first ``--show`` rows are printed.  The master and any other setting come
from ``spark-submit`` or ``--conf key=value``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from atmoslake import jobs
from atmoslake.session import build_session


def available_jobs() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if fn.__module__ == jobs.__name__ and not name.startswith("_")}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="atmoslake")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the available jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder of stored Parquet tables")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    run.add_argument("--conf", action="append", default=[], help="extra Spark setting key=value")
    args = parser.parse_args(argv)

    registry = available_jobs()
    if args.command == "list":
        for name, fn in sorted(registry.items()):
            summary = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:32s} {summary[0] if summary else ''}")
        return 0
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    conf = dict(item.split("=", 1) for item in args.conf)
    spark = build_session(f"atmoslake-{args.job}", conf=conf)
    result = registry[args.job](spark, args.data)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
