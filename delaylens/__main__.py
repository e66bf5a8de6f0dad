"""Run one job from the command line and show or save its result.

    python -m delaylens list
    python -m delaylens delay_hotspots /data/landed --show 20
    python -m delaylens refresh_tables /data/landed
    python -m delaylens delay_by_month /data/landed --out /data/reports/delay_by_month

The job runs on the session the environment provides (``spark-submit``
settings, or local mode when run directly).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from delaylens.plans import jobs
from delaylens.session import build_session


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if fn.__module__ == jobs.__name__ and not name.startswith("_"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="delaylens", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--out", help="write the result as Parquet to this folder instead")
    args = parser.parse_args(argv)
    if args.job == "list":
        for name in job_names():
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()
            print(f"{name:32} {doc[0] if doc else ''}")
        return 0
    if args.job not in job_names() or not args.tables_dir:
        parser.error("give a job from 'list' and the tables folder")
    spark = build_session(app_name=f"delaylens-{args.job}")
    result = getattr(jobs, args.job)(spark, args.tables_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
