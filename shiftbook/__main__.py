"""Command line: run one job and write or show its result.

    python -m shiftbook list
    python -m shiftbook run engagement_book --tables /data/campaign --show 20
    python -m shiftbook run call_list --tables /data/campaign --out /data/reports/call_list
"""

from __future__ import annotations

import argparse
import sys

from shiftbook import jobs
from shiftbook.operators.sorting import preview, sort_by_person, sort_by_person_day, sort_by_shift_day
from shiftbook.session import build_session
from shiftbook.sources import snapshots


#: Functions of ``jobs`` that take more than the folder of tables.
OTHER_INPUTS = {"apply_late_export", "book_from_csv", "load_signup_csv"}
ORDERS = {"person": sort_by_person, "person-day": sort_by_person_day, "day": sort_by_shift_day}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shiftbook")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(set(jobs.__all__) - OTHER_INPUTS))
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    run.add_argument("--out", help="write the result as a new snapshot version under this folder")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--sort", choices=sorted(ORDERS), help="order of the rows written and printed")
    run.add_argument("--master", help="Spark master (default: from spark-submit)")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(set(jobs.__all__) - OTHER_INPUTS):
            doc = (getattr(jobs, name).__doc__ or "").strip().splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return 0
    spark = build_session(args.master)
    df = getattr(jobs, args.job)(spark, args.tables)
    if args.sort:
        df = ORDERS[args.sort](df)
    if args.out:
        print(snapshots.replace_table(df, args.out))
    if args.show:
        (df if args.sort else preview(df, args.show)).show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
