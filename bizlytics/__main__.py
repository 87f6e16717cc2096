"""Command line: list the jobs, or run one over a data folder.

    python -m bizlytics list
    python -m bizlytics run loyalty_customer_spend /data/raw --show 20
    python -m bizlytics run delivery_report /data/raw --out /data/reports/delivery_report

Without ``--master`` the session takes its master from spark-submit or the environment.
Jobs that keep tables or stream checkpoints put them under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys

from bizlytics.catalog import JOBS
from bizlytics.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="bizlytics")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="print the job names")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("data_dir", help="folder holding <table>.parquet inputs")
    run.add_argument("--out", help="write the result as Parquet here (replacing it)")
    run.add_argument("--show", type=int, default=0, help="print this many result rows")
    run.add_argument("--master", help="Spark master, for example local[8]")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(JOBS):
            print(name)
        return 0

    spark = build_session("bizlytics-" + args.job, master=args.master)
    result = JOBS[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        print(result.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
