"""Run one credkit job from the command line.

    python -m credkit JOB DATA_DIR [--show N] [--output PATH] [--master local[*]] [--checkpoint-dir PATH]
    python -m credkit --list
"""

from __future__ import annotations

import argparse
import sys

from credkit.jobs import catalog


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="credkit", description="Run a credkit job over a folder of tables.")
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet datasets")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0 for none)")
    parser.add_argument("--output", help="also write the result as Parquet to this path")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--checkpoint-dir", help="shared folder for checkpoints and job outputs")
    args = parser.parse_args(argv)
    jobs = catalog()
    if args.list or not args.job:
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name:34s} {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir")
    from credkit.session import build_session

    spark = build_session(args.master, checkpoint_dir=args.checkpoint_dir)
    result = jobs[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
