"""Run one job over a folder of tables and store its result as Parquet.

    python -m draftwise recommend /data/lol /data/out/recommendations
    python -m draftwise --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from draftwise.plans.registry import jobs


def main(argv: list[str] | None = None) -> int:
    registry = jobs()
    parser = argparse.ArgumentParser(prog="python -m draftwise", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("out", nargs="?", help="output folder for the result (Parquet, overwritten)")
    parser.add_argument("--root", help="folder where the job keeps its tables from run to run, if it has any")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        for name in sorted(registry):
            doc = (registry[name].__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    if not (args.job and args.data_dir and args.out):
        parser.error("job, data_dir and out are required")
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see --list")
    if args.root and "root" not in inspect.signature(registry[args.job]).parameters:
        parser.error(f"{args.job} keeps no tables; leave out --root")
    spark = SparkSession.builder.appName(f"draftwise-{args.job}").getOrCreate()
    options = {"root": args.root} if args.root else {}
    registry[args.job](spark, args.data_dir, **options).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
