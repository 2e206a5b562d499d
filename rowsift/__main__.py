"""Run one job from the command line.

    python -m rowsift JOB DATA_DIR [--set NAME=VALUE]... [--out PATH] [--format parquet|csv|json] [--show N]

With ``--out`` the result is written to that new folder (an existing one is
refused, never replaced); otherwise the first rows are printed. Session
settings come from spark-submit or spark-defaults.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from rowsift.jobs import all_jobs
from rowsift.session import configure


def main(argv: list[str] | None = None) -> int:
    jobs = all_jobs()
    parser = argparse.ArgumentParser(prog="rowsift", description="Run a rowsift job.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("data_dir", help="folder holding the line tables")
    parser.add_argument("--out", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE",
                        help="a text parameter of the job, such as out_dir or interval")
    args = parser.parse_args(argv)

    spark = configure(SparkSession.builder.appName(f"rowsift {args.job}").getOrCreate())
    result = jobs[args.job](spark, args.data_dir, **dict(option.split("=", 1) for option in args.set))
    if args.out:
        writer = result.write.mode("errorifexists").format(args.format)
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.save(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
