"""Run one job and write its result as Parquet.

    python -m outfitry JOB DATA_DIR OUTPUT

Spark settings, including `spark.checkpoint.dir`, come from the
environment (`spark-defaults.conf` or `PYSPARK_SUBMIT_ARGS`). `--list`
prints the job names. For `load_wardrobe_csv` and `load_policies_csv`, DATA_DIR
is the CSV file or a folder of them.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from .plans.closet import load_policies_csv
from .plans.jobs import JOBS
from .plans.wardrobe import load_wardrobe_csv
from .session import release


def main(argv: list[str] | None = None) -> int:
    ap = argparse.ArgumentParser(prog="outfitry", description="Run an outfitry job and write its result.")
    ap.add_argument("job", nargs="?", help="job name (see --list)")
    ap.add_argument("data_dir", nargs="?", help="folder with one Parquet table per name")
    ap.add_argument("output", nargs="?", help="folder for the result (Parquet, replaced)")
    ap.add_argument("--list", action="store_true", help="print the job names and exit")
    args = ap.parse_args(argv)
    jobs = {**JOBS, "load_wardrobe_csv": load_wardrobe_csv, "load_policies_csv": load_policies_csv}
    if args.list:
        print("\n".join(sorted(jobs)))
        return 0
    if not (args.job and args.data_dir and args.output) or args.job not in jobs:
        ap.print_usage(sys.stderr)
        return 2
    spark = SparkSession.builder.appName(f"outfitry {args.job}").getOrCreate()
    jobs[args.job](spark, args.data_dir).write.mode("overwrite").parquet(args.output)
    release(spark)
    return 0


if __name__ == "__main__":
    sys.exit(main())
