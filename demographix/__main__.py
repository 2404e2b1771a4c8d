"""Run one job from the command line.

    python -m demographix usage_profile /data/tables --output /data/out/profile
    spark-submit --py-files demographix.zip demographix/__main__.py predict_age_groups /data/tables

Without ``--output`` the first rows are shown. An output folder must not
exist yet; it is never replaced.
"""

from __future__ import annotations

import argparse
import sys

from demographix import jobs
from demographix.session import build_session


def job_names() -> list[str]:
    return sorted(n for n, f in vars(jobs).items()
                  if callable(f) and not n.startswith("_") and getattr(f, "__module__", "") == jobs.__name__)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="demographix", description="Run one demographix job.")
    parser.add_argument("job", choices=job_names())
    parser.add_argument("tables", help="folder holding <table>.parquet for the seven input tables")
    parser.add_argument("--output", help="new folder to write the result to")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: from spark-submit")
    args = parser.parse_args(argv)

    spark = build_session(master=args.master)
    result = getattr(jobs, args.job)(spark, args.tables)
    if args.output:
        writer = result.write.mode("errorifexists").format(args.format)
        if args.format == "csv":
            writer = writer.option("header", "true")
        writer.save(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
