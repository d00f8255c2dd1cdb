"""Run one job from the command line.

    python -m forecourt questions.top_dealers_by_revenue /data/tables --show 20
    python -m forecourt pipeline.concession_daily_kpis /data/tables --out /data/marts/kpis

The job is named by its module and function under ``forecourt.plans``; it is
called with the session and the table folder, and its result is shown or
written as Parquet.
"""

from __future__ import annotations

import argparse
import importlib

from forecourt.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="forecourt", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="module.function under forecourt.plans, e.g. questions.top_dealers_by_revenue")
    parser.add_argument("tables", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="write the result as Parquet to this folder (replacing it)")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[*]")
    parser.add_argument("--shuffle-partitions", type=int, default=None)
    args = parser.parse_args(argv)

    module_name, function_name = args.job.rsplit(".", 1)
    job = getattr(importlib.import_module(f"forecourt.plans.{module_name}"), function_name)
    spark = build_session(master=args.master, shuffle_partitions=args.shuffle_partitions)
    result = job(spark, args.tables)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show or not args.out:
        result.show(args.show or 20, truncate=False)


if __name__ == "__main__":
    main()
