"""Command-line entry points for the warehouse pipeline.

    python -m starmart extract  --data DIR --warehouse ROOT [--run-at TIME]
    python -m starmart clean    --warehouse ROOT
    python -m starmart load     --warehouse ROOT [--as-of DATE] [--tables NAME ...]
    python -m starmart gate     --warehouse ROOT
    python -m starmart run      --data DIR --warehouse ROOT [--run-at TIME] [--as-of DATE]

``run`` extracts, cleans, loads into candidate tables, runs the quality gate
and publishes only when every check passes; ``gate`` checks the published
warehouse. Both exit non-zero when a check fails.
"""

from __future__ import annotations

import argparse
import sys
from datetime import date, datetime

from starmart.operators.model import CALENDAR
from starmart.operators.quality import QualityGateFailed
from starmart.plans.pipeline import Warehouse
from starmart.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="starmart")
    parser.add_argument("stage", choices=["extract", "clean", "load", "gate", "run"])
    parser.add_argument("--data", help="folder of delivered feeds")
    parser.add_argument("--warehouse", required=True, help="warehouse root (a shared folder)")
    parser.add_argument("--run-at", type=datetime.fromisoformat, default=None,
                        help="logical run time (default: now)")
    parser.add_argument("--as-of", type=date.fromisoformat, default=None,
                        help="date of new customer versions (default: the run's)")
    parser.add_argument("--tables", nargs="+", help="load only these warehouse tables")
    parser.add_argument("--format", choices=["parquet", "csv"], default="parquet", help="format of the feeds")
    parser.add_argument("--calendar", type=date.fromisoformat, nargs=2, default=CALENDAR, metavar=("FIRST", "LAST"),
                        help="days of the date dimension")
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    parser.add_argument("--max-fact-rows", type=int, default=5_000_000)
    args = parser.parse_args(argv)
    if args.stage in ("extract", "run") and not args.data:
        parser.error("--data is required for extract and run")
    spark = build_session(args.master, shuffle_partitions=None)
    wh = Warehouse(spark, args.warehouse, tuple(args.calendar))
    run_at = args.run_at or datetime.now().replace(microsecond=0)
    if args.stage == "extract":
        wh.run_extract(args.data, run_at, args.format).show(truncate=False)
    elif args.stage == "clean":
        reports, _ = wh.run_clean()
        reports.show(truncate=False)
    elif args.stage == "load":
        sizes, _ = wh.run_load(args.as_of, run_at=run_at, tables=args.tables)
        sizes.show(truncate=False)
    else:
        try:
            if args.stage == "gate":
                report = wh.run_gate(args.max_fact_rows)
            else:
                report = wh.run_end_to_end(args.data, run_at, args.as_of, args.max_fact_rows, args.format)
            report.show(100, truncate=False)
        except QualityGateFailed as err:
            print(err, file=sys.stderr)
            return 2
    return 0


if __name__ == "__main__":
    sys.exit(main())
