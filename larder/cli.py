"""Command line: run one job over a folder of input tables and save or show its result.

    python -m larder <job> <tables_dir> [--output PATH] [--format parquet|csv|json]
    spark-submit --py-files larder.zip larder/cli.py <job> <tables_dir> [--output PATH]
    python -m larder --list
"""

from __future__ import annotations

import argparse
import sys

from larder.plans import api_ingest, approximations, customers, gold_sales, models, networks, rental_reports, rental_stock, rentals, sales


def jobs() -> dict:
    """Every job that runs from a folder of input tables, by name."""
    found = {}
    for module in (sales, customers, gold_sales, api_ingest, rentals, rental_reports, rental_stock, networks, approximations, models):
        for attr in dir(module):
            if attr.startswith("run_"):
                found[attr[4:]] = getattr(module, attr)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="larder", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("--output", help="where to write the result (default: print 20 rows)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return 0
    if args.job not in registry or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables_dir")
    from larder.session import build_session
    spark = build_session(f"larder-{args.job}")
    result = registry[args.job](spark, args.tables_dir)
    if args.output:
        writer = result.write.mode("overwrite")
        if args.format == "csv":
            writer = writer.option("header", True)
        writer.format(args.format).save(args.output)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
