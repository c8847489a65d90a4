"""Command-line runs of the landing and refresh jobs.

    python -m civiclake land --exports NAME=PATH ... --bronze DIR
    python -m civiclake refresh --bronze DIR --silver DIR [--csv] [--format csv]
    python -m civiclake sales-housing --bronze DIR --silver DIR [--csv] [--format csv]
    python -m civiclake drop-off-points --bronze DIR --silver DIR [--csv] [--format csv]

The same module runs under ``spark-submit civiclake/__main__.py ...``, which
takes the cluster settings from spark-submit.

The last three read bronze tables either as landed Parquet
tables (``DIR/<name>.parquet``) or, with ``--csv``, as the CSV folders that
``land`` writes.  Each run prints the rows written per table.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from civiclake.plans.refresh import (
    csv_reader,
    landed_reader,
    refresh_drop_off_points,
    refresh_sales_housing,
    refresh_silver,
)
from civiclake.sources.bronze import land_exports

REFRESHES = {
    "refresh": refresh_silver,
    "sales-housing": refresh_sales_housing,
    "drop-off-points": refresh_drop_off_points,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="civiclake")
    sub = parser.add_subparsers(dest="command", required=True)
    land = sub.add_parser("land", help="land raw exports as bronze CSV tables")
    land.add_argument("--exports", nargs="+", required=True, metavar="NAME=PATH")
    land.add_argument("--bronze", required=True)
    for name in REFRESHES:
        p = sub.add_parser(name)
        p.add_argument("--bronze", required=True)
        p.add_argument("--silver", required=True)
        p.add_argument("--csv", action="store_true", help="bronze tables are CSV folders")
        p.add_argument("--format", default="parquet", choices=("parquet", "csv"))
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"civiclake-{args.command}").getOrCreate()
    if args.command == "land":
        exports = dict(item.split("=", 1) for item in args.exports)
        report = land_exports(spark, exports, args.bronze)
    else:
        read = csv_reader(spark, args.bronze) if args.csv else landed_reader(spark, args.bronze)
        report = REFRESHES[args.command](spark, read, args.silver, args.format)
    report.show(truncate=False)


if __name__ == "__main__":
    main()
