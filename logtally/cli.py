"""Run one report from the command line.

    spark-submit logtally/cli.py ontology_monthly_usage /data/logs --output /reports/usage --format csv
    python -m logtally.cli --list

Reads the tables in ``data_dir`` (``<name>.parquet``), runs the report and
either writes it to ``--output`` (replacing it) or prints it.  CSV output is a
single file with a header row, for the small monthly reports.

The ``log_folder_...`` reports and ``usage_file_ranking`` read a folder of delivered
text logs or CSV reports instead of tables:

    python -m logtally log_folder_usage_report /landing/logs --catalog /data/logs
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from logtally.plans.registry import REPORTS
from logtally.sources.reports import CSV_OPTIONS


def parse_args(argv):
    parser = argparse.ArgumentParser(prog="logtally", description="Run an access-log report on Spark.")
    parser.add_argument("report", nargs="?", choices=sorted(REPORTS), metavar="report")
    parser.add_argument("data_dir", nargs="?", help="folder holding the <table>.parquet files, or the delivered files")
    parser.add_argument("--catalog", help="folder holding ontologies.parquet, for reports on text logs")
    parser.add_argument("--output", help="write the result here, replacing it")
    parser.add_argument("--format", choices=("parquet", "csv", "json"), default="parquet")
    parser.add_argument("--list", action="store_true", help="list the reports and exit")
    args = parser.parse_args(argv)
    if not args.list and (args.report is None or args.data_dir is None):
        parser.error("report and data_dir are required")
    if args.report == "log_folder_usage_report" and args.catalog is None:
        parser.error("log_folder_usage_report needs --catalog")
    return args


def main(argv=None, spark: SparkSession | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    if args.list:
        for name in sorted(REPORTS):
            print("%-36s %s" % (name, (REPORTS[name].__doc__ or "").strip().splitlines()[0]))
        return 0
    spark = spark or SparkSession.builder.appName("logtally %s" % args.report).getOrCreate()
    more = {"catalog_dir": args.catalog} if args.catalog else {}
    result = REPORTS[args.report](spark, args.data_dir, **more)
    if args.output:
        writer = result.repartition(1).write if args.format == "csv" else result.write
        options = CSV_OPTIONS if args.format == "csv" else {}
        writer.mode("overwrite").format(args.format).options(**options).save(args.output)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
