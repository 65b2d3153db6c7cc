"""Command line: run both delivery experiments on a table and write their report.

    python -m tabula.cli experiments --input /data/deliveries.parquet \\
        --features age,delivery_number,delivery_time,blood_pressure,heart_problem \\
        --target caesarean --key record_id --out /shared/experiments/run-1

The input is a Parquet table, or CSV files with a header when --format csv is
given. Column names are checked before anything is fitted. The report table
(experiment, metric, value) and both fitted models are written under --out,
and the report is printed.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from tabula.plans.experiments import run_delivery_experiments
from tabula.sources.files import read_delimited


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tabula")
    commands = parser.add_subparsers(dest="command", required=True)
    exp = commands.add_parser("experiments", help="run the logistic and perceptron experiments and write one report")
    exp.add_argument("--input", required=True, help="Parquet table or CSV folder")
    exp.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    exp.add_argument("--features", required=True, help="comma-separated feature columns, in order")
    exp.add_argument("--target", required=True, help="0/1 label column")
    exp.add_argument("--key", required=True, help="column whose hash assigns rows to train and test")
    exp.add_argument("--out", required=True, help="folder for the report and the models (must not exist)")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("tabula-experiments").getOrCreate()
    table = spark.read.parquet(args.input) if args.format == "parquet" else read_delimited(spark, args.input, header=True)
    features = [c.strip() for c in args.features.split(",") if c.strip()]
    report = run_delivery_experiments(spark, table, features, args.target, args.key, args.out)
    for row in report.orderBy("experiment", "metric").collect():
        print(f"{row['experiment']}\t{row['metric']}\t{row['value']}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
