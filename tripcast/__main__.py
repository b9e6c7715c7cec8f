"""Command line for the scheduled jobs: ``python -m tripcast <command> ...`` (or through spark-submit).

Commands:
  silver   clean raw trips into standard silver (optionally copy it to a JDBC table)
  strict   clean raw trips strictly into one silver file (or many with --parallel)
  train    fit the scheduled model on a standard silver folder and save it
  refresh  rebuild standard silver (and its JDBC copy), then retrain the scheduled model; retried once
  report   write the hourly or payment report of raw trips as JSON records
  score    validate, score and log a Parquet folder of raw prediction requests
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from tripcast.operators import cleaning, reports
from tripcast.plans import refresh, scoring, silver, strict, training
from tripcast.sources import files
from tripcast.sources.requests import read_requests
from tripcast.workspace import new_work_dir


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="tripcast", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = p.add_subparsers(dest="command", required=True)

    s = sub.add_parser("silver")
    s.add_argument("--source", required=True)
    s.add_argument("--target", required=True)
    s.add_argument("--jdbc-url")
    s.add_argument("--jdbc-table", default=silver.SILVER_TABLE)

    s = sub.add_parser("strict")
    s.add_argument("--source", required=True)
    s.add_argument("--target", required=True)
    s.add_argument("--relative-error", type=float, default=0.01)
    s.add_argument("--parallel", action="store_true", help="write many files instead of one")

    s = sub.add_parser("train")
    s.add_argument("--silver", required=True)
    s.add_argument("--model", required=True)

    s = sub.add_parser("refresh")
    s.add_argument("--jdbc-url")
    s.add_argument("--jdbc-table", default=silver.SILVER_TABLE)
    s.add_argument("--source", required=True)
    s.add_argument("--silver", required=True)
    s.add_argument("--model", required=True)
    s.add_argument("--retries", type=int, default=1)
    s.add_argument("--retry-delay", type=float, default=300.0)

    s = sub.add_parser("report")
    s.add_argument("kind", choices=["hourly", "payment"])
    s.add_argument("--source", required=True, help="raw trips")
    s.add_argument("--out", required=True, help="folder for the JSON records")

    s = sub.add_parser("score")
    for name in ["--requests", "--model", "--log", "--rejects", "--responses"]:
        s.add_argument(name, required=True)
    s.add_argument("--version", default="v1")
    return p


def main(argv=None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"tripcast-{args.command}").getOrCreate()
    if args.command == "silver":
        db = silver.DatabaseTarget(args.jdbc_url, args.jdbc_table) if args.jdbc_url else None
        out = silver.build_standard_silver(spark, args.source, args.target, database=db)
        print(json.dumps({"silver_rows": out.count()}))
    elif args.command == "strict":
        result = strict.build_strict_silver(
            spark, args.source, args.target, relative_error=args.relative_error, files_out=None if args.parallel else 1
        )
        print(json.dumps({"rows_before": result.stage.rows_before, "rows_after": result.stage.rows_after,
                          "rows_final": result.silver.count()}))
    elif args.command == "train":
        fitted = training.train_scheduled(
            spark, files.read_silver(spark, args.silver), args.model, new_work_dir(spark, "train")
        )
        print(json.dumps({"training_rows": fitted.n_training, "unusable_rows": fitted.n_unusable}))
    elif args.command == "refresh":
        db = silver.DatabaseTarget(args.jdbc_url, args.jdbc_table) if args.jdbc_url else None
        r = refresh.refresh(
            spark, args.source, args.silver, args.model, database=db, retries=args.retries, retry_delay=args.retry_delay
        )
        print(json.dumps({"silver_rows": r.silver_rows, "training_rows": r.training_rows, "model_saved": r.model_saved}))
    elif args.command == "report":
        trips = cleaning.standard_silver(files.read_trips(spark, args.source))
        report = reports.avg_duration_by_hour(trips) if args.kind == "hourly" else reports.payment_analysis(trips)
        files.write_json(report, args.out)
    elif args.command == "score":
        out = scoring.score_batch(
            spark, read_requests(spark, args.requests), args.model, args.log, args.rejects, args.responses,
            version=args.version,
        )
        print(json.dumps({"scored": out.count()}))


if __name__ == "__main__":
    main()
