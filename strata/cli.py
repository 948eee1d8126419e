"""Command-line entry point for the layer jobs.

    python -m strata staged-run --source s3a://bucket/landing --root s3a://bucket/orders
    spark-submit strata/cli.py refine --root /data/orders

The session comes from ``SparkSession.builder.getOrCreate()``, so master,
memory and ``spark.checkpoint.dir`` are set the usual way (spark-submit
options or spark-defaults).  A failed quality check exits with status 2.
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import SparkSession

from strata.operators.quality import QualityCheckError
from strata.plans import incremental, jobs


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="strata", description=__doc__.splitlines()[0])
    sub = p.add_subparsers(dest="command", required=True)
    for name, needs_source in (
        ("ingest-csv", True),
        ("ingest-records", True),
        ("refine", False),
        ("check", False),
        ("publish", False),
        ("gated-run", True),
        ("staged-run", True),
        ("backfill", True),
    ):
        c = sub.add_parser(name)
        c.add_argument("--root", required=True, help="folder holding bronze/, silver/ and gold/")
        if needs_source:
            c.add_argument("--source", required=True, help="CSV landing folder or Parquet records")
        if name == "backfill":
            c.add_argument("--step", default="month", choices=("day", "month", "quarter", "year"))
    return p


def run(argv: list[str], spark: SparkSession | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"strata-{args.command}").getOrCreate()
    paths = jobs.LayerPaths.under(args.root)
    try:
        if args.command == "ingest-csv":
            print(jobs.ingest_csv(spark, args.source, paths.bronze))
        elif args.command == "ingest-records":
            print(jobs.ingest_records(spark.read.parquet(args.source), paths.bronze))
        elif args.command == "refine":
            print(jobs.refine(spark, paths.bronze, paths.silver))
        elif args.command == "check":
            for row in jobs.check_stored_silver(spark, paths.silver):
                print(row.asDict())
        elif args.command == "publish":
            print(jobs.publish(spark, paths.silver, paths.gold))
        elif args.command == "gated-run":
            print(jobs.gated_run(spark, args.source, paths).count())
        elif args.command == "staged-run":
            print(jobs.staged_run(spark, args.source, paths).count())
        elif args.command == "backfill":
            incremental.backfill(spark, spark.read.parquet(args.source), args.root, step=args.step)
    except QualityCheckError as err:
        logging.getLogger("strata").error("%s", err)
        return 2
    return 0


def main() -> None:
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    sys.exit(run(sys.argv[1:]))


if __name__ == "__main__":
    main()
