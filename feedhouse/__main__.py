"""Command line: ``python -m feedhouse COMMAND ...``.

Commands:

* ``nightly --tables DIR --warehouse DIR`` - run every feed's load once over a
  folder of landing-zone tables; exits with status 1 if any feed failed.
* ``landing --landing DIR --archive DIR --layouts DIR --mapping PATH --database DB
  --files DIR`` - load the waiting file of every feed of a landing folder into the
  catalog table of its name; exits with status 1 if any feed failed.
* ``load-fixed --file PATH --layout CSV --warehouse DIR --table NAME`` - full
  refresh of one table from one fixed-width file.
* ``restate --file PATH --mapping PATH --warehouse DIR --table NAME [--feed F]``
  - monthly restatement of one table from a delimited file, or a folder of its parts; the mapping is a
  table of ``feed, position, source_header, target_column, target_type``: a CSV file, a
  Parquet folder, or a catalog table by name.

The Spark session comes from ``spark-submit`` or the environment; set
``spark.checkpoint.dir`` to shared storage on a cluster.
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import DataFrame, SparkSession

from feedhouse.sources.files import scan_table


def _session() -> SparkSession:
    return SparkSession.builder.appName("feedhouse").getOrCreate()


def _mapping_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.option("header", True).csv(path) if path.endswith(".csv") else scan_table(spark, path)


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="feedhouse")
    sub = p.add_subparsers(dest="cmd", required=True)
    n = sub.add_parser("nightly")
    n.add_argument("--tables", required=True)
    n.add_argument("--warehouse", required=True)
    g = sub.add_parser("landing")
    for a in ("--landing", "--archive", "--layouts", "--mapping", "--database", "--files"):
        g.add_argument(a, required=True)
    f = sub.add_parser("load-fixed")
    for a in ("--file", "--layout", "--warehouse", "--table"):
        f.add_argument(a, required=True)
    f.add_argument("--encoding")
    r = sub.add_parser("restate")
    for a in ("--file", "--mapping", "--warehouse", "--table"):
        r.add_argument(a, required=True)
    r.add_argument("--feed")
    r.add_argument("--strict", action="store_true")
    r.add_argument("--reject-null-periods", action="store_true")
    args = p.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s: %(message)s")

    spark = _session()
    if args.cmd == "landing":
        from feedhouse.operators.delimited import Mapping
        from feedhouse.plans.landing_runs import LandingFolder, run_landing_folder
        from feedhouse.sinks.catalog import CatalogTables

        rows = _mapping_table(spark, args.mapping)
        mappings = {r[0]: Mapping.from_table(rows, r[0]) for r in rows.select("feed").distinct().collect()}
        folder = LandingFolder.of(spark, args.landing, args.archive, args.layouts, mappings)
        status = run_landing_folder(spark, folder, CatalogTables(spark, args.database, args.files))
        return 1 if "failed" in status.values() else 0

    from feedhouse.sinks.warehouse import Warehouse

    wh = Warehouse(spark, args.warehouse)
    if args.cmd == "nightly":
        from feedhouse.plans.context import FeedContext
        from feedhouse.plans.nightly import run_all_feeds

        run = run_all_feeds(FeedContext(spark, args.tables), wh)
        run.audit.show(truncate=80)
        return 1 if run.failed else 0
    if args.cmd == "load-fixed":
        from feedhouse.plans.file_loads import load_fixed_width

        load_fixed_width(spark, args.file, args.layout, wh, args.table, args.encoding)
        return 0
    from feedhouse.operators.delimited import Mapping
    from feedhouse.plans.file_loads import load_monthly_restatement

    mapping = Mapping.from_table(_mapping_table(spark, args.mapping), args.feed)
    load_monthly_restatement(
        spark, args.file, mapping, wh, args.table, strict=args.strict, reject_null_periods=args.reject_null_periods
    )
    return 0


if __name__ == "__main__":
    sys.exit(main())
