"""Command line: run the enrichment flows or print a report.

    python -m vinrich convert  LANDING CLEANED [--max-files N]
    python -m vinrich lookup   CLEANED MAPPING [--catalog TABLE] [--concurrency N] [--attempts N] [--limit N]
    python -m vinrich export   CLEANED MAPPING EXPORT [--files N]
    python -m vinrich report   NAME FOLDER [--out PATH]

``report`` runs one of the ready-made queries over a folder of stored tables and prints it, or
writes it as Parquet with ``--out``. The session comes from ``spark-submit`` or the defaults.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from vinrich.operators.lookup import CatalogDecoder, HttpDecoder
from vinrich.plans import (
    flows,
    key_queries,
    label_queries,
    landing_queries,
    profile_queries,
    response_queries,
    run_queries,
    sizing_queries,
    vehicle_queries,
)

REPORT_MODULES = (key_queries, label_queries, landing_queries, profile_queries, response_queries, run_queries, sizing_queries, vehicle_queries)


def reports() -> dict:
    """Every read-only query of the plan modules, by function name."""
    found = {}
    for mod in REPORT_MODULES:
        for name in dir(mod):
            fn = getattr(mod, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == mod.__name__:
                found[name] = fn
    return found


def _files(value: str) -> int | None:
    return None if value in ("none", "0") else int(value)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="vinrich", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    c = sub.add_parser("convert", help="landed CSV to cleaned Parquet")
    c.add_argument("landing")
    c.add_argument("cleaned")
    c.add_argument("--max-files", default="10", help="part files at most, or 'none' for one per task")
    lk = sub.add_parser("lookup", help="look up every valid key of the cleaned table and store the mapping")
    lk.add_argument("cleaned")
    lk.add_argument("mapping")
    lk.add_argument("--catalog", help="Parquet catalog snapshot to decode from instead of the remote service")
    lk.add_argument("--concurrency", type=int, default=1)
    lk.add_argument("--attempts", type=int, default=1)
    lk.add_argument("--limit", type=int, default=None)
    ex = sub.add_parser("export", help="label the cleaned table and write the matched rows")
    ex.add_argument("cleaned")
    ex.add_argument("mapping")
    ex.add_argument("export")
    ex.add_argument("--files", default="1", help="part files, or 'none' for one per task")
    rp = sub.add_parser("report", help="run a ready-made query over a folder of stored tables")
    rp.add_argument("name", choices=sorted(reports()))
    rp.add_argument("folder")
    rp.add_argument("--out")
    rp.add_argument("--rows", type=int, default=20)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"vinrich-{args.command}").getOrCreate()
    if args.command == "convert":
        conv = flows.convert_csv_to_parquet(spark, args.landing, args.cleaned, _files(args.max_files))
        conv.footprint.show()
    elif args.command == "lookup":
        decoder = (
            CatalogDecoder(spark.read.parquet(args.catalog)) if args.catalog else HttpDecoder(concurrency=args.concurrency)
        )
        run = flows.build_mapping(spark.read.parquet(args.cleaned), decoder, args.mapping, args.limit,
                                  max_attempts=args.attempts)
        run.status.groupBy("status", "error").count().show()
        if run.mapping is None:
            print("no key was answered; the stored mapping is unchanged", file=sys.stderr)
            return 1
    elif args.command == "export":
        out = flows.export_labeled(spark.read.parquet(args.cleaned), flows.current_mapping(spark, args.mapping), args.export,
                                   _files(args.files))
        print(f"{out.count()} matched rows written to {args.export}")
    else:
        df = reports()[args.name](spark, args.folder)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(args.rows, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
