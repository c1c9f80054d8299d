"""Run one named query over a folder of exports and print its rows.

    python -m adlake views_by_platform_device /data/exports [--rows 50]
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from adlake.plans import queries


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="adlake", description=__doc__.splitlines()[0])
    parser.add_argument("query", help="a query name from adlake.plans.queries")
    parser.add_argument("folder", help="folder of <table>.parquet exports")
    parser.add_argument("--rows", type=int, default=20, help="rows to print")
    args = parser.parse_args(argv)
    run = getattr(queries, args.query, None)
    if run is None or args.query.startswith("_") or not callable(run):
        parser.error(f"unknown query {args.query!r}")
    spark = SparkSession.builder.appName(f"adlake {args.query}").getOrCreate()
    run(spark, args.folder).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
