"""Command line: run one job, or the whole warehouse build, on a folder of raw tables.

    python -m touchline list
    python -m touchline run campaign_cpa --source /data/raw --output /data/reports/cpa
    python -m touchline build --source /data/raw --warehouse /shared/wh --build-id 2024-06-01
    python -m touchline load --exports /data/exports --warehouse /shared/wh
    python -m touchline build --warehouse /shared/wh
    python -m touchline load-and-build --exports /data/exports --warehouse /shared/wh
    python -m touchline name-tables --warehouse /shared/wh

``load`` lands delimited text exports as raw tables in the warehouse, and
``build`` without ``--source`` builds from what was loaded last;
``load-and-build`` does both. A build whose key assertions do not all pass
ends with status 1. ``name-tables`` puts the tables under fixed names (``marts.campaign_cpa``)
in the session's catalog; with a shared metastore they stay there for everyone.

On a cluster, ship the package (``--py-files``) and submit this file with
the same arguments: ``spark-submit ... touchline/__main__.py run ...``.
Session settings (executors, shuffle partitions, adaptive execution) come
from spark-submit or spark-defaults; nothing here overrides them. Output
folders must not exist yet: a job never replaces data it did not create.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from touchline import jobs, schemas
from touchline.plans import catalog
from touchline.plans.build import build_warehouse, load_and_build
from touchline.sources.delimited import export_reader
from touchline.sources.loader import load_raw
from touchline.sources.store import TableStore
from touchline.sources.tables import LandedSources


def job_names() -> list[str]:
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="touchline", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the runnable jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=job_names())
    run.add_argument("--source", required=True, help="folder holding <table>.parquet raw sources")
    run.add_argument("--output", help="write the result here as Parquet (else print the first rows)")
    run.add_argument("--show", type=int, default=20, help="rows to print when there is no --output")
    build = sub.add_parser("build", help="build every dimension, fact and mart")
    build.add_argument("--source", help="folder of raw tables (else those loaded into the warehouse)")
    build.add_argument("--warehouse", required=True, help="shared folder for the versioned tables")
    build.add_argument("--build-id", help="name of this build; reuse it to resume a stopped build")
    for name, purpose in (("load", "land delimited text exports as raw tables"),
                          ("load-and-build", "land delimited text exports and build from them")):
        load = sub.add_parser(name, help=purpose)
        load.add_argument("--exports", required=True,
                          help="folder holding <table>.csv files or folders, and the clickstream's folder")
        load.add_argument("--warehouse", required=True)
        load.add_argument("--multi-line", action="store_true", help="quoted fields may hold line breaks")
    names = sub.add_parser("name-tables", help="make loaded and built tables readable in SQL under fixed names")
    names.add_argument("--warehouse", required=True)
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return 0

    spark = SparkSession.builder.appName(f"touchline-{args.command}").getOrCreate()
    if args.command == "run":
        df = getattr(jobs, args.job)(spark, args.source)
        if args.output:
            df.write.mode("errorifexists").parquet(args.output)
        else:
            df.show(args.show, truncate=False)
        return 0

    store = TableStore(spark, args.warehouse)
    if args.command == "load":
        reader = export_reader(spark, args.exports, multi_line=args.multi_line)
        load_raw(spark, args.exports, schemas.ALL_SOURCES, store, reader=reader).show(truncate=False)
        return 0
    if args.command == "name-tables":
        print("\n".join(catalog.refresh_names(store)))
        return 0
    if args.command == "load-and-build":
        report = load_and_build(spark, args.exports, store, args.multi_line)
        report.show(truncate=False)
        return int(not report.where("failed_assertions > 0").isEmpty())
    result = build_warehouse(spark, args.source or LandedSources(store), store, build_id=args.build_id)
    result.report.show(truncate=False)
    if result.quality is not None:
        failed = result.quality.where("NOT passed")
        failed.show(50, truncate=False)
        return int(not failed.isEmpty())
    return 0


if __name__ == "__main__":
    sys.exit(main())
