"""Command line: ``python -m vintagekit <command> ...``.

Commands:

* ``map TABLES OUTPUT [--keep DIR] [--force]`` - build the growth map from the
  stored tables in TABLES and write it as CSV to OUTPUT.
* ``files RELEASES CROSSWALK LOCATIONS OUTPUT`` - build the map from the CSV release files
  (plain or gzip) in the folder RELEASES and two lookup CSV files, without stored tables.
* ``refresh TABLES STORE OUTPUT`` - load newly published release files into the
  history kept under STORE (once), rebuild the map and write it to OUTPUT.
* ``query NAME TABLES [--out DIR]`` - run one named job; show its first rows, or
  write it as Parquet to DIR.
* ``explain NAME TABLES`` - print a job's formatted physical plan.
* ``stream KIND LANDING ROOT [--every INTERVAL]`` - run a stream over the Parquet
  files landing in LANDING (history rows for ``first_appearance``,
  ``new_partners``, ``rows_per_release``; release lines for ``ingest``; the
  landing listing for ``landed_files``), keeping state and results under ROOT.
  Without ``--every`` it processes what is there and stops.

The session comes from ``SparkSession.builder`` (spark-submit settings apply);
jobs that keep state need ``spark.checkpoint.dir`` to name a shared folder.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession


#: Files of late releases are read however much older than the newest file they are.
ANY_AGE = "36500d"


def _jobs() -> dict:
    from vintagekit.plans import (
        audit_jobs,
        crosswalk_jobs,
        discovery_jobs,
        history_jobs,
        ingest_jobs,
        map_jobs,
        map_review_jobs,
        store_jobs,
    )

    out = {}
    for m in (history_jobs, map_jobs, map_review_jobs, ingest_jobs, discovery_jobs, audit_jobs, crosswalk_jobs,
              store_jobs):
        for name in dir(m):
            if name.endswith("_job"):
                out[name[: -len("_job")]] = getattr(m, name)
    return out


def _streams() -> dict:
    from vintagekit.streaming import history_streams as HS
    from vintagekit.streaming.ingest_stream import release_ingest_stream

    return {
        "first_appearance": HS.first_appearance_stream,
        "new_partners": HS.new_partner_events_stream,
        "rows_per_release": HS.rows_per_release_stream,
        "landed_files": HS.landed_file_watch_stream,
        "ingest": release_ingest_stream,
    }


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="vintagekit")
    sub = p.add_subparsers(dest="command", required=True)
    m = sub.add_parser("map")
    m.add_argument("tables")
    m.add_argument("output")
    m.add_argument("--keep")
    m.add_argument("--force", action="store_true")
    f = sub.add_parser("files")
    for name in ("releases", "crosswalk", "locations", "output"):
        f.add_argument(name)
    r = sub.add_parser("refresh")
    r.add_argument("tables")
    r.add_argument("store")
    r.add_argument("output")
    q = sub.add_parser("query")
    q.add_argument("name")
    q.add_argument("tables")
    q.add_argument("--out")
    ex = sub.add_parser("explain")
    ex.add_argument("name")
    ex.add_argument("tables")
    st = sub.add_parser("stream")
    st.add_argument("kind", choices=sorted(_streams()))
    st.add_argument("landing")
    st.add_argument("root")
    st.add_argument("--every")
    args = p.parse_args(argv)

    spark = SparkSession.builder.appName(f"vintagekit-{args.command}").getOrCreate()
    if args.command == "map":
        from vintagekit.plans.run import run_growth_map

        run_growth_map(spark, args.tables, args.output, args.keep, args.force)
    elif args.command == "files":
        from vintagekit.plans.run import map_from_files
        from vintagekit.sources.csv_files import list_files

        map_from_files(spark, list_files(spark, args.releases), args.crosswalk, args.locations, args.output)
    elif args.command == "refresh":
        from vintagekit.plans.store_jobs import refresh

        res = refresh(spark, args.tables, args.store, args.output)
        res.loaded_files.show(truncate=False)
        res.pending_releases.show(truncate=False)
    elif args.command == "stream":
        schema = spark.read.parquet(args.landing).schema
        source = spark.readStream.schema(schema).option("maxFileAge", ANY_AGE).parquet(args.landing)
        query = _streams()[args.kind](spark, source, args.root, args.every)
        if args.every:
            query.awaitTermination()
    else:
        jobs = _jobs()
        if args.name not in jobs:
            print(f"unknown query {args.name}; known: {', '.join(sorted(jobs))}", file=sys.stderr)
            return 2
        df = jobs[args.name](spark, args.tables)
        if args.command == "explain":
            df.explain("formatted")
        elif args.out:
            df.write.parquet(args.out)
        else:
            df.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
