"""Command line: run the catalogue load or any catalogue job.

    python -m marquee load --infobox PATH --metadata PATH --ratings PATH \\
        (--database NAME [--location PATH] | --jdbc-url URL [--jdbc-user U --jdbc-password P])
    python -m marquee run JOB TABLES_DIR [--output PATH]
    python -m marquee list

``run`` executes a job over a folder holding film_infobox, film_metadata and
film_ratings Parquet tables; with ``--output`` the result is written as
Parquet (a new folder), otherwise its first rows are shown.
"""

from __future__ import annotations

import argparse
import inspect

from marquee.plans import (attributes, infobox, loads, matching, metadata, movies, people, ratings, recommendations,
                           resumable, revenue, similar)
from marquee.session import build_session
from marquee.sources import tables
from marquee.streaming import ratings as stream_ratings
from marquee.streaming import records as stream_records

_MODULES = (infobox, metadata, ratings, movies, matching, attributes, people, recommendations, revenue, similar, loads,
            resumable, stream_ratings, stream_records)


def jobs() -> dict:
    """Every job taking ``(spark, tables_dir)``, by name."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if (not name.startswith("_") and fn.__module__ == module.__name__
                    and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="marquee")
    sub = parser.add_subparsers(dest="command", required=True)
    load = sub.add_parser("load", help="build and load the movies and ratings tables")
    load.add_argument("--infobox", required=True, help="JSON Lines files of infobox records")
    load.add_argument("--infobox-arrays", action="store_true", help="the infobox files hold JSON arrays")
    load.add_argument("--metadata", required=True, help="metadata CSV file(s)")
    load.add_argument("--na-token", action="append", default=[], help="metadata text read as missing (repeatable)")
    load.add_argument("--ratings", required=True, help="ratings CSV file(s)")
    load.add_argument("--fail-on-invalid", action="store_true",
                      help="fail on malformed amounts and impossible dates instead of loading nulls")
    load.add_argument("--database", help="catalog database to load into")
    load.add_argument("--location", help="folder for the database when it is created")
    load.add_argument("--jdbc-url")
    load.add_argument("--jdbc-user")
    load.add_argument("--jdbc-password")
    load.add_argument("--batch-rows", type=int, default=loads.BATCH_ROWS)
    run = sub.add_parser("run", help="run one job over a tables folder")
    run.add_argument("job", choices=sorted(jobs()))
    run.add_argument("tables_dir")
    run.add_argument("--output", help="write the result as Parquet to this new folder")
    sub.add_parser("list", help="list the jobs")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in sorted(jobs().items()):
            summary = ((fn.__doc__ or "").strip().splitlines() or [""])[0]
            print(f"{name:38s} {summary}")
        return
    spark = build_session("marquee")
    if args.command == "load":
        if args.jdbc_url:
            props = {k: v for k, v in (("user", args.jdbc_user), ("password", args.jdbc_password)) if v}
            store = tables.jdbc_store(args.jdbc_url, **props)
        elif args.database:
            store = tables.catalog_store(args.database, args.location)
        else:
            parser.error("give --database or --jdbc-url")
        audit = loads.load_catalog_files(spark, args.infobox, args.metadata, args.ratings, store,
                                         args.batch_rows, infobox_json_lines=not args.infobox_arrays,
                                         na_tokens=args.na_token,
                                         on_invalid="raise" if args.fail_on_invalid else "null")
        audit.show(truncate=False)
    else:
        result = jobs()[args.job](spark, args.tables_dir)
        if args.output:
            result.write.mode("errorifexists").parquet(args.output)
        else:
            result.show(20, truncate=80)


if __name__ == "__main__":
    main()
