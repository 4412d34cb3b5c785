"""Command line: run one query over a folder of shop tables.

    python -m shopledger --list
    python -m shopledger customer_stats /data/shop [--output /data/out/customer_stats] [--master local[8]]

Without ``--output`` the first rows are shown; with it the result is written
as Parquet to that (new) folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from shopledger.plans import runs


def available() -> dict:
    return {name: fn for name, fn in inspect.getmembers(runs, inspect.isfunction)
            if fn.__module__ == runs.__name__ and not name.startswith("_") and name != "closing_date"}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shopledger", description="Run a shop query over a folder of tables.")
    parser.add_argument("query", nargs="?", help="query name (see --list)")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet")
    parser.add_argument("--output", help="write the result as Parquet to this new folder")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: the environment's")
    parser.add_argument("--list", action="store_true", help="list the queries and exit")
    args = parser.parse_args(argv)
    queries = available()
    if args.list or not args.query:
        for name in sorted(queries):
            print(name)
        return 0
    if args.query not in queries or not args.folder:
        parser.error("give a known query name and a folder")
    from shopledger.session import build_session

    spark = build_session(args.master)
    result = queries[args.query](spark, args.folder)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
