"""Run one named query over a folder of tables and write its result as Parquet.

    python -m timebill board_invoice_preview /data/billing /data/out/preview
    python -m timebill --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from .plans import queries as batch_queries
from .session import build_session
from .streaming import queries as stream_queries


def available() -> dict:
    found = {}
    for module in (batch_queries, stream_queries):
        for name, fn in vars(module).items():
            if not (inspect.isfunction(fn) and fn.__module__ == module.__name__ and not name.startswith("_")):
                continue
            required = [p.name for p in inspect.signature(fn).parameters.values() if p.default is p.empty]
            if required == ["spark", "base"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="timebill", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("output", nargs="?", help="where to write the result (Parquet)")
    parser.add_argument("--master", default="local[*]")
    parser.add_argument("--shuffle-partitions", type=int, default=200)
    parser.add_argument("--list", action="store_true", help="list the query names")
    args = parser.parse_args(argv)
    queries = available()
    if args.list or not args.query:
        print("\n".join(sorted(queries)))
        return 0
    if args.query not in queries or not args.tables or not args.output:
        parser.error("give a known query, a tables folder and an output path")
    spark = build_session(args.master, f"timebill-{args.query}", args.shuffle_partitions)
    queries[args.query](spark, args.tables).write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
