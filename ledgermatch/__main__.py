"""Run a named query over a folder of raw tables.

    python -m ledgermatch fct_revenue_summary /data/tables --show 20
    python -m ledgermatch dim_users /data/tables --out /data/out/dim_users
    python -m ledgermatch --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from ledgermatch.plans import queries
from ledgermatch.session import build_session


def available() -> list[str]:
    names = []
    for name, fn in vars(queries).items():
        if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != queries.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "root"] and name not in ("model", "shared_model", "fresh_warehouse"):
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="ledgermatch", description="Run a reconciliation query over a folder of raw tables.")
    p.add_argument("query", nargs="?", help="query name, see --list")
    p.add_argument("folder", nargs="?", help="folder holding client_events, server_logs, ... as parquet")
    p.add_argument("--list", action="store_true", help="list the query names")
    p.add_argument("--show", type=int, default=0, help="print this many rows")
    p.add_argument("--out", help="write the result as parquet to this path (overwrites it)")
    p.add_argument("--master", help="Spark master, e.g. local[8]; default from the environment")
    args = p.parse_args(argv)
    if args.list:
        print("\n".join(available()))
        return 0
    if args.query not in available() or not args.folder:
        p.error(f"unknown query {args.query!r} or missing folder; try --list")
    spark = build_session(args.master)
    df = getattr(queries, args.query)(spark, args.folder)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    if args.show:
        df.show(args.show, truncate=False)
    if not args.out and not args.show:
        print(df.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
