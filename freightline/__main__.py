"""Command line: run the refresh, a history job or any query over a Bronze folder.

    python -m freightline refresh  --root /data/bronze
    python -m freightline query carrier_monthly_otd --root /data/bronze --limit 50
    python -m freightline query gold_otd_by_carrier --root /data/bronze --out /data/exports/otd
    python -m freightline list
"""

from __future__ import annotations

import argparse
import inspect

from freightline.plans import history, queries
from freightline.session import LAKE_CONF, build_session


def available() -> dict:
    """Every public (spark, root) query of the plans modules, by name."""
    found = {}
    for module in (queries, history):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "root"] and str(sig.return_annotation).endswith("DataFrame"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="freightline")
    parser.add_argument("--master", default=None, help="Spark master; omit to use the session's own")
    parser.add_argument("--lake", default=None, help="folder for written tables (default: inside spark.checkpoint.dir)")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the queries")
    r = sub.add_parser("refresh", help="Bronze -> Silver -> Gold -> views, printing row counts")
    r.add_argument("--root", required=True)
    qp = sub.add_parser("query", help="run one query and show or write its rows")
    qp.add_argument("name")
    qp.add_argument("--root", required=True)
    qp.add_argument("--limit", type=int, default=20)
    qp.add_argument("--out", default=None, help="write the result as Parquet here instead of showing it")
    args = parser.parse_args(argv)

    registry = available()
    if args.command == "list":
        for name, fn in sorted(registry.items()):
            doc = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:40s} {doc}")
        return
    spark = build_session(args.master) if args.master else build_session()
    if args.lake:
        spark.conf.set(LAKE_CONF, args.lake)
    if args.command == "refresh":
        queries.bronze_to_views_refresh(spark, args.root).show(truncate=False)
        return
    if args.name not in registry:
        parser.error(f"unknown query {args.name}; see 'list'")
    df = registry[args.name](spark, args.root)
    if args.out:
        df.write.mode("overwrite").parquet(args.out)
    else:
        df.show(args.limit, truncate=False)


if __name__ == "__main__":
    main()
