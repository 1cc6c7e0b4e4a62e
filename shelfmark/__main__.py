"""Command line: run one query over a snapshot folder.

    python -m shelfmark overdue_loans /data/lending/2026-07-01 --show 20
    python -m shelfmark apply_events /data/lending/2026-07-01 --out /shared/runs/desk-0701
    python -m shelfmark --list

Reports print rows (``--show``) or write them as Parquet (``--write``). Jobs write their
table versions under ``--out``, or under ``spark.checkpoint.dir`` when it is not given.
"""

from __future__ import annotations

import argparse
import inspect

from shelfmark import entrypoints
from shelfmark.operators import quality
from shelfmark.plans import jobs, loan_mart, settlements, upkeep
from shelfmark.plans.reports import catalogue, loans, payments, people, reservations
from shelfmark.session import get_session
from shelfmark.streaming import desk_stream

_DESCRIBED_IN = (catalogue, loans, payments, people, reservations, quality)


def describe(name: str, fn) -> str:
    """First line of the query's own docstring or of the report it runs."""
    doc = inspect.getdoc(fn)
    for module in _DESCRIBED_IN:
        if not doc and hasattr(module, name):
            doc = inspect.getdoc(getattr(module, name))
    return (doc or "").splitlines()[0] if doc else ""


def registry() -> dict:
    found = {}
    for module in (entrypoints, jobs, loan_mart, settlements, upkeep):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and params[:2] == ["spark", "path"]:
                found[name] = fn
    found["run_event_stream"] = desk_stream.run_event_stream
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shelfmark", description=__doc__.splitlines()[0])
    parser.add_argument("query", nargs="?")
    parser.add_argument("path", nargs="?", help="snapshot folder with <table>.parquet")
    parser.add_argument("--list", action="store_true", help="list the queries")
    parser.add_argument("--as-of", help="reporting instant, e.g. '2026-07-01 12:00:00'")
    parser.add_argument("--out", help="run folder for jobs that write tables")
    parser.add_argument(
        "--set", action="append", default=[], metavar="NAME=VALUE",
        help="another parameter of the query, e.g. member_id=1030; can be repeated",
    )
    parser.add_argument("--show", type=int, default=0, help="print this many rows")
    parser.add_argument("--write", help="write the result as Parquet to this new path")
    args = parser.parse_args(argv)
    queries = registry()
    if args.list or not args.query:
        for name in sorted(queries):
            print(f"{name}: {describe(name, queries[name])}")
        return
    fn = queries[args.query]
    params = inspect.signature(fn).parameters
    kwargs = {}
    if args.as_of and "as_of" in params:
        kwargs["as_of"] = args.as_of
    if args.out and "out" in params:
        kwargs["out"] = args.out
    for setting in args.set:
        name, _, value = setting.partition("=")
        if name not in params:
            parser.error(f"{args.query} has no parameter {name}; it has {', '.join(list(params)[2:]) or 'none'}")
        kwargs[name] = int(value) if value.lstrip("-").isdigit() else value
    spark = get_session(f"shelfmark-{args.query}")
    result = fn(spark, args.path, **kwargs)
    if args.write:
        result.write.mode("errorifexists").parquet(args.write)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.write and not args.show:
        print(result.count())


if __name__ == "__main__":
    main()
