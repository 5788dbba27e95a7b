"""Run one job over a folder of archived tables and write its result.

    python -m eventide list
    python -m eventide run user_traffic --tables /data/archive --out /data/reports/user_traffic
    python -m eventide run minute_traffic --tables /data/archive --out /data/reports/minute --format text

Jobs are the ``*_from_tables`` functions of :mod:`eventide.plans`, named
without that suffix.  Output is Parquet (default), JSON lines or, for
single-column results, text.  Existing output is an error unless
``--overwrite`` is given.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from eventide.plans import events, logs, messages, rides, sql_traffic, visits, weather, words
from eventide.session import get_session

SUFFIX = "_from_tables"


def jobs() -> dict[str, Callable]:
    """Job name -> function of ``(spark, folder)``."""
    found = {}
    for module in (logs, visits, sql_traffic, messages, events, rides, weather, words):
        for name, fn in vars(module).items():
            if name.endswith(SUFFIX) and callable(fn):
                found[name[: -len(SUFFIX)]] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="eventide", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet inputs")
    run.add_argument("--out", required=True, help="output path")
    run.add_argument("--format", default="parquet", choices=["parquet", "json", "text"])
    run.add_argument("--overwrite", action="store_true", help="replace existing output")
    run.add_argument("--master", default=None, help="Spark master when not launched by spark-submit")
    args = parser.parse_args(argv)
    catalogue = jobs()
    if args.command == "list":
        print("\n".join(catalogue))
        return 0
    if args.job not in catalogue:
        parser.error(f"unknown job {args.job!r}; see 'list'")
    spark = get_session(f"eventide-{args.job}", master=args.master)
    result = catalogue[args.job](spark, args.tables)
    mode = "overwrite" if args.overwrite else "errorifexists"
    result.write.mode(mode).format(args.format).save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
