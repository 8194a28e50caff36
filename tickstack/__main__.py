"""Command-line runner for the jobs.

    python -m tickstack --list
    python -m tickstack JOB DATA_DIR [--as-of YYYY-MM-DD] [--set NAME=VALUE ...] [--out PATH] [--format parquet|json|csv] [--show N]

Runs one job over a folder of ``<table>.parquet`` tables and writes its result to ``--out``
(or shows ``--show`` rows).  The ``run_...`` jobs also publish, save snapshots, set messages aside
or index; ``--set`` names their targets.  The session comes from ``spark-submit`` or a local default.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from tickstack.plans import bars, calendar, history, index, late_bars, messages, quotes, ticks, trades
from tickstack.streaming import archive, intraday, publisher, realtime, search, tick_store

MODULES = (bars, quotes, ticks, messages, trades, index, archive, realtime, publisher, late_bars, intraday,
           calendar, history, search, tick_store)


def jobs() -> dict:
    """Every public function of the job modules that takes ``(spark, data_dir)`` and needs nothing
    else but texts such as paths."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            takes_data = [p.name for p in params[:2]] == ["spark", "data_dir"]
            if takes_data and all(p.default is not p.empty or p.annotation == "str" for p in params[2:]):
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tickstack", description="Run a tickstack job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    parser.add_argument("--as-of", help="run date of weekly jobs (YYYY-MM-DD)")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a text setting of the job, such as a path")
    parser.add_argument("--out", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    args = parser.parse_args(argv)
    table = jobs()
    if args.list or not args.job:
        for name, fn in table.items():
            summary = (fn.__doc__ or "").strip().splitlines()
            print(f"{name:32s} {summary[0] if summary else ''}")
        return 0
    if args.job not in table or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing DATA_DIR; see --list")
    fn = table[args.job]
    settings = inspect.signature(fn).parameters
    kwargs = dict(pair.partition("=")[::2] for pair in args.set)
    missing = [n for n, p in list(settings.items())[2:] if p.default is p.empty and n not in kwargs]
    if missing or not all(str(settings[n].annotation).startswith("str") for n in kwargs if n in settings) or set(kwargs) - set(settings):
        parser.error(f"{args.job} takes --set for its text settings" + f"; missing: {', '.join(missing)}" * bool(missing))
    if args.as_of:
        if "as_of" not in settings:
            parser.error(f"{args.job} takes no --as-of")
        kwargs["as_of"] = args.as_of
    spark = SparkSession.builder.appName(f"tickstack-{args.job}").getOrCreate()
    result = fn(spark, args.data_dir, **kwargs)
    if result is None:
        return 0
    if args.out:
        result.write.mode("overwrite").format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
