"""Run one job from the command line.

    spark-submit --py-files probelens.zip -m probelens JOB TABLES_DIR [--output DIR]
    python -m probelens JOB TABLES_DIR [--output DIR] [--show N] [--format csv]
        [--scenario ID] [--from DATE] [--to DATE] [--whole-end-day]

The job reads the raw tables in TABLES_DIR. Jobs that publish a table write it
under --output (or the ``probelens.output.dir`` setting, or the warehouse
folder); every job's result is also written there as ``<job>_result``.
"""

from __future__ import annotations

import argparse

from probelens import session
from probelens.plans import availability, durations, forecast, ingest, outages, quality, reports
from probelens.sources import tables

MODULES = (ingest, durations, availability, outages, forecast, reports, quality)


def jobs() -> dict:
    """Public job functions of the plan modules, by name."""
    found = {}
    for module in MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if (callable(fn) and not name.startswith("_")
                    and getattr(fn, "__module__", "") == module.__name__
                    and fn.__code__.co_varnames[:2] == ("spark", "tables_dir")
                    and fn.__annotations__.get("return") == "DataFrame"):
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    available = jobs()
    listing = "\n".join(f"  {name}: {fn.__doc__.strip().splitlines()[0]}"
                        for name, fn in sorted(available.items()))
    parser = argparse.ArgumentParser(prog="probelens", description=__doc__.splitlines()[0],
                                     epilog="jobs:\n" + listing,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(available), metavar="JOB",
                        help="one of the jobs listed below")
    parser.add_argument("tables_dir")
    parser.add_argument("--output", default=None, help="folder for written tables")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv"),
                        help="format of the tables in TABLES_DIR")
    parser.add_argument("--scenario", type=int, help="only this scenario id")
    parser.add_argument("--from", dest="start", metavar="DATE", help="first day of the period")
    parser.add_argument("--to", dest="end", metavar="DATE",
                        help="end of the period: midnight of this day")
    parser.add_argument("--whole-end-day", action="store_true",
                        help="let the period run through the day given by --to")
    args = parser.parse_args(argv)
    chosen = (args.scenario, args.start, args.end, args.whole_end_day)
    if any(x not in (None, False) for x in chosen) and hasattr(ingest, args.job):
        parser.error(f"{args.job} takes whole tables, not a scenario or period")

    conf = {tables.FORMAT_KEY: args.format}
    if args.output:
        conf[session.OUTPUT_DIR_KEY] = args.output
    spark = session.build_session(f"probelens-{args.job}", conf=conf)
    with session.selected(*chosen):
        result = available[args.job](spark, args.tables_dir)
        path = session.table_path(spark, f"{args.job}_result", args.output)
    result.write.mode("overwrite").parquet(path)
    if args.show:
        spark.read.parquet(path).show(args.show, truncate=False)


if __name__ == "__main__":
    main()
