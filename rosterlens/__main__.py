"""Run one report, or the monthly job, from the command line.

    python -m rosterlens <report> <folder of tables> [--out PATH] [--show N]
    python -m rosterlens monthly_update <folder of tables> --warehouse PATH --workbooks PATH --database NAME

The report's rows are written as parquet to ``--out`` when given, otherwise
the first ``--show`` rows are printed. ``python -m rosterlens --list`` names
the reports.

``monthly_update`` appends the new months of the roster workbooks to the
stored history, rebuilds the derived tables and publishes the dashboard's
figures. Its rows are the points that changed.
"""

from __future__ import annotations

import argparse
import sys

from rosterlens.plans import dashboard, equity, movement, names, quality, recruitment, refresh, roster, statistics, teams
from rosterlens.warehouse import Warehouse

#: The one name that is a job and not a report.
MONTHLY_UPDATE = "monthly_update"
MODULES = (roster, teams, recruitment, statistics, quality, names, movement, equity)


def reports() -> dict:
    """Report functions of (spark, folder), by name."""
    out = {}
    for module in MODULES:
        for name in getattr(module, "__all__", None) or dir(module):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                code = getattr(fn, "__code__", None)
                if code is not None and code.co_varnames[:2] == ("spark", "folder"):
                    out[name] = fn
    out |= {"months_to_load": refresh.months_to_load, "reexport_changes": refresh.reexport_changes}
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m rosterlens", description="Run one workforce report.")
    parser.add_argument("report", nargs="?")
    parser.add_argument("folder", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="write the rows as parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--warehouse", help="folder of the stored tables, for monthly_update")
    parser.add_argument("--workbooks", help="folder of roster workbooks, in folders month=yyyy-MM-01, for monthly_update")
    parser.add_argument("--database", default="rosterlens", help="database that names the stored tables, for monthly_update")
    parser.add_argument("--list", action="store_true", help="list the reports and exit")
    args = parser.parse_args(argv)
    available = reports()
    if args.list or not args.report:
        print("\n".join(sorted(available)))
        return 0
    monthly = args.report == MONTHLY_UPDATE
    if monthly and not (args.folder and args.warehouse and args.workbooks):
        parser.error(f"{MONTHLY_UPDATE} needs a folder, --warehouse and --workbooks")
    if not monthly and args.report not in available or not args.folder:
        parser.error(f"unknown report {args.report!r} or missing folder; use --list")
    from rosterlens.session import build_local_session
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession() or build_local_session()
    if monthly:
        df = dashboard.workbook_publication(Warehouse(spark, args.warehouse), args.workbooks, args.folder, args.database)
    else:
        df = available[args.report](spark, args.folder)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
