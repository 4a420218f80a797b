"""Run one job by name: ``python -m strata JOB DATA_DIR [--out PATH] [--show N]``.

The job's result is written as Parquet to ``--out`` (replacing it) or
shown on the console.  ``python -m strata --list`` prints the job names.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from strata.plans import (
    deliveries,
    members,
    people,
    people_matching,
    people_merges,
    people_versions,
    purchase_forecast,
    shop_days,
    shop_events,
    shop_marts,
    shop_sales,
    shopper_rights,
    shoppers,
)
from strata.session import build_session

MODULES = (people, people_matching, people_merges, people_versions, shop_days, shop_events, shop_marts, members, shoppers,
           deliveries, purchase_forecast, shop_sales, shopper_rights)


def jobs() -> dict:
    found = {}
    for mod in MODULES:
        for name, fn in vars(mod).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != mod.__name__:
                continue
            sig = inspect.signature(fn)
            if list(sig.parameters)[:2] == ["spark", "data_dir"] and \
                    str(sig.return_annotation) == "DataFrame":
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m strata", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--list", action="store_true", help="list the jobs")
    args = parser.parse_args(argv)
    table = jobs()
    if args.list or not args.job:
        print("\n".join(sorted(table)))
        return 0
    if args.job not in table or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir; see --list")
    spark = build_session()
    result = table[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
