"""Run one query from the command line and write its result.

    python -m posada analytics.common_meal_preferences --raw /data/raw --out /data/out/prefs
    python -m posada kpis.hotel_month_kpis --raw /data/raw --out /data/out/kpis --format csv
    python -m posada analytics.priciest_restaurant --raw /data/raw --show
    python -m posada kpis.hotel_month_kpis --raw /data/raw --typed-lake /data/typed --out /data/out/kpis

The query is ``<module>.<function>`` under ``posada.plans``; every such
function takes the session and the raw-table folder. The result replaces the
output folder.
"""

from __future__ import annotations

import argparse
import importlib

from posada.plans.tables import TYPED_LAKE_OPTION
from posada.session import build_session
from posada.sources.lake import write_snapshot


def resolve(name: str):
    module_name, _, function_name = name.rpartition(".")
    if not module_name:
        raise SystemExit("name the query as <module>.<function>, e.g. analytics.common_meal_preferences")
    module = importlib.import_module(f"posada.plans.{module_name}")
    return getattr(module, function_name)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m posada", description=__doc__.splitlines()[0])
    parser.add_argument("query", help="<module>.<function> under posada.plans")
    parser.add_argument("--raw", required=True, help="folder holding the raw tables")
    parser.add_argument("--out", help="output folder (replaced)")
    parser.add_argument("--format", default="parquet", choices=("parquet", "json", "csv"))
    parser.add_argument("--master", default=None, help="Spark master; omit to use the environment's")
    parser.add_argument("--show", action="store_true", help="print the first rows instead of writing")
    parser.add_argument("--typed-lake", help="folder of landed typed tables to read instead of the raw text")
    args = parser.parse_args(argv)
    spark = build_session(master=args.master) if args.master else build_session()
    if args.typed_lake:
        spark.conf.set(TYPED_LAKE_OPTION, args.typed_lake)
    result = resolve(args.query)(spark, args.raw)
    if args.show or not args.out:
        result.show(20, truncate=False)
    else:
        write_snapshot(result, args.out, args.format)


if __name__ == "__main__":
    main()
