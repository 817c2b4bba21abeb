"""Command line: run the pipeline steps and read or export reports.

    python -m orderlens stage      --tables DIR --warehouse DIR [--now TS]
    python -m orderlens refresh    --tables DIR --warehouse DIR
    python -m orderlens report     NAME --warehouse DIR [--export DIR] [--now TS] [--show N]
    python -m orderlens export-all --warehouse DIR --out DIR [--now TS]

``--tables`` holds the live tables and the staged logs as ``<name>.parquet``;
the staged logs there are read in place as the first segment of the
warehouse's logs, to which ``stage`` appends. Report names: open_orders,
top_dates, pending_items, top_customers.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from orderlens.plans import pipeline
from orderlens.session import build_session
from orderlens.sources.export import export_csv
from orderlens.sources.tables import TableSource, Warehouse


def _now(text: str | None) -> str:
    return text or dt.datetime.now().replace(microsecond=0).isoformat(sep=" ")


def _logs(t: TableSource, wh: Warehouse) -> dict:
    return {"orders": wh.log("orders", [t.path("staged_orders")]),
            "order_items": wh.log("order_items", [t.path("staged_order_items")])}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m orderlens", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    stage = sub.add_parser("stage", help="run one extract cycle into the warehouse")
    stage.add_argument("--tables", required=True)
    stage.add_argument("--warehouse", required=True)
    stage.add_argument("--now")
    refresh = sub.add_parser("refresh", help="rebuild the three stored report aggregates")
    refresh.add_argument("--tables", required=True)
    refresh.add_argument("--warehouse", required=True)
    report = sub.add_parser("report", help="print or export one stored report")
    report.add_argument("name", choices=["open_orders", "top_dates", "pending_items",
                                         "top_customers"])
    report.add_argument("--warehouse", required=True)
    report.add_argument("--export")
    report.add_argument("--now")
    report.add_argument("--show", type=int, default=20, help="rows to print (printing only)")
    export_all = sub.add_parser("export-all", help="export all four reports as CSV")
    export_all.add_argument("--warehouse", required=True)
    export_all.add_argument("--out", required=True)
    export_all.add_argument("--now")
    args = parser.parse_args(argv)

    spark = build_session("orderlens-cli")
    wh = Warehouse(spark, args.warehouse)
    if args.command == "stage":
        t = TableSource(spark, args.tables)
        sources = {"products": t.src_products, "customers": t.src_customers,
                   "orders": t.src_orders, "order_items": t.src_order_items}
        pipeline.stage_tables(spark, sources, wh, _now(args.now), _logs(t, wh)).show()
    elif args.command == "refresh":
        t = TableSource(spark, args.tables)
        logs = _logs(t, wh)
        customers = (wh.staging("customers").read() if wh.staging("customers").exists()
                     else t.src_customers)
        pipeline.refresh_aggregates(spark, logs["orders"].read(), logs["order_items"].read(),
                                    t.src_orders, customers, wh).show()
    elif args.command == "report":
        df = pipeline.read_report(spark, wh, args.name)
        if args.export:
            print(export_csv(df, args.name, args.export, _now(args.now),
                             single_part=(args.name == "top_dates")))
        else:
            df.show(args.show, truncate=False)
    else:
        pipeline.export_all_reports(spark, wh, args.out, _now(args.now)).show()
    return 0


if __name__ == "__main__":
    sys.exit(main())
