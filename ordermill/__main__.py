"""Command line: ``python -m ordermill {live,backfill,report} ...``.

* ``live``     -- the live totals job on a Kafka topic (runs until stopped).
* ``backfill`` -- recompute totals from stored messages, quarantine rejects, upsert the table.
* ``report``   -- run one report over a folder of tables and write it as Parquet.
"""

from __future__ import annotations

import argparse
import inspect
import json
from functools import partial
from pathlib import Path

from ordermill.plans import event_jobs, gateway_jobs, log_jobs, sink_jobs
from ordermill.session import build_session
from ordermill.sinks.upsert import merge_totals_jdbc
from ordermill.streaming.order_totals import DAY_MS, run_order_totals

REPORT_MODULES = [gateway_jobs, event_jobs, log_jobs, sink_jobs]


def reports() -> dict:
    """Report name -> job function of (spark, base_dir)."""
    found = {}
    for module in REPORT_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters)
                if params[:2] == ["spark", "base_dir"]:
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ordermill")
    sub = parser.add_subparsers(dest="command", required=True)
    live = sub.add_parser("live", help="live totals from a Kafka topic")
    live.add_argument("--topic", required=True)
    live.add_argument("--brokers", required=True)
    live.add_argument("--checkpoint", required=True)
    live.add_argument("--target", required=True, help="folder of the totals table; with --jdbc-url, a MySQL table")
    live.add_argument("--jdbc-url")
    live.add_argument("--jdbc-properties", help="JSON file with user, password, driver and the like")
    live.add_argument("--max-offsets", type=int, default=1_000_000, help="messages per micro-batch at most")
    live.add_argument("--quarantine")
    live.add_argument("--trigger", default="5 seconds")
    live.add_argument("--timeout-ms", type=int, default=DAY_MS)
    live.add_argument("--order-buckets", type=int, default=64, help="state values a day's orders are dealt over; 1 if the timeout is below a day")
    live.add_argument("--tz", default="+08:00")
    back = sub.add_parser("backfill", help="recompute and upsert totals from stored messages")
    back.add_argument("--tables", required=True)
    back.add_argument("--target", required=True)
    back.add_argument("--quarantine", required=True)
    back.add_argument("--tz", default="+08:00")
    rep = sub.add_parser("report", help="write one report as Parquet")
    rep.add_argument("name", choices=sorted(reports()))
    rep.add_argument("--tables", required=True)
    rep.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = build_session("ordermill-" + args.command)
    if args.command == "live":
        target = args.target
        if args.jdbc_url:
            properties = json.loads(Path(args.jdbc_properties).read_text()) if args.jdbc_properties else {}
            target = partial(merge_totals_jdbc, url=args.jdbc_url, table=args.target, properties=properties)
        queries = run_order_totals(spark, args.topic, args.brokers, args.checkpoint, target,
                                   args.quarantine, args.trigger, args.timeout_ms, args.tz,
                                   max_offsets_per_trigger=args.max_offsets, buckets=args.order_buckets)
        spark.streams.awaitAnyTermination()
        for query in queries:
            query.stop()
    elif args.command == "backfill":
        sink_jobs.backfill_totals(spark, args.tables, args.target, args.quarantine, args.tz)
    else:
        reports()[args.name](spark, args.tables).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
