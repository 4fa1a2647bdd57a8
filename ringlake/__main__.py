"""Command line for the jobs a telemetry team runs by hand or from a scheduler.

    python -m ringlake report <table-path> [--format parquet]
    python -m ringlake ingest <log> <table-path> <checkpoint> [--source-format parquet]
                              [--source-option kafka.bootstrap.servers=HOST:PORT] [--once]
    python -m ringlake drain <posts> <archive-dir> <stats-dir> <checkpoint> [--every "10 seconds"] [--once]
    python -m ringlake gate <posts> <out-dir>
    python -m ringlake compact <table-path> <new-path> <n-files>

`report` reads the table once and prints the total with thousands separators
and the four sections as titled tables with untruncated cells.  `ingest`
streams the log into the table, resuming from the checkpoint; `drain` moves
accepted posts into the NDJSON archive every interval, and once more when interrupted.  With --once both
consume what is there and stop, which is how a start-up or shutdown drain
runs.  `gate` validates a table of posts and writes the keyed log, the
quarantine and the verdicts under out-dir; `compact` rewrites a table into
n files in a new location.
"""

from __future__ import annotations

import argparse

from ringlake.operators.reports import print_report, telemetry_report
from ringlake.session import build_session
from ringlake.sources.tables import scan_table


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ringlake")
    sub = parser.add_subparsers(dest="command", required=True)
    report = sub.add_parser("report", help="print the daily report of an event table")
    report.add_argument("table")
    report.add_argument("--format", default="parquet")
    ingest = sub.add_parser("ingest", help="stream the keyed log into the event table")
    ingest.add_argument("log")
    ingest.add_argument("table")
    ingest.add_argument("checkpoint")
    ingest.add_argument("--source-format", default="parquet")
    ingest.add_argument("--table-format", default="parquet")
    ingest.add_argument("--source-option", action="append", default=[], metavar="NAME=VALUE")
    ingest.add_argument("--once", action="store_true")
    drain = sub.add_parser("drain", help="drain accepted posts into the NDJSON archive")
    drain.add_argument("posts")
    drain.add_argument("archive")
    drain.add_argument("stats")
    drain.add_argument("checkpoint")
    drain.add_argument("--every", default="10 seconds")
    drain.add_argument("--once", action="store_true")
    gate = sub.add_parser("gate", help="validate posts; write the keyed log, quarantine and verdicts")
    gate.add_argument("posts")
    gate.add_argument("out")
    compact = sub.add_parser("compact", help="rewrite a table into n files in a new location")
    compact.add_argument("table")
    compact.add_argument("new_path")
    compact.add_argument("n_files", type=int)
    args = parser.parse_args(argv)

    spark = build_session(app_name=f"ringlake-{args.command}")
    if args.command == "report":
        print_report(telemetry_report(scan_table(spark, args.table, args.format)))
    elif args.command == "ingest":
        from ringlake.streaming.ingest import ingest_stream, run_to_end
        q = ingest_stream(spark, args.log, args.table, args.checkpoint, args.source_format, args.table_format,
                          available_now=args.once,
                          source_options=dict(o.split("=", 1) for o in args.source_option))
        run_to_end(q)
    elif args.command == "gate":
        from ringlake.plans.ingress import run_gate
        for name, path in run_gate(spark, scan_table(spark, args.posts), args.out.rstrip("/")).items():
            print(f"{name}: {path}")
    elif args.command == "compact":
        from ringlake.sources.tables import compact_table
        compact_table(spark, args.table, args.new_path, args.n_files)
    else:
        from ringlake.streaming.drain import drain_backlog, drain_periodically
        from ringlake.streaming.ingest import run_to_end
        if args.once:
            run_to_end(drain_backlog(spark, args.posts, args.archive, args.stats, args.checkpoint))
        else:
            timer = drain_periodically(spark, args.posts, args.archive, args.stats, args.checkpoint, args.every)
            try:
                run_to_end(timer)
            except KeyboardInterrupt:
                timer.stop()
                run_to_end(drain_backlog(spark, args.posts, args.archive, args.stats, args.checkpoint))


if __name__ == "__main__":
    main()
