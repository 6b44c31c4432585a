"""Command-line entry for the scheduled history jobs.

    spark-submit --py-files purchase_analytics.zip purchase_analytics/cli.py \\
        consolidate-day --day 2023-04-01 \\
        --purchases /data/purchases --items /data/items --extra /data/extra \\
        --history /data/consolidated_purchase_daily

``--history`` is both the prior state and the table written, as in production.
``--state`` names a latest-state table folder: runs then read prior state from
its copy through the day before instead of scanning the history, and write the
next copy (the first run with a new folder builds it from the history).
"""

from __future__ import annotations

import argparse

from purchase_analytics.plans.consolidation import MODES, backfill, consolidate_day
from purchase_analytics.session import build_session, checkpoint_root
from purchase_analytics.streaming.consolidate import consolidate_stream


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="purchase_analytics")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("consolidate-day", "backfill", "stream"):
        cmd = sub.add_parser(name)
        cmd.add_argument("--purchases", required=True)
        cmd.add_argument("--items", required=True)
        cmd.add_argument("--extra", required=True)
        cmd.add_argument("--history", required=True)
        cmd.add_argument("--mode", choices=MODES, default="changes")
        if name == "consolidate-day":
            cmd.add_argument("--day", required=True)
        if name == "backfill":
            cmd.add_argument("--start", required=True)
            cmd.add_argument("--end", required=True)
        cmd.add_argument("--state", help="latest-state table folder (optional)")
        if name == "stream":
            cmd.add_argument("--checkpoint", help="defaults to a folder under spark.checkpoint.dir")
            cmd.add_argument("--max-files-per-trigger", type=int)
    return parser


def main(argv=None) -> None:
    args = _parser().parse_args(argv)
    spark = build_session()
    feeds = (args.purchases, args.items, args.extra)
    if args.command == "consolidate-day":
        consolidate_day(spark, *feeds, args.history, args.history, args.day, args.mode, args.state)
    elif args.command == "backfill":
        backfill(spark, *feeds, args.history, args.history, args.start, args.end, args.mode,
                 args.state)
    else:
        checkpoint = args.checkpoint or f"{checkpoint_root(spark)}/consolidate-stream"
        consolidate_stream(spark, *feeds, args.history, checkpoint, args.mode,
                           args.max_files_per_trigger, args.state)


if __name__ == "__main__":
    main()
