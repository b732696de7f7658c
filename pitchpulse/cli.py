"""Command-line entry points for scheduled runs (use with ``spark-submit``).

    spark-submit pitchpulse/cli.py daily    --source DIR --out DIR [--as-of ISO] [--facts DIR] [--roster LEAGUE=FILE ...]
    spark-submit pitchpulse/cli.py backfill --source DIR --out DIR (--start DATE --end DATE | --redo DIR)
    spark-submit pitchpulse/cli.py gaps     --source DIR --out DIR
    spark-submit pitchpulse/cli.py archive  --source DIR --out DIR
    spark-submit pitchpulse/cli.py facts    --source DIR --out DIR [--since ISO]
    spark-submit pitchpulse/cli.py snapshots --source DIR --out DIR --day DATE

``archive`` takes a folder of report files and adds them to the history in ``--out``.
The session comes from ``spark-submit`` (cluster settings, checkpoint folder);
the runtime settings the jobs rely on are applied on top.
"""

from __future__ import annotations

import argparse
import sys
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import SparkSession

from pitchpulse.functions.windows import DEFAULT_CUTOFF_HOUR
from pitchpulse.session import configure
from pitchpulse.sources.tables import load_tables


def _instant(text: str | None) -> datetime:
    if not text:
        return datetime.now(timezone.utc)
    ts = datetime.fromisoformat(text)
    return ts if ts.tzinfo else ts.replace(tzinfo=timezone.utc)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="pitchpulse")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("daily", "backfill", "gaps", "archive", "facts", "snapshots"):
        p = sub.add_parser(name)
        p.add_argument("--source", required=True, help="folder holding the <relation>.parquet inputs, or the report files")
        p.add_argument("--out", required=True, help="output folder")
        if name in ("daily", "backfill", "archive"):
            p.add_argument("--cutoff-hour", type=int, default=DEFAULT_CUTOFF_HOUR, help="UTC hour at which windows end")
        if name == "daily":
            p.add_argument("--as-of", help="run instant (ISO 8601, UTC if no offset); default now")
            p.add_argument("--facts", help="day-partitioned fact table to read instead of joining sources")
            p.add_argument("--run-id")
            p.add_argument("--roster", action="append", metavar="LEAGUE=FILE", help="read a league's roster from its CSV file")
        if name == "backfill":
            p.add_argument("--start", type=date.fromisoformat)
            p.add_argument("--end", type=date.fromisoformat)
            p.add_argument("--redo", help="folder of run instants that the gaps command wrote")
            p.add_argument("--hour", type=int, default=12, help="UTC hour of each run instant")
            p.add_argument("--batch-size", type=int, default=7)
        if name == "facts":
            p.add_argument("--since", help="rewrite only days touched by rows arriving after this instant")
        if name == "snapshots":
            p.add_argument("--day", required=True, type=date.fromisoformat)
    args = parser.parse_args(argv)

    spark = configure(SparkSession.builder.appName(f"pitchpulse-{args.command}").getOrCreate())
    if args.command == "archive":
        from pitchpulse.plans.archive import add_report_files

        add_report_files(spark, args.source, args.out, args.cutoff_hour)
        return 0
    tables = load_tables(spark, args.source)
    if args.command == "daily":
        from pitchpulse.plans.daily_run import run_daily

        rosters = dict(r.split("=", 1) for r in args.roster) if args.roster else None
        outcome = run_daily(spark, tables, args.out, _instant(args.as_of), args.run_id, args.cutoff_hour, args.facts, rosters)
        status = outcome.health.first().status
        print(f"run {outcome.run_id}: {status}")
        return 0 if status != "FAILED" else 1
    if args.command == "backfill":
        from pitchpulse.plans.backfill import run_backfill
        from pitchpulse.plans.delivery import redo_instants

        if args.redo:
            instants = redo_instants(spark, args.redo)
        elif args.start and args.end:
            days = (args.start + timedelta(days=i) for i in range((args.end - args.start).days + 1))
            instants = [datetime(d.year, d.month, d.day, args.hour, tzinfo=timezone.utc) for d in days]
        else:
            parser.error("backfill needs --start and --end, or --redo")
        run_backfill(spark, tables, instants, args.out, batch_size=args.batch_size, cutoff_hour=args.cutoff_hour)
        return 0
    if args.command == "gaps":
        from pitchpulse.plans.delivery import report_delivery_gaps, write_redo_list

        write_redo_list(report_delivery_gaps(tables.run_steps, tables.leagues), args.out)
        return 0
    if args.command == "facts":
        from pitchpulse.plans.writers import write_mention_facts

        write_mention_facts(tables, args.out, _instant(args.since) if args.since else None)
        return 0
    from pitchpulse.plans.writers import run_hourly_snapshots

    start = datetime(args.day.year, args.day.month, args.day.day, tzinfo=timezone.utc)
    run_hourly_snapshots(tables, [start + timedelta(hours=h) for h in range(24)], args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
