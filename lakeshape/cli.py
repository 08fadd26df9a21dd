"""Command-line entry points, for ``spark-submit lakeshape/cli.py <job> ...``.

Each job takes a job name, its input root and its outputs, as a scheduler
passes them::

    spark-submit lakeshape/cli.py email-summary --job-name rebuild \\
        --input s3a://lake/email_events --output s3a://out/summary
    spark-submit lakeshape/cli.py email-daily-merge --job-name daily \\
        --input s3a://lake/email_events --store s3a://out/summary_by_campaign --run-date 2024-03-01
    spark-submit lakeshape/cli.py email-backfill --job-name backfill \\
        --input s3a://lake/email_events --store s3a://out/summary_by_campaign \\
        --first-day 2024-02-01 --last-day 2024-02-29
    spark-submit lakeshape/cli.py orders-normalize --job-name orders \\
        --input s3a://lake/orders --output-root s3a://out/orders --quarantine s3a://out/_bad_orders
    spark-submit lakeshape/cli.py accounts-load --job-name accounts \\
        --input s3a://lake/accounts_export --table /mnt/kv/accounts --quarantine s3a://out/_bad_accounts \\
        --capacity 4000
    spark-submit lakeshape/cli.py email-summary-stream --job-name stream \\
        --input s3a://lake/email_events --store s3a://out/summary_live --checkpoint s3a://out/_ckpt
    spark-submit lakeshape/cli.py email-activity-stream --job-name activity \\
        --input s3a://lake/email_events --store s3a://out/activity --checkpoint s3a://out/_ckpt_activity

With ``--ledger``, ``orders-normalize`` and ``accounts-load`` read only files
that no earlier run of the same job name has finished.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lakeshape")
    jobs = parser.add_subparsers(dest="job", required=True)

    p = jobs.add_parser("email-summary", help="rebuild the engagement summary from the event tree")
    p.add_argument("--job-name", required=True)
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)
    p.add_argument("--partition-by", choices=["earliest_sent_date", "emailCampaignId"],
                   default="earliest_sent_date",
                   help="first-send day folders, or campaign folders as the daily merge keeps them")
    p.add_argument("--quarantine", default=None, help="folder for rejected event lines")

    p = jobs.add_parser("email-daily-merge", help="fold yesterday's event folder into the stored summary")
    p.add_argument("--job-name", required=True)
    p.add_argument("--input", required=True)
    p.add_argument("--store", required=True)
    p.add_argument("--run-date", type=dt.date.fromisoformat, default=None)
    p.add_argument("--allow-missing", action="store_true")
    p.add_argument("--quarantine", default=None, help="folder for rejected event lines")

    p = jobs.add_parser("email-backfill", help="merge the event folders of a range of days into the stored summary")
    p.add_argument("--job-name", required=True)
    p.add_argument("--input", required=True)
    p.add_argument("--store", required=True)
    p.add_argument("--first-day", type=dt.date.fromisoformat, required=True)
    p.add_argument("--last-day", type=dt.date.fromisoformat, required=True)
    p.add_argument("--run", default=None, help="name under which a stopped backfill resumes")

    for name, kept in (("email-summary-stream", "the summary"), ("email-activity-stream", "hourly event counts")):
        p = jobs.add_parser(name, help=f"keep {kept} current as event files arrive")
        p.add_argument("--job-name", required=True)
        p.add_argument("--input", required=True)
        p.add_argument("--store", required=True)
        p.add_argument("--checkpoint", required=True)
        p.add_argument("--continuous", action="store_true", help="keep running instead of stopping when caught up")

    p = jobs.add_parser("orders-normalize", help="split order documents into five flat tables")
    p.add_argument("--job-name", required=True)
    p.add_argument("--input", required=True)
    p.add_argument("--output-root", required=True, help="each table goes to <output-root>/<table name>")
    p.add_argument("--quarantine", help="folder for malformed lines (with --ledger, each run keeps its own)")
    p.add_argument("--mode", choices=["append", "overwrite"], default="append")
    p.add_argument("--ledger", help="run ledger; each run then writes new files' orders to <output-root>/run-<id>")

    p.add_argument("--nested", action="store_true", help="write the table set whose lines keep their lists")

    p = jobs.add_parser("order-fields", help="list every field of the order files, declared or not")
    p.add_argument("--job-name", required=True)
    p.add_argument("--input", required=True)
    p.add_argument("--output", required=True)

    p = jobs.add_parser("accounts-load", help="load account export CSV files into the key-value table")
    p.add_argument("--job-name", required=True)
    p.add_argument("--input", required=True)
    p.add_argument("--table", required=True)
    p.add_argument("--quarantine", required=True)
    p.add_argument("--capacity", type=float, required=True, help="table write capacity, items per second")
    p.add_argument("--ledger", help="run ledger; only new files are loaded")
    return parser


def main(argv: list[str] | None = None, spark=None) -> object:
    """Run one job; ``spark`` defaults to the active (or a new) session."""
    parser = _parser()
    args = parser.parse_args(argv)
    if args.job == "orders-normalize" and not (args.ledger or args.quarantine):
        parser.error("orders-normalize needs --quarantine or --ledger")
    if args.job == "orders-normalize" and args.ledger and args.nested:
        parser.error("--nested reads all files, so it takes no --ledger")
    if spark is None:
        from pyspark.sql import SparkSession
        spark = SparkSession.builder.appName(f"lakeshape-{args.job}").getOrCreate()

    if args.job == "email-summary":
        from lakeshape.plans.summary_store import run_email_summary
        return run_email_summary(spark, args.job_name, args.input, args.output, args.partition_by,
                                 args.quarantine)
    if args.job == "email-daily-merge":
        from lakeshape.plans.summary_store import run_daily_merge
        run_date = args.run_date or dt.datetime.now(dt.timezone.utc).date()
        return run_daily_merge(spark, args.job_name, args.input, args.store, run_date, args.allow_missing,
                               args.quarantine)
    if args.job == "email-backfill":
        from lakeshape.plans.summary_store import run_backfill
        return run_backfill(spark, args.job_name, args.input, args.store, args.first_day, args.last_day, args.run)
    if args.job in ("email-summary-stream", "email-activity-stream"):
        from lakeshape.session import configure_jobs
        from lakeshape.streaming.activity_stream import run_activity_stream
        from lakeshape.streaming.summary_stream import run_summary_stream
        configure_jobs(spark)
        run = run_summary_stream if args.job == "email-summary-stream" else run_activity_stream
        query = run(spark, args.input, args.store, args.checkpoint, available_now=not args.continuous)
        if args.continuous:
            query.awaitTermination()
        return query
    if args.job == "orders-normalize":
        from lakeshape.plans.orders import BUILDERS, NESTED_BUILDERS, run_normalize_new_orders, run_normalize_orders
        if args.ledger:
            return run_normalize_new_orders(spark, args.job_name, args.input, args.output_root, args.ledger)
        root = args.output_root.rstrip("/")
        outputs = {t: f"{root}/{t}" for t in (NESTED_BUILDERS if args.nested else BUILDERS)}
        return run_normalize_orders(spark, args.job_name, args.input, outputs, args.quarantine, args.mode, args.nested)
    if args.job == "order-fields":
        from lakeshape.plans.orders import run_field_profile
        return run_field_profile(spark, args.job_name, args.input, args.output)
    if args.job == "accounts-load":
        from lakeshape.plans.accounts import run_csv_to_key_value
        return run_csv_to_key_value(spark, args.job_name, args.input, args.table, args.quarantine,
                                    capacity_per_sec=args.capacity, ledger_path=args.ledger)
    raise ValueError(args.job)


if __name__ == "__main__":
    main(sys.argv[1:])
