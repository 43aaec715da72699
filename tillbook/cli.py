"""Consolidate daily sales, and run reports on them."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook import catalog
from tillbook.days import parse_day
from tillbook.errors import InputError, MissingInputError
from tillbook.plans.consolidation import (
    DuplicatePolicy,
    WriteMode,
    consolidate,
    run_daily_consolidation,
)
from tillbook.plans.corrections import merge_resent_orders, restate_refunds
from tillbook.plans.delivery import deliver_files, list_delivered_files
from tillbook.plans.erasure import erase_accounts
from tillbook.plans.history import query_history
from tillbook.plans.outputs import Outputs
from tillbook.plans.reruns import resume
from tillbook.session import build_session
from tillbook.sources.inputs import read_inputs, read_refunds
from tillbook.storage import files
from tillbook.streaming.consolidation import consolidate_arrivals

logger = logging.getLogger("tillbook")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. Return 0 on success or 1 on invalid input; usage errors exit with 2."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in sorted(catalog.discover_jobs().items()):
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return 0
    if getattr(args, "last_day", None) and args.last_day < args.first_day:
        parser.error("the last day is before the first")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        args.action(build_session(args.master), args)
    except InputError as error:
        logger.error("%s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillbook", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(dest="command", required=True)

    input_opts, output_opts, dedup_opts, mode_opts, save_opts = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    input_opts.add_argument(
        "--input", required=True, help="folder with the input tables or exports"
    )
    output_opts.add_argument(
        "--output", required=True, help="folder with the published outputs"
    )
    dedup_opts.add_argument(
        "--duplicates",
        type=DuplicatePolicy,
        choices=list(DuplicatePolicy),
        default=DuplicatePolicy.ACCUMULATE,
    )
    mode_opts.add_argument(
        "--mode", type=WriteMode, choices=list(WriteMode), default=WriteMode.APPEND
    )
    save_opts.add_argument(
        "--save", help="write the whole result here as Parquet, not a preview"
    )

    def add_command(
        name: str, action, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=action.__doc__, parents=parents)
        subparser.set_defaults(action=action)
        return subparser

    consolidate_parser = add_command(
        "consolidate", _cmd_consolidate, input_opts, output_opts, dedup_opts, mode_opts
    )
    for date_range_parser in (
        consolidate_parser,
        add_command("deliver", _cmd_deliver_files, input_opts, output_opts, save_opts),
    ):
        date_range_parser.add_argument(
            "first_day",
            nargs="?",
            type=_parse_day_arg,
            help="default: all delivered days",
        )
        date_range_parser.add_argument(
            "last_day", nargs="?", type=_parse_day_arg, help="default: the first day"
        )
    consolidate_parser.add_argument("--skip-missing-days", action="store_true")
    morning_parser = add_command(
        "morning", _cmd_morning, input_opts, output_opts, dedup_opts, mode_opts
    )
    morning_parser.add_argument(
        "--run-date", type=_parse_day_arg, help="default: today in the shop's time zone"
    )
    add_command("resume", _cmd_resume, input_opts, output_opts, dedup_opts)
    add_command("arrivals", _cmd_arrivals, input_opts, output_opts, dedup_opts)
    add_command("restate-refunds", _cmd_restate_refunds, input_opts, output_opts)
    add_command(
        "merge-resent",
        _cmd_merge_resent,
        input_opts,
        output_opts,
        dedup_opts,
        save_opts,
    )
    erase_parser = add_command("erase", _cmd_erase, output_opts)
    erase_parser.add_argument(
        "accounts", help="Parquet table with the customer_id of each account"
    )
    add_command("sql", _cmd_sql, output_opts, save_opts).add_argument("statement")
    run_parser = add_command("run", _cmd_run, input_opts, save_opts)
    run_parser.add_argument("job", type=_parse_job_arg)
    run_parser.add_argument(
        "--output", help="folder for the job's own tables; default: a trial folder"
    )
    subparsers.add_parser("list", help="List the jobs that `run` knows.")
    return parser


def _parse_day_arg(text: str) -> date:
    try:
        return parse_day(text)
    except ValueError:
        raise argparse.ArgumentTypeError(f"{text!r} is not a real YYYY-MM-DD") from None


def _parse_job_arg(name: str) -> catalog.Job:
    try:
        return catalog.discover_jobs()[name]
    except KeyError:
        raise argparse.ArgumentTypeError(
            f"there is no job {name!r}; see `list`"
        ) from None


def _cmd_consolidate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Consolidate and publish a day, a range of days, or all days."""
    consolidate(
        spark,
        args.input,
        args.output,
        args.first_day,
        args.last_day,
        duplicates=args.duplicates,
        mode=args.mode,
        skip_missing_days=args.skip_missing_days,
    )


def _cmd_deliver_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export summaries and rejects as dated flat files, and show their control totals."""
    deliver_files(spark, args.input, args.output, args.first_day, args.last_day)
    _write_or_show(list_delivered_files(spark, args.output), args.save)


def _cmd_morning(spark: SparkSession, args: argparse.Namespace) -> None:
    """Consolidate and publish yesterday's file."""
    run_daily_consolidation(
        spark,
        args.input,
        args.output,
        args.run_date,
        duplicates=args.duplicates,
        mode=args.mode,
    )


def _cmd_resume(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish every delivered day whose output is missing or partially written."""
    _log_if_up_to_date(
        resume(spark, args.input, args.output, duplicates=args.duplicates)
    )


def _cmd_arrivals(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the order files that have arrived since the last run."""
    _log_if_up_to_date(
        consolidate_arrivals(spark, args.input, args.output, duplicates=args.duplicates)
    )


def _cmd_restate_refunds(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge late refunds into both history tables."""
    _log_if_up_to_date(
        restate_refunds(
            _require_published_outputs(spark, args.output),
            read_refunds(spark, args.input),
        )
    )


def _cmd_merge_resent(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge corrected daily files into the order history, and show the changes."""
    resent_inputs = read_inputs(spark, args.input, orders_table="order_resends")
    changes_df = merge_resent_orders(
        _require_published_outputs(spark, args.output), resent_inputs, args.duplicates
    )
    _write_or_show(changes_df, args.save)


def _cmd_erase(spark: SparkSession, args: argparse.Namespace) -> None:
    """Erase accounts from the stored customer exports and the order history."""
    output_dir = _require_published_outputs(spark, args.output).folder
    for table, days in erase_accounts(
        spark.read.parquet(args.accounts), output_dir
    ).items():
        logger.info("Rewrote %d day(s) of %s", len(days), table)


def _cmd_sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Query the tables orders_clean and daily_city_sales."""
    _write_or_show(
        query_history(_require_published_outputs(spark, args.output), args.statement),
        args.save,
    )


def _cmd_run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a report, check, model, stream or load by name."""
    job_kwargs = {"output_dir": args.output} if catalog.writes_outputs(args.job) else {}
    _write_or_show(args.job(spark, args.input, **job_kwargs), args.save)


def _require_published_outputs(spark: SparkSession, output_dir: str) -> Outputs:
    """Return the outputs. Raise if the path is missing, so a typo is not read as empty history."""
    if not files.exists(spark, output_dir):
        raise MissingInputError(f"Nothing has been published in {output_dir}")
    return Outputs(spark, output_dir)


def _log_if_up_to_date(changed_days: list[date]) -> None:
    if not changed_days:
        logger.info("Everything is up to date")


def _write_or_show(df: DataFrame, path: str | None) -> None:
    if path:
        df.write.parquet(path)
    else:
        df.show(truncate=False)
