"""Command-line interface. See `python -m feewright --help` for usage."""

import argparse
import dataclasses
import datetime as dt
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from feewright.limits import Limits
from feewright.operators.paging import LayoutError
from feewright.plans import payment_run
from feewright.plans.payment_book import OpenRunError, PaymentBook
from feewright.plans.reconciliation import reconcile
from feewright.queries import (
    audits,
    estimates,
    payment_runs,
    registry,
    reports,
    statements,
    streams,
    upkeep,
    uploads,
)
from feewright.schema import SchemaError
from feewright.session import build_session
from feewright.sources.uploads import ID_INDEX, read_folder
from feewright.storage.table import Table

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    payment_runs,
    statements,
    uploads,
    upkeep,
    audits,
    registry,
    reports,
    streams,
    estimates,
)


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in get_all_queries().items():
            print(f"{name:28} {inspect.getdoc(query)}")
        return 0
    try:
        result = args.run(build_session(), args)
    except (
        payment_run.QuarantineError,
        SchemaError,
        LayoutError,
        OpenRunError,
        FileNotFoundError,
    ) as error:
        print(f"feewright: {error}", file=sys.stderr)
        return 1
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(truncate=100)
    return 0


def get_all_queries() -> dict[str, Query]:
    """Return the public query functions in `feewright.queries`, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="feewright", description="Fee-for-service payouts on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe the ready-made queries")

    def add_command(
        name: str, handler: Callable[[SparkSession, argparse.Namespace], DataFrame]
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.add_argument(
            "--save",
            metavar="PATH",
            help="write the whole result here as Parquet instead of showing it",
        )
        sub.set_defaults(run=handler)
        return sub

    def add_payment_options(sub: argparse.ArgumentParser, input_help: str) -> None:
        sub.add_argument("input", help=input_help)
        sub.add_argument("output", help="folder for the archives and reports")
        sub.add_argument(
            "--run-date",
            type=dt.date.fromisoformat,
            default=dt.date.today(),
            help="default: today",
        )
        sub.add_argument(
            "--strict",
            action="store_true",
            help="stop at a faulty row instead of quarantining it",
        )
        sub.add_argument(
            "--include-unconfirmed", action="store_true", help="pay every unsent visit"
        )
        sub.add_argument(
            "--aligned-footers",
            action="store_true",
            help="put every total on the same sheet row",
        )
        sub.add_argument(
            "--volume-mb",
            type=int,
            default=Limits().volume_bytes >> 20,
            help="size of archive volumes",
        )

    folder_parser = add_command("pay-folder", _pay_folder)
    add_payment_options(folder_parser, "folder of ledger workbooks")
    folder_parser.add_argument(
        "--each", action="store_true", help="give every workbook an archive of its own"
    )
    folder_parser.add_argument(
        "--day-first", action="store_true", help="read 03/04/2023 as 3 April"
    )
    folder_parser.add_argument(
        "--repair",
        action="store_true",
        help="also pay values such as 27.12.2022 and R$ 150,00",
    )
    folder_parser.add_argument(
        "--date-format",
        action="append",
        default=[],
        metavar="PATTERN",
        help="such as dd.MM.yyyy",
    )
    folder_parser.add_argument(
        "--null-value",
        action="append",
        default=[],
        metavar="TEXT",
        help="text that means blank",
    )

    ledger_parser = add_command("pay-ledger", _pay_ledger)
    add_payment_options(ledger_parser, "ledger table in Parquet")
    ledger_parser.add_argument(
        "--shards",
        type=int,
        help="write so many independent archives; run again to resume",
    )
    ledger_parser.add_argument(
        "--at-most", type=int, help="with --shards: stop after so many archives"
    )

    month_parser = add_command("pay-month", _pay_month)
    add_payment_options(
        month_parser, "ledger table in Parquet, whose new rows are added to the book"
    )
    month_parser.add_argument(
        "--edits",
        metavar="PATH",
        help="ledger edits in Parquet, to merge before the run",
    )

    reconcile_parser = add_command("reconcile", _reconcile)
    reconcile_parser.add_argument("archive", help="a published archive")
    reconcile_parser.add_argument("ledger", help="ledger table in Parquet")
    reconcile_parser.add_argument(
        "output", help="folder for the tables of differences and faults"
    )

    query_parser = add_command("query", _query)
    query_parser.add_argument(
        "name", choices=get_all_queries(), metavar="name", help="see the list command"
    )
    query_parser.add_argument("data_dir", help="folder with the Parquet tables")

    add_command("table", _table).add_argument("path", help="such as OUTPUT/quarantine")
    return parser


def _build_run_options(args: argparse.Namespace) -> payment_run.RunOptions:
    return payment_run.RunOptions(
        strict=args.strict,
        require_confirmed=not args.include_unconfirmed,
        aligned_footers=args.aligned_footers,
        limits=Limits(volume_bytes=args.volume_mb << 20),
    )


def _pay_folder(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Pay the visits in a folder of workbooks."""
    options = dataclasses.replace(
        _build_run_options(args),
        day_first=args.day_first,
        repair=args.repair,
        date_formats=tuple(args.date_format),
        null_values=tuple(args.null_value),
    )
    if args.each:
        files = read_folder(spark, args.input, f"{args.output}/{ID_INDEX}")
        return payment_run.pay_each_upload(files, args.output, args.run_date, options)
    return payment_run.pay_folder(
        spark, args.input, args.output, args.run_date, options
    )


def _pay_ledger(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Pay the visits in a ledger table."""
    ledger = spark.read.parquet(args.input)
    if args.shards:
        return payment_run.pay_in_shards(
            ledger,
            args.output,
            args.run_date,
            args.shards,
            args.at_most,
            _build_run_options(args),
        )
    return payment_run.pay_ledger(
        ledger, args.output, args.run_date, _build_run_options(args)
    )


def _pay_month(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Pay and close one run of the payment book in the output folder, which never pays a visit twice."""
    book = PaymentBook(spark, args.output)
    book.add_rows(spark.read.parquet(args.input))
    if args.edits:
        book.merge(spark.read.parquet(args.edits))
    return book.run(args.run_date, _build_run_options(args))


def _reconcile(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compare a published archive with the ledger as it is now."""
    return reconcile(args.archive, spark.read.parquet(args.ledger), args.output)


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a ready-made query."""
    return get_all_queries()[args.name](spark, args.data_dir)


def _table(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Read a table that a job has stored."""
    return Table(spark, args.path).read()
