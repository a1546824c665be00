"""Command-line interface. Structural errors exit with code 2; bad data does so only in strict mode."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from wattledger import __version__
from wattledger.catalog import discover_jobs
from wattledger.errors import ConfigurationError, WattledgerError
from wattledger.plans.provider_files import load_bulk_export
from wattledger.plans.reports import settle_landing
from wattledger.plans.settlement import settle_month
from wattledger.policy import DEFAULT_POLICY, ReadingPolicy
from wattledger.session import build_session
from wattledger.sources.contracts import FEED_CONTRACTS, FeedContract, contracts_to_df
from wattledger.sources.landing import read_contracts
from wattledger.sources.sinks import OutputFolder
from wattledger.sources.store import DEFAULT_BUCKETS
from wattledger.sources.tables import InputTables
from wattledger.streaming import meters, settlement, uploads
from wattledger.streaming.job import FeedJob
from wattledger.streaming.landing import LandingWatcher

log = logging.getLogger(__name__)

STREAMS = {
    "resettlement": settlement.Resettlement,
    "live-allocation": settlement.LiveAllocation,
    "correction-alerts": settlement.CorrectionAlerts,
    "daily-energy": meters.DailyEnergyJob,
    "power-half-hours": meters.PowerHalfHoursJob,
    "frozen-runs": meters.FrozenRunsJob,
    "meter-silences": meters.MeterSilencesJob,
    "upload-ingest": uploads.UploadIngestJob,
}


def _get_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _build_policy(args: argparse.Namespace) -> ReadingPolicy:
    return ReadingPolicy(
        args.zone, args.interpolate_max, args.estimate_max, args.run_min
    )


def _load_feeds(args: argparse.Namespace) -> Sequence[FeedContract]:
    return (
        read_contracts(_get_session(), args.contracts)
        if args.contracts
        else FEED_CONTRACTS
    )


def _run(args: argparse.Namespace) -> None:
    """Run settlement on provider CSV files and a JSON configuration, writing CSV and Markdown reports."""
    options = {
        "arrivals_dir": args.arrivals,
        "one_file": args.one_file,
        "strict": args.strict,
        "atomic": args.atomic,
    }
    settle_landing(
        _get_session(),
        args.config,
        args.data,
        args.out,
        _load_feeds(args),
        _build_policy(args),
        **options,
    )


def _settle(args: argparse.Namespace) -> None:
    """Run settlement on a folder of Parquet tables, writing the seven report tables."""
    settle_month(
        _get_session(),
        args.data,
        args.out,
        args.months,
        _build_policy(args),
        args.format,
        args.strict,
        args.atomic,
    )


def _watch(args: argparse.Namespace) -> None:
    """Ingest provider files as they arrive, maintaining a manifest and the current readings."""
    watcher = LandingWatcher(
        contracts_to_df(_get_session(), _load_feeds(args)), args.out, args.one_file
    )
    watcher.watch(args.data, args.every, args.max_bytes)


def _backfill(args: argparse.Namespace) -> None:
    """Backfill one provider's history from a few CSV files of any size."""
    spark = _get_session()
    contracts = {contract.provider: contract for contract in _load_feeds(args)}
    if args.provider not in contracts:
        raise ConfigurationError(f"there is no contract for {args.provider}")
    output = OutputFolder(spark, args.out)
    load_bulk_export(
        InputTables(spark, args.data),
        args.export,
        output,
        contracts[args.provider],
        ReadingPolicy(args.zone),
    )


def _run_job(args: argparse.Namespace) -> None:
    """Run a single job on a folder of Parquet tables, and write or show its result."""
    spark = _get_session()
    job = discover_jobs()[args.name]
    options = (
        {"out_dir": args.out} if "out_dir" in inspect.signature(job).parameters else {}
    )
    result_df = job(spark, args.data, **options)
    if args.out:
        OutputFolder(spark, args.out).write(f"results/{args.name}", result_df)
    else:
        result_df.show(truncate=60)


def _run_stream(args: argparse.Namespace) -> None:
    """Start or resume a streaming job on the files that arrive in an inbox."""
    options = (
        {"buckets": args.buckets} if issubclass(STREAMS[args.name], FeedJob) else {}
    )
    job = STREAMS[args.name](
        InputTables(_get_session(), args.data), args.out, **options
    )
    job.start(args.inbox, args.every, args.max_files).awaitTermination()


def _list_jobs(args: argparse.Namespace) -> None:
    """List the available jobs and their descriptions."""
    for name, job in discover_jobs().items():
        print(f"{name:29}{inspect.getdoc(job).splitlines()[0]}")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets ``handler`` to the function that runs it."""
    parser = argparse.ArgumentParser(
        prog="wattledger", description="Meter data quality and wheeling settlement."
    )
    parser.add_argument("--version", action="version", version=__version__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command_parser.set_defaults(handler=handler)
        return command_parser

    run = add_command("run", _run)
    run.add_argument(
        "--config",
        required=True,
        help="one JSON document, or a folder of JSON Lines tables",
    )
    run.add_argument(
        "--arrivals",
        help="a folder in which to note when files arrive; else their names decide",
    )

    watch = add_command("watch", _watch)
    watch.add_argument(
        "--max-bytes", type=int, help="about the most that one batch reads"
    )

    backfill = add_command("backfill", _backfill)
    backfill.add_argument(
        "--export", required=True, help="the folder with the provider's CSV files"
    )
    backfill.add_argument(
        "--provider",
        default=FEED_CONTRACTS[0].provider,
        help="whose they are (default: %(default)s)",
    )

    settle = add_command("settle", _settle)
    settle.add_argument(
        "--months",
        nargs="+",
        metavar="YYYY-MM",
        help="by default, all configured months",
    )
    settle.add_argument("--format", choices=["parquet", "csv"], default="parquet")

    job = add_command("job", _run_job)
    job.add_argument(
        "name",
        choices=discover_jobs(),
        metavar="NAME",
        help="a name from the list command",
    )
    job.add_argument(
        "--out", help="where to write; without it, the first rows are shown"
    )

    stream = add_command("stream", _run_stream)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--inbox",
        required=True,
        help="the folder with one subfolder of Parquet files per feed",
    )
    stream.add_argument(
        "--max-files", type=int, help="the most files per feed in one batch"
    )
    stream.add_argument(
        "--buckets",
        type=int,
        default=DEFAULT_BUCKETS,
        help="one per 20,000 meters; cannot change",
    )

    add_command("list", _list_jobs)

    for subparser in (run, watch):
        subparser.add_argument(
            "--data",
            required=True,
            help="the landing folder with the providers' CSV files",
        )
        subparser.add_argument(
            "--one-file",
            action="store_true",
            help="fail unless each provider has exactly one file",
        )
    for subparser in (run, watch, backfill):
        subparser.add_argument(
            "--contracts",
            help="JSON Lines with the providers' contracts, if not the built-in three",
        )
    for subparser in (stream, watch):
        subparser.add_argument(
            "--every",
            metavar="INTERVAL",
            help="such as '1 hour'; by default, catch up and stop",
        )
    for subparser in (settle, job, stream, backfill):
        subparser.add_argument(
            "--data", required=True, help="the folder with the <table>.parquet inputs"
        )
    for subparser in (run, settle, stream, watch, backfill):
        subparser.add_argument("--out", required=True, help="the folder to write to")
    for subparser in (run, settle, backfill):
        subparser.add_argument(
            "--zone",
            default=DEFAULT_POLICY.zone,
            help="an IANA zone (default: %(default)s)",
        )
    for subparser in (run, settle):
        subparser.add_argument(
            "--strict",
            action="store_true",
            help="fail and publish nothing unless all is billed",
        )
        subparser.add_argument(
            "--atomic",
            action="store_true",
            help="publish the tables together, as a numbered release",
        )
        rules_group = subparser.add_argument_group("rules")
        for limit in ("interpolate_max", "estimate_max", "run_min"):
            flag = f"--{limit.replace('_', '-')}"
            default = getattr(DEFAULT_POLICY, limit)
            rules_group.add_argument(
                flag,
                type=int,
                default=default,
                help="in half-hours (default: %(default)s)",
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("wattledger").setLevel(logging.INFO)
    try:
        args.handler(args)
    except WattledgerError as error:
        log.error("%s", error)
        return 2
    return 0
