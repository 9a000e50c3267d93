"""Command-line interface: `python -m roastledger <command> ...`."""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import pkgutil
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roastledger import exports, queries
from roastledger.analysis import SalesAnalysis
from roastledger.functions.channels import CHANNELS
from roastledger.functions.times import compile_time_format
from roastledger.session import build_session, session_conf
from roastledger.settings import DEFAULTS, DateWindow, ProductRules, Settings
from roastledger.sources.archive import SalesArchive
from roastledger.sources.deliveries import read_files, recover
from roastledger.sources.feeds import (
    CUSTOMERS,
    FEEDS,
    SKU_LIST,
    TRANSACTIONS,
    InputError,
)
from roastledger.sources.inputs import (
    csv_inputs,
    has_input,
    is_parquet,
    resolve_input_path,
    load_lines_zone_map,
    read_exports,
)
from roastledger.sources.publishing import (
    METHOD_KEY,
    METHODS,
    published,
    unused_attempts,
)
from roastledger.sources.releases import Releases
from roastledger.stores.change_feed import SummaryFeed
from roastledger.stores.fact import FactStore, compute_content_digest
from roastledger.stores.history import SHEETS, CatalogHistory
from roastledger.stores.ledger import Ledger
from roastledger.streaming.aggregates import (
    LiveCustomerFirstSeen,
    LiveSummaries,
    LiveUnmatchedSkus,
)
from roastledger.streaming.fact import LiveFact
from roastledger.streaming.forecast import LiveForecast
from roastledger.streaming.inbox import Inbox
from roastledger.streaming.takings import LiveDailySales

LIVE_JOBS = ("fact", "summaries", "unmatched", "takings", "forecast", "sightings")


def reports() -> dict[str, Callable[..., DataFrame]]:
    """Discover the report functions in `roastledger.queries`, keyed by name."""
    query_modules = [
        importlib.import_module(module_info.name)
        for module_info in pkgutil.iter_modules(
            queries.__path__, f"{queries.__name__}."
        )
    ]
    return {
        name: func
        for module in query_modules
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if inspect.getmodule(func) is module
        and "folder" in inspect.signature(func).parameters
    }


def _time_form(form: str) -> str:
    try:
        compile_time_format(form)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error
    return form


def _build_parser() -> argparse.ArgumentParser:
    iso_date = date.fromisoformat
    window = DEFAULTS.window
    job = argparse.ArgumentParser(add_help=False)
    job.add_argument("--input", help="folder with the inputs, as CSV or Parquet")
    for feed in FEEDS:
        option = f"--{feed.name.replace('_', '-')}"
        job.add_argument(
            option, metavar="PATH", help="this input, in place of that in --input"
        )
    job.add_argument(
        "--output", required=True, help="the job's own folder for its results"
    )
    job.add_argument(
        "--start", type=iso_date, default=window.start, help="first day analysed"
    )
    job.add_argument(
        "--end", type=iso_date, default=window.end, help="first day left out"
    )
    job.add_argument(
        "--origin-month", type=iso_date, default=window.origin_month, help="month 1"
    )
    job.add_argument(
        "--time-form",
        type=_time_form,
        action="append",
        default=[],
        help="also read times such as 'YYYY-MM-DD HH:MM'; may be repeated",
    )
    job.add_argument(
        "--year", type=int, default=DEFAULTS.forecast_year, help="year to forecast"
    )
    job.add_argument(
        "--strict-units", action="store_true", help="fail on an unknown unit code"
    )
    job.add_argument(
        "--quarantine", help="set unreadable CSV records aside here and go on"
    )
    job.add_argument(
        "--infer-times", action="store_true", help="work out each export's time form"
    )
    job.add_argument(
        "--infer-types", action="store_true", help="type undeclared CSV columns"
    )
    pruning = job.add_mutually_exclusive_group()
    pruning.add_argument(
        "--archive", help="read the window's lines from this `archive` folder"
    )
    pruning.add_argument(
        "--zone-map", help="skip files of lines by this `index` folder"
    )
    job.add_argument(
        "--publish-by", choices=METHODS, help="by default, what suits the storage"
    )

    parser = argparse.ArgumentParser(
        prog="roastledger", description="Coffee sales analytics."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser(
        "run", parents=[job], help="write all six outputs of the analysis"
    )
    commands.add_parser("dimension", parents=[job], help="write the SKU dimension")
    fact = commands.add_parser("fact", parents=[job], help="write the sales fact")
    fact.add_argument("--channel", choices=CHANNELS, help="only this selling channel")
    commands.add_parser("summaries", parents=[job], help="write the dashboard feed")
    commands.add_parser("forecast", parents=[job], help="write the wholesale forecast")
    release = commands.add_parser(
        "release", parents=[job], help="publish single dashboard files"
    )
    release.add_argument(
        "--number", type=int, help="the release's number; by default the next"
    )
    release.add_argument(
        "--restore", type=int, metavar="N", help="make release N current again"
    )
    report = commands.add_parser(
        "report", parents=[job], help="write any report as Parquet"
    )
    report.add_argument("name", choices=reports(), metavar="NAME", help="see `list`")
    report.add_argument(
        "--store", help="where merges keep their tables from run to run"
    )
    load = commands.add_parser(
        "load", parents=[job], help="add the lines to a stored fact"
    )
    archive = commands.add_parser(
        "archive", parents=[job], help="add the raw lines to an archive"
    )
    for command in (load, archive):
        command.add_argument(
            "--batch", type=int, required=True, help="this delivery's number"
        )
    changes = commands.add_parser(
        "changes", parents=[job], help="follow a re-sent export"
    )
    commands.add_parser(
        "history", parents=[job], help="keep every version of each product"
    )
    commands.add_parser(
        "index", parents=[job], help="map the times in Parquet files of lines"
    )
    refresh = commands.add_parser(
        "refresh", parents=[job], help="take in new files and republish"
    )
    refresh.add_argument(
        "--release-to", metavar="DIR", help="also release the dashboard's files"
    )
    commands.add_parser(
        "recover", parents=[job], help="split damaged CSV files into records"
    )
    follow = commands.add_parser(
        "follow", parents=[job], help="keep a result current as a stream"
    )
    follow.add_argument("job", choices=LIVE_JOBS)
    follow.add_argument(
        "--inbox", required=True, help="folder in which Parquet files arrive"
    )
    follow.add_argument(
        "--every", help="such as '5 minutes'; by default, stop when caught up"
    )
    for command in (fact, load, follow, release, changes):
        command.add_argument(
            "--dimension", help="output folder of an earlier `dimension` or `run`"
        )
    where = commands.add_parser(
        "where", help="list a folder's results and unused attempts"
    )
    where.add_argument("--output", required=True, help="the folder of an earlier job")
    commands.add_parser("list", help="describe the reports")
    return parser


def _settings(args: argparse.Namespace) -> Settings:
    return Settings(
        window=DateWindow(
            args.start, args.end, args.origin_month, tuple(args.time_form)
        ),
        rules=ProductRules(strict_units=args.strict_units),
        forecast_year=args.year,
        input_paths={
            feed.name: path for feed in FEEDS if (path := getattr(args, feed.name))
        },
        quarantine=args.quarantine,
        infer_times=args.infer_times,
        infer_types=args.infer_types,
        archive=args.archive,
    )


def _write_report(analysis: SalesAnalysis, args: argparse.Namespace) -> None:
    report = reports()[args.name]
    accepts_store = "store" in inspect.signature(report).parameters
    with exports.stage_outputs(analysis.spark, args.output) as staging_dir:
        kwargs = (
            {"store": args.store or f"{staging_dir}/store"} if accepts_store else {}
        )
        report_df = report(analysis.spark, args.input, analysis.settings, **kwargs)
        report_df.write.parquet(f"{staging_dir}/{args.name}")


def _start_stream(analysis: SalesAnalysis, args: argparse.Namespace) -> StreamingQuery:
    spark = analysis.spark
    settings = analysis.settings
    feed = CUSTOMERS if args.job == "sightings" else TRANSACTIONS
    source = Inbox(spark, args.inbox, feed, interval=args.every)
    job_args = (spark, args.output, settings.window)
    match args.job:
        case "fact":
            return LiveFact(*job_args).start(source, analysis.dimension)
        case "summaries":
            return LiveSummaries(*job_args).start(source, analysis.dimension)
        case "unmatched":
            return LiveUnmatchedSkus(*job_args).start(source, analysis.weighed_skus)
        case "takings":
            return LiveDailySales(*job_args).start(source)
        case "sightings":
            return LiveCustomerFirstSeen(*job_args).start(source)
    job = LiveForecast(spark, args.output, settings)
    return job.start(source, analysis.dimension, analysis.customer_growth)


def _get_input_paths(settings: Settings) -> Mapping[str, str]:
    if not settings.input_paths:
        raise InputError("Name the delivered files by feed, as in --transactions PATH")
    return settings.input_paths


def _publish_release(
    analysis: SalesAnalysis, args: argparse.Namespace
) -> exports.Report:
    if args.restore is None:
        release = exports.release_dashboard(analysis, args.output, args.number)
    else:
        release = Releases(analysis.spark, args.output).restore(args.restore)
    record_counts = {name: entry.records for name, entry in release.files.items()}
    return {
        "output": release.folder,
        "release_no": release.number,
        "records": record_counts,
    }


def _refresh_ledger(
    analysis: SalesAnalysis, args: argparse.Namespace
) -> exports.Report:
    """Initialize the ledger, or refresh it from per-feed paths, falling back to `--input`."""
    spark = analysis.spark
    settings = analysis.settings
    ledger = Ledger(spark, args.output, settings)
    paths = settings.input_paths
    if not ledger.exists():
        metrics = ledger.found_from_files(args.input)
    elif args.input and not paths:
        metrics = ledger.refresh_from_files(csv_inputs(spark, args.input, settings))
    else:
        metrics = ledger.refresh_from_files(paths)
    if args.release_to:
        metrics["release"] = ledger.release(args.release_to).folder
    return {"output": ledger.outputs(), **metrics}


def _has_stable_row_ids(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> bool:
    """Return whether `row_id` is stable across runs. Numbering restarts for CSV inputs."""
    return bool(settings.archive) or is_parquet(
        resolve_input_path(spark, args.input, TRANSACTIONS, settings)
    )


def _archive_sales(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> exports.Report:
    """Archive the raw sales lines. CSV row ids are offset to follow all archived rows."""
    archive = SalesArchive.under(spark, args.output, settings)
    lines = read_exports(
        spark, args.input, TRANSACTIONS, replace(settings, infer_types=False)
    )
    has_stable_ids = _has_stable_row_ids(spark, args, settings)
    archive.add(
        args.batch, lines if has_stable_ids else archive.after_stored_lines(lines)
    )
    return {"finished_batches": archive.batches(), **archive.skipping(settings.window)}


def _process_changes(
    analysis: SalesAnalysis, args: argparse.Namespace
) -> exports.Report:
    """Update the summary change feed from a re-sent export.

    The stored dimension is reused unless a new one, or any of its inputs, is provided.
    """
    spark = analysis.spark
    settings = analysis.settings
    feed = SummaryFeed(spark, args.output)
    new_dimension = None
    inputs_exist = (
        has_input(spark, args.input, src, settings) for src in (*SHEETS, SKU_LIST)
    )
    if not feed.exists():
        feed.start(analysis.dimension)
    elif args.dimension or any(inputs_exist):
        new_dimension = analysis.dimension
    months = feed.follow(
        analysis.input(TRANSACTIONS), settings.window, dimension=new_dimension
    )
    return {"months_rewritten": list(map(str, months))}


def _run(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> exports.Report:
    analysis = SalesAnalysis.from_folder(spark, args.input, settings)
    if getattr(args, "dimension", None):
        analysis = analysis.using(exports.read_dimension(spark, args.dimension))
    match args.command:
        case "run":
            return exports.run_full_analysis(spark, args.input, args.output, settings)
        case "dimension":
            exports.export_dimension(analysis, args.output)
        case "fact":
            return exports.export_fact(analysis, args.output, args.channel)
        case "summaries":
            exports.export_summaries(analysis, args.output)
        case "forecast":
            return exports.export_forecast(analysis, args.output)
        case "release":
            return _publish_release(analysis, args)
        case "report":
            _write_report(analysis, args)
        case "load":
            store = FactStore(spark, args.output, settings.window)
            lines = analysis.input(TRANSACTIONS)
            digest = (
                ""
                if _has_stable_row_ids(spark, args, settings)
                else compute_content_digest(lines)
            )
            store.load(args.batch, lines, analysis.dimension, digest)
            return {"finished_batches": store.finished_batches()}
        case "archive":
            return _archive_sales(spark, args, settings)
        case "index":
            zone_map = load_lines_zone_map(spark, args.input, args.output, settings)
            return {
                "files_mapped": zone_map.update(),
                **zone_map.skipping(settings.window),
            }
        case "changes":
            return _process_changes(analysis, args)
        case "history":
            history = CatalogHistory(spark, args.output)
            if history.exists():
                history.extend_from_files(_get_input_paths(settings))
            else:
                history.found(*analysis.inputs(*SHEETS))
            return {"revision": history.latest_revision()}
        case "refresh":
            return _refresh_ledger(analysis, args)
        case "recover":
            records = read_files(spark, _get_input_paths(settings))
            with exports.stage_outputs(spark, args.output) as staging_dir:
                quarantine = settings.quarantine or f"{staging_dir}/quarantine"
                recover(records, quarantine).write.parquet(f"{staging_dir}/records")
        case "follow":
            _start_stream(analysis, args).awaitTermination()
    return {}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print its output path and metrics as JSON."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, report in reports().items():
            print(f"{name:30} {inspect.getdoc(report).splitlines()[0]}")
        return
    if args.command == "where":
        lookup_args = (build_session(), args.output)
        status = {
            "published": published(*lookup_args),
            "unused": unused_attempts(*lookup_args),
        }
        print(json.dumps(status, indent=2))
        return
    if args.start >= args.end:
        parser.error("--start must come before --end")
    if (args.archive or args.zone_map) and args.command in (
        "refresh",
        "archive",
        "index",
    ):
        parser.error(
            "this command takes all lines, so none can be skipped for the window"
        )
    if args.infer_times and (args.zone_map or args.command == "index"):
        parser.error(
            "times are inferred from whole exports; use --time-form, or an archive"
        )
    if args.infer_times and args.command == "follow":
        parser.error(
            "a stream never sees a whole export to infer times from; use --time-form"
        )
    spark = build_session()
    try:
        with session_conf(
            spark, {METHOD_KEY: args.publish_by} if args.publish_by else {}
        ):
            metrics = _run(spark, args, _settings(args))
    except InputError as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    print(json.dumps({"output": args.output, **metrics}, indent=2))
