"""Run the jobs from the command line: ``python -m makeready --help``."""

import argparse
import inspect
import os
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, datetime, time
from functools import partial
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from makeready import models, plans, streaming
from makeready.plans import corrections, dashboard, privacy, reports
from makeready.plans.export_changes import compare_exports
from makeready.plans.incremental import IncrementalReport
from makeready.plans.inputs import load_completed_plans
from makeready.rules import DEFAULT_RULES, ShopRules
from makeready.session import build_session
from makeready.sources.files import read_fields
from makeready.sources.layouts import ENTRY_CSV
from makeready.sources.published import DatabaseStore, FolderStore, ReportStore
from makeready.sources.stored import DEFAULT_NUM_BUCKETS
from makeready.sources.tables import read_table, stream_table
from makeready.streaming.batches import run_available_now
from makeready.streaming.completed_work import ChangesAfterCompletion
from makeready.streaming.entry_files import EntryLoader
from makeready.streaming.late_entries import LateEntries
from makeready.streaming.live_machines import IdleEpisodes, MachineStatusBoard
from makeready.streaming.live_report import LiveShiftReport
from makeready.streaming.overruns import OverrunAlerts
from makeready.streaming.totals import CorrectedHours, ShiftOutput

# Secrets come from the environment, since command lines show up in process lists and logs.
SECRET_VARIABLE = "MAKEREADY_SECRET"
LOGIN_VARIABLES = {"user": "MAKEREADY_DB_USER", "password": "MAKEREADY_DB_PASSWORD"}

STREAMING_JOBS = (
    "entry-files",
    "shift-report",
    "shift-output",
    "corrected-hours",
    "machine-status",
    "idle-episodes",
    "overrun-alerts",
    "late-entries",
    "changes-after-completion",
)

_DATA_HELP = "folder of the raw Parquet tables"
_TARGET_HELP = "folder of the published report, or a JDBC URL"
_FOLDER_HELP = "folder of the published report"


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse ``argv`` and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    args.command(spark or build_session(local_cores=args.cores), args)


def get_batch_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the jobs whose only required parameters are ``spark`` and ``data_dir``, by name."""
    jobs = {}
    for package in (plans, streaming, models):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, job in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                parameters = inspect.signature(job).parameters.values()
                required = [
                    param.name for param in parameters if param.default is param.empty
                ]
                if required == ["spark", "data_dir"] and not name.startswith(
                    ("_", "load_")
                ):
                    jobs[name] = job
    return jobs


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the shift report from the raw tables."""
    exports = _read_tables(spark, args, "time_entries", "production_plans")
    reports.refresh_report(
        *exports, _create_store(spark, args.target), _rules(args), args.strict
    )


def _refresh_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the shift report from the text exports."""
    store = _create_store(spark, args.target)
    reports.refresh_report_from_files(
        spark,
        args.entries,
        args.plans,
        store,
        args.quarantine,
        _rules(args),
        args.strict,
    )


def _machine_report_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compute the machine report from the text exports and write it as Parquet."""
    report = reports.compute_machine_report_from_files(
        spark, args.entries, args.plans, args.quarantine, _rules(args), args.strict
    )
    report.write.parquet(args.out)


def _compare(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the diff between two full CSV exports of the time log."""
    old, new = (
        read_fields(spark, path, ENTRY_CSV, ENTRY_CSV.fields)
        for path in (args.old, args.new)
    )
    compare_exports(old, new, f"{args.out}/changes").write.parquet(
        f"{args.out}/summary"
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the shift report and store its inputs for incremental updates."""
    report = IncrementalReport(spark, args.folder, _rules(args), args.buckets)
    report.load(*_read_tables(spark, args, "time_entries", "production_plans"))


def _update(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply the update feeds to a loaded report."""
    report = IncrementalReport(spark, args.folder, _rules(args))
    report.apply(*_read_tables(spark, args, "entry_updates", "plan_updates"))


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild one month of a published report from corrected data."""
    corrected = corrections.load_corrections(spark, args.data)
    store = FolderStore(spark, args.folder)
    corrections.rebuild_month(
        store, corrected.entries(), corrected.plans(), args.month, _rules(args)
    )


def _series(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export one filtered series of the published report as a JSON array."""
    report = _create_store(spark, args.target).read()
    dashboard.export_series(report, args.out, args.month, args.machine, args.shift)


def _export_json(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export every monthly series of the published report as JSON."""
    dashboard.export_json(
        dashboard.build_monthly_payloads(_create_store(spark, args.target).read()),
        args.out,
    )


def _pseudonymise(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy tab-separated log files, replacing employee names with pseudonyms."""
    if not os.environ.get(SECRET_VARIABLE):
        raise SystemExit(
            f"set {SECRET_VARIABLE} to the secret that pseudonyms depend on"
        )
    privacy.pseudonymise_files(
        spark, args.entries, args.out, os.environ[SECRET_VARIABLE]
    )


def _follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job that updates its output table as files arrive."""
    writer = _build_stream_writer(spark, args)
    if args.once:
        run_available_now(writer)
    else:
        writer.trigger(processingTime=args.every).start().awaitTermination()


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a batch job on a data folder and write the result as Parquet."""
    job = get_batch_jobs()[args.result]
    rules = _rules(args)
    if "rules" in inspect.signature(job).parameters:
        job = partial(job, rules=rules)
    elif rules != DEFAULT_RULES:
        raise SystemExit(f"{args.result} runs under the default rules only")
    job(spark, args.data).write.parquet(args.out)


def _build_stream_writer(
    spark: SparkSession, args: argparse.Namespace
) -> DataStreamWriter:
    def read_stream(table: str) -> DataFrame:
        return stream_table(spark, args.data, table)

    output_dir, rules = args.out, _rules(args)
    match args.job:
        case "entry-files":
            return EntryLoader(spark, output_dir).follow(args.data)
        case "changes-after-completion":
            changes_job = ChangesAfterCompletion(
                spark, output_dir, args.standing_orders, args.lanes
            )
            return changes_job.follow(
                read_stream("entry_updates"), read_stream("plan_updates")
            )
        case "corrected-hours":
            hours_job = CorrectedHours(spark, output_dir, rules, args.buckets)
            hours_job.load(read_table(spark, args.data, "time_entries"))
            return hours_job.follow(read_stream("entry_updates"))
        case "shift-report":
            completed_plans = load_completed_plans(spark, args.data)
            job = LiveShiftReport(completed_plans, output_dir, rules, args.buckets)
        case "shift-output":
            job = ShiftOutput(spark, output_dir, rules)
        case "machine-status":
            job = MachineStatusBoard(spark, output_dir)
        case "idle-episodes":
            job = IdleEpisodes(spark, output_dir)
        case "overrun-alerts":
            job = OverrunAlerts(spark, output_dir, rules, args.buckets)
        case "late-entries":
            job = LateEntries(spark, output_dir, rules)
    return job.follow(read_stream("time_entries"))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="makeready", description="Shop-floor analytics on Spark."
    )
    parser.add_argument("--cores", type=int, help="run locally on this many cores")
    parser.add_argument("--press-stage", type=int, default=DEFAULT_RULES.press_stage)
    parser.add_argument("--overrun-cap", type=float, default=DEFAULT_RULES.overrun_cap)
    parser.add_argument(
        "--day-cutoff", type=time.fromisoformat, default=DEFAULT_RULES.day_cutoff
    )
    parser.add_argument(
        "--first-shift-start",
        type=time.fromisoformat,
        default=DEFAULT_RULES.first_shift_start,
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, **path_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for option, help_text in path_options.items():
            subparser.add_argument(f"--{option}", required=True, help=help_text)
        return subparser

    file_options = {
        "entries": "comma-separated log file, or a folder of them",
        "plans": "tab-separated plan file, or a folder of them",
        "quarantine": "folder for lines with too many fields",
    }
    for report_parser in (
        add_command("refresh", _refresh, data=_DATA_HELP, target=_TARGET_HELP),
        add_command(
            "refresh-files", _refresh_files, **file_options, target=_TARGET_HELP
        ),
        add_command(
            "machine-report-files",
            _machine_report_files,
            **file_options,
            out="a new folder",
        ),
    ):
        report_parser.add_argument(
            "--strict", action="store_true", help="stop on an unreadable number"
        )
    add_command(
        "compare",
        _compare,
        old="the earlier log",
        new="the later log",
        out="a new folder",
    )
    load_parser = add_command("load", _load, data=_DATA_HELP, folder=_FOLDER_HELP)
    add_command("update", _update, data=_DATA_HELP, folder=_FOLDER_HELP)
    backfill_parser = add_command(
        "backfill", _backfill, data=_DATA_HELP, folder=_FOLDER_HELP
    )
    backfill_parser.add_argument(
        "--month", required=True, type=_month, help="such as 2024-01"
    )
    series_parser = add_command(
        "series", _series, target=_TARGET_HELP, out="folder for the JSON"
    )
    for flag in ("--month", "--machine", "--shift"):
        series_parser.add_argument(flag)
    add_command(
        "export-json", _export_json, target=_TARGET_HELP, out="folder for the JSON"
    )
    add_command(
        "pseudonymise",
        _pseudonymise,
        entries="log file, or a folder of them",
        out="a new folder",
    )
    follow_parser = add_command(
        "follow",
        _follow,
        data=f"{_DATA_HELP}, or of log files",
        out="the job's own folder",
    )
    follow_parser.add_argument("job", choices=STREAMING_JOBS)
    follow_parser.add_argument(
        "--every", default="1 minute", help="time between batches"
    )
    follow_parser.add_argument(
        "--once", action="store_true", help="catch up, then stop"
    )
    follow_parser.add_argument(
        "--standing-orders", nargs="*", default=[], help="orders to spread out"
    )
    follow_parser.add_argument(
        "--lanes", type=int, default=8, help="over how many tasks they are spread"
    )
    for stateful_parser in (load_parser, follow_parser):
        stateful_parser.add_argument(
            "--buckets",
            type=int,
            default=DEFAULT_NUM_BUCKETS,
            help="of each stored table",
        )
    run_parser = add_command("run", _run, data=_DATA_HELP, out="a new folder")
    job_names = sorted(get_batch_jobs())
    run_parser.add_argument(
        "result", choices=job_names, metavar="result", help=", ".join(job_names)
    )
    return parser


def _month(text: str) -> date:
    return datetime.strptime(text, "%Y-%m").date()


def _rules(args: argparse.Namespace) -> ShopRules:
    return ShopRules(
        args.press_stage, args.overrun_cap, args.day_cutoff, args.first_shift_start
    )


def _read_tables(
    spark: SparkSession, args: argparse.Namespace, *names: str
) -> list[DataFrame]:
    return [read_table(spark, args.data, name) for name in names]


def _create_store(spark: SparkSession, target: str) -> ReportStore:
    if not target.startswith("jdbc:"):
        return FolderStore(spark, target)
    credentials = {
        key: os.environ[env_var]
        for key, env_var in LOGIN_VARIABLES.items()
        if env_var in os.environ
    }
    return DatabaseStore(spark, target, credentials)
