"""CLI for the daily job, individual stages, streaming jobs, data checks and named queries."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from stratolake.catalog import get_named_queries
from stratolake.plans.adoption import import_layer
from stratolake.plans.audit import audit_grain, drift_from_bronze, load_times
from stratolake.plans.backfill import backfill
from stratolake.plans.daily import run_daily_job, run_reports
from stratolake.plans.export import export_dashboard
from stratolake.plans.lake import FOLDERS, KEYED_LAYERS, REPORTS, TABLES, Lake
from stratolake.plans.preview import Preview
from stratolake.plans.repair import repair_lake
from stratolake.plans.retention import close_days_before
from stratolake.plans.run import Run, today_in_utc
from stratolake.plans.stages import STAGES
from stratolake.quality.inventory import build_inventory
from stratolake.session import build_session
from stratolake.sources.locations import Location
from stratolake.sources.partitioning import PERIODS
from stratolake.sources.schemas import DATED_READINGS_SCHEMA
from stratolake.sources.table import Table
from stratolake.streaming import jobs
from stratolake.streaming.inbox import FileStreamSource

STREAMS = (
    jobs.bronze,
    jobs.silver,
    jobs.gold,
    jobs.quality_alerts,
    jobs.sessions,
    jobs.record_alerts,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one CLI command. Stage reports are logged, and failures raise an exception."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("stratolake").setLevel(logging.INFO)
    result = options.action(options)
    if result is None:
        return
    if options.output:
        result.write.save(options.output, options.format, header=True)
    else:
        result.show(truncate=40)


def _daily(options: Namespace) -> None:
    """Run or resume the whole job for one date."""
    run_daily_job(
        _build_lake(options),
        _run(options),
        options.rerun,
        export_root=options.export_to,
    )


def _stage(options: Namespace) -> None:
    options.stage(_build_lake(options), _run(options))


def _backfill(options: Namespace) -> None:
    """Load a range of dates in order."""
    config = Run(strict=options.strict, incremental=options.incremental)
    backfill(_build_lake(options), options.first, options.last, config, options.rerun)


def _export(options: Namespace) -> None:
    """Export the dashboard table and both reports for a date, without running a stage."""
    export_dashboard(_build_lake(options), options.export_to, options.run_date)


def _repair(options: Namespace) -> None:
    """Rebuild all downstream layers from bronze."""
    repair_lake(_build_lake(options), Run(stamped_at=options.clock), options.respell)


def _close(options: Namespace) -> None:
    """Delete readings before a cutoff date and finalize their daily aggregates."""
    close_days_before(_build_lake(options), options.first_open_day)


def _stream(options: Namespace) -> None:
    spark = build_session()
    root = Location(spark, options.root)
    lookup_dfs = [spark.read.parquet(options.archive)] if "archive" in options else []
    sink = options.job(root, *lookup_dfs)
    checkpoint = root / "checkpoints" / options.job.__name__
    source = FileStreamSource(
        Location(spark, options.inbox), checkpoint, DATED_READINGS_SCHEMA
    )
    if options.every:
        source.follow(sink, options.every).awaitTermination()
    else:
        source.drain(sink)


def _table(options: Namespace) -> DataFrame:
    """Show or export a stored table."""
    table = _build_lake(options).table(options.name)
    return table.read_set_aside() if options.set_aside else table.read()


def _adopt(options: Namespace) -> None:
    """Create a layer by importing an external table."""
    lake = _build_lake(options)
    import_layer(
        lake, options.name, lake.spark.read.load(options.source, options.format)
    )


def _inventory(options: Namespace) -> DataFrame:
    """Count the rows and files in each snapshot, and find dates with no snapshot."""
    lake = _build_lake(options)
    return build_inventory(lake.snapshots, lake.file_counts).orderBy("run_date")


def _conflicts(options: Namespace) -> DataFrame:
    """List the conflicting keys that loading a snapshot would quarantine."""
    return Preview.of_snapshot(_build_lake(options), Run(options.run_date)).conflicts()


def _restatements(options: Namespace) -> DataFrame:
    """List the days that a snapshot would add, change or remove."""
    return Preview.of_snapshot(
        _build_lake(options), Run(options.run_date)
    ).restatements()


def _audit(options: Namespace) -> DataFrame:
    """Find the cities whose rows violate a layer's grain."""
    return audit_grain(_build_lake(options)).filter("not passed")


def _drift(options: Namespace) -> DataFrame:
    """Find the daily gold rows that no longer reconcile with bronze."""
    return drift_from_bronze(_build_lake(options), Run())


def _load_times(options: Namespace) -> DataFrame:
    """Show when, and by which run, the rows of each layer were written."""
    return load_times(_build_lake(options))


def _obsolete(options: Namespace) -> None:
    """List the directories that lake or streaming tables no longer use."""
    lake = _build_lake(options)
    root = Location(lake.spark, options.root)
    other_tables = [Table(root / name) for name in root.names() if name not in FOLDERS]
    for table in [*map(lake.table, TABLES), *filter(Table.exists, other_tables)]:
        for folder in table.obsolete_folders():
            print(folder)


def _query(options: Namespace) -> DataFrame:
    """Run a named query on a data directory."""
    return get_named_queries()[options.name](build_session(), options.data_dir)


def _queries(_options: Namespace) -> None:
    """List the named queries."""
    for name, query in get_named_queries().items():
        print(f"{name:28}{_get_docstring_summary(query)}")


def _build_lake(options: Namespace) -> Lake:
    return Lake(build_session(), options.root, options.period, dict(options.path))


def _run(options: Namespace) -> Run:
    return Run(options.run_date, options.clock, options.strict, options.incremental)


def _get_docstring_summary(function: Callable) -> str:
    return function.__doc__.splitlines()[0]


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="stratolake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    run_option_groups = (_lake_options, _run_options, _clock_option, _date_option)
    daily_parser = _add_command(subparsers, "daily", _daily, *run_option_groups)
    daily_parser.add_argument(
        "--export-to", help="a folder for plain copies of bi and both reports"
    )
    backfill_parser = _add_command(
        subparsers, "backfill", _backfill, _lake_options, _run_options
    )
    backfill_parser.add_argument("first", type=date.fromisoformat)
    backfill_parser.add_argument("last", type=date.fromisoformat)
    for command in (daily_parser, backfill_parser):
        command.add_argument(
            "--rerun", action="store_true", help="repeat finished stages too"
        )
    non_report_stages = {
        name: stage for name, stage in STAGES.items() if name not in REPORTS
    }
    for name, stage in (non_report_stages | {"reports": run_reports}).items():
        _add_command(
            subparsers, name, _stage, *run_option_groups, about=stage
        ).set_defaults(stage=stage)

    export_parser = _add_command(subparsers, "export", _export, _lake_options)
    export_parser.add_argument("export_to", metavar="folder")
    _date_option(export_parser)
    repair_parser = _add_command(
        subparsers, "repair", _repair, _lake_options, _clock_option
    )
    repair_parser.add_argument(
        "--respell", action="store_true", help="first unify spellings of cities"
    )
    close_parser = _add_command(subparsers, "close", _close, _lake_options)
    close_parser.add_argument("first_open_day", type=date.fromisoformat)

    stream_parser = subparsers.add_parser(
        "stream", help="Keep tables current while files arrive."
    )
    job_subparsers = stream_parser.add_subparsers(required=True, metavar="JOB")
    for job in STREAMS:
        _add_command(
            job_subparsers, job.__name__, _stream, _stream_options, about=job
        ).set_defaults(job=job)
    job_subparsers.choices["record_alerts"].add_argument(
        "archive", help="daily rows of earlier years"
    )

    table_parser = _add_command(
        subparsers, "table", _table, _lake_options, _output_option
    )
    table_parser.add_argument("name", choices=TABLES)
    table_parser.add_argument(
        "--set-aside", action="store_true", help="its conflicting rows instead"
    )
    adopt_parser = _add_command(
        subparsers, "adopt", _adopt, _lake_options, _format_option
    )
    adopt_parser.add_argument("name", choices=KEYED_LAYERS)
    adopt_parser.add_argument("source", help="the path of the existing table")

    checks = {
        "inventory": _inventory,
        "audit": _audit,
        "drift": _drift,
        "load-times": _load_times,
    }
    for name, check in checks.items():
        _add_command(subparsers, name, check, _lake_options, _output_option)
    for name, preview in (("conflicts", _conflicts), ("restatements", _restatements)):
        _add_command(
            subparsers, name, preview, _lake_options, _date_option, _output_option
        )
    _add_command(subparsers, "obsolete", _obsolete, _lake_options)

    _add_command(subparsers, "queries", _queries)
    query_parser = _add_command(subparsers, "query", _query, _output_option)
    query_parser.add_argument("name", choices=get_named_queries(), metavar="name")
    query_parser.add_argument("data_dir")
    return parser


def _add_command(
    subparsers,
    name: str,
    action: Callable,
    *option_groups: Callable,
    about: Callable | None = None,
) -> ArgumentParser:
    """Add a subcommand, taking help text from the docstring of ``about`` (default: ``action``)."""
    summary = _get_docstring_summary(about or action)
    command = subparsers.add_parser(name, help=summary, description=summary)
    command.set_defaults(action=action)
    for add_options in option_groups:
        add_options(command)
    return command


def _lake_options(command: ArgumentParser) -> None:
    command.add_argument(
        "root", help="the folder that holds the snapshots and the tables"
    )
    command.add_argument(
        "--path",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "PATH"),
        help=f"keep one of {', '.join(FOLDERS)} outside the root",
    )
    command.add_argument(
        "--period", choices=PERIODS, help="the partitions of new tables"
    )


def _run_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--strict", action="store_true", help="fail on a merge conflict"
    )
    command.add_argument(
        "--incremental", action="store_true", help="rebuild only what is touched"
    )


def _clock_option(command: ArgumentParser) -> None:
    command.add_argument(
        "--clock",
        type=datetime.fromisoformat,
        help="the UTC time to stamp rows with, such as 2025-01-06T00:00; by default the real one",
    )


def _date_option(command: ArgumentParser) -> None:
    command.add_argument(
        "run_date",
        nargs="?",
        type=date.fromisoformat,
        default=today_in_utc(),
        help="yyyy-MM-dd; by default today in UTC",
    )


def _stream_options(command: ArgumentParser) -> None:
    command.add_argument("inbox", help="the folder in which Parquet files arrive")
    command.add_argument(
        "root", help="a folder of this job's own, for its tables and its progress"
    )
    command.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )


def _output_option(command: ArgumentParser) -> None:
    command.add_argument(
        "--output", help="a new folder for all rows; else some are shown"
    )
    _format_option(command)


def _format_option(command: ArgumentParser) -> None:
    command.add_argument(
        "--format", default="parquet", help="any format that Spark has installed"
    )
