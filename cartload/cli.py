"""The command line, for a scheduler to call."""

import argparse
import inspect
import logging
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime

from cartload.jobs import (
    STREAM_JOBS,
    discover_batch_jobs,
    build_stream_job,
    has_parameter,
)
from cartload.plans.erasure import IncompleteErasure, erase_from_warehouse
from cartload.plans.merges import CURRENT_TABLES
from cartload.plans.publication import get_table_status
from cartload.plans.repair import repair_runs
from cartload.plans.store import ALL_MODES, LoadReport, run_store
from cartload.plans.sync import COMPLETE, Store
from cartload.schemas import TABLES
from cartload.session import build_session
from cartload.settings import INCREMENTAL, MODES, read_settings
from cartload.sinks.catalog import get_published_copy
from cartload.sinks.keyed import read_table
from cartload.sinks.publishing import publish
from cartload.sinks.table import store, list_tables
from cartload.sinks.warehouse import Warehouse
from cartload.sources.feeds import Feeds
from cartload.sources.fetched import RunFolder
from cartload.sources.ingest import ingest


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status, which is 1 if it could not do all of it."""
    logging.basicConfig(format="%(levelname)s %(message)s")
    options = _build_parser().parse_args(argv)
    return options.command(options) or 0


def _sync(options: argparse.Namespace) -> int:
    """Ingest the raw files of one run, load and merge it, and publish the tables that changed."""
    report = _build_store(options).sync(_build_run_folder(options))
    outcome = report.outcome(options.run)
    print(
        f"Run {options.run}: {outcome}. Published: {', '.join(report.published) or 'nothing'}."
    )
    return 0 if outcome == COMPLETE else 1


def _repair(options: argparse.Namespace) -> int:
    """Load a failed run without its malformed texts or, with --files, salvage a refused one."""
    if options.files and not options.as_of:
        raise SystemExit("A refused run is not recorded, so --files needs --as-of.")
    spark, runs = build_session(), [options.run]
    feeds = Feeds(spark, options.input)
    warehouse = Warehouse(spark, options.output)
    report = repair_runs(
        feeds, warehouse, runs, _build_run_folder(options) if options.files else None
    )
    if options.publish:
        _build_store(options).advance(runs)
    return _print_load_report(report, TABLES)


def _erase(options: argparse.Namespace) -> int:
    """Erase some customers' personal data for good, and list the folders that still hold any."""
    if options.database and not options.published:
        raise SystemExit(
            "The editions of a --database are searched in its --published folder."
        )
    warehouse = Warehouse(build_session(), options.warehouse.rstrip("/"))
    customers = warehouse.spark.read.parquet(options.customers)
    try:
        erase_from_warehouse(warehouse, customers, options.published, options.database)
    except IncompleteErasure as incomplete:
        print(incomplete)
        return 1
    return 0


def _take_back(options: argparse.Namespace) -> int:
    """Let a table that was published to a database show its previous edition again."""
    copy = get_published_copy(
        build_session(), options.publish, options.table, options.database
    )
    try:
        copy.take_back()
    except FileNotFoundError as missing:
        print(missing)
        return 1
    return 0


def _ingest(options: argparse.Namespace) -> int:
    """Add the raw files of one run to the feeds."""
    return (
        1
        if ingest(Feeds(build_session(), options.input), _build_run_folder(options))
        else 0
    )


def _load(options: argparse.Namespace) -> int:
    """Load the runs that are due into the warehouse."""
    spark = build_session()
    settings = read_settings(spark, options.input)
    if options.lookback_hours is not None:
        settings = replace(settings, lookback_hours=options.lookback_hours)
    report = run_store(
        spark,
        options.input,
        options.output,
        options.mode,
        options.runs,
        options.tables,
        settings,
    )
    return _print_load_report(report, options.tables)


def _build_run_folder(options: argparse.Namespace) -> RunFolder:
    return RunFolder(
        build_session(), options.files, options.run, options.as_of, options.mode
    )


def _build_store(options: argparse.Namespace) -> Store:
    feeds = Feeds(build_session(), options.input)
    warehouse = Warehouse(feeds.spark, options.output)
    return Store(feeds, warehouse, options.publish, options.current, options.database)


def _print_load_report(report: LoadReport, tables: Sequence[str]) -> int:
    for table in tables:
        loads = [load for (_, name), load in report.loads.items() if name == table]
        statuses = Counter(load.status for load in loads)
        outcome = ", ".join(f"{count} {status}" for status, count in statuses.items())
        print(
            f"{table}: {loads[-1].rows_total} rows ({outcome})"
            if loads
            else f"{table}: no runs"
        )
    return 1 if report.failed_runs else 0


def _status(options: argparse.Namespace) -> None:
    """Show how far each of the ten tables is loaded, its resume mark and the runs it lacks."""
    warehouse = Warehouse(build_session(), options.warehouse)
    for table, rows, latest, _, missed in get_table_status(warehouse).collect():
        runs = warehouse.finished_loads(table)
        reach = f"up to run {max(runs)}" if runs else "no finished loads"
        if streamed := warehouse.streamed_runs(table):
            reach += f", streamed up to run {max(streamed)}"
        gaps = f", missed runs {missed}" if missed else ""
        print(f"{table}: {rows} rows, {reach}, latest {latest or 'none'}{gaps}")


def _obsolete(options: argparse.Namespace) -> None:
    """List the data folders that no stored table or result uses any more."""
    for parent in (options.warehouse, f"{options.warehouse}/results"):
        for table in list_tables(build_session(), parent):
            for folder in table.obsolete_folders():
                print(folder)


def _run(options: argparse.Namespace) -> None:
    """Run a batch job, show its result and, with --output, store it under results/."""
    job = discover_batch_jobs()[options.job]
    destination = (
        {"output_dir": options.output} if has_parameter(job, "output_dir") else {}
    )
    result = job(build_session(), options.input, **destination)
    if options.output:
        result = store(result, f"{options.output}/results/{options.job}")
    result.show(options.show)


def _stream(options: argparse.Namespace) -> None:
    """Run a streaming job until it has caught up or, with --every, for good."""
    feeds = Feeds(build_session(), options.input)
    job = build_stream_job(
        options.job, feeds, options.output, options.files_per_increment
    )
    if options.every:
        job.start(processingTime=options.every).awaitTermination()
    else:
        job.catch_up()


def _export(options: argparse.Namespace) -> None:
    """Write a stored table's current rows through any Spark data source."""
    rows = read_table(build_session(), options.table)
    settings = dict(option.split("=", 1) for option in options.option)
    if options.mode == "overwrite" and rows.isEmpty():
        print("The table is empty, so the target is left as it is.")
    elif options.mode == "overwrite" and "path" in settings:
        publish(rows, settings.pop("path"), True, options.format, settings)
    else:
        rows.write.format(options.format).options(**settings).mode(options.mode).save()


def _jobs(_options: argparse.Namespace) -> None:
    """List the jobs."""
    for command, jobs in (("run", discover_batch_jobs()), ("stream", STREAM_JOBS)):
        for name, job in jobs.items():
            print(f"{command} {name}: {inspect.getdoc(job).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cartload")
    subparsers = parser.add_subparsers(required=True)

    def add(
        command: Callable[[argparse.Namespace], int | None],
    ) -> argparse.ArgumentParser:
        name = command.__name__.lstrip("_").replace("_", "-")
        subparser = subparsers.add_parser(name, help=command.__doc__)
        subparser.set_defaults(command=command)
        if command in (_sync, _repair, _ingest, _load, _run, _stream):
            subparser.add_argument("--input", required=True, help="folder of the feeds")
        if command in (_sync, _repair, _load):
            subparser.add_argument(
                "--output", required=True, help="folder of the warehouse"
            )
        return subparser

    for command in (_sync, _repair, _ingest):
        option = add(command).add_argument
        needed = command is not _repair
        option("--run", required=True, type=int, help="the run's batch_id")
        option(
            "--files", required=needed, help="folder with a subfolder per fetched feed"
        )
        option("--mode", choices=MODES, default=INCREMENTAL)
        option(
            "--as-of",
            required=needed,
            type=datetime.fromisoformat,
            help="the run's start",
        )
        if command is not _ingest:
            option(
                "--publish",
                required=needed,
                help="folder of the copies for other tools",
            )
            option(
                "--current",
                choices=CURRENT_TABLES,
                nargs="+",
                default=["current_orders"],
            )
            option(
                "--database",
                help="publish as tables of this database in Spark's catalog",
            )

    erase = add(_erase)
    erase.add_argument("warehouse", help="folder of the warehouse")
    erase.add_argument(
        "--customers", required=True, help="Parquet table with a customer_id"
    )
    erase.add_argument(
        "--published", nargs="+", default=[], help="folders of published copies"
    )
    erase.add_argument("--database", help="the database that they were published to")

    take_back = add(_take_back)
    take_back.add_argument("table", help="name of the table")
    take_back.add_argument("--database", required=True)
    take_back.add_argument("--publish", required=True, help="folder of its editions")

    load = add(_load)
    load.add_argument("--mode", choices=(*MODES, ALL_MODES), default=INCREMENTAL)
    load.add_argument(
        "--runs", type=int, nargs="+", help="batch_ids; all of the mode by default"
    )
    load.add_argument("--tables", choices=TABLES, nargs="+", default=TABLES)
    load.add_argument(
        "--lookback-hours", type=int, help="instead of the store's setting"
    )

    for command in (_status, _obsolete):
        add(command).add_argument("warehouse", help="folder of the warehouse")

    run = add(_run)
    run.add_argument("job", choices=discover_batch_jobs(), metavar="job")
    run.add_argument("--output", help="folder of the warehouse")
    run.add_argument("--show", type=int, default=20, help="rows to print")

    stream = add(_stream)
    stream.add_argument("job", choices=STREAM_JOBS, metavar="job")
    stream.add_argument(
        "--output", required=True, help="folder of its tables and checkpoint"
    )
    stream.add_argument(
        "--every", help="interval between increments, such as '5 minutes'"
    )
    stream.add_argument("--files-per-increment", type=int)

    export = add(_export)
    export.add_argument("table", help="folder of the table")
    export.add_argument(
        "--format", required=True, help="csv, json, orc, jdbc or a connector"
    )
    export.add_argument("--option", action="append", default=[], metavar="KEY=VALUE")
    export.set_defaults(mode="errorifexists")
    existing = export.add_mutually_exclusive_group()
    for flag, mode in (("append", "append"), ("replace", "overwrite")):
        text = f"{flag} the rows of a target that exists"
        existing.add_argument(
            f"--{flag}", dest="mode", action="store_const", const=mode, help=text
        )

    add(_jobs)
    return parser
