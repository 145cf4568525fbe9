"""Command-line interface with one subcommand per scheduled or ad-hoc job."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict, fields
from datetime import date
from decimal import Decimal
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom import catalog
from payloom.dashboard import explorer, panels
from payloom.dashboard.filters import DIMENSIONS, EventFilter
from payloom.errors import JobError
from payloom.ingest.feeds import read_feed_tables
from payloom.models import failure
from payloom.operators.latest import deduplicate_payments
from payloom.plans import incremental, landed_files, load, repair, reporting
from payloom.plans.daily_run import STAGES, DailyRun
from payloom.plans.load import Destination
from payloom.session import build_session
from payloom.sinks import exports
from payloom.sinks.dead_letters import read_rejected_lines
from payloom.sinks.event_table import write_events
from payloom.sinks.output import require_disjoint_paths, store, write_table
from payloom.sources import files
from payloom.sources.tables import read_events, stream_table
from payloom.streaming.ingest import await_ingest_and_export, start_message_ingest

Arguments = argparse.Namespace

_ARGUMENTS: dict[str, dict[str, Any]] = {
    "input_dir": {"help": "folder with the three CSV feeds"},
    "landing_dir": {
        "help": "folder with a subfolder of CSV files for each source system"
    },
    "data_dir": {
        "help": "folder with Parquet tables such as card_feed.parquet and payment_events.parquet"
    },
    "records": {
        "help": "Parquet records in the canonical layout, of any contract version"
    },
    "dead_letters": {"help": "folder with the dead letters of a feed load"},
    "events": {"help": "event table or snapshot"},
    "model": {"help": "folder of the stored model"},
    "output_dir": {"help": "folder for what the job writes"},
    "name": {"help": "one of the names that the list command prints"},
    "statement": {
        "nargs": "?",
        "help": "Spark SQL (default: count and mean by payment type)",
    },
    "first": {"type": date.fromisoformat, "help": "first UTC day"},
    "last": {"type": date.fromisoformat, "help": "last UTC day"},
    "--output-dir": {"help": "folder in which to keep what the job writes"},
    "--table": {
        "help": "location of the event table (default: events in the output folder)"
    },
    "--mode": {
        "choices": ["replace", "append"],
        "default": "replace",
        "help": "what happens to earlier events",
    },
    "--strict": {
        "action": "store_true",
        "help": "write nothing if any row is rejected",
    },
    "--single-line": {
        "action": "store_true",
        "help": "every line break ends a record, even within quotes",
    },
    "--keep-map": {
        "action": "store_true",
        "help": "store metadata as one map instead of a column per key",
    },
    "--columns": {
        "nargs": "+",
        "default": explorer.PREVIEW_COLUMNS,
        "help": "columns of the preview",
    },
    "--run-id": {
        "required": True,
        "help": "runs with the same id, such as a date, resume each other",
    },
    "--stage": {
        "choices": STAGES,
        "help": "run only this stage, even if it has finished before",
    },
    "--through": {
        "type": date.fromisoformat,
        "help": "last UTC day of delivery to load",
    },
    "--view": {
        "default": "payments",
        "help": "name of the events in the statement (default: payments)",
    },
    "--rows": {"type": int, "default": 20, "help": "number of rows to print"},
    **{
        f"--{field.replace('_', '-')}": {"nargs": "*", "metavar": "VALUE"}
        for field in DIMENSIONS.values()
    },
    "--date-from": {
        "type": date.fromisoformat,
        "help": "first UTC day; alone, the only day",
    },
    "--date-to": {"type": date.fromisoformat, "help": "last UTC day"},
    "--amount-min": {"type": Decimal},
    "--amount-max": {"type": Decimal},
}
_FILTER_OPTIONS = [f"--{field.name.replace('_', '-')}" for field in fields(EventFilter)]

_COMMANDS: dict[str, tuple[Callable[[Arguments], None], Sequence[str]]] = {}


def _command(name: str, *arguments: str) -> Callable:
    def register(handler: Callable[[Arguments], None]) -> Callable[[Arguments], None]:
        _COMMANDS[name] = (handler, arguments)
        return handler

    return register


@_command(
    "load", "input_dir", "output_dir", "--table", "--mode", "--strict", "--single-line"
)
def _load(args: Arguments) -> None:
    """Load the three CSV feeds into the event table and export its snapshot."""
    table = _destination(args).table
    multiline = not args.single_line
    stats = load.load_csv_feeds(
        _spark(),
        args.input_dir,
        args.output_dir,
        table,
        args.mode,
        args.strict,
        multiline,
    )
    print(json.dumps(asdict(stats)))


@_command(
    "daily-run",
    "input_dir",
    "output_dir",
    "--run-id",
    "--stage",
    "--table",
    "--single-line",
)
def _daily_run(args: Arguments) -> None:
    """Extract, validate, load and report, resuming after the last completed stage."""
    run = DailyRun(
        _spark(),
        args.input_dir,
        _destination(args),
        args.run_id,
        multiline=not args.single_line,
    )
    if args.stage:
        run.run_stage(args.stage)
    else:
        run.run()
    print(json.dumps(run.finished()))


@_command("load-files", "landing_dir", "output_dir", "--table", "--mode", "--rows")
def _load_files(args: Arguments) -> None:
    """Load CSV files with varying headers, quarantining files with missing columns."""
    destination = _destination(args)
    destination.require_apart_from(_spark(), args.landing_dir)
    _show(
        landed_files.load_landing_folder(
            _spark(), args.landing_dir, destination, args.mode
        ),
        args,
    )


@_command(
    "load-records",
    "records",
    "output_dir",
    "--table",
    "--mode",
    "--strict",
    "--keep-map",
)
def _load_records(args: Arguments) -> None:
    """Migrate mixed-version records to the latest contract and load them."""
    destination = _destination(args)
    destination.require_apart_from(_spark(), args.records)
    records = _spark().read.parquet(args.records)
    print(
        json.dumps(
            asdict(
                load.load_records(
                    records, destination, args.mode, args.strict, not args.keep_map
                )
            )
        )
    )


@_command("load-archive", "records", "output_dir", "--table", "--mode", "--strict")
def _load_archive(args: Arguments) -> None:
    """Migrate a version 1 archive to the latest contract and load it."""
    destination = _destination(args)
    destination.require_apart_from(_spark(), args.records)
    archive = _spark().read.parquet(args.records)
    print(
        json.dumps(
            asdict(load.load_archive(archive, destination, args.mode, args.strict))
        )
    )


@_command("load-messages", "data_dir", "output_dir", "--table", "--keep-map")
def _load_messages(args: Arguments) -> None:
    """Append each message received since the last run exactly once."""
    destination = _destination(args)
    topic = stream_table(_spark(), args.data_dir, "event_messages")
    await_ingest_and_export(
        _spark(),
        start_message_ingest(topic, destination, flatten=not args.keep_map),
        destination,
    )


@_command("load-deliveries", "data_dir", "output_dir", "--table", "--through")
def _load_deliveries(args: Arguments) -> None:
    """Incrementally load raw feed lines for delivery dates not yet recorded in the ledger."""
    loaded_dates = incremental.load_deliveries(
        _spark(), args.data_dir, _destination(args), args.through
    )
    print(json.dumps({"loaded": [day.isoformat() for day in loaded_dates]}))


@_command("reload-days", "data_dir", "events", "first", "last", "--output-dir")
def _backfill_days(args: Arguments) -> None:
    """Backfill a date range of the event table from the raw feed lines and refresh its snapshot."""
    parent_dir = files.qualify_path(_spark(), args.events).rpartition("/")[0]
    destination = Destination(args.output_dir or parent_dir, args.events)
    destination.require_apart_from(_spark())
    repair.reload_days(
        read_feed_tables(_spark(), args.data_dir), destination, args.first, args.last
    )


@_command("export", "output_dir", "--table")
def _export_snapshot(args: Arguments) -> None:
    """Refresh the snapshot of a table that a running stream appends to."""
    _destination(args).export(_spark())


@_command("replay", "dead_letters", "output_dir", "--table", "--rows")
def _replay_dead_letters(args: Arguments) -> None:
    """Fix formatting errors in dead-letter records and append those that pass revalidation."""
    destination = _destination(args)
    require_disjoint_paths(
        _spark(), args.dead_letters, destination.table, destination.path("unrecovered")
    )
    outcomes = repair.replay(
        read_rejected_lines(_spark(), args.dead_letters), destination
    )
    _show(
        outcomes.groupBy("recovered", "new_error_codes")
        .count()
        .orderBy(F.desc("count")),
        args,
    )


@_command("dedupe", "events", "output_dir")
def _dedupe(args: Arguments) -> None:
    """Write a deduplicated copy of an event table, keeping the latest row per payment."""
    write_events(deduplicate_payments(_read_input_events(args)), args.output_dir)


@_command("report", "events", "output_dir", "--rows")
def _publish_reports(args: Arguments) -> None:
    """Publish the five standard reports."""
    reporting.publish_reports(read_events(_spark(), args.events), args.output_dir)
    _show(
        reporting.read_summary(_spark(), args.output_dir).select(
            "query_name", "row_count", "event_count"
        ),
        args,
    )


@_command("dashboard", "events", *_FILTER_OPTIONS, "--columns")
def _print_dashboard(args: Arguments) -> None:
    """Print KPIs, chart data, top customers and a preview as JSON, with optional event filters."""
    events = read_events(_spark(), args.events)
    filtered_events = _build_event_filter(args).apply(events)
    dashboard = {}
    for panel, label, value in sorted(
        panels.refresh(events, _build_event_filter(args)).collect()
    ):
        dashboard.setdefault(panel, {})[label] = value
    dashboard["top_customers"] = _collect_records(
        panels.top_cross_product_customers(filtered_events)
    )
    dashboard["preview"] = _collect_records(
        explorer.preview(filtered_events, args.columns)
    )
    print(json.dumps(dashboard))


@_command("export-csv", "events", "output_dir", *_FILTER_OPTIONS)
def _export_csv(args: Arguments) -> None:
    """Export all columns of the filtered events as CSV with a header row."""
    exports.write_csv(
        explorer.build_serving_view(
            _build_event_filter(args).apply(_read_input_events(args))
        ),
        args.output_dir,
    )


@_command("sql", "events", "statement", "--view", "--rows")
def _run_sql(args: Arguments) -> None:
    """Run a SQL statement on the events."""
    page = explorer.SqlConsole(read_events(_spark(), args.events), args.view).show(
        args.statement, args.rows
    )
    if page.error:
        raise JobError(page.error)
    for row in [page.columns, *page.rows]:
        print(*row, sep="\t")
    if page.has_more:
        print(f"(only the first {args.rows} rows are shown)", file=sys.stderr)


@_command("train-failure-model", "events", "output_dir")
def _train_failure_model(args: Arguments) -> None:
    """Train a payment failure model on completed and failed events."""
    failure.train(
        failure.get_terminal_events(_read_input_events(args)), args.output_dir
    )


@_command("score-failures", "model", "events", "output_dir")
def _score_failures(args: Arguments) -> None:
    """Score events with a saved model and write them with their failure probabilities."""
    require_disjoint_paths(_spark(), args.model, args.output_dir)
    write_table(
        failure.FailureModel.load(_spark(), args.model).score(_read_input_events(args)),
        args.output_dir,
    )


@_command(
    "run", "name", "data_dir", "--output-dir", "--rows", *_FILTER_OPTIONS, "--columns"
)
def _run_query(args: Arguments) -> None:
    """Run a named query, batch job or stream on a data directory, with optional filters for dashboard queries."""
    query = catalog.get_all_queries().get(args.name)
    if query is None:
        raise JobError(f"There is no query named {args.name}.")
    query_params = inspect.signature(query).parameters
    if "selection" not in query_params and _build_event_filter(args) != EventFilter():
        raise JobError(f"{args.name} takes no selection.")
    options = {
        "output_dir": args.output_dir,
        "selection": _build_event_filter(args),
        "columns": args.columns,
    }
    result = query(
        _spark(),
        args.data_dir,
        **{name: value for name, value in options.items() if name in query_params},
    )
    _show(
        (
            store(result, files.join(args.output_dir, "results", args.name))
            if args.output_dir
            else result
        ),
        args,
    )


@_command("list")
def _list_queries(_: Arguments) -> None:
    """List the query names accepted by the run command."""
    for package in catalog.PACKAGES:
        print(f"{package}:")
        for name, query in catalog.get_package_queries(package).items():
            print(f"  {name:32}{query.__doc__}")


def _spark() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _destination(args: Arguments) -> Destination:
    return (
        Destination(args.output_dir, args.table)
        if args.table
        else Destination.under(args.output_dir)
    )


def _read_input_events(args: Arguments) -> DataFrame:
    """Read events for a command that overwrites its output directory, rejecting overlapping paths."""
    require_disjoint_paths(_spark(), args.events, args.output_dir)
    return read_events(_spark(), args.events)


def _build_event_filter(args: Arguments) -> EventFilter:
    return EventFilter(
        **{field.name: getattr(args, field.name) for field in fields(EventFilter)}
    )


def _collect_records(small_df: DataFrame) -> list[dict]:
    json_col = F.to_json(
        F.struct("*"),
        exports.LOSSLESS_TIMESTAMP_OPTIONS | {"ignoreNullFields": "false"},
    )
    return [json.loads(record) for (record,) in small_df.select(json_col).collect()]


def _show(df: DataFrame, args: Arguments) -> None:
    df.show(args.rows, truncate=False)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    parser = argparse.ArgumentParser(
        prog="payloom", description="Load and analyse payment events on Apache Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, arguments) in _COMMANDS.items():
        command = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(handler=handler)
        for argument in arguments:
            command.add_argument(argument, **_ARGUMENTS[argument])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("payloom").setLevel(logging.INFO)
    try:
        args.handler(args)
    except JobError as error:
        print(f"payloom: {error}", file=sys.stderr)
        return 1
    return 0
