"""Command-line interface for the streaming application, maintenance jobs and built-in queries."""

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickfold import schemas
from tickfold.jobs.archive import ArchiveTable
from tickfold.jobs.daily import DailyReturnTable
from tickfold.jobs.points import (
    backfill_metrics,
    backfill_returns,
    correct_late_ticks,
    correct_metrics,
    export_lines,
    reconcile_returns,
)
from tickfold.operators.history import get_rejected_lines, parse_history
from tickfold.operators.windows import SlidingWindow
from tickfold.plans.catalog import discover_queries
from tickfold.session import build_session
from tickfold.sources.history_files import load_history, read_history_lines
from tickfold.sources.messages import MessageColumns, read_message_stream
from tickfold.storage.point_server import PointServer
from tickfold.storage.point_store import PointStore
from tickfold.streaming.app import PREVIEW_ROWS, start_market_app
from tickfold.streaming.feed import DEFAULT_RULES, FeedRules
from tickfold.streaming.intake import MessageIngestor
from tickfold.streaming.progress import ProgressLogger
from tickfold.streaming.runner import BATCH_INTERVAL, QueryRunner, await_all
from tickfold.streaming.signals import ALERT_Z_SCORE_THRESHOLD, start_return_alerts
from tickfold.streaming.watchers import JOB_STARTERS


def run_app(spark: SparkSession, args: Namespace) -> None:
    """Compute return points and statistics points from a live message stream."""
    messages, runner, rules = _open_feed(spark, args)
    queries = start_market_app(
        messages,
        args.history,
        args.store or _server_from_config(spark),
        runner,
        rules=rules,
        history_symbol=args.symbol,
        strict_history=args.strict_history,
        side_path=args.side_table,
        returns_path=args.returns_table,
        closing_path=args.closing_table,
        preview_rows=args.preview_rows,
    )
    _await_queries(spark, queries)


def run_alerts(spark: SparkSession, args: Namespace) -> None:
    """Write an alert for each live return whose z-score against history exceeds the threshold."""
    ingestor = MessageIngestor(*_open_feed(spark, args))
    history_df = load_history(spark, args.history, args.symbol)
    _await_queries(
        spark, start_return_alerts(ingestor, history_df, args.output, args.deviations)
    )


def run_watch(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job that maintains a market signal or feed health table."""
    messages, runner, rules = _open_feed(spark, args)
    _await_queries(spark, JOB_STARTERS[args.job](messages, args.output, runner, rules))


def run_load_history(spark: SparkSession, args: Namespace) -> None:
    """Load CSV history into a typed Parquet table."""
    if args.rejects:
        lines_df = read_history_lines(spark, args.history, args.symbol)
        get_rejected_lines(lines_df).write.parquet(args.rejects)
        history_df = parse_history(lines_df, args.strict)
    else:
        history_df = load_history(spark, args.history, args.symbol, args.strict)
    history_df.write.parquet(args.output)


def run_archive(spark: SparkSession, args: Namespace) -> None:
    """Add ticks from recorded messages to the archive table."""
    table = ArchiveTable(spark, args.archive)
    if args.start_from:
        table.start_from(_read(spark, args.start_from, schemas.ARCHIVED_TICK_SCHEMA))
    table.add_feed(_read(spark, args.messages, schemas.MESSAGE_SCHEMA))


def run_reconcile(spark: SparkSession, args: Namespace) -> None:
    """Reconcile stored return points against the archive and report differences per series and day."""
    archive_df = _read(spark, args.archive, schemas.ARCHIVED_TICK_SCHEMA)
    _write_or_show(
        reconcile_returns(
            archive_df, PointStore(spark, args.store), _window_from_args(args)
        ),
        args,
    )


def run_backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill return points from archived ticks, and their statistics if --history is given."""
    archive_df = _read(spark, args.archive, schemas.ARCHIVED_TICK_SCHEMA)
    store = PointStore(spark, args.store)
    backfill_returns(archive_df, store, _window_from_args(args))
    if args.history:
        history_df = load_history(spark, args.history, args.symbol)
        backfill_metrics(history_df, archive_df, store, _window_from_args(args))


def run_correct(spark: SparkSession, args: Namespace) -> None:
    """Correct return points affected by late ticks, and their statistics if --history is given."""
    messages = _read(spark, args.messages, schemas.MESSAGE_SCHEMA)
    store = PointStore(spark, args.store)
    corrections_df = correct_late_ticks(
        messages, store, _window_from_args(args), args.max_delay
    )
    corrections_df.groupBy("action").count().show()
    if args.history:
        history_df = load_history(spark, args.history, args.symbol)
        correct_metrics(history_df, messages, store, _window_from_args(args))


def run_merge_daily(spark: SparkSession, args: Namespace) -> None:
    """Merge nightly loads of daily returns into the current table."""
    DailyReturnTable(spark, args.table).merge(
        _read(spark, args.loads, schemas.DAILY_RETURN_SCHEMA)
    )


def run_export(spark: SparkSession, args: Namespace) -> None:
    """Incrementally export a write log as line protocol files."""
    export_lines(_read(spark, args.writes, schemas.POINT_WRITE_SCHEMA), args.output)


def run_deliver(spark: SparkSession, args: Namespace) -> None:
    """Send all points in a store to the configured time-series database."""
    _server_from_config(spark).write(PointStore(spark, args.store).points())


def run_compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a point store by dropping overwritten values, and expire old dates."""
    store = PointStore(spark, args.store)
    _write_or_show(store.maintain(args.keep_dates), args)
    for folder in store.obsolete_folders():
        print(f"no longer read: {folder}")


def run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query over the input tables, and print or write its result."""
    _write_or_show(discover_queries()[args.name](spark, args.data_dir), args)


def _open_feed(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, QueryRunner, FeedRules]:
    columns = MessageColumns(args.payload_column, args.id_column, args.time_column)
    idle_timeout_seconds = None if args.keep_open else args.quiet
    return (
        read_message_stream(
            spark, args.source, dict(args.option), columns, args.schema
        ),
        QueryRunner(args.checkpoint, None if args.once else args.interval),
        FeedRules(
            _window_from_args(args),
            args.max_delay,
            args.max_disorder,
            args.arrival_clock,
            idle_timeout_seconds,
        ),
    )


def _await_queries(spark: SparkSession, queries: Sequence[StreamingQuery]) -> None:
    listener = ProgressLogger()
    spark.streams.addListener(listener)
    try:
        await_all(queries)
    finally:
        spark.streams.removeListener(listener)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=False)


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def _window_from_args(args: Namespace) -> SlidingWindow:
    return SlidingWindow(args.window, args.slide)


def _server_from_config(spark: SparkSession) -> PointServer:
    server = PointServer.from_session(spark)
    if not server.url:
        raise SystemExit("no database to write to: set spark.tickfold.server.url")
    return server


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def _add_key_value_arg(parser: ArgumentParser, flag: str, help_text: str) -> None:
    parser.add_argument(
        flag,
        type=_parse_key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help=help_text,
    )


def _add_seconds_arg(
    parser: ArgumentParser, flag: str, default: int, help_text: str
) -> None:
    parser.add_argument(
        flag,
        type=int,
        default=default,
        metavar="SECONDS",
        help=f"{help_text} (default {default})",
    )


def _add_window_args(parser: ArgumentParser) -> None:
    _add_seconds_arg(
        parser, "--window", DEFAULT_RULES.window.length, "length of a window"
    )
    _add_seconds_arg(
        parser, "--slide", DEFAULT_RULES.window.slide, "time between two windows"
    )


def _add_max_delay_arg(parser: ArgumentParser) -> None:
    _add_seconds_arg(
        parser, "--max-delay", DEFAULT_RULES.max_delay_seconds, "wait for late ticks"
    )


def _add_history_args(parser: ArgumentParser, required: bool = True) -> None:
    parser.add_argument(
        "--history", required=required, help="CSV folder or file of past returns"
    )
    parser.add_argument(
        "--symbol", help="whose history it is, if no folder name says so"
    )


def _add_feed_args(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--source", required=True, help="stream format: kafka, text, parquet..."
    )
    _add_key_value_arg(
        parser, "--option", "option of the source, such as path=... or subscribe=..."
    )
    parser.add_argument(
        "--schema",
        default=schemas.MESSAGE_SCHEMA,
        help="columns of table files, as DDL",
    )
    for field in ("payload", "id", "time"):
        parser.add_argument(
            f"--{field}-column", help=f"column or SQL for a message's {field}"
        )
    parser.add_argument(
        "--arrival-clock", action="store_true", help="window by the queue's time"
    )
    parser.add_argument("--checkpoint", required=True, help="folder to resume from")
    parser.add_argument(
        "--interval", default=BATCH_INTERVAL, help="time between two batches"
    )
    parser.add_argument(
        "--once", action="store_true", help="take what is waiting, then stop"
    )
    _add_window_args(parser)
    _add_max_delay_arg(parser)
    _add_seconds_arg(
        parser,
        "--max-disorder",
        DEFAULT_RULES.max_disorder_seconds,
        "how far the queue reorders",
    )
    _add_seconds_arg(
        parser,
        "--quiet",
        DEFAULT_RULES.quiet_seconds,
        "silence that closes all windows",
    )
    parser.add_argument(
        "--keep-open", action="store_true", help="only messages close windows"
    )


def build_parser() -> ArgumentParser:
    """Build the argument parser. The selected subcommand's handler is stored in `args.run`."""
    parser = ArgumentParser(
        prog="tickfold", description="Market-return analytics on Spark."
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    _add_key_value_arg(parser, "--conf", "Spark setting")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable[..., None], **path_args: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name, help_text in path_args.items():
            subparser.add_argument(
                f"--{arg_name.replace('_', '-')}", required=True, help=help_text
            )
        return subparser

    app = add_command("app", run_app)
    _add_feed_args(app)
    _add_history_args(app)
    app.add_argument("--store", help="point store to write to, instead of the database")
    app.add_argument(
        "--strict-history", action="store_true", help="fail on a non-numeric return"
    )
    app.add_argument(
        "--side-table", help="table for the messages that count in no window"
    )
    app.add_argument(
        "--returns-table", help="table for every return with its statistics"
    )
    app.add_argument(
        "--closing-table", help="table for each session's closing statistics"
    )
    app.add_argument(
        "--preview-rows", type=int, default=PREVIEW_ROWS, help="printed per batch"
    )

    alerts = add_command("alerts", run_alerts, output="table of alerts")
    _add_feed_args(alerts)
    _add_history_args(alerts)
    alerts.add_argument(
        "--deviations", type=float, default=ALERT_Z_SCORE_THRESHOLD, help="alert limit"
    )

    watch = add_command("watch", run_watch, output="table to fill")
    watch.add_argument("job", choices=JOB_STARTERS)
    _add_feed_args(watch)

    load = add_command("load-history", run_load_history, output="new table")
    _add_history_args(load)
    load.add_argument("--rejects", help="new table for the dropped lines")
    load.add_argument(
        "--strict", action="store_true", help="fail on a non-numeric return"
    )

    reconcile = add_command(
        "reconcile", run_reconcile, archive="table of ticks", store="point store"
    )
    reconcile.add_argument("--output", help="new table for the report")
    _add_window_args(reconcile)

    backfill = add_command(
        "backfill", run_backfill, archive="table of ticks", store="point store"
    )
    _add_history_args(backfill, required=False)
    _add_window_args(backfill)

    correct = add_command(
        "correct", run_correct, messages="table of messages", store="point store"
    )
    _add_history_args(correct, required=False)
    _add_window_args(correct)
    _add_max_delay_arg(correct)

    add_command(
        "merge-daily",
        run_merge_daily,
        loads="table of loads",
        table="table to merge into",
    )
    add_command("export", run_export, writes="write log", output="folder of exports")
    add_command("deliver", run_deliver, store="point store")

    archive = add_command(
        "archive", run_archive, messages="table of messages", archive="stored archive"
    )
    archive.add_argument(
        "--start-from", help="table of ticks that a new archive begins with"
    )

    compact = add_command("compact", run_compact, store="point store")
    compact.add_argument(
        "--keep-dates", type=int, help="latest dates to keep (default all)"
    )
    compact.add_argument("--output", help="new table for the report")

    query = add_command("query", run_query, data_dir="folder of the input tables")
    query.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="see `tickfold list`"
    )
    query.add_argument("--output", help="new table for the result")
    subparsers.add_parser("list", help="Name the ready-made queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (by default `sys.argv[1:]`) and run the selected command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tickfold").setLevel(logging.INFO)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")
    else:
        args.run(build_session(args.local, dict(args.conf)), args)
