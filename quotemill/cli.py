"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.defaults import BENCHMARK, DEFAULT_MACRO_SERIES
from quotemill.operators.increments import latest_date
from quotemill.plans import (
    bootstrap,
    caches,
    export,
    loads,
    maintenance,
    refresh,
    report,
)
from quotemill.plans.downloads import Period, first_run, reload_period
from quotemill.plans.profiles import PROFILE_HISTORY, extend_profile_history
from quotemill.plans.rechecks import update_quality
from quotemill.queries import deliveries, ingest, macro, market, models, quality
from quotemill.queries import loads as dry_runs
from quotemill.runtime import session_builder
from quotemill.sources.cache_bundles import BUNDLE_QUARANTINE
from quotemill.sources.csv_files import read_csv_folder
from quotemill.sources.inputs import Inputs, read_landing_stream
from quotemill.sources.payloads import PAYLOAD_QUARANTINE
from quotemill.sources.provider import ProviderFeed
from quotemill.storage.csv_folder import CsvFolder, CsvTarget, FixedCsvFolder
from quotemill.storage.marks import CHECK_MARKS, LOAD_MARKS, get_marker_table
from quotemill.storage.table import DEFAULT_BUCKETS
from quotemill.storage.warehouse import TABLE_SPECS, Warehouse
from quotemill.streaming import bars, gaps, monitors, volatility
from quotemill.streaming.macro import OPEN_MACRO_LOAD, apply_revisions, load_new_months

# Stream name -> (source table of its landing folder, function that starts the stream).
STREAMS = {
    "new-bars": ("raw_bars", bars.load_new_bars),
    "bar-corrections": ("raw_bars", bars.apply_corrections),
    "new-months": ("macro_payloads", load_new_months),
    "macro-revisions": ("macro_payloads", apply_revisions),
    "bar-quality": ("stock_price", monitors.watch_bar_quality),
    "missing-days": ("stock_price", gaps.watch_missing_days),
    "monthly-volatility": ("stock_price", volatility.track_monthly_volatility),
    "provider-health": ("provider_responses", monitors.watch_provider_health),
}

# Tables created on demand by a job or stream, so they may not exist in every warehouse.
AUXILIARY_TABLES = (
    BUNDLE_QUARANTINE,
    PROFILE_HISTORY,
    OPEN_MACRO_LOAD,
    bars.OPEN_BAR_LOAD,
    gaps.LIVE_MISSING_DAYS,
    gaps.OPEN_GAPS,
    gaps.SEEN_CALENDAR,
    PAYLOAD_QUARANTINE,
    maintenance.BAR_QUARANTINE,
    monitors.LIVE_FINDINGS,
    monitors.LAST_CLOSES,
    monitors.PROVIDER_HEALTH,
    volatility.SEEN_CLOSES,
    volatility.MONTHLY_RETURNS,
)

QUERIES = {
    name: function
    for module in (ingest, dry_runs, deliveries, quality, market, macro, models)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print its result as JSON. All other output goes to the log."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("quotemill").setLevel(logging.INFO)
    result = args.run(session_builder().getOrCreate(), args)
    if result is not None:
        print(json.dumps(result, default=str))


def _bootstrap(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Run a full load into a new or existing warehouse."""
    inputs = _build_inputs(args)
    warehouse = _create_warehouse(spark, args)
    options = {"check_quality": not args.no_checks, "benchmark": args.benchmark}
    if inputs.cache_folder and args.no_macro_source:
        files = read_csv_folder(spark, inputs.cache_folder)
        watchlist = inputs.read(spark, "watchlist")
        return bootstrap.bootstrap_from_files(files, watchlist, warehouse, **options)
    return bootstrap.bootstrap(inputs, warehouse, **options)


def _first_run(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Cache the downloads as CSV, build the warehouse from the caches, and write the report."""
    inputs = Inputs.in_folder(args.inputs)
    warehouse = _create_warehouse(spark, args)
    cache_folder = FixedCsvFolder(spark, args.caches)
    report_folder = FixedCsvFolder(spark, args.out)
    return first_run(
        inputs,
        cache_folder,
        warehouse,
        report_folder,
        args.today,
        _build_period(args),
        args.benchmark,
    )


def _reload(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Reload a date range from the downloads, correcting the stored rows."""
    inputs = Inputs.in_folder(args.inputs)
    warehouse = _open_warehouse(spark, args)
    return reload_period(
        inputs, warehouse, args.today, _build_period(args), args.benchmark
    )


def _profile_history(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Record changes to each stock's profile across download runs."""
    feed = ProviderFeed.from_inputs(
        spark, Inputs.in_folder(args.inputs), args.benchmark
    )
    return {
        "versions_written": extend_profile_history(feed, _open_warehouse(spark, args))
    }


def _latest_date(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Show the latest date among the rows of a table that match a filter."""
    df = _open_warehouse(spark, args).table(TABLE_SPECS[args.table]).read()
    return latest_date(df, F.expr(args.where), args.column).first().asDict()


def _refresh(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Run the daily update."""
    warehouse = Warehouse(spark, args.warehouse)
    result = refresh.daily_refresh(
        _build_inputs(args),
        warehouse,
        args.today,
        args.lookback_months,
        args.benchmark,
        args.bars_start,
    )
    return result._asdict()


def _check(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Update the data quality findings for the bars written since the last check."""
    run_checks = maintenance.refresh_quality if args.full else update_quality
    return run_checks(_open_warehouse(spark, args), args.benchmark)


def _backfill(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Backfill missing trading days from the cached bars."""
    warehouse = _open_warehouse(spark, args)
    records, _ = loads.read_market_cache(_build_inputs(args), warehouse)
    stock_counts = maintenance.backfill_missing_days(records, warehouse, args.benchmark)
    return dict(
        zip(stock_counts.columns[1:], stock_counts.groupBy().sum().fillna(0).first())
    )


def _status(spark: SparkSession, args: argparse.Namespace) -> list:
    """Show the size and latest date of each table."""
    return [row.asDict() for row in _open_warehouse(spark, args).sizes().collect()]


def _compact(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Compact each table's small files and list the superseded folders."""
    warehouse = _open_warehouse(spark, args)
    marker_tables = (
        get_marker_table(t, name)
        for t in warehouse.tables
        for name in (LOAD_MARKS, CHECK_MARKS)
    )
    all_tables = (
        *warehouse.tables,
        *map(warehouse.table, AUXILIARY_TABLES),
        *marker_tables,
    )
    tables = [table for table in all_tables if table.exists()]
    for table in tables:
        table.compact(args.buckets)
    return {table.spec.name: table.superseded_folders() for table in tables}


def _report(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Write the standard analyses and the rate-cycle study as CSV."""
    warehouse = _open_warehouse(spark, args)
    folder = _build_csv_target(spark, args)
    tables = (
        t.read()
        for t in (warehouse.stock_price, warehouse.stock_info, warehouse.macro_data)
    )
    metrics = report.write_analysis_report(*tables, folder, args.today, args.benchmark)
    return {"folder": folder.location(), **metrics}


def _export(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Export all bars as CSV, sorted by code and date."""
    folder = _build_csv_target(spark, args)
    row_count = export.export_bars(
        _open_warehouse(spark, args).stock_price.read(), folder
    )
    return {"folder": folder.location(), "rows": row_count}


def _cache_macro(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Write the raw and gap-filled wide-format CSV caches for the selected macro series."""
    payloads = Inputs.in_folder(args.inputs).read(spark, "macro_payloads")
    folder = _build_csv_target(spark, args)
    caches.build_macro_caches(
        payloads, folder, args.series, args.macro_start, args.macro_end
    )
    return {"folder": folder.location()}


def _cache_market(spark: SparkSession, args: argparse.Namespace) -> dict:
    """Write the four market CSV caches from the provider's responses."""
    feed = ProviderFeed.from_inputs(
        spark, Inputs.in_folder(args.inputs), args.benchmark
    )
    folder = _build_csv_target(spark, args)
    replaced = caches.build_market_caches(feed, folder, args.today, args.bars_start)
    return {"folder": folder.location(), "replaced": replaced}


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Process the files added to a landing folder since the last run."""
    table, start_stream = STREAMS[args.name]
    stream_df = read_landing_stream(spark, args.landing, table, args.files_per_batch)
    start_stream(
        stream_df, _create_warehouse(spark, args), args.every
    ).awaitTermination()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run an analysis or a job dry run against a folder of tables or a warehouse."""
    query = QUERIES[args.name]
    options = (
        {"today": args.today} if "today" in inspect.signature(query).parameters else {}
    )
    _write_or_show(query(spark, args.data, **options), args.out)


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a Spark SQL query on the tables of a warehouse."""
    _open_warehouse(spark, args).create_views()
    _write_or_show(spark.sql(args.text), args.out)


def _write_or_show(result: DataFrame, output_path: str | None) -> None:
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=False)


def _build_inputs(args: argparse.Namespace) -> Inputs:
    overrides = {"macro_payloads": None} if args.no_macro_source else {}
    return Inputs.in_folder(args.inputs, cache_folder=args.cache_folder, **overrides)


def _build_period(args: argparse.Namespace) -> Period:
    return Period(**{field.name: getattr(args, field.name) for field in fields(Period)})


def _build_csv_target(spark: SparkSession, args: argparse.Namespace) -> CsvTarget:
    return (FixedCsvFolder if args.fixed_paths else CsvFolder)(spark, args.out)


def _create_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.buckets or DEFAULT_BUCKETS)


def _open_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    warehouse = Warehouse(spark, args.warehouse)
    if not warehouse.stock_price.exists():
        raise SystemExit(f"There is no warehouse at {args.warehouse}.")
    return warehouse


_OPTIONS = {
    "--inputs": {
        "required": True,
        "help": "folder with the landed inputs, each <name>.parquet",
    },
    "--warehouse": {"required": True, "help": "folder of the warehouse"},
    "--out": {"required": True, "help": "folder to publish the CSV files in"},
    "--cache-folder": {
        "help": "folder of CSV cache bundles, in place of the two raw tables"
    },
    "--no-macro-source": {
        "action": "store_true",
        "help": "there are no macro payloads",
    },
    "--no-checks": {"action": "store_true", "help": "leave out the quality checks"},
    "--lookback-months": {
        "type": int,
        "default": 0,
        "help": "stored macro months to redo",
    },
    "--benchmark": {"default": BENCHMARK, "help": "code of the benchmark index"},
    "--series": {
        "nargs": "+",
        "default": DEFAULT_MACRO_SERIES,
        "help": "ids of the series",
    },
    "--landing": {"required": True, "help": "folder in which Parquet files land"},
    "--every": {
        "help": "keep running, with a batch at an interval such as '10 minutes'"
    },
    "--data": {"required": True, "help": "folder with the tables"},
    "--caches": {"required": True, "help": "folder to keep the CSV caches in"},
    "--fixed-paths": {
        "action": "store_true",
        "help": "write to <out>/<name>, not a new subfolder",
    },
    "--buckets": {
        "type": int,
        "help": "hash buckets per year, for tables made or compacted now",
    },
    "--files-per-batch": {"type": int, "help": "most landed files to take at a time"},
    "--full": {"action": "store_true", "help": "check the whole history again"},
    "--where": {"default": "true", "help": "a Spark SQL condition"},
    "--column": {"default": "date", "help": "the column with the dates"},
}
_PERIOD_OPTIONS = {
    f"--{field.name.replace('_', '-')}": {
        "type": date.fromisoformat,
        "default": field.default,
        "help": "yyyy-MM-dd, inclusive",
    }
    for field in fields(Period)
}


def _build_parser() -> argparse.ArgumentParser:
    today_option = {
        "type": date.fromisoformat,
        "default": datetime.now(UTC).date(),
        "help": "yyyy-MM-dd",
    }
    option_specs = _OPTIONS | _PERIOD_OPTIONS | {"--today": today_option}
    parser = argparse.ArgumentParser("quotemill", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, *options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **option_specs[option])
        return subparser

    load_opts = (
        "--inputs",
        "--warehouse",
        "--cache-folder",
        "--no-macro-source",
        "--benchmark",
    )
    download_opts = ("--inputs", "--warehouse", "--benchmark")
    range_opts = (*download_opts, "--today", *_PERIOD_OPTIONS)
    csv_opts = ("--out", "--fixed-paths")
    add_command("bootstrap", _bootstrap, *load_opts, "--no-checks", "--buckets")
    add_command("first-run", _first_run, *range_opts, "--caches", "--out", "--buckets")
    add_command(
        "refresh", _refresh, *load_opts, "--today", "--lookback-months", "--bars-start"
    )
    add_command("reload", _reload, *range_opts)
    add_command("backfill", _backfill, *load_opts)
    add_command("profile-history", _profile_history, *download_opts)
    add_command("check", _check, "--warehouse", "--benchmark", "--full")
    add_command("status", _status, "--warehouse")
    latest_parser = add_command(
        "latest-date", _latest_date, "--warehouse", "--where", "--column"
    )
    latest_parser.add_argument("table", choices=TABLE_SPECS)
    add_command("compact", _compact, "--warehouse", "--buckets")
    add_command("report", _report, "--warehouse", *csv_opts, "--today", "--benchmark")
    add_command("export", _export, "--warehouse", *csv_opts)
    cache_opts = ("--inputs", *csv_opts)
    add_command(
        "cache-macro",
        _cache_macro,
        *cache_opts,
        "--series",
        "--macro-start",
        "--macro-end",
    )
    add_command(
        "cache-market",
        _cache_market,
        *cache_opts,
        "--today",
        "--benchmark",
        "--bars-start",
    )
    trigger_opts = ("--every", "--files-per-batch")
    stream_parser = add_command(
        "stream", _stream, "--landing", "--warehouse", "--buckets", *trigger_opts
    )
    stream_parser.add_argument("name", choices=STREAMS)
    query_parser = add_command("query", _query, "--data", "--today")
    query_parser.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="%(choices)s"
    )
    sql_parser = add_command("sql", _sql, "--warehouse")
    sql_parser.add_argument(
        "text", help="a query such as 'SELECT count(*) FROM stock_price'"
    )
    for command_parser in (query_parser, sql_parser):
        command_parser.add_argument(
            "--out", help="new folder for the result as Parquet; else it is shown"
        )
    return parser
