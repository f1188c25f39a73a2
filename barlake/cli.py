"""Command-line interface with one subcommand per job, for scheduled or manual runs."""

import argparse
import json
import logging
import pkgutil
import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from barlake import schemas
from barlake.audit.bars import validate_bars
from barlake.audit.screening import screen_trades
from barlake.corporate.symbols import with_current_tickers
from barlake.models.factors import write_risk_factors
from barlake.operators.conform import SchemaError
from barlake.operators.filters import Watchlist, watchlist_to_df
from barlake.operators.profiles import build_key_profile
from barlake.plans import price_ingest, warehouse_load
from barlake.plans.backfill import backfill_failed_runs
from barlake.plans.grouped_run import GROUP_SIZE, grouped_price_run
from barlake.plans.reporting import LoadError, LoadReport, reporting_failure
from barlake.registry import discover_queries
from barlake.session import ConnectionConfig, get_or_create_session
from barlake.sources.pacing import RetryPolicy
from barlake.sources.provider import LiveProvider
from barlake.sources.tables import read_validated_parquet
from barlake.storage import catalog, lake, maintenance, refiling
from barlake.storage.files import exists
from barlake.storage.partitioned import IncompatibleFolderError
from barlake.storage.refreshed import RefreshedLake, CompactionPolicy
from barlake.storage.scratch import scratch_scope, set_single_machine_root
from barlake.streaming import alerts, refresh, replies, trades
from barlake.streaming.landing import TriggerConfig

log = logging.getLogger(__name__)

Arguments = argparse.Namespace
Job = Callable[[SparkSession, Arguments], None]

_OPTIONS = {
    "actions": {"help": "Parquet notices of splits and dividends"},
    "adjusted": {
        "action": "store_true",
        "help": "the provider has adjusted its prices already",
    },
    "after-batch": {"type": int, "help": "the last batch seen before; -1 for none"},
    "as-of": {
        "type": date.fromisoformat,
        "help": "the last day to load, as YYYY-MM-DD",
    },
    "calls-per-second": {
        "type": float,
        "help": "ask the provider at most this often in all",
    },
    "changes": {"help": "Parquet notices of ticker changes"},
    "checkpoint": {"help": "folder in which the stream keeps its progress"},
    "columns": {"nargs": "+", "help": "the column names for --rows"},
    "connections": {
        "type": int,
        "help": "the most calls at a time; default: one per core",
    },
    "data": {"help": "folder with one <name>.parquet per input table"},
    "database": {"default": warehouse_load.DATABASE, "help": "default: %(default)s"},
    "end": {"type": date.fromisoformat, "help": "the last day, as YYYY-MM-DD"},
    "every": {"help": "keep running and look for files this often, such as '1 minute'"},
    "files-per-batch": {
        "type": int,
        "help": "take in at most this many files at a time",
    },
    "group-size": {"type": int, "help": "ask for lists of at most this many symbols"},
    "history": {"help": "a Parquet download of the full, unadjusted history"},
    "keep-at-least": {
        "type": float,
        "help": "refuse a version with under this share of the rows",
    },
    "lake": {"help": "folder of the price lake"},
    "landed": {"help": "Parquet bars that carry their load_id"},
    "landing": {"help": "folder in which Parquet files land"},
    "name": {"help": "a query, as the list command shows them"},
    "output": {
        "help": "write the result to this new Parquet folder instead of showing it"
    },
    "profile": {"help": "the source's busiest symbols, as profile-symbols stores them"},
    "provider": {"help": "a download function, as module:function"},
    "quarantine": {"help": "folder for what is turned away"},
    "replies": {"help": "Parquet replies of the provider"},
    "retries": {
        "type": int,
        "default": RetryPolicy.retries,
        "help": "when the provider is busy",
    },
    "rows": {
        "type": json.loads,
        "help": 'rows as JSON, such as [["Ada", "Data", 4200]]',
    },
    "runs": {"help": "the Parquet log of the daily job"},
    "source": {"help": "the Parquet file or folder to load"},
    "spare-files": {
        "type": int,
        "help": "merge only the symbols with this many spare files",
    },
    "start": {"type": date.fromisoformat, "help": "the first day, as YYYY-MM-DD"},
    "symbol": {"help": "the ticker of the source's bars"},
    "symbols": {"nargs": "+", "help": "the watched symbols"},
    "table": {"help": "the table's name"},
    "tail-batches": {
        "type": int,
        "help": "fold batches into the snapshot this many at a time",
    },
    "target": {"help": "folder to write to"},
    "trades": {"help": "Parquet trades"},
    "until-batch": {
        "type": int,
        "help": "the last batch to take in; default: the latest",
    },
    "watchlist": {"help": "Parquet rows whose ticker column names the watched symbols"},
}

_JOBS: dict[str, tuple[Job, list[str]]] = {}


def _register_job(usage: str) -> Callable[[Job], Job]:
    """Register a subcommand. In `usage`, `a|b` requires exactly one option and `a?` is optional."""

    def register(job: Job) -> Job:
        name, *options = usage.split()
        _JOBS[name] = job, options
        return job

    return register


@_register_job("ingest-replies watchlist|symbols replies target quarantine?")
def _ingest_replies(spark: SparkSession, args: Arguments) -> None:
    """Append each run's trailing month from recorded provider replies to the lake."""
    replies_df = read_validated_parquet(spark, args.replies, schemas.REPLIES)
    _quarantine_rejects(
        price_ingest.ingest_replies(
            _load_watchlist(spark, args), replies_df, args.target
        ),
        args,
    )


@_register_job(
    "ingest-provider watchlist|symbols provider as-of? target quarantine? adjusted? changes? "
    "group-size? connections? calls-per-second? retries?"
)
def _ingest_provider(spark: SparkSession, args: Arguments) -> None:
    """Download and append the month ending today or on --as-of, per symbol or in groups."""
    watchlist = watchlist_to_df(spark, _load_watchlist(spark, args))
    as_of = args.as_of or date.today()
    if args.changes:
        changes = read_validated_parquet(spark, args.changes, schemas.SYMBOL_CHANGES)
        watchlist = with_current_tickers(watchlist, changes, as_of)
    report = price_ingest.ingest_from_provider(
        spark,
        watchlist,
        _build_provider(args),
        as_of,
        args.target,
        adjusted=args.adjusted,
    )
    _quarantine_rejects(report, args)


@_register_job(
    "ingest-groups watchlist|symbols provider as-of? target output? "
    "group-size? connections? calls-per-second? retries?"
)
def _ingest_groups(spark: SparkSession, args: Arguments) -> None:
    """Download and append the month ending today or on --as-of in groups, and report per symbol."""
    provider = _build_provider(args)
    group_size = args.group_size or GROUP_SIZE
    watchlist = _load_watchlist(spark, args)
    _write_or_show(
        grouped_price_run(
            spark, watchlist, provider, args.target, args.as_of, group_size
        ),
        args,
    )


@_register_job("ingest-wide symbols source target quarantine?")
def _ingest_wide(spark: SparkSession, args: Arguments) -> None:
    """Append a wide-format download (one column per symbol) to the lake."""
    wide_df = spark.read.parquet(args.source)
    _quarantine_rejects(
        price_ingest.ingest_wide(args.symbols, wide_df, args.target), args
    )


@_register_job("ingest-symbol symbol source target")
def _ingest_symbol(spark: SparkSession, args: Arguments) -> None:
    """Append a single-symbol download to the lake."""
    price_ingest.ingest_single_symbol(
        args.symbol, spark.read.parquet(args.source), args.target
    )


@_register_job("ingest-bars watchlist|symbols as-of source target profile?")
def _ingest_bars(spark: SparkSession, args: Arguments) -> None:
    """Append the trailing month of a long-format table (one row per symbol and day) to the lake."""
    bars = spark.read.parquet(args.source)
    profile = spark.read.parquet(args.profile) if args.profile else None
    price_ingest.ingest_bars(
        _load_watchlist(spark, args), args.as_of, bars, args.target, profile
    )


@_register_job("profile-symbols source output?")
def _profile_symbols(spark: SparkSession, args: Arguments) -> None:
    """Estimate a table's most frequent symbols, for later joins with large watchlists."""
    _write_or_show(
        build_key_profile(
            read_validated_parquet(spark, args.source, schemas.SYMBOLS), "ticker"
        ),
        args,
    )


@_register_job("ingest-trades watchlist|symbols as-of trades target")
def _ingest_trades(spark: SparkSession, args: Arguments) -> None:
    """Aggregate the trailing month's trades into daily bars and append them to the lake."""
    ticks = read_validated_parquet(spark, args.trades, schemas.TRADES)
    price_ingest.ingest_trades(
        _load_watchlist(spark, args), args.as_of, ticks, args.target
    )


@_register_job("backfill watchlist|symbols runs landed history target")
def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Backfill daily runs that loaded no rows, using a full price history."""
    backfill_failed_runs(
        read_validated_parquet(spark, args.runs, schemas.LOAD_RUNS),
        read_validated_parquet(spark, args.landed, schemas.LOADED_BARS),
        _load_watchlist(spark, args),
        read_validated_parquet(spark, args.history, schemas.HISTORY),
        args.target,
    )


@_register_job("upsert landed target lake?")
def _upsert(spark: SparkSession, args: Arguments) -> None:
    """Upsert loads into a table with one row per bar, bootstrapping it from --lake if given."""
    if args.lake:
        lake.bootstrap_price_table(lake.read_lake(spark, args.lake), args.target)
    lake.upsert_loads(
        read_validated_parquet(spark, args.landed, schemas.LOADED_BARS), args.target
    )


@_register_job("validate history target quarantine")
def _validate(spark: SparkSession, args: Arguments) -> None:
    """Write a history's valid bars and quarantine those with missing or invalid values."""
    history = read_validated_parquet(spark, args.history, schemas.HISTORY)
    log.info(
        "quarantined %d bars",
        validate_bars(history, args.target, args.quarantine).count(),
    )


@_register_job("screen-trades trades target quarantine")
def _screen_trades(spark: SparkSession, args: Arguments) -> None:
    """Write a feed's valid trades and quarantine invalid trades and outliers."""
    ticks = read_validated_parquet(spark, args.trades, schemas.TICKS)
    log.info(
        "quarantined %d trades",
        screen_trades(ticks, args.target, args.quarantine).count(),
    )


@_register_job("risk-factors history target output?")
def _risk_factors(spark: SparkSession, args: Arguments) -> None:
    """Write the daily values of the main market risk factors and report each symbol's loadings."""
    history = read_validated_parquet(spark, args.history, schemas.HISTORY)
    _write_or_show(write_risk_factors(history, args.target), args)


@_register_job("warehouse-load source|rows columns? database? table? keep-at-least?")
def _warehouse_load(spark: SparkSession, args: Arguments) -> None:
    """Publish rows as a managed table and read it back."""
    _warn_without_metastore(spark)
    rows = spark.read.parquet(args.source) if args.source else args.rows
    table = args.table or warehouse_load.TABLE
    warehouse_load.load_warehouse(
        spark,
        rows,
        args.columns,
        database=args.database,
        table=table,
        check=_build_publish_check(args),
    )


@_register_job("publish lake database? table? keep-at-least?")
def _publish(spark: SparkSession, args: Arguments) -> None:
    """Publish the lake as a managed table, partitioned by ticker."""
    _warn_without_metastore(spark)
    bars = lake.read_lake(spark, args.lake)
    table = args.table or catalog.PRICE_TABLE
    catalog.publish_prices(bars, args.database, table, check=_build_publish_check(args))


@_register_job("register lake database? table?")
def _register(spark: SparkSession, args: Arguments) -> None:
    """Register the lake as an external table, or add partitions for new symbols."""
    _warn_without_metastore(spark)
    catalog.register_lake(
        spark, args.lake, args.database, args.table or catalog.PRICE_TABLE
    )


@_register_job("compact lake spare-files?")
def _compact(spark: SparkSession, args: Arguments) -> None:
    """Remove exact duplicates from the lake and compact its small files."""
    row_count = maintenance.compact_lake(
        spark, args.lake, spare_files=args.spare_files or 0
    )
    log.info("wrote %d rows", row_count)


@_register_job("unify-volume lake target?")
def _unify_volume(spark: SparkSession, args: Arguments) -> None:
    """Cast volume to bigint in all lake files, in place or in a new copy."""
    log.info(
        "wrote %d rows", maintenance.unify_volume_type(spark, args.lake, args.target)
    )


@_register_job("reload-splits lake actions history start end")
def _reload_splits(spark: SparkSession, args: Arguments) -> None:
    """Overwrite the stored bars of symbols that split with their full adjusted history."""
    actions = read_validated_parquet(spark, args.actions, schemas.CORPORATE_ACTIONS)
    history = read_validated_parquet(spark, args.history, schemas.HISTORY)
    date_bounds = args.start, args.end
    row_count = maintenance.reload_split_symbols(
        spark, args.lake, actions, history, *date_bounds
    )
    log.info("reloaded %d rows", row_count)


@_register_job("refile lake changes")
def _refile(spark: SparkSession, args: Arguments) -> None:
    """Move bars stored under retired tickers to each symbol's current ticker."""
    changes = read_validated_parquet(spark, args.changes, schemas.SYMBOL_CHANGES)
    log.info(
        "wrote %d rows", refiling.refile_renamed_symbols(spark, args.lake, changes)
    )


@_register_job(
    "daily-refresh landing target checkpoint every? files-per-batch? tail-batches? spare-files?"
)
def _daily_refresh(spark: SparkSession, args: Arguments) -> None:
    """Append each landed load to the lake exactly once and maintain a snapshot of latest bars."""
    overrides = {"tail_batches": args.tail_batches, "spare_files": args.spare_files}
    policy = CompactionPolicy(
        **{name: value for name, value in overrides.items() if value is not None}
    )
    refresh.daily_refresh(
        spark,
        args.landing,
        args.target,
        args.checkpoint,
        _build_trigger_config(args),
        policy,
    )


@_register_job("newest-bars lake start? end? output?")
def _newest_bars(spark: SparkSession, args: Arguments) -> None:
    """Read the latest bar per symbol and day from a lake written by daily-refresh."""
    _write_or_show(
        refresh.read_latest_bars(spark, args.lake, args.start, args.end), args
    )


@_register_job("changed-bars lake after-batch until-batch? output?")
def _changed_bars(spark: SparkSession, args: Arguments) -> None:
    """Read the bars that daily-refresh inserted or updated after a given batch."""
    refreshed_lake = RefreshedLake(args.lake)
    until_batch = (
        refreshed_lake.last_batch(spark)
        if args.until_batch is None
        else args.until_batch
    )
    _write_or_show(refreshed_lake.changes(spark, args.after_batch, until_batch), args)
    log.info("pass --after-batch %d next time", until_batch)


@_register_job("stream-upsert landing target checkpoint every? files-per-batch?")
def _stream_upsert(spark: SparkSession, args: Arguments) -> None:
    """Upsert loads as they land into a table with one row per bar."""
    refresh.stream_price_upsert(
        spark, args.landing, args.target, args.checkpoint, _build_trigger_config(args)
    )


@_register_job(
    "stream-replies landing target quarantine checkpoint every? files-per-batch?"
)
def _stream_replies(spark: SparkSession, args: Arguments) -> None:
    """Validate, adjust and store provider replies as they land."""
    paths = args.landing, args.target, args.quarantine, args.checkpoint
    replies.stream_reply_ingest(spark, *paths, _build_trigger_config(args))


@_register_job("stream-bars landing target checkpoint every? files-per-batch?")
def _stream_bars(spark: SparkSession, args: Arguments) -> None:
    """Aggregate the trade stream into five-minute bars."""
    trades.stream_intraday_bars(
        spark, args.landing, args.target, args.checkpoint, _build_trigger_config(args)
    )


@_register_job("stream-last-trade landing target checkpoint every? files-per-batch?")
def _stream_last_trade(spark: SparkSession, args: Arguments) -> None:
    """Track each symbol's last trade and that day's price range."""
    trades.stream_last_trade(
        spark, args.landing, args.target, args.checkpoint, _build_trigger_config(args)
    )


@_register_job(
    "stream-alerts landing watchlist history actions target checkpoint every? files-per-batch?"
)
def _stream_alerts(spark: SparkSession, args: Arguments) -> None:
    """Alert each watchlist when a symbol first moves over five percent from its previous close."""
    alerts.stream_price_alerts(
        spark,
        args.landing,
        read_validated_parquet(spark, args.watchlist, schemas.WATCHLISTS),
        read_validated_parquet(spark, args.history, schemas.HISTORY),
        read_validated_parquet(spark, args.actions, schemas.CORPORATE_ACTIONS),
        args.target,
        args.checkpoint,
        _build_trigger_config(args),
    )


@_register_job("query name data output?")
def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined query over a directory of input tables."""
    _write_or_show(discover_queries()[args.name](spark, args.data), args)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. Return exit status 1 on failure so that schedulers can detect it."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:28}{query.__doc__}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("barlake").setLevel(logging.INFO)
    connection_config = ConnectionConfig(
        args.metastore, args.warehouse_root, args.object_store
    )
    spark = get_or_create_session(f"barlake {args.command}", connection_config)
    try:
        with reporting_failure(f"run {args.command}"), _scratch_scope():
            _require_lake(spark, getattr(args, "lake", None))
            args.run(spark, args)
    except (
        LoadError,
        SchemaError,
        IncompatibleFolderError,
        catalog.TableValidationError,
    ) as exc:
        log.error("%s", exc.__cause__ or exc)
        return 1
    return 0


@contextmanager
def _scratch_scope() -> Iterator[None]:
    """Clean up a job's intermediate data on exit. Single-machine runs need no shared directory."""
    with tempfile.TemporaryDirectory(prefix="barlake-") as temp_dir, scratch_scope():
        set_single_machine_root(Path(temp_dir).as_uri())
        try:
            yield
        finally:
            set_single_machine_root(None)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="barlake", description="Jobs for a lake of price bars."
    )
    parser.add_argument(
        "--metastore", help="URI of a Hive metastore, as thrift://host:port"
    )
    parser.add_argument(
        "--warehouse-root", help="folder under which managed tables are stored"
    )
    parser.add_argument(
        "--object-store", help="endpoint of an S3-compatible store, for s3a://"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help="List the ready-made queries.")
    for name, (job, options) in _JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(run=job)
        for option in options:
            _add_option(subparser, option)
    return parser


def _add_option(parser: argparse.ArgumentParser, usage: str) -> None:
    if "|" in usage:
        exclusive_group = parser.add_mutually_exclusive_group(required=True)
        for name in usage.split("|"):
            exclusive_group.add_argument(f"--{name}", **_OPTIONS[name])
        return
    name = usage.removesuffix("?")
    extra_kwargs = (
        {"choices": discover_queries(), "metavar": "NAME"} if name == "name" else {}
    )
    parser.add_argument(
        f"--{name}", required=name == usage, **_OPTIONS[name], **extra_kwargs
    )


def _require_lake(spark: SparkSession, path: str | None) -> None:
    """Raise if the lake is missing, as a mistyped path would otherwise publish an empty table."""
    if path and not exists(spark, path):
        raise LoadError(f"there is no lake at {path}")


def _warn_without_metastore(spark: SparkSession) -> None:
    if spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
        log.warning(
            "without a metastore only the table's files outlive this job, not its name"
        )


def _load_watchlist(spark: SparkSession, args: Arguments) -> Watchlist:
    return args.symbols or read_validated_parquet(
        spark, args.watchlist, schemas.SYMBOLS
    )


def _build_provider(args: Arguments) -> LiveProvider:
    return LiveProvider(
        pkgutil.resolve_name(args.provider),
        args.connections,
        args.group_size,
        calls_per_second=args.calls_per_second,
        backoff=RetryPolicy(retries=args.retries),
    )


def _build_publish_check(args: Arguments) -> catalog.TableCheck | None:
    return (
        catalog.require_min_row_ratio(args.keep_at_least)
        if args.keep_at_least
        else None
    )


def _build_trigger_config(args: Arguments) -> TriggerConfig:
    return TriggerConfig(args.files_per_batch, args.every)


def _write_or_show(result: DataFrame, args: Arguments) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _quarantine_rejects(report: LoadReport, args: Arguments) -> None:
    if args.quarantine:
        report.rejects.write.mode("append").parquet(args.quarantine)
