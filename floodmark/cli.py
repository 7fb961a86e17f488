"""The command line: ``python -m floodmark <command>``."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import SparkSession

from floodmark.catalog import discover_jobs, summary
from floodmark.plans.loading.live import load_live
from floodmark.plans.loading.loads import build_load_report
from floodmark.plans.marts.build import MartBuilder, StoredModels
from floodmark.plans.marts.published import publish_models
from floodmark.plans.marts.refresh import refresh_fact
from floodmark.plans.quality.integrity import run_mart_checks
from floodmark.publishing import get_publish_database
from floodmark.session import cached
from floodmark.settings import read_datasets, read_sources
from floodmark.storage.warehouse import Warehouse
from floodmark.streaming import derived_tables, journals, raw_tables
from floodmark.streaming.feeds import start_stream, read_landing_stream

SINKS = {
    "raw-transactions": raw_tables.RawTransactionSink,
    "raw-users": raw_tables.RawUserSink,
    "plan-archive": journals.PlanArchiveSink,
    "enriched-transactions": journals.EnrichedTransactionSink,
    "hourly-counts": journals.HourlyCountSink,
    "fact": derived_tables.FactSink,
    "balances": derived_tables.BalanceSink,
    "orphan-alerts": derived_tables.OrphanAlertSink,
}


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    try:
        return arguments.command(arguments) or 0
    except FileNotFoundError as missing:
        parser.error(str(missing))


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.appName("floodmark").getOrCreate()


def _load(arguments: argparse.Namespace) -> None:
    """Load new and changed records from the live sources into the raw tables."""
    sources = read_sources(arguments.sources)
    listed = read_datasets(arguments.sources)
    if unknown := set(arguments.only) - {each.name for each in listed}:
        raise SystemExit(
            f"{arguments.sources} does not list {', '.join(sorted(unknown))}"
        )
    warehouse = Warehouse(_get_spark_session(), arguments.warehouse)
    datasets = [
        each for each in listed if not arguments.only or each.name in arguments.only
    ]
    lookback = timedelta(hours=arguments.lookback_hours)
    reports = load_live(warehouse, sources, datetime.now(UTC), lookback, datasets)
    build_load_report(warehouse.spark, reports).show(truncate=False)


def _build(arguments: argparse.Namespace) -> None:
    """Build the dimensions and the fact from the raw tables, and publish all models in the catalog."""
    builder = MartBuilder(Warehouse(_get_spark_session(), arguments.warehouse))
    if arguments.incremental:
        builder.build_users()
        refresh_fact(builder.warehouse).groupBy("change_kind").count().show()
    else:
        builder.build_all()
        builder.describe().drop("column_names").show(truncate=False)
    database = (
        arguments.database
        or get_publish_database(_get_spark_session(), arguments.warehouse)
        or "floodmark"
    )
    publish_models(builder.warehouse, database)


def _check(arguments: argparse.Namespace) -> int:
    """Test the stored marts; the exit status is 1 if a check fails."""
    marts = StoredModels(Warehouse(_get_spark_session(), arguments.warehouse))
    with cached(run_mart_checks(marts)) as results:
        results.show(truncate=False)
        return 0 if results.where("not passed").isEmpty() else 1


def _stream(arguments: argparse.Namespace) -> None:
    """Keep a table current from the feed files that arrive in a landing folder."""
    warehouse = Warehouse(_get_spark_session(), arguments.warehouse)
    sink = SINKS[arguments.sink](warehouse)
    stream = read_landing_stream(
        warehouse.spark,
        arguments.landing,
        *sink.feeds,
        batch_bytes=arguments.batch_bytes,
    )
    trigger = {"processingTime": arguments.every} if arguments.every else {}
    start_stream(
        stream, sink, f"{warehouse.path}/progress/{arguments.sink}", **trigger
    ).awaitTermination()


def _compact(arguments: argparse.Namespace) -> None:
    """Rewrite tables with their upserts folded in, which makes reading them cheaper."""
    warehouse = Warehouse(_get_spark_session(), arguments.warehouse)
    for name in arguments.tables:
        warehouse.table(name).compact(arguments.buckets)


def _unused(arguments: argparse.Namespace) -> None:
    """List the folders that no table's current version uses. Nothing is removed."""
    for table in Warehouse(_get_spark_session(), arguments.warehouse).tables():
        for folder in table.unused_folders():
            print(folder)


def _list(_: argparse.Namespace) -> None:
    """List the jobs that run over a folder of exports."""
    for name, job in sorted(discover_jobs().items()):
        print(f"{name:32}{summary(job)}")


def _run(arguments: argparse.Namespace) -> None:
    """Run one job over a folder of exports."""
    job = discover_jobs()[arguments.job]
    options = {"warehouse_dir": arguments.warehouse} if arguments.warehouse else {}
    if not options.keys() <= inspect.signature(job).parameters.keys():
        raise SystemExit(f"{arguments.job} stores nothing in a warehouse")
    result = job(_get_spark_session(), arguments.data_dir, **options)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="floodmark")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    commands = {}
    for command in (_load, _build, _check, _stream, _compact, _unused, _list, _run):
        name = command.__name__.lstrip("_")
        commands[name] = subparsers.add_parser(name, help=command.__doc__)
        commands[name].set_defaults(command=command)
    for name in ("load", "build", "check", "stream", "compact", "unused"):
        commands[name].add_argument(
            "warehouse", help="the folder of the raw tables and marts"
        )

    load, build, stream, run = (
        commands[name] for name in ("load", "build", "stream", "run")
    )
    load.add_argument("sources", help="a TOML file that describes the sources")
    load.add_argument(
        "--only", nargs="+", default=[], help="load just these of the listed sources"
    )
    load.add_argument(
        "--lookback-hours", type=float, default=0, help="reread this far back"
    )
    build.add_argument(
        "--incremental", action="store_true", help="write only changed fact rows"
    )
    build.add_argument(
        "--database",
        help="where in the catalog the first build publishes; floodmark by default",
    )
    stream.add_argument("sink", choices=SINKS)
    stream.add_argument(
        "landing", help="the folder with one subfolder of Parquet files per feed"
    )
    stream.add_argument(
        "--every", help="keep running, with a batch this often, such as '5 minutes'"
    )
    stream.add_argument(
        "--batch-bytes",
        type=int,
        help="work off a backlog in batches of about this size",
    )
    commands["compact"].add_argument(
        "tables", nargs="+", help="names of the warehouse's tables"
    )
    commands["compact"].add_argument(
        "--buckets", type=int, help="from now on use so many buckets, or 0 for none"
    )
    run.add_argument(
        "job", choices=sorted(discover_jobs()), metavar="job", help="a name from 'list'"
    )
    run.add_argument("data_dir", help="the folder of exported tables")
    run.add_argument(
        "--warehouse", help="keep the job's tables here, not in scratch space"
    )
    run.add_argument(
        "--output", help="write the result to this new folder instead of showing it"
    )
    return parser
