"""Command-line interface to load, publish, check, merge and stream the shop's data."""

import argparse
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from tillhouse.functions import literal
from tillhouse.inventory.change_log import log_changes
from tillhouse.inventory.incremental import upsert_movements
from tillhouse.jobs import JOBS
from tillhouse.plans import builds
from tillhouse.plans.models import MODELS, get_dependencies
from tillhouse.plans.shop import Shop
from tillhouse.quality.declared import DEPARTMENTS
from tillhouse.quality.gate import run_quality_gate
from tillhouse.run import RunConfig
from tillhouse.session import get_session
from tillhouse.sources.parquet import stream_source
from tillhouse.sources.schemas import SCHEMAS, SHOP_SOURCES
from tillhouse.sources.upsert import KeyedTable
from tillhouse.sources.warehouse import GOLD, RAW, SILVER
from tillhouse.streaming.order_lines import match_order_lines
from tillhouse.streaming.orders import ingest_orders, track_daily_sales
from tillhouse.streaming.stock import track_stock_levels

# Maps each streaming job name to its start function, streaming sources and static lookup models.
STREAMS = {
    "orders": (ingest_orders, ["raw_orders"], []),
    "daily_sales": (track_daily_sales, ["raw_orders"], []),
    "order_lines": (
        match_order_lines,
        ["raw_order_items", "raw_orders"],
        ["current_products"],
    ),
    "stock_levels": (
        track_stock_levels,
        ["raw_inventory_transactions"],
        ["stock_counts"],
    ),
}


def _describe_jobs() -> list[str]:
    return [f"{name:32}{job.__doc__.splitlines()[0]}" for name, job in JOBS.items()]


def _describe_models() -> list[str]:
    return [
        f"{model.layer}.{name} <- {', '.join(get_dependencies(model.function))}\n    {model.function.__doc__.splitlines()[0]}"
        for name, model in MODELS.items()
    ]


# Commands that don't require a Spark session.
LISTINGS = {"jobs": _describe_jobs, "models": _describe_models}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the exit code: 1 if its report contains a failed check, otherwise 0."""
    args = _build_parser().parse_args(argv)
    if args.command in LISTINGS:
        print("\n".join(LISTINGS[args.command]()))
        return 0

    shop = Shop(
        get_session(args.master),
        args.data,
        RunConfig(args.as_of, args.warehouse, args.database_prefix),
    )
    report = args.action(shop, args)
    if report is None:
        return 0
    has_checks = "failures" in report.columns
    if has_checks:
        report = report.cache()
    if args.output:
        report.write.parquet(args.output)
    else:
        report.show(args.rows, truncate=60)
    if has_checks and "status" in report.columns:
        status_counts = dict(report.groupBy("status").count().collect())
        print(
            ", ".join(
                f"{status_counts.get(status, 0)} {status}"
                for status in ("pass", "warn", "fail")
            )
        )
    return int(has_checks and not report.filter("failures > 0").isEmpty())


def _seed_command(shop: Shop, args: argparse.Namespace) -> DataFrame:
    return builds.seed_raw_tables(
        shop.spark, args.csv, shop.run, args.source or SHOP_SOURCES
    )


def _run_command(shop: Shop, args: argparse.Namespace) -> DataFrame:
    return builds.run_models(shop, args.layer, args.model, args.area)


def _check_command(shop: Shop, args: argparse.Namespace) -> DataFrame:
    return builds.check_tables(shop, args.layer, args.table, args.area)


def _gate_command(shop: Shop, args: argparse.Namespace) -> DataFrame:
    return run_quality_gate(shop.read, shop.run.as_of, args.department or DEPARTMENTS)


def _log_changes_command(shop: Shop, args: argparse.Namespace) -> DataFrame:
    changes = log_changes(shop).filter(f"run_date = {literal(shop.run.as_of)}")
    return (
        changes.groupBy("table_name", "change_type")
        .count()
        .orderBy("table_name", "change_type")
    )


def _build_command(shop: Shop, args: argparse.Namespace) -> DataFrame:
    return builds.build_area(shop, args.area, args.csv, args.full_refresh)


def _merge(shop: Shop, args: argparse.Namespace) -> DataFrame:
    target = KeyedTable(
        shop.warehouse.table(GOLD, "merged_movements"), "transaction_id"
    )
    transactions = shop.read("raw_inventory_transactions")
    upsert_movements(
        target, transactions, args.run_number, args.lookback_days, args.full_refresh
    )
    return target.read().groupBy("last_run").count().orderBy("last_run")


def _stream_command(shop: Shop, args: argparse.Namespace) -> None:
    start_query, sources, lookups = STREAMS[args.job]
    streams = [
        stream_source(shop.spark, args.landing, source, args.files_per_batch)
        for source in sources
    ]
    start_query(
        *streams, *map(shop.read, lookups), shop.warehouse, args.every
    ).awaitTermination()


def _query_command(shop: Shop, args: argparse.Namespace) -> DataFrame:
    return JOBS[args.job](shop.spark, args.data, shop.run)


def _unused_command(shop: Shop, args: argparse.Namespace) -> None:
    for table in shop.warehouse.stored_tables():
        for folder in table.unused_folders():
            print(folder)


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--data", help="folder of Parquet sources (default: the warehouse's raw tables)"
    )
    common.add_argument(
        "--database-prefix", default="", help="put before the layers' database names"
    )
    common.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=date.today(),
        help="run date (default: today)",
    )
    common.add_argument("--master", help="Spark master, when not run by spark-submit")
    common.add_argument(
        "--output",
        help="write the result to this new Parquet folder in place of showing it",
    )
    common.add_argument(
        "--rows", type=int, default=60, help="how many rows of the result to show"
    )

    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the jobs that 'query' can run")
    subparsers.add_parser("models", help="list the models, with what each reads")

    def add_command(
        name: str, handler, help_text: str, needs_warehouse: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=[common], help=help_text, description=help_text
        )
        subparser.add_argument(
            "--warehouse", required=needs_warehouse, help="folder of stored tables"
        )
        subparser.set_defaults(action=handler)
        return subparser

    seed = add_command(
        "seed", _seed_command, "load CSV sources into raw tables and profile them"
    )
    seed.add_argument(
        "--csv", required=True, help="folder with customers.csv, orders.csv and so on"
    )
    seed.add_argument(
        "--source",
        action="append",
        choices=SCHEMAS,
        metavar="SOURCE",
        help="load only this source",
    )

    run = add_command(
        "run",
        _run_command,
        "publish an area's models, one layer, or one model with its upstream models",
    )
    run.add_argument("--area", choices=builds.AREAS, default="shop")
    run.add_argument("--layer", choices=[SILVER, GOLD])
    run.add_argument("--model", choices=MODELS, metavar="MODEL")

    check = add_command(
        "check",
        _check_command,
        "run the checks of an area, a layer or a table",
        needs_warehouse=False,
    )
    check.add_argument("--area", choices=builds.AREAS, default="shop")
    check.add_argument("--layer", choices=[RAW, SILVER, GOLD])
    check.add_argument("--table")

    gate = add_command(
        "gate",
        _gate_command,
        "run the range, freshness, history and label checks",
        needs_warehouse=False,
    )
    gate.add_argument(
        "--department",
        action="append",
        help="accept this department in place of the usual ones",
    )

    add_command(
        "log-changes",
        _log_changes_command,
        "add this run's changes to audit.inventory_change_log",
    )

    build = add_command("build", _build_command, "publish and check one subject area")
    build.add_argument("area", choices=builds.AREAS)
    build.add_argument("--csv", help="load the area's sources from this folder first")
    build.add_argument(
        "--full-refresh",
        action="store_true",
        help="rebuild incremental models from all rows",
    )

    merge = add_command(
        "merge", _merge, "merge new stock movements into gold.merged_movements"
    )
    merge.add_argument(
        "--run-number",
        type=int,
        required=True,
        help="recorded on the rows that this run takes",
    )
    merge.add_argument("--lookback-days", type=int, default=0)
    merge.add_argument("--full-refresh", action="store_true")

    stream = add_command(
        "stream", _stream_command, "keep a table current from arriving Parquet files"
    )
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "--landing",
        required=True,
        help="folder with a <source>.parquet folder per source",
    )
    stream.add_argument(
        "--every",
        help="keep running at this interval, such as '5 minutes' (default: catch up)",
    )
    stream.add_argument("--files-per-batch", type=int)

    query = add_command(
        "query",
        _query_command,
        "run one job by name; without a warehouse it keeps nothing",
        needs_warehouse=False,
    )
    query.add_argument("job", choices=JOBS, metavar="JOB")

    add_command(
        "unused",
        _unused_command,
        "list the folders of replaced or stopped writes, for a retention job",
    )
    return parser
