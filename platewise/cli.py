"""CLI for the marketplace jobs. Run ``python -m platewise --help`` to list them."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from platewise.jobs import queries as job_queries
from platewise.jobs import reports
from platewise.jobs.fact_table import OrderFactTable
from platewise.jobs.load import load_database
from platewise.jobs.order_history import OrderHistory
from platewise.jobs.order_store import OrderStore, restaurant_monthly_revenue
from platewise.jobs.profiles import refresh_profiles
from platewise.models import queries as model_queries
from platewise.models.demand_factors import fit_demand_factors
from platewise.plans import queries as plan_queries
from platewise.plans.festivals import FESTIVALS, Event
from platewise.schema import CALENDAR_DAYS, CUSTOMERS, DELIVERIES, ORDER_UPDATES, ORDERS
from platewise.session import build_session
from platewise.sources.catalog import Database
from platewise.sources.csv_files import read_csv, write_csv
from platewise.sources.marketplace import Marketplace
from platewise.streaming import queries as stream_queries
from platewise.streaming.city_demand import CityHourlyDemand
from platewise.streaming.feeds import read_parquet_stream
from platewise.streaming.ingest import OrderIngest
from platewise.streaming.segments import LiveCustomerSegments
from platewise.streaming.slow_deliveries import SlowDeliveryAlerts
from platewise.streaming.status_board import OrderStatusBoard

Query = Callable[[SparkSession, str], DataFrame]

# Job name -> (job class, streaming source tables, static lookup tables).
_STREAMING_JOBS = {
    "ingest": (OrderIngest, [ORDERS], []),
    "city-demand": (CityHourlyDemand, [ORDERS], [CUSTOMERS]),
    "slow-deliveries": (SlowDeliveryAlerts, [ORDERS, DELIVERIES], []),
    "segments": (LiveCustomerSegments, [ORDERS], []),
    "status-board": (OrderStatusBoard, [ORDER_UPDATES], []),
}


def get_query_registry() -> dict[str, Query]:
    """Return all queries that run on a directory of Parquet tables, keyed by name."""
    return {
        name: function
        for module in (plan_queries, job_queries, stream_queries, model_queries)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a named query on a directory of Parquet tables."""
    return get_query_registry()[args.name](spark, args.data_dir)


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run Spark SQL on the five core tables in a directory of Parquet tables."""
    Marketplace.from_parquet(spark, args.data_dir).create_views()
    return spark.sql(args.statement)


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load raw CSV exports into a database, quarantining lines that fail validation."""
    return load_database(spark, args.input_dir, args.database, args.location)


def _business_report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run the seventeen business analyses on a database and save the results."""
    Database(spark, args.database).attach(args.location)
    return reports.business_report(
        spark, args.database, args.output_dir, args.as_of, args.ignore_case
    )


def _exploratory_report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Profile and clean five CSV tables, and save the key metrics and chart tables."""
    return reports.exploratory_report(
        spark, args.input_dir, args.output_dir, not args.single_line, args.extras
    )


def _advanced_report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compute and save scores, segments, tiers and hotspots from five CSV tables."""
    return reports.advanced_report(
        spark, args.input_dir, args.output_dir, not args.single_line, args.extras
    )


def _demand_calendar(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compare planned and actual daily demand, using the built-in festivals or custom events."""
    custom_events = [
        Event(name, days, float(factor)) for name, days, factor in args.event
    ]
    return plan_queries.festival_demand_calendar(
        spark,
        args.data_dir,
        custom_events or FESTIVALS,
        args.rainy,
        args.first_day,
        args.last_day,
    )


def _demand_factors(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Estimate how the events and rainy days in a CSV or Parquet calendar affect demand."""
    if args.calendar.endswith(".csv"):
        calendar = read_csv(spark, args.calendar, CALENDAR_DAYS.ddl)
    else:
        calendar = spark.read.schema(CALENDAR_DAYS.ddl).parquet(args.calendar)
    return fit_demand_factors(
        Marketplace.from_parquet(spark, args.data_dir).orders, calendar
    )


def _refresh_profiles(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the account tables with their order values and ratings recomputed."""
    return refresh_profiles(
        spark, Marketplace.from_parquet(spark, args.data_dir), args.output_dir
    )


def _fact_table(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the denormalized order fact table, or rebuild one monthly partition."""
    table = OrderFactTable(spark, args.path)
    tables = Marketplace.from_parquet(spark, args.data_dir)
    if args.month:
        table.rebuild_month(tables, None if args.month == "undated" else args.month)
    else:
        table.build(tables)


def _merge_updates(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a Parquet batch of order updates into stored orders and their revenue summary."""
    revenue = restaurant_monthly_revenue(
        spark, f"{args.store_dir}/restaurant_monthly_revenue"
    )
    _apply_batch(spark, args, OrderStore(spark, f"{args.store_dir}/orders", [revenue]))


def _order_history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a Parquet batch of order updates into the stored order version history."""
    _apply_batch(spark, args, OrderHistory(spark, args.store_dir))


def _apply_batch(
    spark: SparkSession, args: argparse.Namespace, store: OrderStore | OrderHistory
) -> None:
    if args.start_from:
        store.start_from(spark.read.schema(ORDERS.ddl).parquet(args.start_from))
    store.apply(spark.read.schema(ORDER_UPDATES.ddl).parquet(args.updates))


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on the Parquet files that arrive in LANDING_DIR/<table>."""
    job_cls, stream_tables, lookup_tables = _STREAMING_JOBS[args.job]
    streams = [
        read_parquet_stream(spark, f"{args.landing_dir}/{table.name}", table)
        for table in stream_tables
    ]
    lookups = [
        spark.read.parquet(f"{args.landing_dir}/{table.name}")
        for table in lookup_tables
    ]
    job_cls(spark, args.job_dir).start(
        *streams, *lookups, every=args.every
    ).awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="platewise", description="Marketplace analytics."
    )
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    parser.add_argument(
        "--csv", metavar="PATH", help="write the result as CSV, not to the screen"
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    commands.add_parser("list", help="List the named queries.")

    def add_command(
        name: str, handler: Callable, *positionals: str
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        choices = {"name": get_query_registry(), "job": _STREAMING_JOBS}
        for positional in positionals:
            command.add_argument(
                positional, metavar=positional.upper(), choices=choices.get(positional)
            )
        return command

    add_command("query", _query, "name", "data_dir")
    add_command("sql", _sql, "data_dir", "statement")
    load = add_command("load", _load, "input_dir", "database")
    business = add_command(
        "business-report", _business_report, "database", "output_dir"
    )
    business.add_argument(
        "--as-of", type=date.fromisoformat, help="count idle days to this date"
    )
    business.add_argument(
        "--ignore-case", action="store_true", help="in labels, such as cities"
    )
    for command in (load, business):
        command.add_argument(
            "--location", help="the database's folder, if not in the warehouse"
        )
    for name, handler in [
        ("exploratory", _exploratory_report),
        ("advanced", _advanced_report),
    ]:
        report = add_command(f"{name}-report", handler, "input_dir", "output_dir")
        report.add_argument(
            "--single-line",
            action="store_true",
            help="no value spans lines, so split large files",
        )
        report.add_argument(
            "--extras", action="store_true", help="add text and scatter tables"
        )
    calendar = add_command("demand-calendar", _demand_calendar, "data_dir")
    for bound in ("first", "last"):
        calendar.add_argument(
            f"--{bound}-day",
            type=date.fromisoformat,
            help=f"by default that of the {bound} order",
        )
    calendar.add_argument(
        "--rainy", type=date.fromisoformat, nargs="+", default=[], metavar="DAY"
    )
    calendar.add_argument(
        "--event",
        nargs=3,
        action="append",
        default=[],
        metavar=("NAME", "DAYS", "MULTIPLIER"),
        help="in place of the built-in festivals; DAYS is yyyy-MM-dd, with %% for any part",
    )
    add_command("demand-factors", _demand_factors, "data_dir", "calendar")
    add_command("refresh-profiles", _refresh_profiles, "data_dir", "output_dir")
    add_command("fact-table", _fact_table, "data_dir", "path").add_argument(
        "--month", help="rebuild only this yyyy-MM month, or 'undated'"
    )
    for name, handler in [
        ("merge-updates", _merge_updates),
        ("order-history", _order_history),
    ]:
        add_command(name, handler, "updates", "store_dir").add_argument(
            "--start-from",
            metavar="ORDERS",
            help="Parquet orders to fill a new store with",
        )
    add_command("stream", _stream, "job", "landing_dir", "job_dir").add_argument(
        "--every",
        help="keep running, with a batch at this interval, such as '1 minute'",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in get_query_registry().items():
            print(f"{name:36}{query.__doc__}")
        return
    logging.basicConfig(format="%(message)s")
    logging.getLogger("platewise").setLevel(logging.INFO)
    result = args.run(build_session(args.master), args)
    if result is not None and args.csv:
        write_csv(result, args.csv)
    elif result is not None:
        result.show(50, truncate=60)
