"""CLI command handlers. Each returns an exit code, or None for 0."""

import argparse
import inspect
import os
from collections.abc import Callable
from dataclasses import replace
from datetime import timedelta
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from skyledger.analytics import air, climate, forecasts, profiles, solar
from skyledger.plans import audits, live, loads, panels, reports
from skyledger.plans.inputs import SCHEMAS
from skyledger.serving import dashboard, monitoring, views
from skyledger.sources.csv_files import FolderFiles
from skyledger.sources.jdbc import JdbcTable
from skyledger.sources.place_list import read_place_list
from skyledger.sources.table import Table
from skyledger.sources.topics import FileTopic, KafkaTopic, Topic
from skyledger.sources.workspace import materialize
from skyledger.streaming import producer
from skyledger.streaming.consumer import Consumer
from skyledger.streaming.followers import DatabaseReplica
from skyledger.streaming.ingest import MessageIngestor
from skyledger.streaming.layout import LiveTables
from skyledger.streaming.runner import StreamRun, run_until_terminated
from skyledger.warehouse.datasets import AIR, SOLAR, WEATHER
from skyledger.warehouse.job import Lookups, rebuild_dimensions, run_batch
from skyledger.warehouse.lake import Lake
from skyledger.warehouse.layout import Warehouse
from skyledger.warehouse.quality import check_gold

# Read database credentials from environment variables to keep them out of the process list.
JDBC_CREDENTIAL_ENV_VARS = {
    "user": "SKYLEDGER_JDBC_USER",
    "password": "SKYLEDGER_JDBC_PASSWORD",
}


def _public_functions(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


PLANS = _public_functions(loads, audits, live, panels, reports)
PANELS = _public_functions(dashboard)
REPORTS = _public_functions(air, climate, forecasts, profiles, solar)


def batch(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load new CSV files into the warehouse and run data quality checks. Exits with 1 if any check fails."""
    summary_df = run_batch(
        Warehouse(spark, args.warehouse, args.period),
        FolderFiles(spark, args.inbox),
        Lake(spark, args.lake),
        Lookups(
            _read(spark, args.aliases, "city_aliases"),
            _read(spark, args.regions, "governorate_regions"),
        ),
        full_refresh=args.full_refresh,
        extend_dimension=args.extend_dimension,
    )
    summary_df = materialize(summary_df)
    summary_df.orderBy("table_name").show(truncate=False)
    return 0 if summary_df.filter("failed_tests > 0").isEmpty() else 1


def rebuild(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild only the dimensions, remap facts to the new keys and load pending facts."""
    rebuild_dimensions(
        Warehouse(spark, args.warehouse, args.period),
        _read(spark, args.regions, "governorate_regions"),
    )


def check(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run only the data quality checks on the star schema. Exits with 1 if any check fails."""
    results_df = check_gold(Warehouse(spark, args.warehouse, args.period))
    _write_or_show(results_df.orderBy("passed", "table_name", "column_name"), args)
    return 0 if results_df.filter("NOT passed").isEmpty() else 1


def report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compute a climate report or forecast from the warehouse's silver tables."""
    warehouse = Warehouse(spark, args.warehouse, args.period)
    report_fn = REPORTS[args.name]
    arg_providers = {
        "weather": warehouse.silver[WEATHER].read,
        "air": warehouse.silver[AIR].read,
        "solar": warehouse.silver[SOLAR].read,
        "regions": lambda: warehouse.dim_governorate.read().withColumnRenamed(
            "governorate_name", "governorate"
        ),
        "year": lambda: args.now.year,
        "learn_before": lambda: args.now.replace(tzinfo=None),
    }
    parameters = inspect.signature(report_fn).parameters
    _write_or_show(
        report_fn(
            **{
                name: provider()
                for name, provider in arg_providers.items()
                if name in parameters
            }
        ),
        args,
    )


def places(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate the list of places to poll."""
    assignments_df = _read(spark, args.partitions, "place_partitions")
    _write_or_show(
        producer.validate_places(read_place_list(spark, args.list), assignments_df),
        args,
    )


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish saved weather API responses to the topic."""
    responses_df = _read(spark, args.answers, "provider_responses")
    assignments_df = _read(spark, args.partitions, "place_partitions")
    print(
        producer.publish(
            responses_df,
            assignments_df,
            _topic(spark, args),
            LiveTables(spark, args.live).failed_answers,
        )
    )


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stream the topic into the store until terminated or, with --once, until the backlog is processed."""
    tables = LiveTables(spark, args.live)
    topic = _topic(spark, args, args.batch_size, args.start)
    followers = [tables.followers[name] for name in args.follow]
    if args.jdbc_url:
        credentials = {
            name: os.environ[env_var]
            for name, env_var in JDBC_CREDENTIAL_ENV_VARS.items()
            if env_var in os.environ
        }
        followers.append(
            DatabaseReplica(
                JdbcTable(spark, args.jdbc_url, args.jdbc_table, credentials)
            )
        )
    maintenance_hook = (
        tables.hourly_upkeep(timedelta(days=args.retention_days))
        if args.maintain
        else None
    )
    ingestor = MessageIngestor(
        tables.store, tables.dead_letters, followers, between_batches=maintenance_hook
    )
    if args.once:
        ingestor.drain(topic, args.checkpoint, args.start)
    else:
        run_until_terminated(
            ingestor.start(topic, StreamRun(args.checkpoint, args.trigger), args.start)
        )


def lag(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the ingest stream's consumer lag per partition and the offsets skipped on its first start."""
    _write_or_show(
        Consumer(_topic(spark, args), args.checkpoint).lag().orderBy("kafka_partition"),
        args,
    )


def maintain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Refresh the rollups, expire old readings and list the store's unused paths. Run only while ingest is stopped."""
    tables = LiveTables(spark, args.live)
    tables.maintain(args.now, timedelta(days=args.retention_days))
    for path in tables.store.table.unused_paths():
        print(f"Left on disk: {path}")


def monitor(spark: SparkSession, args: argparse.Namespace) -> None:
    """Report topic and store health and the data quality of recent readings."""
    readings_df = LiveTables(spark, args.live).store.read(
        since=args.now - timedelta(hours=monitoring.QUALITY_WINDOW_HOURS)
    )
    monitoring.check_health(_topic(spark, args).read(), readings_df, args.now).show(
        vertical=True
    )
    monitoring.check_quality(readings_df, args.now).show(vertical=True)


def panel(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compute a dashboard panel from the store."""
    panel_filter = dashboard.Selection(
        args.now, timedelta(hours=args.hours), args.governorates, args.only_partitions
    )
    panel_fn = PANELS[args.name]
    lookback = dashboard.EVENT_TIME_LOOKBACK.get(panel_fn)
    panel_df = panel_fn(
        LiveTables(spark, args.live).store.read(since=lookback and args.now - lookback),
        panel_filter,
    )
    _write_or_show(
        panel_df.orderBy(
            *(
                desc(name[1:]) if name[0] == "-" else name
                for name in dashboard.PANEL_SORT_COLUMNS[panel_fn]
            )
        ),
        args,
    )


def sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a Spark SQL query against the warehouse and live tables."""
    tables = _get_tables(spark, args)
    for name, table in tables.items():
        table.view().createOrReplaceTempView(name)
    if "weather_readings" in tables:
        views.register_views(spark.table("weather_readings"))
    _write_or_show(spark.sql(args.query), args)


def unused(spark: SparkSession, args: argparse.Namespace) -> None:
    """List files and directories no longer referenced by any table. Run only while no job is writing."""
    for table in _get_tables(spark, args).values():
        for path in table.unused_paths():
            print(path)


def plan(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined plan on a directory of input tables."""
    plan_fn, kwargs = PLANS[args.name], {}
    parameters = inspect.signature(plan_fn).parameters
    if "now" in parameters:
        kwargs["now"] = args.now
    if "selection" in parameters:
        kwargs["selection"] = replace(parameters["selection"].default, now=args.now)
    _write_or_show(plan_fn(spark, args.data_dir, **kwargs), args)


def _read(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    reader = spark.read.schema(SCHEMAS[table_name])
    return (
        reader.csv(path, header=True, mode="FAILFAST")
        if path.endswith(".csv")
        else reader.parquet(path)
    )


def _topic(
    spark: SparkSession,
    args: argparse.Namespace,
    batch_size: int | None = None,
    starting_offsets: str = "earliest",
) -> Topic:
    if args.kafka:
        return KafkaTopic(spark, args.kafka, args.topic, batch_size, starting_offsets)
    return FileTopic(spark, args.topic, batch_size)


def _get_tables(spark: SparkSession, args: argparse.Namespace) -> dict[str, Table]:
    warehouse_tables = (
        Warehouse(spark, args.warehouse, args.period).tables() if args.warehouse else {}
    )
    return warehouse_tables | (
        LiveTables(spark, args.live).tables() if args.live else {}
    )


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.show, truncate=False)
