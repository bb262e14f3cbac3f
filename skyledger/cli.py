"""Load, stream and query weather, air and sunlight data with Spark."""

import argparse
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from skyledger import commands
from skyledger.plans.inputs import NOW
from skyledger.session import build_session
from skyledger.streaming.consumer import STARTING_OFFSETS
from skyledger.streaming.runner import TRIGGER_INTERVAL
from skyledger.streaming.store import RETENTION
from skyledger.warehouse.layout import PARTITION_PERIODS

Command = Callable[[SparkSession, argparse.Namespace], int | None]
AddOptions = Callable[[argparse.ArgumentParser], None]


def build_parser() -> argparse.ArgumentParser:
    """The commands and their options."""
    parser = argparse.ArgumentParser(prog="skyledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def command(function: Command, *shared: AddOptions) -> Callable[..., object]:
        options = subparsers.add_parser(
            function.__name__, help=function.__doc__, description=function.__doc__
        )
        options.set_defaults(command=function)
        for add_options in shared:
            add_options(options)
        return options.add_argument

    option = command(commands.batch, _period_option)
    option("--inbox", required=True, help="folder with new CSV files")
    option("--lake", required=True, help="folder that keeps all CSV files")
    option("--warehouse", required=True, help="root folder of the warehouse")
    option(
        "--aliases",
        required=True,
        help="CSV or Parquet with dataset, raw_name, governorate",
    )
    option(
        "--regions", required=True, help="CSV or Parquet with governorate, region_name"
    )
    option(
        "--full-refresh",
        action="store_true",
        help="rebuild silver, dimensions and facts from all of bronze",
    )
    option(
        "--extend-dimension",
        action="store_true",
        help="add new governorates to the existing dimension",
    )

    option = command(commands.rebuild, _period_option)
    option("--warehouse", required=True, help="root folder of the warehouse")
    option(
        "--regions", required=True, help="CSV or Parquet with governorate, region_name"
    )

    option = command(commands.check, _period_option, _output_options)
    option("--warehouse", required=True, help="root folder of the warehouse")

    option = command(
        commands.report,
        _make_choice_argument(commands.REPORTS),
        _period_option,
        _now_option,
        _output_options,
    )
    option("--warehouse", required=True, help="root folder of the warehouse")

    option = command(commands.places, _partitions_option, _output_options)
    option("--list", required=True, help="JSON array of objects with name, lat, lon")

    option = command(commands.publish, _topic_options, _live_option, _partitions_option)
    option("--answers", required=True, help="Parquet with the saved answers")

    login = " and ".join(
        f"${variable}" for variable in commands.JDBC_CREDENTIAL_ENV_VARS.values()
    )
    option = command(
        commands.ingest,
        _topic_options,
        _live_option,
        _checkpoint_option,
        _retention_option,
    )
    option(
        "--start",
        choices=STARTING_OFFSETS,
        default="earliest",
        help="offsets of the first start; default: %(default)s",
    )
    option(
        "--maintain",
        action="store_true",
        help="refresh the rollups and expire old readings every hour",
    )
    option(
        "--batch-size",
        type=int,
        help="most messages (Kafka) or files per batch; default: no limit",
    )
    option(
        "--trigger",
        default=TRIGGER_INTERVAL,
        help="time between batches; default: %(default)s",
    )
    option("--once", action="store_true", help="work off what is there and stop")
    option(
        "--follow",
        nargs="*",
        default=[],
        choices=("alerts", "hourly"),
        help="tables to keep up with each batch",
    )
    option(
        "--jdbc-url",
        help=f"also copy readings to this database, logging in with {login}",
    )
    option("--jdbc-table", default="weather_readings", help="default: %(default)s")

    command(commands.lag, _topic_options, _checkpoint_option, _output_options)

    command(commands.maintain, _live_option, _now_option, _retention_option)

    command(commands.monitor, _topic_options, _live_option, _now_option)

    option = command(
        commands.panel,
        _make_choice_argument(commands.PANELS),
        _live_option,
        _now_option,
        _output_options,
    )
    option(
        "--hours",
        type=float,
        default=6,
        help="length of the range that ends now; default: %(default)s",
    )
    option("--governorates", help="regular expression that has to match a whole name")
    option(
        "--only-partitions", help="comma-separated partitions for the throughput panel"
    )

    option = command(commands.sql, _table_options, _output_options)
    option("query")

    command(commands.unused, _table_options)

    option = command(
        commands.plan, _make_choice_argument(commands.PLANS), _output_options
    )
    option("data_dir", help="folder with the input tables")
    option(
        "--now",
        type=_instant,
        default=NOW,
        help="ISO time at which the tables were taken; default: %(default)s",
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run a command and return the exit code."""
    args = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)
    return args.command(SparkSession.getActiveSession() or build_session(), args) or 0


def _make_choice_argument(functions: Mapping[str, Callable]) -> AddOptions:
    """The argument that names one of some functions; the command's help says what each does."""

    def add_name(options: argparse.ArgumentParser) -> None:
        options.add_argument(
            "name", choices=functions, metavar="name", help="one of those listed below"
        )
        options.formatter_class = argparse.RawDescriptionHelpFormatter
        options.epilog = "\n".join(
            f"{name}\n    {each.__doc__.splitlines()[0]}"
            for name, each in functions.items()
        )

    return add_name


def _topic_options(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--topic",
        required=True,
        help="a Kafka topic or, without --kafka, a Parquet folder",
    )
    options.add_argument("--kafka", metavar="SERVERS", help="Kafka's bootstrap servers")


def _live_option(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--live",
        required=True,
        help="root folder of the store and the tables around it",
    )


def _checkpoint_option(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--checkpoint",
        required=True,
        help="shared folder in which the stream keeps its progress",
    )


def _retention_option(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--retention-days",
        type=int,
        default=RETENTION.days,
        help="default: %(default)s",
    )


def _partitions_option(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--partitions",
        required=True,
        help="CSV or Parquet with place_name, kafka_partition",
    )


def _period_option(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--period",
        choices=PARTITION_PERIODS,
        default="year",
        help="the warehouse's partitioning",
    )


def _table_options(options: argparse.ArgumentParser) -> None:
    options.add_argument("--warehouse", help="root folder of the warehouse")
    options.add_argument(
        "--live", help="root folder of the store and the tables around it"
    )
    _period_option(options)


def _now_option(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--now",
        type=_instant,
        default=datetime.now(UTC),
        help="ISO time; default: the present",
    )


def _output_options(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    options.add_argument(
        "--show", type=int, default=20, help="rows to print without --output"
    )


def _instant(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment if moment.tzinfo else moment.replace(tzinfo=UTC)
