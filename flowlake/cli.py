"""Command-line interface with one subcommand per job, for scheduled or manual runs.

The exit status is 1 if a check failed or an alert was raised, and 75 if the job is already running.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession

from flowlake.forecasting.history import TimeSplit, build_station_events
from flowlake.functions.temporal import utc_now
from flowlake.jobs import forecasts, runs, trip_ingest
from flowlake.jobs.build import BuildReport, build, check
from flowlake.jobs.live import LIVE_TABLES, maintain_live_table
from flowlake.jobs.marts import recommend_hour, refresh_marts
from flowlake.jobs.models import BuildOptions
from flowlake.jobs.replay import audit_landing, replay_landing
from flowlake.jobs.retention import RETENTION_DAYS, expire_partitions
from flowlake.jobs.stations import refresh_station_list
from flowlake.jobs.trip_fact import merge_new_trips
from flowlake.lake import catalog
from flowlake.lake.lease import LeaseHeldError
from flowlake.lake.warehouse import Warehouse
from flowlake.plans.freshness import Downtime
from flowlake.quality.alerts import dead_letter_alerts, check_freshness
from flowlake.queries.registry import all_queries
from flowlake.session import build_session, build_local_session
from flowlake.sources.inputs import read_input, stream_input
from flowlake.sources.listing import TripBucket
from flowlake.streaming.consume import drain_dead_letters
from flowlake.streaming.landing import land_polls

log = logging.getLogger(__name__)

EXIT_TEMPFAIL = 75

_TIME_RANGE_OPTIONS = {
    "action": "append",
    "default": [],
    "nargs": 2,
    "metavar": ("FROM", "UNTIL"),
}
_ARGUMENTS = {
    "--warehouse": {"required": True, "help": "the warehouse's folder or URL"},
    "--data": {"required": True, "help": "the folder of the input tables"},
    "--bucket-url": {"default": TripBucket.url},
    "--dataset": {
        "default": TripBucket.dataset,
        "help": "what follows the month in file names",
    },
    "--group": {"action": "append", "help": "a file group to load; by default all"},
    "--period": {
        "action": "append",
        "help": "a month to load, as YYYY-MM; by default all",
    },
    "--gate": {"choices": ["error", "warn"], "default": "error"},
    "--quarantine": {"action": "store_true", "help": "set faulty trips aside"},
    "--as-of": {"type": datetime.fromisoformat, "help": "a UTC time; by default now"},
    "--keep-days": {"type": int, "default": RETENTION_DAYS},
    "--high-water-mark": {
        "action": "store_true",
        "help": "take only rides later than all stored",
    },
    "--every": {"help": "keep running at this interval, such as '2 minutes'"},
    "--batch-bytes": {"type": int, "help": "the most input that one micro-batch takes"},
    "--key": {"action": "append", "help": "a landed archive; by default all"},
    "--day": {"action": "append", "help": "a partition, as YYYY-MM-DD; by default all"},
    "--downtime": _TIME_RANGE_OPTIONS
    | {"type": datetime.fromisoformat, "help": "a planned pause, in UTC"},
    "--daily-downtime": _TIME_RANGE_OPTIONS
    | {"type": time.fromisoformat, "help": "one on each day, as HH:MM"},
    "--output": {"help": "a new folder for the whole result as Parquet"},
    "target": {
        "nargs": "?",
        "help": "silver, gold, or a model with its ancestors; by default all",
    },
    "first_period": {"help": "YYYY-MM"},
    "last_period": {"help": "YYYY-MM, inclusive"},
    "test_from": {"type": datetime.fromisoformat, "help": "YYYY-MM-DD"},
    "test_until": {"type": datetime.fromisoformat, "help": "YYYY-MM-DD, exclusive"},
    "live_table": {"choices": LIVE_TABLES},
    "table": {"choices": list(catalog.TABLES), "metavar": "table"},
    "name": {"choices": list(all_queries()), "metavar": "name"},
    "statement": {},
}
_TRIP_SOURCE_ARGS = ("--warehouse", "--data", "--bucket-url", "--dataset")
_FRESHNESS_ARGS = ("--as-of", "--downtime", "--daily-downtime")


class CommandContext(argparse.Namespace):
    """Parsed command arguments, with helpers that build job inputs from them."""

    spark: SparkSession

    def open_warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.warehouse)

    def read(self, *tables: str) -> list[DataFrame]:
        return [read_input(self.spark, self.data, table) for table in tables]

    def trip_source(self) -> list[DataFrame]:
        return self.read("bucket_listings", "trip_archives")

    def bucket(self) -> TripBucket:
        return TripBucket(self.bucket_url, self.dataset)

    def status_polls(self) -> DataFrame:
        return stream_input(self.spark, self.data, "status_polls", self.batch_bytes)

    def planned_downtime(self) -> Downtime:
        return Downtime(
            [*map(tuple, self.downtime)], [*map(tuple, self.daily_downtime)]
        )

    def now(self) -> datetime:
        return self.as_of or utc_now()


# A command returns a DataFrame to output, a success flag, or None.
Command = Callable[[CommandContext], DataFrame | bool | None]
_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def _register_command(name: str, *arguments: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = handler, arguments
        return handler

    return register


@_register_command("bootstrap", *_TRIP_SOURCE_ARGS, "--batch-bytes")
def _bootstrap(ctx: CommandContext) -> None:
    """Populate an empty warehouse from the raw sources."""
    feeds = *ctx.read("feed_discovery", "information_polls"), ctx.status_polls()
    runs.bootstrap(ctx.open_warehouse(), *ctx.trip_source(), *feeds, ctx.bucket())


@_register_command("ingest", *_TRIP_SOURCE_ARGS, "--group", "--period", "--output")
def _ingest(ctx: CommandContext) -> DataFrame:
    """Load new and republished trip archives into bronze."""
    return trip_ingest.ingest_trip_files(
        ctx.open_warehouse(),
        *ctx.trip_source(),
        ctx.group,
        ctx.period,
        bucket=ctx.bucket(),
    )


@_register_command(
    "backfill", "first_period", "last_period", *_TRIP_SOURCE_ARGS, "--output"
)
def _backfill(ctx: CommandContext) -> DataFrame:
    """Reload a range of months."""
    periods = ctx.first_period, ctx.last_period
    return trip_ingest.backfill(
        ctx.open_warehouse(), *ctx.trip_source(), *periods, ctx.bucket()
    )


@_register_command("monthly", *_TRIP_SOURCE_ARGS, "--group", "--period")
def _monthly(ctx: CommandContext) -> bool:
    """Run the monthly batch, from archives to the trip fact table."""
    selection = ctx.group, ctx.period, ctx.bucket()
    return _summarise(
        runs.run_monthly_batch(ctx.open_warehouse(), *ctx.trip_source(), *selection)
    )


@_register_command("replay", "--warehouse", "--key", "--output")
def _replay(ctx: CommandContext) -> DataFrame:
    """Reload landed trip archives without reading the source, and merge the changes into gold."""
    return replay_landing(ctx.open_warehouse(), ctx.key)


@_register_command("audit", "--warehouse", "--output")
def _audit(ctx: CommandContext) -> DataFrame:
    """Show mismatches between landed archives and manifest entries."""
    return audit_landing(ctx.open_warehouse()).filter("finding != 'ok'")


@_register_command("land-polls", "--warehouse", "--data", "--every", "--batch-bytes")
def _land_polls(ctx: CommandContext) -> None:
    """Write new status documents to the landing archive unchanged."""
    land_polls(ctx.open_warehouse(), ctx.status_polls(), ctx.every)


@_register_command("stations", "--warehouse", "--data")
def _stations(ctx: CommandContext) -> bool:
    """Overwrite the station list and update its history and dimension tables."""
    warehouse = ctx.open_warehouse()
    refresh_station_list(warehouse, *ctx.read("feed_discovery", "information_polls"))
    return _summarise(build(warehouse, "dim_station"))


@_register_command("cycle", "--warehouse", "--data", "--batch-bytes", *_FRESHNESS_ARGS)
def _cycle(ctx: CommandContext) -> bool:
    """Run one status cycle, from new polls to the status fact table."""
    settings = ctx.as_of, ctx.planned_downtime()
    return not runs.run_status_cycle(
        ctx.open_warehouse(), ctx.status_polls(), *settings
    ).alerts


@_register_command(
    "build", "target", "--warehouse", "--gate", "--quarantine", "--as-of"
)
def _build(ctx: CommandContext) -> bool:
    """Build and validate silver and gold models."""
    options = BuildOptions(quarantine=ctx.quarantine, as_of=ctx.as_of)
    return _summarise(build(ctx.open_warehouse(), ctx.target, ctx.gate, options))


@_register_command("check", "target", "--warehouse")
def _check(ctx: CommandContext) -> bool:
    """Validate the stored models without rebuilding them."""
    return _summarise(check(ctx.open_warehouse(), ctx.target))


@_register_command("marts", "--warehouse")
def _marts(ctx: CommandContext) -> None:
    """Rebuild hourly flow, current status, the code mapping and the public summary."""
    refresh_marts(ctx.open_warehouse())


@_register_command("recommend", "--warehouse", "--as-of", "--output")
def _recommend(ctx: CommandContext) -> DataFrame:
    """Save this hour's recommendations and show the stations that need rebalancing."""
    return recommend_hour(ctx.open_warehouse(), ctx.now())


@_register_command("merge-trips", "--warehouse", "--high-water-mark")
def _merge_trips(ctx: CommandContext) -> None:
    """Incrementally merge new bronze trips into a trip fact table."""
    warehouse = ctx.open_warehouse()
    fact_table = (
        catalog.FCT_TRIP_INCREMENTAL if ctx.high_water_mark else catalog.FCT_TRIP_MERGED
    )
    inputs = warehouse.read(catalog.TRIPS), warehouse.read(catalog.DIM_STATION)
    merge_new_trips(warehouse.table(fact_table), *inputs, ctx.high_water_mark)


@_register_command("live", "live_table", "--warehouse", "--every", "--batch-bytes")
def _live(ctx: CommandContext) -> None:
    """Stream updates from the warehouse's status topic into a live table."""
    maintain_live_table(
        ctx.open_warehouse(), ctx.live_table, ctx.every, ctx.batch_bytes
    )


@_register_command(
    "forecast", "test_from", "test_until", "--warehouse", "--data", "--output"
)
def _forecast(ctx: CommandContext) -> DataFrame:
    """Train on data before test_from, predict up to test_until, and show error metrics."""
    warehouse = ctx.open_warehouse()
    split = TimeSplit(ctx.test_from, ctx.test_until)
    events = build_station_events(
        warehouse.read(catalog.STG_TRIPS), warehouse.read(catalog.DIM_STATION)
    )
    inputs = warehouse, events, *ctx.read("weather_days"), split
    forecasts.score_stockouts(
        warehouse, warehouse.read(catalog.STG_STATION_STATUS), ctx.test_from
    )
    forecasts.forecast_demand(*inputs)
    return forecasts.evaluate_net_flow(*inputs).orderBy("level")


@_register_command("freshness", "--warehouse", *_FRESHNESS_ARGS)
def _freshness(ctx: CommandContext) -> bool:
    """Check whether station readings are still arriving."""
    bronze = ctx.open_warehouse().table(catalog.STATION_STATUS)
    as_of = ctx.now()
    _, alerts = check_freshness(
        bronze.read_latest(as_of.date()), as_of, ctx.planned_downtime()
    )
    return not alerts


@_register_command("dead-letters", "--warehouse")
def _dead_letters(ctx: CommandContext) -> bool:
    """Alert on pending dead letters without consuming them."""
    return not dead_letter_alerts(ctx.open_warehouse().read(catalog.DEAD_LETTERS))


@_register_command("drain", "--warehouse", "--output")
def _drain(ctx: CommandContext) -> DataFrame:
    """Load the dead letters that pass lenient validation, and archive the rest."""
    return drain_dead_letters(ctx.open_warehouse())


@_register_command(
    "expire", "table", "--warehouse", "--keep-days", "--as-of", "--output"
)
def _expire(ctx: CommandContext) -> DataFrame:
    """Drop a table's partitions that are past the retention period."""
    table = ctx.open_warehouse().table(ctx.table)
    return expire_partitions(table, ctx.now().date(), ctx.keep_days)


@_register_command("compact", "table", "--warehouse", "--day")
def _compact(ctx: CommandContext) -> None:
    """Compact a table's files, clustering fact tables by station, and list its unused folders."""
    table = ctx.open_warehouse().table(ctx.table)
    table.compact(ctx.day)
    print(*table.unused_folders(), sep="\n")


@_register_command("sql", "statement", "--warehouse", "--output")
def _sql(ctx: CommandContext) -> DataFrame:
    """Run Spark SQL over the warehouse's tables."""
    ctx.open_warehouse().register_views()
    return ctx.spark.sql(ctx.statement)


@_register_command("query", "name", "--data", "--output")
def _query(ctx: CommandContext) -> DataFrame:
    """Run a predefined query on a folder of input tables."""
    return all_queries()[ctx.name](ctx.spark, ctx.data)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    ctx = _build_parser().parse_args(argv, CommandContext())
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("flowlake").setLevel(logging.INFO)
    ctx.spark = spark or (
        build_local_session(ctx.local) if ctx.local else build_session()
    )
    try:
        result = ctx.run(ctx)
    except LeaseHeldError as exc:
        log.warning("%s is already running", exc)
        return EXIT_TEMPFAIL
    if isinstance(result, DataFrame) and ctx.output:
        result.write.parquet(ctx.output)
    elif isinstance(result, DataFrame):
        result.show(truncate=False)
    return 1 if result is False else 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="flowlake", description=__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine alone"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def _summarise(report: BuildReport) -> bool:
    log.info(
        "built %s, skipped %s, ran %d checks",
        report.built,
        report.skipped,
        len(report.checks),
    )
    for result in report.checks:
        if result.status != "pass":
            log.warning(
                "%s %s.%s: %s",
                result.status,
                result.model,
                result.check_name,
                result.message,
            )
    return report.succeeded
