"""The commands. One that starts streams returns them to be awaited, and one that has an answer returns a table."""

from argparse import ArgumentDefaultsHelpFormatter, ArgumentParser
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from fleetzones import schemas
from fleetzones.analytics import audits, reports
from fleetzones.cli import options as opt
from fleetzones.cli.options import Chosen, option, required_option
from fleetzones.jobs import archives, upkeep
from fleetzones.jobs.backfill import (
    ALL_DAYS,
    Backfill,
    get_state_table,
    load_state_before,
)
from fleetzones.jobs.catalog import merge_catalog
from fleetzones.jobs.load import export_results, load_result_messages, load_results
from fleetzones.operators.pings import ARRIVAL_ORDER, TIME_ORDER
from fleetzones.plans.common import history
from fleetzones.plans.registry import QUERIES
from fleetzones.session import build_session
from fleetzones.sources.console import print_rows
from fleetzones.sources.inputs import stream_parquet
from fleetzones.sources.result_tables import ResultTables
from fleetzones.sources.zones import load_zones
from fleetzones.streaming import positions, results, silence
from fleetzones.streaming.consumer import BROKER_RETENTION_SECONDS, ConsumerGroup
from fleetzones.streaming.density import start_density, start_rolling_density
from fleetzones.streaming.fresh_visits import start_fresh_visits
from fleetzones.streaming.geofence import start_geofence
from fleetzones.streaming.ingest import start_ingest
from fleetzones.streaming.runner import await_all
from fleetzones.streaming.system import LIVE_JOBS, run_system

Streams = list[StreamingQuery]

_PARSER = ArgumentParser(
    prog="fleetzones", description="Geofencing and zone analytics for vehicle fleets."
)
_SUBPARSERS = _PARSER.add_subparsers(required=True, metavar="COMMAND")

_BACKFILL_RESULTS = ("events", "transitions", "state")
_DAYS_OPTION = option("--days", "only these days, as yyyymmdd", type=int, nargs="+")
_REPORTS = {
    "vehicle-history": lambda tables, vehicle: reports.vehicle_history(
        tables.events.read(), vehicle
    ),
    "last-exit-history": lambda tables, _: reports.get_last_exit_history(
        tables.events.read()
    ),
    "latest-alerts": lambda tables, _: reports.latest_alerts(tables.events.read()),
    "latest-density": lambda tables, _: reports.get_latest_density(
        tables.density.read()
    ),
    "latest-density-per-zone": lambda tables, _: reports.get_latest_density_per_zone(
        tables.density.read()
    ),
    "transition-stats": lambda tables, _: reports.compute_transition_stats(
        tables.transitions.read()
    ),
    "job-outages": lambda tables, _: audits.detect_job_outages(
        *[table.read() for table in tables]
    ),
}
_LIVE_OPTIONS = (
    *opt.TOPIC,
    *opt.ZONES,
    *opt.STREAM,
    *opt.THRESHOLDS,
    *opt.WINDOWS,
    *opt.MAINTENANCE,
)


def main(arguments: Sequence[str] | None = None) -> None:
    values = _PARSER.parse_args(arguments)
    spark = build_session(f"fleetzones {values.run.__name__}")
    outcome = values.run(spark, Chosen(spark, values))
    if isinstance(outcome, DataFrame):
        print_rows(outcome)
    elif outcome:
        await_all(outcome)


def register_command(*groups: opt.Options, **fixed) -> Callable:
    """Register a function as the command of its name, described by its docstring."""

    def register(run: Callable) -> Callable:
        name = run.__name__.replace("_", "-")
        text = run.__doc__
        parser = _SUBPARSERS.add_parser(
            name,
            help=text,
            description=text,
            formatter_class=ArgumentDefaultsHelpFormatter,
        )
        for group in groups:
            for flag, details in group:
                parser.add_argument(flag, **details)
        parser.set_defaults(run=run, **fixed)
        return run

    return register


@register_command(opt.SNAPSHOTS, _LIVE_OPTIONS, sending_order=True)
def system(spark: SparkSession, chosen: Chosen) -> None:
    """Run ingest, geofencing and density together."""
    source = chosen.snapshots()
    topic = chosen.topic()
    zones = chosen.zones()
    run_system(
        spark,
        source,
        topic,
        zones,
        chosen.stream(),
        chosen.thresholds(),
        chosen.windows(),
        chosen.upkeep(),
    )


@register_command(_LIVE_OPTIONS)
def live(spark: SparkSession, chosen: Chosen) -> None:
    """Run geofencing and density together, on a topic that something else fills."""
    topic, zones = chosen.topic(), chosen.zones()
    run_system(
        spark,
        None,
        topic,
        zones,
        chosen.stream(),
        chosen.thresholds(),
        chosen.windows(),
        chosen.upkeep(),
    )


@register_command(
    opt.TOPIC,
    opt.CHECKPOINTING,
    option(
        "--retention-seconds", "age of an overdue message", BROKER_RETENTION_SECONDS
    ),
)
def lag(spark: SparkSession, chosen: Chosen) -> DataFrame:
    """Print what the two live jobs have skipped, read and left unread of a folder topic."""
    groups = (
        ConsumerGroup(spark, chosen.topic(), chosen.progress(), job)
        for job in LIVE_JOBS
    )
    return DataFrame.union(
        *[group.lag(chosen.values.retention_seconds) for group in groups]
    )


@register_command(opt.SNAPSHOTS, opt.TOPIC, opt.STREAM)
def ingest(spark: SparkSession, chosen: Chosen) -> Streams:
    """Publish the positions in feed snapshots to the topic."""
    return start_ingest(spark, chosen.snapshots(), chosen.topic(), chosen.stream())


@register_command(
    opt.TOPIC,
    opt.ZONES,
    opt.STREAM,
    opt.THRESHOLDS,
    option("--take-over", "the --output of a backfill"),
)
def geofence(spark: SparkSession, chosen: Chosen) -> Streams:
    """Store zone events and transitions from the topic."""
    state = (
        get_state_table(spark, chosen.values.take_over).read()
        if chosen.values.take_over
        else None
    )
    return start_geofence(
        spark,
        chosen.topic(),
        chosen.zones(),
        chosen.stream(),
        chosen.thresholds(),
        state,
    )


@register_command(opt.TOPIC, opt.ZONES, opt.STREAM, opt.WINDOWS)
def density(spark: SparkSession, chosen: Chosen) -> Streams:
    """Store the vehicles and routes per zone and window from the topic."""
    return start_density(
        spark, chosen.topic(), chosen.zones(), chosen.stream(), chosen.windows()
    )


@register_command(
    opt.TOPIC,
    opt.ZONES,
    opt.STREAM,
    opt.WINDOWS,
    option("--span-seconds", "how far back to count", 900),
)
def rolling_density(spark: SparkSession, chosen: Chosen) -> Streams:
    """Store density over a sliding span of time."""
    span = chosen.values.span_seconds
    return start_rolling_density(
        spark, chosen.topic(), chosen.zones(), chosen.stream(), chosen.windows(), span
    )


@register_command(opt.TOPIC, opt.ZONES, opt.STREAM, opt.THRESHOLDS)
def fresh_visits(spark: SparkSession, chosen: Chosen) -> Streams:
    """Store finished visits, ignoring stale pings."""
    return start_fresh_visits(
        spark, chosen.topic(), chosen.zones(), chosen.stream(), chosen.thresholds()
    )


@register_command(opt.TOPIC, opt.STREAM)
def archive(spark: SparkSession, chosen: Chosen) -> Streams:
    """Archive the topic as a typed table."""
    return positions.start_archive(spark, chosen.topic(), chosen.stream())


@register_command(
    opt.TOPIC,
    opt.STREAM,
    option("--horizon", "how long to remember a report, such as '2 days'"),
)
def drop_repeats(spark: SparkSession, chosen: Chosen) -> Streams:
    """Store each position report on the topic once."""
    return positions.start_report_dedup(
        spark, chosen.topic(), chosen.stream(), chosen.values.horizon
    )


@register_command(opt.POSITIONS, opt.TOPIC, opt.ZONES, opt.STREAM)
def live_map(spark: SparkSession, chosen: Chosen) -> Streams:
    """Keep a table of every vehicle's newest position."""
    return positions.start_live_map(
        spark, chosen.topic(), chosen.zones(), chosen.stream(), chosen.positions()
    )


@register_command(opt.TOPIC, opt.STREAM, opt.SILENCE)
def sessions(spark: SparkSession, chosen: Chosen) -> Streams:
    """Store each vehicle's spells of service."""
    return silence.start_sessions(
        spark, chosen.topic(), chosen.stream(), chosen.silence()
    )


@register_command(opt.TOPIC, opt.ZONES, opt.STREAM, opt.SILENCE)
def watch_silence(spark: SparkSession, chosen: Chosen) -> Streams:
    """Warn of buses that fall silent inside a zone."""
    return silence.start_silence_detection(
        spark, chosen.topic(), chosen.zones(), chosen.stream(), chosen.silence()
    )


@register_command(
    required_option("--events", "append-only Parquet folder of zone events"), opt.STREAM
)
def resolve_alerts(spark: SparkSession, chosen: Chosen) -> Streams:
    """Pair overstay alerts with the exits that end them."""
    events = stream_parquet(spark, chosen.values.events, schemas.ZONE_EVENTS)
    return results.start_alert_resolution(events, chosen.stream())


@register_command(
    required_option("--transitions", "append-only Parquet folder of transitions"),
    opt.STREAM,
)
def daily_moves(spark: SparkSession, chosen: Chosen) -> Streams:
    """Keep a daily origin-destination summary."""
    transitions = stream_parquet(
        spark, chosen.values.transitions, schemas.ZONE_TRANSITIONS
    )
    return results.start_daily_moves(transitions, chosen.stream())


@register_command(
    opt.POSITIONS,
    opt.ZONES,
    opt.OUTPUT,
    opt.THRESHOLDS,
    option(
        "--results",
        "what to write",
        _BACKFILL_RESULTS,
        type=str,
        nargs="+",
        choices=_BACKFILL_RESULTS,
    ),
    option(
        "--arrival-order",
        "take pings as they arrived, like the live job, rather than by their time",
        False,
    ),
    option(
        "--day-range",
        "first and last day to replace, as yyyymmdd",
        ALL_DAYS,
        type=int,
        nargs=2,
    ),
    option(
        "--resume",
        "start from the state that a backfill of earlier days left, under the same rules",
        False,
    ),
)
def backfill(spark: SparkSession, chosen: Chosen) -> None:
    """Rebuild events, transitions and the geofence state from archived positions."""
    values = chosen.values
    order = ARRIVAL_ORDER if values.arrival_order else TIME_ORDER
    days = tuple(values.day_range)
    start = load_state_before(spark, values.output, days[0]) if values.resume else None
    job = Backfill(
        chosen.positions(), chosen.zones(), chosen.thresholds(), order, days, start
    )
    tables = ResultTables(spark, values.output)
    state = get_state_table(spark, values.output, job.last_day_read)
    targets = {
        "events": tables.events,
        "transitions": tables.transitions,
        "state": state,
    }
    job.run(**{name: targets[name] for name in values.results})


@register_command(opt.POSITIONS, opt.ZONES, opt.OUTPUT, opt.WINDOW_DURATION)
def repair_density(spark: SparkSession, chosen: Chosen) -> None:
    """Recount density from archived positions and merge it into the stored table."""
    table = ResultTables(spark, chosen.values.output).density
    upkeep.repair_density(
        table, chosen.positions(), chosen.zones(), chosen.values.window_seconds
    )


@register_command(opt.OUTPUT, _DAYS_OPTION)
def clean_events(spark: SparkSession, chosen: Chosen) -> None:
    """Remove retried and copied rows from the event table."""
    upkeep.deduplicate_stored_events(
        ResultTables(spark, chosen.values.output).events, chosen.values.days
    )


@register_command(opt.OUTPUT, opt.AS_OF)
def compact(spark: SparkSession, chosen: Chosen) -> None:
    """Merge the many small loads that streams leave in finished days."""
    upkeep.compact_results(ResultTables(spark, chosen.values.output), chosen.as_of())


@register_command(
    opt.OUTPUT,
    opt.AS_OF,
    option("--days", "how long rows are kept", upkeep.RETENTION_DAYS),
)
def expire(spark: SparkSession, chosen: Chosen) -> None:
    """Expire old rows of the three result tables."""
    upkeep.expire_results(
        ResultTables(spark, chosen.values.output), chosen.as_of(), chosen.values.days
    )


@register_command(
    required_option("--history", "data folder with the three history tables"),
    opt.OUTPUT,
    opt.LOAD_ID,
)
def load(spark: SparkSession, chosen: Chosen) -> None:
    """Append an earlier deployment's results to the result tables."""
    values = chosen.values
    load_results(
        ResultTables(spark, values.output),
        history(spark, values.history),
        values.load_id,
    )


@register_command(
    required_option("--messages", "Parquet table of message_id and message"),
    option(
        "--lines", "--messages is text files with one message per line instead", False
    ),
    opt.OUTPUT,
    opt.LOAD_ID,
)
def load_messages(spark: SparkSession, chosen: Chosen) -> None:
    """Route result messages into the result tables by their kind."""
    values = chosen.values
    if values.lines:
        messages = (
            spark.read.text(values.messages)
            .toDF("message")
            .withColumn("message_id", lit(None))
        )
    else:
        messages = spark.read.schema(schemas.RESULT_MESSAGES).parquet(values.messages)
    load_result_messages(ResultTables(spark, values.output), messages, values.load_id)


@register_command(opt.OUTPUT, _DAYS_OPTION, opt.DATABASE_BATCH_SIZE)
def export(spark: SparkSession, chosen: Chosen) -> None:
    """Insert the result tables into the configured SQL database."""
    rows = {
        table.layout.name: table.read(chosen.values.days)
        for table in ResultTables(spark, chosen.values.output)
    }
    export_results(spark, rows, chosen.database())


@register_command(
    opt.ZONES,
    required_option("--circles", "your own circles as Parquet, CSV or JSON"),
    opt.OUTPUT,
)
def catalog(spark: SparkSession, chosen: Chosen) -> DataFrame:
    """Merge your own circles into the catalog at <output>/zone_catalog, and count them by status."""
    values = chosen.values
    circles = merge_catalog(
        load_zones(spark, values.zones),
        load_zones(spark, values.circles),
        values.output,
    )
    return circles.groupBy("is_own", "status").count()


@register_command(opt.SNAPSHOTS, opt.OUTPUT, opt.LOAD_ID)
def decode(spark: SparkSession, chosen: Chosen) -> None:
    """Decode archived snapshots into a table of their entities."""
    archives.decode_archive(
        chosen.snapshots().read(spark), chosen.values.output, chosen.values.load_id
    )


@register_command(opt.POSITIONS, opt.TOPIC, opt.LOAD_ID)
def publish(spark: SparkSession, chosen: Chosen) -> None:
    """Replay archived positions onto the topic."""
    archives.republish_positions(
        chosen.positions(), chosen.topic(), chosen.values.load_id
    )


@register_command(
    option("name", "the report", choices=_REPORTS),
    opt.OUTPUT,
    option("--vehicle", "for vehicle-history"),
)
def report(spark: SparkSession, chosen: Chosen) -> DataFrame:
    """Print a report on the result tables."""
    values = chosen.values
    if values.name == "vehicle-history" and values.vehicle is None:
        raise SystemExit("vehicle-history needs --vehicle")
    return _REPORTS[values.name](ResultTables(spark, values.output), values.vehicle)


@register_command(
    option("name", "one of: %(choices)s", choices=QUERIES, metavar="NAME"),
    required_option("--data", "folder of input tables"),
    option(
        "--save",
        "write the result as Parquet to this new folder instead of printing it",
    ),
)
def query(spark: SparkSession, chosen: Chosen) -> DataFrame | None:
    """Run a ready-made query over a data folder."""
    result = QUERIES[chosen.values.name](spark, chosen.values.data)
    if chosen.values.save is None:
        return result
    result.write.parquet(chosen.values.save)
    return None
