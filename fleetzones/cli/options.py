"""Option groups shared by the CLI commands, and the methods that convert parsed options into settings."""

from argparse import Namespace
from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from fleetzones import schemas
from fleetzones.jobs.upkeep import RETENTION_DAYS
from fleetzones.operators.geofence import DwellThresholds
from fleetzones.operators.zone_index import ZoneIndex
from fleetzones.sources.database import DEFAULT_BATCH_ROWS, URL_SETTING, Database
from fleetzones.sources.snapshots import SnapshotSource
from fleetzones.sources.storage import materialize
from fleetzones.sources.topic import (
    BROKER_ORDER,
    DEFAULT_TOPIC,
    PUBLISH_ORDER,
    FolderTopic,
    KafkaTopic,
    Topic,
)
from fleetzones.sources.zones import load_zones
from fleetzones.streaming.density import WindowConfig
from fleetzones.streaming.positions import read_archived_positions
from fleetzones.streaming.runner import StreamSettings
from fleetzones.streaming.silence import SilenceSettings
from fleetzones.streaming.system import MaintenanceSettings, broker_clock, wall_clock

Options = Sequence[tuple[str, dict]]


def option(flag: str, text: str, default=None, **kwargs) -> Options:
    """Build a single-option group. The type is inferred from the default; a default of False makes a boolean flag."""
    if default is False:
        kwargs["action"] = "store_true"
    elif default is not None:
        kwargs.setdefault("type", type(default))
    return ((flag, {"help": text, "default": default, **kwargs}),)


def required_option(flag: str, text: str) -> Options:
    return option(flag, text, required=True)


def utc_time(text: str) -> datetime:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def assignment(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


_CLOCKS = {"wall": wall_clock, "broker": broker_clock}

OUTPUT = required_option("--output", "root folder of the stored tables")
LOAD_ID = required_option(
    "--load-id",
    "name of this load; repeating a load under its name stores nothing twice",
)
AS_OF = option("--as-of", "the time to go by; now if not given", type=utc_time)
ZONES = option(
    "--zones", "zone catalog as Parquet, CSV or JSON; the built-in one if not given"
)
DATABASE_BATCH_SIZE = option(
    "--batch-rows", "rows per database insert", DEFAULT_BATCH_ROWS
)
WINDOW_DURATION = option(
    "--window-seconds", "length of a density window", WindowConfig.seconds
)
WATERMARK_DELAY = option(
    "--delay-seconds",
    "how long to wait for pings that are out of order",
    WindowConfig.delay_seconds,
)
WINDOWS = (*WINDOW_DURATION, *WATERMARK_DELAY)
SILENCE = (
    *option(
        "--gap-seconds",
        "longest gap that is not a silence",
        SilenceSettings.gap_seconds,
    ),
    *WATERMARK_DELAY,
)

POSITIONS = (
    *required_option("--positions", "Parquet table of position records"),
    *option(
        "--from-archive", "--positions is the --output of the archive command", False
    ),
)

SNAPSHOTS = (
    *required_option("--snapshots", "Parquet table of polled feed replies"),
    *option(
        "--raw-files", "--snapshots is a tree of <feed>/<reply> files instead", False
    ),
)

TOPIC = (
    *option("--kafka", "bootstrap servers of the live topic"),
    *option("--topic-folder", "a dump of the topic, or a folder that stands in for it"),
    *option("--topic", "name of the topic", DEFAULT_TOPIC),
    *option(
        "--sending-order",
        "the folder was filled by this library, whose offsets span its partitions",
        False,
    ),
    *option(
        "--from-newest",
        "a job's first start skips what the folder already holds, as it does on Kafka",
        False,
    ),
    *option(
        "--kafka-batch-limit",
        "most Kafka messages per micro-batch; windows close after each",
        type=int,
    ),
    *option(
        "--kafka-option",
        "NAME=VALUE of a Kafka client option; may be repeated",
        type=assignment,
        action="append",
    ),
)

CHECKPOINTING = (
    *OUTPUT,
    *option(
        "--checkpoints", "folder for checkpoints and state; by default below --output"
    ),
    *option(
        "--group",
        "JOB=ID of a consumer group, by default the job's name",
        type=assignment,
        action="append",
    ),
)

MAINTENANCE = (
    *option(
        "--upkeep",
        "expire old rows and compact finished days while the jobs run, and when they end",
        False,
    ),
    *option(
        "--upkeep-seconds",
        "time between two runs of upkeep",
        MaintenanceSettings.interval_seconds,
    ),
    *option("--retention-days", "how long upkeep keeps rows", RETENTION_DAYS),
    *option("--clock", "what upkeep takes for now", "wall", choices=_CLOCKS),
)

STREAM = (
    *CHECKPOINTING,
    *option(
        "--batch-seconds",
        "work off a backlog in spans of this much broker time, oldest first",
        type=int,
    ),
    *option("--follow", "keep running instead of stopping after the backlog", False),
    *option(
        "--trigger-seconds",
        "time between micro-batches",
        StreamSettings.trigger_seconds,
    ),
    *option("--console", "also print the results", False),
    *option(
        "--database",
        "also insert events, transitions and density into the configured database",
        False,
    ),
    *DATABASE_BATCH_SIZE,
)

THRESHOLDS = (
    *option(
        "--dwell-seconds",
        "time in a zone before the first DWELL",
        DwellThresholds.dwell_seconds,
    ),
    *option(
        "--dwell-repeat-seconds",
        "least time between DWELLs",
        DwellThresholds.dwell_repeat_seconds,
    ),
    *option(
        "--alert-seconds",
        "time in a zone before the ALERT",
        DwellThresholds.alert_seconds,
    ),
)


class Chosen:
    """Parsed options for one command. Raw argument values are available as attributes of `values`."""

    def __init__(self, spark: SparkSession, args: Namespace):
        self.spark = spark
        self.values = args

    def zones(self) -> ZoneIndex:
        """Index a materialized copy of the catalog, so that editing the file cannot affect a running job."""
        return ZoneIndex(materialize(load_zones(self.spark, self.values.zones)))

    def positions(self) -> DataFrame:
        if self.values.from_archive:
            return read_archived_positions(self.spark, self.values.positions)
        return self.spark.read.schema(schemas.VEHICLE_POSITIONS).parquet(
            self.values.positions
        )

    def snapshots(self) -> SnapshotSource:
        return SnapshotSource(self.values.snapshots, self.values.raw_files)

    def as_of(self) -> datetime:
        return self.values.as_of or datetime.now(UTC)

    def topic(self) -> Topic:
        args = self.values
        if bool(args.kafka) == bool(args.topic_folder):
            raise SystemExit("give either --kafka or --topic-folder")
        if args.kafka:
            return KafkaTopic(
                args.kafka,
                args.topic,
                args.kafka_batch_limit,
                dict(args.kafka_option or ()),
            )
        order = PUBLISH_ORDER if args.sending_order else BROKER_ORDER
        return FolderTopic(
            args.topic_folder, args.topic, arrival_order=order, live=args.from_newest
        )

    def database(self) -> Database:
        database = Database.from_settings(self.spark, self.values.batch_rows)
        if database is None:
            raise SystemExit(
                f"set {' or '.join(URL_SETTING)} to the database's JDBC URL"
            )
        return database

    def progress(self) -> StreamSettings:
        """Return stream settings with only the output path, checkpoint location and consumer groups set."""
        return StreamSettings(
            self.values.output,
            self.values.checkpoints,
            groups=dict(self.values.group or ()),
        )

    def stream(self) -> StreamSettings:
        args = self.values
        return replace(
            self.progress(),
            follow=args.follow,
            trigger_seconds=args.trigger_seconds,
            console=args.console,
            database=self.database() if args.database else None,
            batch_seconds=args.batch_seconds,
        )

    def upkeep(self) -> MaintenanceSettings | None:
        args = self.values
        return (
            MaintenanceSettings(
                args.retention_days, args.upkeep_seconds, _CLOCKS[args.clock]
            )
            if args.upkeep
            else None
        )

    def thresholds(self) -> DwellThresholds:
        return DwellThresholds(
            self.values.dwell_seconds,
            self.values.dwell_repeat_seconds,
            self.values.alert_seconds,
        )

    def windows(self) -> WindowConfig:
        return WindowConfig(self.values.window_seconds, self.values.delay_seconds)

    def silence(self) -> SilenceSettings:
        return SilenceSettings(self.values.gap_seconds, self.values.delay_seconds)
