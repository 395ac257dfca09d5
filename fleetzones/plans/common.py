"""Input and output helpers shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from fleetzones.functions.geo import is_valid_circle
from fleetzones.operators.pings import to_fixes, to_pings, to_trip_fixes
from fleetzones.operators.zone_index import ZoneIndex
from fleetzones.sources.day_table import DayTable, TableLayout
from fleetzones.sources.inputs import get_input_path, read_input
from fleetzones.sources.result_tables import DENSITY, EVENTS, TRANSITIONS
from fleetzones.sources.snapshots import SnapshotSource
from fleetzones.sources.storage import create_work_folder
from fleetzones.sources.topic import FolderTopic


def pings(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_pings(read_input(spark, data_dir, "vehicle_positions"))


def read_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_fixes(read_input(spark, data_dir, "vehicle_positions"))


def read_trip_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_trip_fixes(read_input(spark, data_dir, "vehicle_positions"))


def load_zone_index(spark: SparkSession, data_dir: str) -> ZoneIndex:
    return ZoneIndex(read_input(spark, data_dir, "zones"))


def load_stop_index(spark: SparkSession, data_dir: str) -> ZoneIndex:
    return ZoneIndex(read_input(spark, data_dir, "stop_zones").where(is_valid_circle()))


def open_topic_dump(data_dir: str) -> FolderTopic:
    return FolderTopic(get_input_path(data_dir, "position_messages"))


def snapshots(data_dir: str) -> SnapshotSource:
    return SnapshotSource(get_input_path(data_dir, "feed_snapshots"))


def history(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read a previous deployment's results, keyed by target result table name."""
    return {
        EVENTS.name: read_input(spark, data_dir, "event_history"),
        TRANSITIONS.name: read_input(spark, data_dir, "transition_history"),
        DENSITY.name: read_input(spark, data_dir, "density_history"),
    }


def create_output_dir(spark: SparkSession, purpose: str) -> str:
    return create_work_folder(spark, purpose).path


def stored(spark: SparkSession, output_dir: str, layout: TableLayout) -> DataFrame:
    return DayTable(spark, output_dir, layout).read().drop("day_key")
