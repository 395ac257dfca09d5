"""Versioned tables that are fully replaced on each write, such as stream state, the live map, zone catalogs or models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fleetzones.sources.storage import Location

# Retain three versions: a replayed batch needs the previous one, and a slow reader may still be on the one before that.
_VERSION_SLOTS = [f"version-slot-{index}" for index in range(3)]
_COMMIT_MARKER_PREFIX = "_VERSION_"


class VersionedTable:
    """A table whose versions rotate through three fixed folders. Readers get the latest committed version.

    If no `schema` is given, each version keeps the columns it was written with.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ):
        self.spark = spark
        self.schema = schema
        self._root = Location(spark, path)

    def exists(self) -> bool:
        return bool(self._slots_by_version())

    def read(self, version: int | None = None) -> DataFrame:
        """Read the given version, or the latest by default."""
        slots = self._slots_by_version()
        version = max(slots, default=0) if version is None else version
        if version not in slots:
            raise FileNotFoundError(
                f"{self._root.path} has no finished version {version}"
            )
        return self._load(self._root.child(slots[version]))

    def write(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Write `df` as `version`, or as the next version by default, and return the data read back from storage."""
        slots = self._slots_by_version()
        if version is None:
            version = max(slots, default=-1) + 1
        free_slots = [name for name in _VERSION_SLOTS if name not in slots.values()]
        slot = self._root.child(
            slots.get(version) or (free_slots[0] if free_slots else slots[min(slots)])
        )
        (df.select(*self.schema.names) if self.schema else df).write.mode(
            "overwrite"
        ).parquet(slot.path)
        slot.child(f"{_COMMIT_MARKER_PREFIX}{version}").write_text("")
        return self._load(slot)

    def _slots_by_version(self) -> dict[int, str]:
        markers = (
            marker.split(f"/{_COMMIT_MARKER_PREFIX}")
            for marker in self._root.find(f"version-slot-*/{_COMMIT_MARKER_PREFIX}*")
        )
        return {int(version): slot for slot, version in markers}

    def _load(self, slot: Location) -> DataFrame:
        return self.spark.read.load(slot.path, "parquet", self.schema)
