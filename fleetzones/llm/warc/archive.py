"""Write pages to a WARC archive and read them back.

An archive is a folder with `bundles/*.warc.zst` and a Parquet `index`, which maps each record id to its bundle, frame
and offset in that frame. Tasks write bundles directly to shared storage. Each bundle is named by its content hash and
moved into place when complete. A bundle becomes part of the archive only once Spark commits the index, so failed or
re-executed tasks leave no partial or duplicate records.
"""

from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    length,
    nullif,
    sha2,
    substring_index,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from fleetzones.llm.common.columns import text_or_empty
from fleetzones.llm.common.skew import salted_join
from fleetzones.llm.warc.bundles import (
    INDEX_SCHEMA,
    RECORDS_SCHEMA,
    CompressionConfig,
    index_bundles,
    read_records,
    write_bundles,
)
from fleetzones.session import get_shuffle_partitions
from fleetzones.sources.storage import materialized

_FRAMES_PER_READ = 8


@dataclass(frozen=True)
class Archive:
    """An archive in a `folder` accessible to both Spark and pyarrow, such as an HDFS or S3 URI or a shared mount."""

    folder: str
    compression: CompressionConfig = CompressionConfig()

    @property
    def bundles_folder(self) -> str:
        return f"{self.folder}/bundles"

    def write(
        self,
        pages: DataFrame,
        min_revisit_bytes: int = 0,
        captured_at: datetime | None = None,
    ) -> None:
        """Write a new archive with one record per row of `pages` (`page_id`, `url`, `html`).

        The payload is the full HTML in UTF-8, or empty if null. Identical payloads of at least `min_revisit_bytes` are
        deduplicated: the page with the largest id is written as a response record and the others as revisit records.
        Rows that tie for that id are all responses and share one record id; null ids sort lowest. A null or empty URL
        is written as `about:blank`, and spaces and control characters in URLs are percent-encoded.
        """
        payload = text_or_empty("html").cast("binary")
        payloads = pages.select(
            col("page_id").cast("long"), "url", payload.alias("payload")
        )
        payloads = payloads.withColumn("content", unhex(sha2("payload", 256)))
        duplicate_groups = (
            payloads.where(length("payload") >= min_revisit_bytes)
            .groupBy("content")
            .agg(count("*").alias("group_size"), F.max("page_id").alias("original"))
            .where("group_size > 1")
        )
        date = (
            f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        )
        with materialized(duplicate_groups) as originals:
            records = salted_join(payloads, originals, "content", "page_id", "left")
            records = records.select(
                "page_id",
                "url",
                "payload",
                nullif("original", "page_id").alias("original"),
            )
            write_partition = partial(
                write_bundles,
                folder=self.bundles_folder,
                compression=self.compression,
                date=date,
            )
            records.mapInArrow(
                write_partition, from_arrow_schema(INDEX_SCHEMA)
            ).write.parquet(f"{self.folder}/index")

    def index(self, spark: SparkSession) -> DataFrame:
        """Return each record's `record_id`, `page_id`, `bundle`, `frame`, and `offset` and `length` in that frame."""
        return spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(
            f"{self.folder}/index"
        )

    def read(self, index_entries: DataFrame) -> DataFrame:
        """Read the records for some or all rows of the `index`, fetching only the frames that contain them.

        Each record has `record_id`, `record_type`, `page_id`, `url`, `payload_bytes` and `payload_digest` (base32
        SHA-1). Responses include the `payload`, and revisits the original page id in `refers_to`. Corrupt data raises
        an error.
        """
        locations = index_entries.select("bundle", "frame", "offset")
        # Use a fixed partition count: Spark would size partitions by the index entries, which are far smaller than the records.
        num_partitions = get_shuffle_partitions(index_entries.sparkSession)
        partitioned = locations.repartition(
            num_partitions, "bundle", floor(col("frame") / _FRAMES_PER_READ)
        )
        read_partition = partial(read_records, folder=self.bundles_folder)
        return partitioned.sortWithinPartitions(*locations.columns).mapInArrow(
            read_partition, from_arrow_schema(RECORDS_SCHEMA)
        )

    def recover_index(self, spark: SparkSession) -> DataFrame:
        """Rebuild a lost index by scanning the bundles. The result is deduplicated by record id."""
        files = spark.read.load(
            self.bundles_folder, "binaryFile", pathGlobFilter="*.warc.zst"
        )
        bundle_names = files.select(substring_index("path", "/", -1).alias("bundle"))
        entries = bundle_names.mapInArrow(
            partial(index_bundles, folder=self.bundles_folder),
            from_arrow_schema(INDEX_SCHEMA),
        )
        return entries.dropDuplicates(["record_id"])
