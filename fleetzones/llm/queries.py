"""Report queries. Each runs a corpus operator on a full table in the data directory and selects the report columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    lit,
    size,
    sort_array,
)

from fleetzones.llm.embeddings.dedup import find_near_duplicate_vectors
from fleetzones.llm.language.identify import fit_language_model, identify_language
from fleetzones.llm.licenses.scan import scan_licenses
from fleetzones.llm.licenses.templates import LICENSE_NAME_TEMPLATES
from fleetzones.llm.line_dedup import dedup_lines
from fleetzones.llm.minhash.dedup import find_near_duplicate_groups
from fleetzones.llm.minhash.tasks import SimilarityConfig
from fleetzones.llm.mixing import plan_mix, assign_round_robin_weights
from fleetzones.llm.packing.pack import pack_documents
from fleetzones.llm.quality import fit_language_profiles, score_quality
from fleetzones.llm.warc.archive import Archive
from fleetzones.sources.storage import Location, create_work_folder

SOURCE_WEIGHTS = (1, 2, 3)

_ROW_GROUP_BYTES = 2**27


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table. A single small file may have only one row group, so it is repartitioned across all cores."""
    location = Location(spark, f"{data_dir}/{name}.parquet")
    df = spark.read.parquet(location.path)
    if location.is_file() and location.file_bytes() <= _ROW_GROUP_BYTES:
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, based on two-word shingles."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SimilarityConfig(shingle_words=2)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document for a corpus-sized mix, with round-robin source weights of 1, 2 and 3."""
    docs = read_table(spark, data_dir, "documents")
    plan = plan_mix(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS))
    return plan.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, per document, the positions of common license names, all detected licenses, and the highest coverage."""

    def join_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    template_names = [template.name for template in LICENSE_NAME_TEMPLATES]
    name_matches = F.filter(
        "matches", lambda match: match["template"].isin(template_names)
    )
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(name_matches).cast("long").alias("n_base"),
        array_min(name_matches["start"]).alias("first_word"),
        array_max(name_matches["start"]).alias("last_word"),
        join_labels(name_matches).alias("base_labels"),
        join_labels(col("matches")).alias("labels"),
        coalesce(array_max("matches.coverage"), lit(0.0)).alias("score"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a new archive on shared storage, then read the records back."""
    archive = Archive(create_work_folder(spark, "warc").path)
    archive.write(read_table(spark, data_dir, "pages"))
    records = archive.read(archive.index(spark))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and `kept` flag, using language profiles fitted on the same corpus."""
    docs = read_table(spark, data_dir, "documents")
    return score_quality(docs, fit_language_profiles(docs))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the three-line windows that occur earlier in the corpus."""
    return dedup_lines(read_table(spark, data_dir, "documents")).drop("removed")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are `held_out` of training to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_language(docs, fit_language_model(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count and group."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed sequences, with a checksum of its token ids."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"))
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )
