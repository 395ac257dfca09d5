"""Corpus operators as pipeline stages. Each takes a session, the previous stage's documents and the data directory.

Every stage except `pack` preserves its input columns. Nulls, empty and long texts, ties and duplicate rows are handled
as documented by each operator, and empty input produces empty output.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from fleetzones.llm.language.identify import fit_language_model, filter_by_language
from fleetzones.llm.line_dedup import drop_repeated_lines
from fleetzones.llm.minhash.dedup import drop_near_duplicates
from fleetzones.llm.mixing import mix_documents, assign_round_robin_weights
from fleetzones.llm.packing.pack import pack_documents
from fleetzones.llm.queries import SOURCE_WEIGHTS, read_table
from fleetzones.sources.storage import create_work_folder

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Fit a language model on the labels in `docs`, and drop documents that are not mostly in one of those languages.

    Texts that are null or contain no letters are dropped. Labels may be null; if all are, no language is recognized.
    """
    _set_default_arrow_batch_size(spark)
    return filter_by_language(docs, fit_language_model(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove previously seen three-line windows, drop documents with no other content, and update `n_chars`."""
    deduplicated = drop_repeated_lines(docs)
    return (
        deduplicated.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduplicated
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document of each group whose five-word shingles overlap by 80% or more."""
    _set_default_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Resample to the same word count with round-robin source weights of 1, 2 and 3. A document appears once per epoch."""
    return mix_documents(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences, and return each piece with its token `ids` and their checksum."""
    _set_default_arrow_batch_size(spark)
    return pack_documents(docs).withColumn("ids_crc32", crc32("ids"))


def run_stages(
    spark: SparkSession, data_dir: str, stages: Sequence[tuple[str, Stage]]
) -> DataFrame:
    """Run `stages` in order on the documents table. Each output is written to shared storage and read by the next stage."""
    docs = read_table(spark, data_dir, "documents")
    previous_folder = None
    for name, stage in stages:
        output_folder = create_work_folder(spark, name)
        stage(spark, docs, data_dir).write.parquet(output_folder.path)
        if previous_folder:
            previous_folder.remove()
        docs = spark.read.parquet(output_folder.path)
        previous_folder = output_folder
    return docs


def _set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB unless already configured, since both the JVM and Python hold each batch in memory."""
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, str(2**22))
