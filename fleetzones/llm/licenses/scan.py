"""Licence scanning using n-gram matching and diagonal voting.

The word n-grams of each document are joined to the template n-grams. A hit at document position `p` and template
position `q` votes for the diagonal `p - q`, the template's implied start position. A verbatim notice puts all its votes
on one diagonal; each inserted or deleted word shifts later hits to an adjacent one, so nearby diagonals are merged.
Candidate spans with enough votes are then verified by word-level alignment against their template.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    lag,
    lit,
    posexplode,
    struct,
)

from fleetzones.llm.common.batches import Batches, chunk_batches
from fleetzones.llm.common.columns import DOCUMENT_KEY_TYPE, document_key
from fleetzones.llm.common.words import PUNCTUATION_TRANSLATION, hash_ngrams, hash_words
from fleetzones.llm.licenses.templates import TEMPLATES, Template
from fleetzones.operators.lookup import fits_broadcast, join_lookup
from fleetzones.sources.storage import materialize

_MATCH_TYPE = pa.struct(
    {
        "template": pa.string(),
        "label": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "coverage": pa.float64(),
    }
)
_SCAN_RESULT_SCHEMA = (
    "doc_id long, n_words long, "
    "matches array<struct<template string, label string, start long, end long, coverage double>>"
)


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, ngram_size: int = 3
) -> DataFrame:
    """Return `doc_id`, `n_words` and the licence `matches` for each row, with matches sorted by start and template name.

    Each match has a `template`, a `label`, a word range from `start` to `end` (zero-based, end exclusive) and a
    `coverage`, the fraction of template words matched. Words are runs of letters, digits and non-ASCII characters, with
    A-Z lowercased. Texts are never truncated, and a null text has no words. Null ids and duplicate rows are preserved,
    each with the matches for its own text.
    """
    matcher = _TemplateMatcher(templates, ngram_size)
    texts_df = docs.select(document_key().alias("key"), "text")
    hashed_df = texts_df.mapInArrow(
        matcher.grams, f"key {DOCUMENT_KEY_TYPE}, grams array<long>"
    )
    ngrams_df = hashed_df.select("key.*", posexplode("grams").alias("position", "gram"))
    hits_df = join_lookup(
        ngrams_df, matcher.template_grams(docs.sparkSession), ["gram"]
    )
    spans_df = materialize(_find_candidate_spans(hits_df))
    # Few documents have candidate spans. Broadcast them when their measured size allows, to avoid shuffling the texts.
    joined_df = texts_df.join(
        broadcast(spans_df) if fits_broadcast(spans_df) else spans_df, "key", "left"
    )
    return joined_df.mapInArrow(matcher.verify, _SCAN_RESULT_SCHEMA)


def _find_candidate_spans(hits_df: DataFrame) -> DataFrame:
    """Return the candidate `spans` per document `key`, each a `template` and a diagonal range from `low` to `high`."""
    group_cols = ["doc_id", "text_hash", "template", "slack", "min_votes"]
    diagonals_df = hits_df.groupBy(
        *group_cols, (col("position") - col("offset")).alias("diagonal")
    ).count()
    window_spec = Window.partitionBy(*group_cols).orderBy("diagonal")
    is_run_start = coalesce(
        col("diagonal") - lag("diagonal").over(window_spec) > col("slack"), lit(True)
    )
    return (
        diagonals_df.repartition("doc_id", "text_hash")
        .withColumn("run", count_if(is_run_start).over(window_spec))
        .groupBy(*group_cols, "run")
        .agg(
            F.sum("count").alias("votes"),
            F.min("diagonal").alias("low"),
            F.max("diagonal").alias("high"),
        )
        .where("votes >= min_votes")
        .groupBy("doc_id", "text_hash")
        .agg(collect_list(struct("template", "low", "high")).alias("spans"))
        .select(struct("doc_id", "text_hash").alias("key"), "spans")
    )


class _TemplateMatcher:
    """Holds the templates' word hashes and provides the n-gram hashing and verification that run on executors."""

    def __init__(self, templates: Sequence[Template], ngram_size: int):
        self.templates = list(templates)
        self.words = hash_words(
            [template.text.encode() for template in templates], PUNCTUATION_TRANSLATION
        )
        if not len(self.words) or not self.words.sizes.all():
            raise ValueError("a scan needs templates, and each of them needs a word")
        self.widths = np.minimum(self.words.sizes, ngram_size).tolist()

    def slack(self, template_id: int) -> int:
        """Return the maximum number of template words a match may omit, which also limits inserted words."""
        num_words = len(self.words[template_id])
        return num_words - math.ceil(
            num_words * self.templates[template_id].min_coverage
        )

    def template_grams(self, spark: SparkSession) -> DataFrame:
        """Build the lookup table of template n-grams and their offsets. Each edited word loses at most n votes."""
        rows = []
        for template_id, width in enumerate(self.widths):
            ngrams = (
                hash_ngrams(self.words.take(np.array([template_id])), width)
                .values.view(np.int64)
                .tolist()
            )
            slack = self.slack(template_id)
            metadata = {
                "template": template_id,
                "slack": slack,
                "min_votes": max(len(ngrams) - width * slack, 1),
            }
            rows += [
                {"gram": ngram, "offset": offset, **metadata}
                for offset, ngram in enumerate(ngrams)
            ]
        return spark.createDataFrame(pa.Table.from_pylist(rows))

    def grams(self, batches: Batches) -> Batches:
        for chunk, texts in chunk_batches(batches, "text"):
            words = hash_words(texts, PUNCTUATION_TRANSLATION)
            for width in sorted(set(self.widths)):
                ngrams = hash_ngrams(words, width).to_arrow().view(pa.list_(pa.int64()))
                yield pa.record_batch({"key": chunk["key"], "grams": ngrams})

    def verify(self, batches: Batches) -> Batches:
        for chunk, texts in chunk_batches(batches, "text"):
            words = hash_words(texts, PUNCTUATION_TRANSLATION)
            matches = [
                self._matches(doc_words, spans or [])
                for doc_words, spans in zip(words, chunk["spans"].to_pylist())
            ]
            match_array = pa.array(matches, pa.list_(_MATCH_TYPE))
            yield pa.record_batch(
                {
                    "doc_id": chunk["key"].field("doc_id"),
                    "n_words": words.sizes,
                    "matches": match_array,
                }
            )

    def _matches(self, words: np.ndarray, spans: list[dict]) -> list[tuple]:
        matches = set()
        for span in spans:
            template_id = span["template"]
            template = self.templates[template_id]
            pattern = self.words[template_id]
            slack = self.slack(template_id)
            offset = max(span["low"], 0)
            for start, end, match_count in _find_local_alignments(
                words[offset : span["high"] + len(pattern)], pattern, slack
            ):
                matches.add(
                    (
                        template.name,
                        template.label,
                        offset + start,
                        offset + end,
                        match_count / len(pattern),
                    )
                )
        return sorted(matches, key=lambda match: (match[2], match[0]))


def _find_local_alignments(
    words: np.ndarray, pattern: np.ndarray, slack: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (start, end, matched word count) for the best non-overlapping alignments of `pattern` in `words`.

    A matching word scores 2 and an insertion -1. The dynamic programming table has one row per template word. Each
    cell packs its score, match count and start into one integer, so taking the maximum propagates all three.
    """
    match_unit = len(words) + 1
    score_unit = match_unit * (len(pattern) + 1)
    dp_row = np.arange(len(words) + 1)
    gap_penalties = dp_row * score_unit
    for word in pattern:
        dp_row[1:] = np.maximum(
            dp_row[1:], dp_row[:-1] + (words == word) * (2 * score_unit + match_unit)
        )
        dp_row = np.maximum.accumulate(dp_row + gap_penalties) - gap_penalties
    starts = dp_row % match_unit
    match_counts = dp_row % score_unit // match_unit
    ends = np.flatnonzero(
        (match_counts >= len(pattern) - slack)
        & (np.arange(len(dp_row)) - starts <= len(pattern) + slack)
    )
    is_covered = np.zeros(len(words), bool)
    for end in ends[np.argsort(-(dp_row[ends] // match_unit), kind="stable")].tolist():
        if not is_covered[starts[end] : end].any():
            is_covered[starts[end] : end] = True
            yield int(starts[end]), end, int(match_counts[end])
