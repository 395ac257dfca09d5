"""Train a language classifier on labelled documents and predict each document's language without a shuffle."""

import json
from collections.abc import Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    greatest,
    length,
    lit,
    map_from_arrays,
    octet_length,
    pmod,
    xxhash64,
)

from fleetzones.llm.common.batches import chunk_batches
from fleetzones.llm.language.network import (
    ByteNetwork,
    split_into_windows,
    train_network,
)

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_EXCERPT_CHARACTERS = 600
_SAMPLING_BUCKETS = 2**30


@dataclass(frozen=True)
class LanguageModel:
    """A trained classifier for `languages`. `network` is None if there was no training data."""

    languages: tuple[str, ...]
    network: ByteNetwork | None

    def predict(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's language and score, the mean probability over its windows weighted by letter count."""
        if self.network is None:
            return np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
        windows, text_indices = split_into_windows(texts)
        letter_counts = (
            (windows >= ord("a")) & ((windows <= ord("z")) | (windows >= 0x80))
        ).sum(axis=1) + 1e-6
        scores = np.zeros((len(texts), len(self.languages)))
        np.add.at(
            scores,
            text_indices,
            self.network.probabilities(windows) * letter_counts[:, None],
        )
        return np.array(self.languages, object)[scores.argmax(axis=1)], scores.max(
            axis=1
        ) / scores.sum(axis=1)

    def to_json(self) -> str:
        weights = (
            [array.tolist() for array in vars(self.network).values()]
            if self.network
            else []
        )
        return json.dumps({"languages": self.languages, "weights": weights})

    @classmethod
    def from_json(cls, text: str) -> "LanguageModel":
        payload = json.loads(text)
        weights = [np.array(array, np.float32) for array in payload["weights"]]
        return cls(
            tuple(payload["languages"]), ByteNetwork(*weights) if weights else None
        )


def fit_language_model(
    labelled_df: DataFrame,
    max_documents: int = 8_000,
    max_languages: int = 256,
    steps: int = 700,
    seed: int = 0,
) -> LanguageModel:
    """Train a model on the `text` and `lang` columns, skipping rows with a null label or no letters.

    Training uses a stratified sample of at most `max_documents` rows, split evenly across the `max_languages` most
    frequent labels, with a random 600-character excerpt from each row. Sampling is hash-based, so it is deterministic.
    """
    train_df = labelled_df.where(col("lang").isNotNull())
    lang_counts = (
        train_df.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .limit(max_languages)
        .collect()
    )
    thresholds = [
        min(max_documents / len(lang_counts) / count, 1) * _SAMPLING_BUCKETS
        for _, count in lang_counts
    ]
    threshold = map_from_arrays(
        lit([lang for lang, _ in lang_counts]).cast("array<string>"),
        lit(thresholds).cast("array<double>"),
    )[col("lang")]
    bucket = pmod(
        xxhash64("doc_id", octet_length("text"), lit(seed)), lit(_SAMPLING_BUCKETS)
    )
    start = bucket % greatest(length("text") - _EXCERPT_CHARACTERS, lit(1)) + 1
    excerpt = col("text").substr(start.cast("int"), lit(_EXCERPT_CHARACTERS))
    sampled_df = train_df.where(
        (bucket < threshold) & col("text").rlike(_LETTER)
    ).select("lang", excerpt.alias("excerpt"))
    sample = (
        sampled_df.orderBy(xxhash64("excerpt"), "lang").limit(max_documents).collect()
    )
    if not sample:
        return LanguageModel((), None)
    languages = sorted({row.lang for row in sample})
    labels = np.array([languages.index(row.lang) for row in sample])
    windows, text_indices = split_into_windows([row.excerpt.encode() for row in sample])
    return LanguageModel(
        tuple(languages), train_network(windows, labels[text_indices], steps, seed)
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred` and a `score` from 0 to 1 for each row, based only on its full text.

    Texts that are null or contain no letters get `und` with score 0, as do all texts if the model has no languages.
    Ties go to the language that sorts first. Null ids and duplicate rows are preserved.
    """
    return docs.select(
        "doc_id", _predict_language("text", model).alias("found")
    ).select("doc_id", "found.*")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Keep rows predicted as one of `languages` (default: all the model's) with a score of at least `min_score`."""
    prediction = _predict_language("text", model)
    is_target_language = prediction["lang_pred"].isin(
        list(model.languages if languages is None else languages)
    )
    return docs.where(
        is_target_language
        & (prediction["score"] > 0)
        & (prediction["score"] >= min_score)
    )


def _predict_language(column: str, model: LanguageModel) -> Column:
    @arrow_udf("lang_pred string, score double")
    def identify(texts: pa.Array, letter_flags: pa.Array) -> pa.Array:
        chunk_results = [
            model.predict(chunk)
            for _, chunk in chunk_batches([pa.record_batch({"text": texts})], "text")
        ]
        languages, scores = map(np.concatenate, zip(*chunk_results))
        has_letter = letter_flags.fill_null(False).to_numpy(zero_copy_only=False)
        predictions = pa.array(
            np.where(has_letter, languages, UNDETERMINED), pa.string()
        )
        return pa.StructArray.from_arrays(
            [predictions, scores * has_letter], ["lang_pred", "score"]
        )

    return identify(column, col(column).rlike(_LETTER))
