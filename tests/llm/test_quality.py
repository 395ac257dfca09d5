import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit, min_by

from fleetzones.llm.quality import (
    fit_language_profiles,
    jensen_shannon_distance,
    score_quality,
)
from fleetzones.llm.queries import document_quality, read_table
from tests.llm.corpora import (
    LANGUAGES,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    has_python_operator,
    split_words,
)


def brute_force_quality_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    num_repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    num_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 100 * num_repeated_words > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        base_failed,
    )


@pytest.fixture(scope="module")
def references(spark):
    rng = random.Random(1)
    rows = [
        (0, generate_text(rng, 300, lang), lang)
        for lang in LANGUAGES
        for _ in range(40)
    ]
    return fit_language_profiles(
        make_documents_df(
            spark,
            rows + [(1, None, "aa"), (2, "!!!", "no words"), (3, "unlabelled", None)],
        )
    )


def test_language_profiles_contain_most_frequent_words(references):
    assert {profile.lang: set(profile.common_words[:7]) for profile in references} == {
        lang: set(common_words) for lang, (_, common_words) in LANGUAGES.items()
    }
    assert all(
        sum(profile.word_shares) == pytest.approx(1) == sum(profile.character_shares)
        for profile in references
    )


def test_metrics_match_brute_force(spark, references):
    rng = random.Random(2)
    parts = ["a ", "b ", "B\t", "é😀 ", "\n", "\r\n", "#|> ", "ab ", "\u00a0"]
    texts = [
        "".join(rng.choices(parts, k=rng.randrange(120))) for _ in range(300)
    ] + EDGE_CASE_TEXTS
    texts += [
        generate_text(rng, 200_000),
        "again " * 100_000,
        generate_text(rng, 49),
        generate_text(rng, 50),
    ]
    scored_df = score_quality(
        make_documents_df(spark, list(enumerate(texts))), references
    )
    assert not has_python_operator(scored_df)
    rows = sorted(scored_df.collect())
    assert [row[1:7] for row in rows] == [
        brute_force_quality_metrics(text) for text in texts
    ]
    assert not any(row.kept and row.base_failed for row in rows)


def test_keeps_prose_and_rejects_corrupted_text(spark, references):
    rng = random.Random(3)
    clean_samples = [
        (generate_text(rng, rng.randrange(50, 400), lang), lang)
        for lang in LANGUAGES
        for _ in range(30)
    ]
    words = generate_text(rng, 200).split()
    # Deliberately corrupted texts: symbol noise, all caps, keyword lists and numbers.
    corrupted_texts = [
        "### ".join(words),
        " ".join(words).upper(),
        " ".join(word for word in words if len(word) > 4),
    ]
    corrupted_texts.append(
        " ".join(str(rng.randrange(10**6)) if len(word) > 4 else word for word in words)
    )
    corrupted_texts.append(" | ".join(word for word in words if len(word) > 4))
    docs_df = make_documents_df(
        spark, list(enumerate([text for text, _ in clean_samples] + corrupted_texts))
    )
    rows = sorted(score_quality(docs_df, references).collect())
    assert [(row.kept, row.reference_lang) for row in rows[: len(clean_samples)]] == [
        (True, lang) for _, lang in clean_samples
    ]
    assert [(row.kept, row.base_failed) for row in rows[len(clean_samples) :]] == [
        (False, False)
    ] * len(corrupted_texts)


def test_keeps_short_prose_and_rejects_short_keyword_lists(spark, data_dir):
    docs_df = read_table(spark, data_dir, "documents")
    high_quality_df = docs_df.join(
        read_table(spark, data_dir, "labels").where("quality = 1"), "doc_id"
    ).where("n_chars > 2000")
    tokenized_texts = [
        split_words(text)
        for _, text in high_quality_df.groupBy("lang")
        .agg(min_by("text", "doc_id"))
        .collect()
    ]
    clean_texts = [" ".join(words[:60]) for words in tokenized_texts]
    # Synthetic, deliberately corrupted texts: keyword lists without symbols.
    keyword_lists = [
        " ".join([word for word in words if len(word) > 4][:size])
        for words in tokenized_texts
        for size in (50, 60, 130)
    ]
    rows = sorted(
        score_quality(
            make_documents_df(spark, list(enumerate(clean_texts + keyword_lists))),
            fit_language_profiles(docs_df),
        ).collect()
    )
    assert tokenized_texts and not any(row.base_failed for row in rows)
    assert [row.kept for row in rows] == [True] * len(clean_texts) + [False] * len(
        keyword_lists
    )


@pytest.mark.parametrize(
    "counts, shares, distance",
    [
        ([2, 6], [0.25, 0.75], 0),
        ([5, 0], [0.0, 1.0], 1),
        ([1, 0], [0.5, 0.5], math.sqrt(1.5 - 0.75 * math.log2(3))),
    ],
)
def test_jensen_shannon_distance_matches_definition(spark, counts, shares, distance):
    (actual,) = (
        spark.range(1).select(jensen_shannon_distance(lit(counts), lit(shares))).first()
    )
    assert actual == pytest.approx(distance)


def test_falls_back_to_base_checks_and_preserves_rows_without_profiles(spark):
    text = generate_text(random.Random(4), 80)
    docs_df = make_documents_df(spark, [(None, text), (None, text), (1, None)])
    scored_df = score_quality(docs_df, fit_language_profiles(docs_df)).select(
        "doc_id", "kept", "word_distance"
    )
    assert sorted(map(tuple, scored_df.collect()), key=repr) == [
        (1, False, None),
        (None, True, None),
        (None, True, None),
    ]


def test_empty_input_returns_no_scores(spark):
    docs_df = make_documents_df(spark, [])
    assert score_quality(docs_df, fit_language_profiles(docs_df)).count() == 0


def test_query_matches_brute_force_and_agrees_with_labels(spark, data_dir):
    scored_rows = document_quality(spark, data_dir).collect()
    texts = dict(
        read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    assert {row.doc_id: row[1:7] for row in scored_rows} == {
        doc_id: brute_force_quality_metrics(text) for doc_id, text in texts.items()
    }
    labels = dict(
        read_table(spark, data_dir, "labels").select("doc_id", "quality").collect()
    )
    matches_label = [
        row.kept == labels[row.doc_id]
        for row in scored_rows
        if row.doc_id in labels and not row.base_failed
    ]
    assert sum(matches_label) / len(matches_label) > 0.98
