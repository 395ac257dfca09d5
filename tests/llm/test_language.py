import random
import zlib

import numpy as np
import pytest

from fleetzones.llm.language.identify import (
    LanguageModel,
    fit_language_model,
    identify_language,
    filter_by_language,
)
from fleetzones.llm.language.network import (
    ByteNetwork,
    split_into_windows,
    init_network,
)
from fleetzones.llm.queries import document_languages, read_table
from tests.llm.corpora import (
    LANGUAGES,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
)


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(1)
    rows = [
        (generate_text(rng, 60, lang), lang)
        for lang in ["aa"] * 300 + ["bb", "cc"] * 30
    ]
    rows += [(None, "aa"), ("123", "digits"), ("unlabelled", None)]
    return make_documents_df(spark, [(doc_id, *row) for doc_id, row in enumerate(rows)])


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, max_documents=200, steps=120)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    network = ByteNetwork(
        *(param.astype(float) for param in vars(init_network(3, rng)).values())
    )
    windows = rng.integers(0, 256, (5, 128), dtype=np.uint8)
    classes = np.array([0, 1, 2, 0, 1])

    def compute_loss() -> float:
        return -np.log(network.probabilities(windows)[np.arange(5), classes]).mean()

    for param, gradient in zip(
        vars(network).values(), vars(network.gradients(windows, classes)).values()
    ):
        step = 1e-7 * rng.normal(size=param.shape) * (param != 0 if param.any() else 1)
        loss_before = compute_loss()
        param += step
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )
        param -= step


def test_windows_cover_every_byte_5gram():
    text = generate_text(random.Random(2), 300, "cc").encode()
    windows, text_indices = split_into_windows([b"", text])
    text_windows = [window.tobytes() for window in windows[text_indices == 1]]
    assert all(
        any(text[start : start + 5] in window for window in text_windows)
        for start in range(len(text))
    )


def test_prediction_uses_full_text_and_ignores_existing_label(spark, model):
    rng = random.Random(3)
    expected_langs = list(LANGUAGES) * 50
    texts = [generate_text(rng, rng.randrange(5, 80), lang) for lang in expected_langs]
    texts.append(
        f"{generate_text(rng, 20_000, 'aa')} {generate_text(rng, 100_000, 'bb')}"
    )
    docs_df = make_documents_df(
        spark, [(doc_id, text, "wrong label") for doc_id, text in enumerate(texts)]
    )
    predictions = sorted(
        identify_language(docs_df, LanguageModel.from_json(model.to_json())).collect()
    )
    assert [row.lang_pred for row in predictions] == [*expected_langs, "bb"]
    assert all(0.5 < row.score <= 1 for row in predictions)


def test_texts_without_letters_are_undetermined(spark, model):
    predictions = sorted(
        identify_language(
            make_documents_df(spark, list(enumerate(EDGE_CASE_TEXTS))), model
        ).collect()
    )
    has_letter = [
        any(character.isalpha() for character in text or "") for text in EDGE_CASE_TEXTS
    ]
    assert (
        [row.lang_pred != "und" for row in predictions]
        == [row.score > 0 for row in predictions]
        == has_letter
    )


def test_filter_returns_unchanged_rows_for_requested_languages(spark, model):
    rng = random.Random(4)
    multilingual_text = " ".join(
        generate_text(rng, 900, lang).encode()[:3_000].decode(errors="ignore")
        for lang in LANGUAGES
    )
    text = generate_text(rng, 40, "aa")
    docs_df = make_documents_df(
        spark,
        [
            (None, text),
            (None, text),
            (1, generate_text(rng, 40, "cc")),
            (2, multilingual_text),
            (3, None),
            (4, "42"),
        ],
    )
    assert filter_by_language(docs_df, model).collect() == docs_df.collect()[:3]
    assert (
        filter_by_language(docs_df, model, languages=["cc"]).collect()
        == docs_df.collect()[2:3]
    )


def test_training_does_not_depend_on_partitioning(labelled, model):
    assert (
        fit_language_model(
            labelled.repartition(5), max_documents=200, steps=120
        ).to_json()
        == model.to_json()
    )


def test_model_fit_on_empty_input_predicts_undetermined(spark):
    empty_model = fit_language_model(make_documents_df(spark, []))
    assert identify_language(make_documents_df(spark, []), empty_model).count() == 0
    assert tuple(
        identify_language(make_documents_df(spark, [(1, "words")]), empty_model).first()
    ) == (1, "und", 0)


def test_query_is_accurate_on_held_out_documents(spark, data_dir):
    expected_langs = dict(
        read_table(spark, data_dir, "documents").select("doc_id", "lang").collect()
    )
    predictions = document_languages(spark, data_dir).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        i: zlib.crc32(str(i).encode()) % 4 == 2 for i in expected_langs
    }
    assert (
        np.mean(
            [
                row.lang_pred == expected_langs[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.98
    )
