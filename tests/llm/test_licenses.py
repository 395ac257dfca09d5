import random
import re

import pytest

from fleetzones.llm.licenses.scan import scan_licenses
from fleetzones.llm.licenses.templates import (
    LICENSE_NAME_TEMPLATES,
    TEMPLATES,
    exact_phrase_template,
)
from fleetzones.llm.queries import license_report, read_table
from fleetzones.session import BROADCAST_BYTES, configured
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    lower_ascii,
    generate_text,
)

NOTICE_TEMPLATES = [template for template in TEMPLATES if template.min_coverage < 1]


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def find_template_matches(text: str | None, templates) -> list[tuple[int, str]]:
    words = tokenize(text)
    phrases = [(template.text.split(), template.label) for template in templates]
    return sorted(
        (start, label)
        for phrase, label in phrases
        for start in range(len(words))
        if words[start : start + len(phrase)] == phrase
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_phrase_scan_matches_brute_force(spark, broadcast_bytes):
    rng = random.Random(1)
    parts = [
        "CC",
        "by",
        "BY-",
        "mit",
        "License,",
        "apache",
        "GNU general\npublic",
        "é",
        "licenseé",
        "_",
    ]
    texts = [
        " ".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(200)
    ] + EDGE_CASE_TEXTS
    texts += [
        "cc",
        "by",
        "cc by " * 3_000,
        generate_text(rng, 200_000) + " MIT license",
    ]
    templates = [
        *LICENSE_NAME_TEMPLATES,
        exact_phrase_template("by by", "overlapping"),
        exact_phrase_template("apache", "one word"),
    ]
    with configured(spark, {BROADCAST_BYTES.key: str(broadcast_bytes)}):
        actual = sorted(
            scan_licenses(
                make_documents_df(spark, list(enumerate(texts))), templates
            ).collect()
        )
    assert [row.n_words for row in actual] == [len(tokenize(text)) for text in texts]
    assert [sorted((m.start, m.label) for m in row.matches) for row in actual] == [
        find_template_matches(t, templates) for t in texts
    ]


def test_notice_with_inserted_substituted_and_deleted_words_matches_as_one_span(spark):
    rng, rows = random.Random(2), []
    for doc_id, notice in enumerate(NOTICE_TEMPLATES):
        # Deliberately corrupt each notice: insert two words, substitute one and delete one.
        words = tokenize(notice.text)
        corrupted_words = [
            *words[:7],
            "extra",
            "words",
            *words[7:14],
            "changed",
            *words[15:21],
            *words[22:],
        ]
        rows.append(
            (
                doc_id,
                f"{generate_text(rng, 100, 'bb')} {' '.join(corrupted_words)} {generate_text(rng, 50, 'bb')}",
            )
        )
    for row, notice in zip(
        sorted(
            scan_licenses(make_documents_df(spark, rows), NOTICE_TEMPLATES).collect()
        ),
        NOTICE_TEMPLATES,
    ):
        num_words = len(tokenize(notice.text))
        assert row.matches == [
            (
                notice.name,
                notice.label,
                100,
                101 + num_words,
                (num_words - 2) / num_words,
            )
        ]


def test_rejects_partial_and_reordered_notices_and_matches_repeated_notice_twice(spark):
    words = tokenize(NOTICE_TEMPLATES[0].text)
    texts = [
        " ".join(words[:12]),
        " ".join(words[20:] + words[10:20] + words[:10]),
        " ".join(words * 2),
    ]
    actual = sorted(
        scan_licenses(
            make_documents_df(spark, list(enumerate(texts))), NOTICE_TEMPLATES
        ).collect()
    )
    assert [[match.start for match in row.matches] for row in actual] == [
        [],
        [],
        [0, len(words)],
    ]


def test_null_ids_and_duplicate_rows_are_scanned_independently(spark):
    docs_df = make_documents_df(
        spark,
        [
            (None, "cc by"),
            (None, "no"),
            (1, "a mit license"),
            (1, "a mit license"),
            (1, "b"),
        ],
    )
    actual = sorted(
        (
            (row.doc_id, [m.label for m in row.matches])
            for row in scan_licenses(docs_df).collect()
        ),
        key=repr,
    )
    assert actual == [
        (1, ["mit"]),
        (1, ["mit"]),
        (1, []),
        (None, ["cc-by"]),
        (None, []),
    ]


def test_empty_input_returns_no_matches(spark):
    assert scan_licenses(make_documents_df(spark, [])).count() == 0


def test_query_matches_brute_force(spark, data_dir):
    texts = dict(
        read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    )
    report = license_report(spark, data_dir).collect()
    assert sorted(row.doc_id for row in report) == sorted(texts)
    for row in report:
        expected_matches = find_template_matches(
            texts[row.doc_id], LICENSE_NAME_TEMPLATES
        )
        starts = [start for start, _ in expected_matches]
        labels = sorted({label for _, label in expected_matches})
        assert row[2:6] == (
            len(expected_matches),
            min(starts, default=None),
            max(starts, default=None),
            ",".join(labels),
        )
        assert set(labels) <= set(row.labels.split(",")) and (row.score > 0) == bool(
            row.labels
        )
