import random

from fleetzones.llm.line_dedup import dedup_lines, drop_repeated_lines
from fleetzones.llm.queries import deduplicated_lines, read_table
from tests.llm.corpora import EDGE_CASE_TEXTS, make_documents_df, has_python_operator


def brute_force_line_dedup(rows: list[tuple]) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        lines = [] if text is None else text.split("\n")
        non_blank_lines = [
            (index, line.strip(" \t\r\v\f"))
            for index, line in enumerate(lines)
            if line.strip(" \t\r\v\f")
        ]
        removed_indices = set()
        for window in zip(non_blank_lines, non_blank_lines[1:], non_blank_lines[2:]):
            content = tuple(line for _, line in window)
            if content in seen:
                removed_indices.update(range(window[0][0], window[-1][0] + 1))
            seen.add(content)
        deduplicated_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed_indices
        )
        results.append(
            (
                doc_id,
                None if text is None else deduplicated_text,
                len(lines),
                len(removed_indices),
            )
        )
    return results


def test_matches_brute_force_on_frequent_duplicates_and_edge_cases(spark):
    rng = random.Random(1)
    lines = ["a", "b", " b\r", "c", "d", "é", "", " ", "ab", "A"]
    texts = [
        "\n".join(rng.choices(lines, k=rng.randrange(12))) for _ in range(200)
    ] + EDGE_CASE_TEXTS
    texts += [f"own {i}\nx\ny\nz" for i in range(400)]
    texts.append("\n".join(str(rng.randrange(40)) for _ in range(60_000)))
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    result_df = dedup_lines(make_documents_df(spark, rows)).drop("removed")
    assert not has_python_operator(result_df)
    assert sorted(map(tuple, result_df.collect())) == brute_force_line_dedup(rows)


def test_overlapping_windows_merge_into_spans(spark):
    docs_df = make_documents_df(
        spark, [(1, "a\nb\nc\nd\nx\ny\nz"), (2, "new\na\nb\nc\nd\nown\nx\ny\nz")]
    )
    second_doc = dedup_lines(docs_df).where("doc_id = 2").first()
    assert (second_doc.text, [tuple(span) for span in second_doc.removed]) == (
        "new\nown",
        [(1, 4), (6, 8)],
    )


def test_null_ids_sort_first_and_duplicate_rows_get_same_result(spark):
    docs_df = make_documents_df(
        spark,
        [(1, "a\nb\nc\nd")] * 2
        + [(None, "a\nb\nc"), (2, "b\nc\nd\n"), (3, None), (4, "")],
    )
    deduplicated_df = drop_repeated_lines(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    actual = sorted(
        ((row.doc_id, row.text) for row in deduplicated_df.collect()), key=repr
    )
    assert actual == [(1, "d"), (1, "d"), (3, None), (4, ""), (None, "a\nb\nc")]


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(make_documents_df(spark, [])).count() == 0


def test_query_matches_brute_force(spark, data_dir):
    rows = read_table(spark, data_dir, "documents").select("doc_id", "text").collect()
    assert sorted(
        map(tuple, deduplicated_lines(spark, data_dir).collect())
    ) == brute_force_line_dedup(rows)
