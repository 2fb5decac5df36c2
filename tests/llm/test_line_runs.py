"""Test that winnowing deletes exactly the same lines as a brute-force comparison of all line runs."""

import random

import pytest

from shelfcensus.llm.line_runs import delete_repeated_runs
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    generate_text,
    add_colliding_columns,
)
from tests.support import assert_rows

RUN = "one\ntwo\nthree"


def brute_force_delete_runs(rows, min_lines, min_words):
    seen_runs = set()
    for doc_id, text in sorted(rows):
        lines = text.split("\n")
        non_blank_lines = [
            (line_number, line.strip())
            for line_number, line in enumerate(lines)
            if line.strip()
        ]
        deleted_lines = set()
        for start in range(len(non_blank_lines)):
            for stop in range(start + 1, len(non_blank_lines) + 1):
                line_numbers, run = zip(*non_blank_lines[start:stop])
                if run in seen_runs and (
                    len(run) >= min_lines or len(" ".join(run).split()) >= min_words
                ):
                    deleted_lines |= set(range(line_numbers[0], line_numbers[-1] + 1))
                seen_runs.add(run)
        cleaned_text = "\n".join(
            line
            for line_number, line in enumerate(lines)
            if line_number not in deleted_lines
        )
        yield doc_id, cleaned_text, sorted(deleted_lines), bool(
            deleted_lines
        ) and not cleaned_text.strip()


def run_deduplication(spark, rows):
    return delete_repeated_runs(documents(spark, rows)).select("doc_id", "text")


@pytest.mark.parametrize(
    ("min_lines", "min_words"), [(3, 50), (2, 1000), (5, 70), (3, 8)]
)
def test_matches_brute_force_with_few_distinct_lines(spark, min_lines, min_words):
    rng = random.Random(min_lines)
    lines = [
        "",
        " \t",
        "short",
        " short\r",
        *(generate_text(size, size) for size in (2, 3, 4, 5, 20, 29, 30, 49, 50)),
    ]
    rows = [
        (n, "\n".join(rng.choices(lines, k=rng.randrange(14))))
        for n in rng.sample(range(999), 120)
    ]
    cleaned_df = delete_repeated_runs(documents(spark, rows), min_lines, min_words)
    assert_rows(cleaned_df, brute_force_delete_runs(rows, min_lines, min_words))


def test_removes_long_duplicate_paragraph_and_keeps_short_greeting(spark):
    rows = [
        (n, f"Hello\n{generate_text(n, 5)}\n{generate_text('shared', 51)}")
        for n in range(300)
    ]
    assert_rows(
        run_deduplication(spark, rows),
        [rows[0], *((n, text.rpartition("\n")[0]) for n, text in rows[1:])],
    )


def test_deduplicates_single_line_runs(spark):
    cleaned_df = delete_repeated_runs(
        documents(spark, [(1, "a\nb\na"), (2, "b\nc")]), min_lines=1
    )
    assert_rows(cleaned_df, [(1, "a\nb", [2], False), (2, "c", [0], False)])


def test_preserves_edge_case_texts(spark):
    assert_rows(
        run_deduplication(spark, enumerate(EDGE_CASE_TEXTS)), enumerate(EDGE_CASE_TEXTS)
    )


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_first(spark):
    assert_rows(
        run_deduplication(spark, [(1, RUN), (1, RUN), (2, RUN), (2, RUN)]),
        [(1, RUN), (1, RUN), (2, ""), (2, "")],
    )
    assert_rows(
        run_deduplication(spark, [(-5, RUN), (None, RUN)]), [(-5, ""), (None, RUN)]
    )


def test_keeps_run_exactly_once_across_texts_with_same_id(spark):
    texts = {
        row.text
        for row in run_deduplication(
            spark, [(1, f"a\n{RUN}"), (1, f"b\n{RUN}")]
        ).collect()
    }
    assert texts in ({f"a\n{RUN}", "b"}, {"a", f"b\n{RUN}"})


def test_processes_very_long_text_without_truncation(spark):
    long_text = "\n".join(map(str, range(40_000)))
    assert_rows(
        run_deduplication(spark, [(1, long_text), (2, f"{long_text}\nend")]),
        [(1, long_text), (2, "end")],
    )


def test_empty_input(spark):
    assert_rows(run_deduplication(spark, []), [])


def test_preserves_extra_columns_and_overwrites_result_columns(spark):
    cleaned_df = delete_repeated_runs(
        add_colliding_columns(
            documents(spark, [(1, RUN), (2, RUN)]), "deleted_lines", "emptied"
        )
    )
    assert_colliding_columns_preserved(cleaned_df)
    assert_rows(
        cleaned_df.select("deleted_lines", "emptied"), [([], False), ([0, 1, 2], True)]
    )
