"""Test line removal by per-host document frequency, and flagging of documents left with too little text."""

import random
from collections import Counter

from shelfcensus.llm.line_frequency import remove_frequent_lines
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    generate_text,
    table,
    add_colliding_columns,
)
from tests.support import assert_rows


def make_source_df(spark, rows):
    return table(spark, "source string, text string", rows)


def run_line_removal(spark, rows, **thresholds):
    return remove_frequent_lines(
        make_source_df(spark, rows), **{"max_documents": 2, **thresholds}
    ).drop("removed_lines")


def expected_unchanged_rows(rows):
    return [(*row, False) for row in rows]


def test_random_documents_match_reference_implementation(spark):
    rng = random.Random(3)
    lines = [generate_text(n, 1 + n % 9) for n in range(60)]
    weights = [1 / rank for rank in range(1, 61)]
    hosts = ["big", "big", "big", "small", None]
    rows = [
        (rng.choice(hosts), "\n".join(rng.choices(lines, weights, k=n % 7 + 1)))
        for n in range(400)
    ]
    docs_per_host = Counter(host for host, _ in set(rows))
    doc_frequencies = Counter(
        (host, line) for host, text in set(rows) for line in set(text.split("\n"))
    )

    def build_expected_row(host, text):
        cleaned_text = "\n".join(
            line
            for line in text.split("\n")
            if doc_frequencies[host, line] <= max(12, 0.1 * docs_per_host[host])
        )
        return (
            host,
            cleaned_text,
            cleaned_text != text
            and (len(cleaned_text.split()) < 10 or len(cleaned_text) < len(text) / 4),
        )

    assert_rows(
        run_line_removal(spark, rows, max_documents=12, max_share=0.1),
        [build_expected_row(*row) for row in rows],
    )


def test_line_matching_normalizes_case_punctuation_and_numbers(spark):
    footers = ["© Élan 2021, page 1", "  élan 1999 - PAGE 23 ", "ÉLAN 7 | Page 456!"]
    rows = [("a", f"{generate_text(footer, 20)}\n{footer}") for footer in footers]
    assert_rows(
        run_line_removal(spark, rows),
        [("a", generate_text(footer, 20), False) for footer in footers],
    )


def test_counts_distinct_documents_per_host(spark):
    rows = [
        (host, f"Menu\nMenu\nMenu\n{generate_text(n, 3)}")
        for host in ("a", "b", None)
        for n in (1, 2, 2, 2)
    ]
    assert_rows(run_line_removal(spark, rows), expected_unchanged_rows(rows))


def test_preserves_edge_case_texts_and_lines_without_letters(spark):
    rows = [(None, text) for text in EDGE_CASE_TEXTS] + [
        ("a", f"{generate_text(n, 2)}\n\n---\n") for n in range(9)
    ]
    assert_rows(run_line_removal(spark, rows), expected_unchanged_rows(rows))


def test_processes_very_long_text_without_truncation(spark):
    long_text = generate_text("long", 60_000, vocabulary=10**9).replace(" ", "\n")
    rows = [("a", f"{text}\nMenu") for text in (long_text, "few", "words")]
    assert_rows(
        run_line_removal(spark, rows),
        [("a", long_text, False), ("a", "few", True), ("a", "words", True)],
    )


def test_empty_input(spark):
    assert_rows(run_line_removal(spark, []), [])


def test_preserves_extra_columns_and_overwrites_result_columns(spark):
    result_df = remove_frequent_lines(
        add_colliding_columns(
            make_source_df(spark, [("a", "b")]), "removed_lines", "depleted"
        )
    )
    assert_colliding_columns_preserved(result_df)
    assert_rows(result_df.select("removed_lines", "depleted"), [([], False)])
