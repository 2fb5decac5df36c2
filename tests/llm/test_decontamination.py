"""Test that winnowing finds exactly the same benchmark windows as a brute-force search."""

import random
import re

import pytest
from pyspark.sql import functions as F

from shelfcensus.llm import decontamination
from shelfcensus.llm.decontamination import mark_contamination, winnow
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    generate_text,
    table,
    add_colliding_columns,
)
from tests.support import assert_rows, watching

RESULT_COLUMNS = ["n_words", "hit_words", "item_ids", "contaminated"]


def split_words(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def brute_force_contamination(text, items, window):
    words = split_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_words in (
        (item_id, split_words(item_text)) for item_id, item_text in items
    ):
        size = min(window, len(item_words))
        windows = {
            item_words[start : start + size]
            for start in range(len(item_words) - size + 1)
        } - {()}
        for start in (
            start
            for start in range(len(words))
            if words[start : start + size] in windows
        ):
            matched_positions |= set(range(start, start + size))
            matched_item_ids.add(item_id)
    return (
        len(words),
        sorted(matched_positions),
        sorted(matched_item_ids - {None}),
        bool(matched_positions),
    )


def make_benchmark_df(spark, items):
    return table(spark, "item_id long, text string", items)


def assert_matches_brute_force(spark, rows, items, window=10, gram=5):
    marked_df = mark_contamination(
        documents(spark, rows), make_benchmark_df(spark, items), window, gram
    )
    assert_rows(
        marked_df.select("doc_id", *RESULT_COLUMNS),
        [
            (doc_id, *brute_force_contamination(text, items, window))
            for doc_id, text in rows
        ],
    )


@pytest.mark.parametrize(
    ("window", "gram", "shortest"),
    [(10, 5, 10), (10, 5, 7), (10, 5, 3), (6, 1, 4), (4, 9, 4)],
)
def test_small_vocabulary_with_many_tied_hashes(spark, window, gram, shortest):
    items = [
        (size, generate_text(("item", size), size, vocabulary=2))
        for size in range(shortest, 16)
    ]
    assert_matches_brute_force(
        spark,
        [(n, generate_text(n, n % 60, vocabulary=2)) for n in range(150)],
        items,
        window,
        gram,
    )


@pytest.mark.parametrize("broadcast_limit", [0, 1000])
def test_detects_ten_word_overlap_at_any_offset_but_not_nine(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(decontamination, "BROADCAST_FINGERPRINTS", broadcast_limit)
    item_words = generate_text("item", 40).split()
    rng = random.Random(1)
    passages = [
        ", ".join(item_words[start : start + size]).title()
        for start in range(31)
        for size in (9, 10, 15)
    ]
    rows = [
        (n, f"{generate_text(n, rng.randrange(4))}\n{text}!{generate_text(-n, n % 3)}")
        for n, text in enumerate(passages)
    ]
    assert_matches_brute_force(spark, rows, [(7, " ".join(item_words))])


def test_edge_case_documents_and_benchmark_items(spark):
    item_text = generate_text("item", 12)
    items = [
        (10, item_text),
        (9, item_text),
        (9, item_text),
        (None, generate_text("unnamed", 10)),
        (1, "X"),
        (2, "σας"),
    ]
    items += enumerate(EDGE_CASE_TEXTS)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, item_text),
        (None, "clean"),
        (50, item_text),
        (50, item_text),
        (50, generate_text("unnamed", 10)),
    ]
    assert_matches_brute_force(
        spark, [*rows, (60, f"{generate_text('long', 100_000)} {item_text}")], items
    )


def test_splits_words_only_on_non_alphanumeric_ascii(spark):
    code_points = [*range(0x180), 0x2028, 0x212A, 0x3000, 0xFFFD, 0x1F600, 0x10FFFF]
    rows = [(code_point, f"a{chr(code_point)}b") for code_point in code_points]
    assert_matches_brute_force(
        spark,
        [*rows, *rows[:50], (None, "a b"), (1, None), (2, "")],
        [(1, "A\x7fB"), (2, "aéb")],
    )


def test_word_regex_avoids_character_ranges(spark):
    with watching(spark) as captured:
        mark_contamination(
            documents(spark, [(1, "a text")]).repartition(2),
            make_benchmark_df(spark, [(1, "item")]),
        ).collect()
    char_classes = re.findall(r"\[\^(.+?)\]\+", "\n".join(captured.plans))
    assert char_classes and not any("-" in char_class for char_class in char_classes)


def test_empty_tables(spark):
    assert_matches_brute_force(spark, [], [(1, "an item")])
    assert_matches_brute_force(spark, [(1, "a text")], [])


def test_preserves_extra_columns_and_overwrites_result_columns(spark):
    documents_df = add_colliding_columns(
        documents(spark, [(1, "an item"), (2, "other")]), *RESULT_COLUMNS
    )
    marked_df = mark_contamination(
        documents_df,
        add_colliding_columns(make_benchmark_df(spark, [(1, "an item")]), "start"),
    )
    assert_colliding_columns_preserved(marked_df)
    assert_rows(
        marked_df.select(RESULT_COLUMNS), [(2, [0, 1], [1], True), (1, [], [], False)]
    )


def test_fingerprint_density_is_about_two_sevenths(spark):
    words_df = documents(spark, [(1, generate_text(1, 7000))]).select(
        F.split("text", " ").alias("words")
    )
    assert 1800 < winnow(words_df, 5, [10]).count() < 2200
