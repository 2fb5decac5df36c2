"""Test text statistics against a plain Python reference implementation."""

import random
import re
from collections import Counter

from shelfcensus.llm.text_stats import TEXT_STATS, with_text_stats
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    documents,
    generate_text,
    add_colliding_columns,
)
from tests.support import assert_rows

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_text_stats(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    symbols = re.findall("[#*$%&|<>]", text)
    return (
        len(words),
        sum(map(len, words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_matches_reference_on_edge_case_repetitive_and_long_texts(spark):
    rng = random.Random(5)
    fragments = [
        "a ",
        "a ",
        "é# ",
        "\n",
        "\t",
        "sixteen-byte-word1 ",
        "sixteen-byte-word2 ",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=n)) for n in range(200)),
    ]
    rows = [
        (None, text)
        for text in [*texts, generate_text(1, 400_000, vocabulary=20), "w" * 2_000_000]
    ]
    assert_rows(
        with_text_stats(documents(spark, rows)),
        [(*row, *reference_text_stats(row[1] or "")) for row in rows],
    )


def test_empty_input_and_all_null_text(spark):
    assert_rows(with_text_stats(documents(spark, [])), [])
    assert_rows(
        with_text_stats(documents(spark, [(1, None)])), [(1, None, 0, 0, 0, 0, 0)]
    )


def test_preserves_extra_columns_and_overwrites_result_columns(spark):
    result_df = with_text_stats(
        add_colliding_columns(documents(spark, [(1, "a b")]), *TEXT_STATS)
    )
    assert_colliding_columns_preserved(result_df)
    assert result_df.first().n_words == 2
