"""Test that full and range reads of a token store return exactly the token IDs that were written."""

from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfcensus.llm.kernels.grammar import GrammarDecoder, compress
from shelfcensus.llm.queries import WORD_TOKENIZER_FILE
from shelfcensus.llm.tables import tokenizer_path
from shelfcensus.llm.token_store import (
    read_shards,
    read_token_documents,
    read_token_ranges,
    write_token_store,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    add_colliding_columns,
)
from tests.support import assert_rows

# An EOS token ID that does not fit in 16 bits and is outside the vocabulary.
END_ID = 70_000


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


def write_test_store(spark, store_dir, rows):
    docs_df = add_colliding_columns(documents(spark, rows), "part", "origin", "start")
    write_token_store(
        docs_df,
        str(store_dir),
        tokenizer_path(WORD_TOKENIZER_FILE),
        END_ID,
        shard_bytes=3000,
    )
    return str(store_dir)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 4), max_size=6), st.integers(1, 40)),
        max_size=12,
    ),
    st.data(),
)
def test_decoded_grammar_range_matches_input_slice(repeats, data):
    ids = np.array(
        [
            7,
            *(
                value * 30_000
                for pattern, count in repeats
                for value in pattern * count
            ),
        ]
    )
    start = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(start, len(ids)))
    decoder = GrammarDecoder(compress(ids))
    assert decoder.ids(0, len(ids)).tolist() == ids.tolist()
    assert decoder.ids(start, stop).tolist() == ids[start:stop].tolist()


@pytest.mark.parametrize(
    "unit", [[5], np.random.default_rng(0).integers(50_000, size=100)]
)
def test_repeated_patterns_compress_into_nested_rules(unit):
    grammar = compress(np.resize(unit, 100_000))
    assert len(grammar.sequence) + 3 * len(grammar.left) < 1000
    assert grammar.lengths.max() > 1000


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    """Write a token store and return its path with the expected (doc_id, token IDs) pairs in order."""
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(n % 50, n % 90, vocabulary=40) for n in range(300)),
        generate_text("long", 300_000),
    ]
    rows = [(None, "unnamed"), (-2, "twice"), (-2, "twice"), *enumerate(texts)]
    tokenizer = Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER_FILE))
    expected = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID])
        for doc_id, text in rows
    ]
    return (
        write_test_store(spark, tmp_path_factory.mktemp("store"), rows[::-1]),
        expected,
    )


def test_documents_round_trip_with_contiguous_offsets(spark, store):
    path, expected = store
    offsets = accumulate((len(ids) for _, ids in expected), initial=0)
    expected_rows = [
        (doc_id, start, len(ids), pack_token_ids(ids))
        for (doc_id, ids), start in zip(expected, offsets)
    ]
    assert_rows(read_token_documents(spark, path), expected_rows)
    assert read_shards(spark, path).count() > 20


def test_ranges_may_span_shards_and_are_clipped(spark, store):
    path, expected = store
    stream = [token_id for _, ids in expected for token_id in ids]
    nonempty_ranges = [
        (0, 1),
        (-9, 9),
        (2**20 - 5, 2**20 + 5),
        (len(stream) - 3, 10**15),
    ]
    nonempty_ranges += [(n * 700, n * 900) for n in range(1, 30)]
    empty_ranges = [(5, 5), (9, 2), (None, 4), (len(stream), len(stream) + 1)]
    requests_df = table(
        spark, "start long, stop long", nonempty_ranges + nonempty_ranges + empty_ranges
    )
    assert_rows(
        read_token_ranges(requests_df, path),
        [
            (start, stop, pack_token_ids(stream[max(start, 0) : stop]))
            for start, stop in nonempty_ranges
        ],
    )


def test_duplicate_doc_ids_are_ordered_deterministically(spark, tmp_path):
    rows = [(1, generate_text(n, n)) for n in range(12)]
    forward_path, reversed_path = (
        write_test_store(spark, tmp_path / str(step), rows[::step]) for step in (1, -1)
    )
    assert_rows(
        read_token_documents(spark, forward_path),
        read_token_documents(spark, reversed_path),
    )


def test_empty_input_creates_empty_store_that_cannot_be_overwritten(spark, tmp_path):
    path = write_test_store(spark, tmp_path, [])
    assert_rows(read_token_documents(spark, path), [])
    assert_rows(
        read_token_ranges(table(spark, "start long, stop long", [(0, 5)]), path), []
    )
    with pytest.raises(FileExistsError):
        write_test_store(spark, tmp_path, [(1, "more")])
