"""Test that encoding with chunk reuse, and decoding, exactly match the tokenizers library."""

import json
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from shelfcensus.llm.chunk_encoding import decode_tokens, encode_documents
from shelfcensus.llm.kernels import chunks, encoder, words
from shelfcensus.llm.queries import BYTE_TOKENIZER_FILE, WORD_TOKENIZER_FILE
from shelfcensus.llm.tables import tokenizer_path
from shelfcensus.llm.tokenizer_files import read_definition
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    add_colliding_columns,
)
from tests.support import assert_rows, get_physical_plan

EDGE_CASE_FRAGMENTS = [
    *" \n\t.,'aZsé1ßΣİ×\u0301\u00a0\u0085\u2003\x1c😀",
    "  ",
    "'re",
    "<|endoftext|>",
    "<|startoftext|>",
    "the",
]
TEXTS = st.lists(
    st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2), max_size=25
    ).map("".join),
    min_size=1,
)


def as_bytes(texts):
    return words.to_utf8_bytes(pa.array(texts, pa.string()))


def reference_token_ids(tokenizer, texts):
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def assert_matches_reference_tokenizer(spark, rows, tokenizer_file=None, **options):
    tokenizer_file = tokenizer_file or tokenizer_path(BYTE_TOKENIZER_FILE)
    encoded_df = encode_documents(
        add_colliding_columns(documents(spark, rows), "token_ids"),
        tokenizer_file,
        **options,
    )
    expected_ids = reference_token_ids(
        Tokenizer.from_file(tokenizer_file), [text for _, text in rows]
    )
    assert_rows(
        encoded_df.select(
            "doc_id", "token_ids", decode_tokens("token_ids", tokenizer_file)
        ),
        [(doc_id, ids, text or "") for (doc_id, text), ids in zip(rows, expected_ids)],
    )


@pytest.fixture(scope="module", params=[BYTE_TOKENIZER_FILE, WORD_TOKENIZER_FILE])
def by_words(request):
    return encoder.Encoder(read_definition(tokenizer_path(request.param)))


@settings(max_examples=300, deadline=None, database=None)
@given(texts=TEXTS)
def test_cached_word_encoding_matches_full_text_encoding(by_words, texts):
    assert by_words.encode(
        as_bytes(texts)
    ).as_lists().to_pylist() == reference_token_ids(by_words.tokenizer, texts)


def test_word_cache_eviction_preserves_token_ids(by_words, monkeypatch):
    monkeypatch.setattr(encoder, "REMEMBERED_WORDS", 50)
    for texts in ([generate_text(n, 200, vocabulary=300)] for n in range(5)):
        assert by_words.encode(
            as_bytes(texts)
        ).as_lists().to_pylist() == reference_token_ids(by_words.tokenizer, texts)


def test_vectorized_gear_hash_matches_rolling_hash():
    data = np.frombuffer(generate_text(1, 40).encode(), np.uint8)
    rolling_hashes = [0]
    for byte in data:
        rolling_hashes.append(
            (2 * rolling_hashes[-1] + int(chunks.gear_hashes(byte[None])[0])) % 2**32
        )
    assert chunks.gear_hashes(data).tolist() == rolling_hashes[1:]


def test_edge_case_texts_with_many_chunk_boundaries(spark):
    rng = random.Random(2)
    passages = ["".join(rng.choices(EDGE_CASE_FRAGMENTS, k=150)) for _ in range(30)]
    rows = [(n, "".join(rng.choices(passages, k=n % 6))) for n in range(120)]
    assert_matches_reference_tokenizer(spark, rows, chunk_bytes=32)


def test_edge_case_duplicate_and_very_long_rows(spark):
    text = generate_text(1, 900)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, text),
        (None, None),
        (20, text),
        (20, text),
        (20, f"a {text}"),
    ]
    text_without_spaces = generate_text(3, 5000).replace(" ", "")
    assert_matches_reference_tokenizer(
        spark,
        [
            *rows,
            (21, generate_text(2, 300_000)),
            (22, text_without_spaces),
            (23, " " * 9000),
            (24, "ab" * 9000),
        ],
    )


def test_empty_and_null_only_input(spark):
    assert_matches_reference_tokenizer(spark, [])
    assert_matches_reference_tokenizer(spark, [(1, None)])


def test_chunk_boundary_windows_expand_until_tokens_match(spark, tmp_path):
    # Overlapping BPE merges span spaces, so the final tokens of a text depend on where it starts.
    letters = "abcdefghijklmnopqrstuvwxyz"
    merges = [("Ġ", letter) for letter in letters] + [
        (f"Ġ{a}", f"Ġ{b}") for a, b in zip(letters, letters[1:])
    ]
    vocabulary = {
        token: n for n, token in enumerate(["Ġ", *letters, *map("".join, merges)])
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, merges))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=False, use_regex=False
    )
    tokenizer.save(tokenizer_file := str(tmp_path / "chained.json"))
    rng = random.Random(4)
    rows = [
        (n, " ".join("".join(letters[rng.randrange(9) :] for _ in range(8))))
        for n in range(40)
    ]
    assert_matches_reference_tokenizer(spark, rows, tokenizer_file, chunk_bytes=32)


def test_reuses_shared_chunks_at_any_offset_and_shuffles_text_once(spark):
    rows = [
        (n, f"{generate_text(n, 10 * n)} {generate_text('shared', 3000)}")
        for n in range(1, 5)
    ] + [(9, generate_text(9, 3000))]
    encoded_df = encode_documents(
        documents(spark, rows), tokenizer_path(BYTE_TOKENIZER_FILE)
    )
    for row in encoded_df.collect():
        assert row.n_chunks > 10
        assert (
            row.n_reused_chunks == 0
            if row.doc_id == 9
            else row.n_reused_chunks >= row.n_chunks - 3
        )
    assert "ReusedExchange" in get_physical_plan(encoded_df)


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark):
    tokenizer_file = tokenizer_path(BYTE_TOKENIZER_FILE)
    rng = random.Random(6)
    id_lists = [
        rng.choices([*range(100, 256), 47249, 50256, 60000], k=n % 9)
        for n in range(500)
    ]
    expected_texts = Tokenizer.from_file(tokenizer_file).decode_batch(
        id_lists, skip_special_tokens=False
    )
    ids_df = table(
        spark, "ids array<int>", [(ids,) for ids in [*id_lists, None, [None, -1, 64]]]
    )
    assert_rows(
        ids_df.select(decode_tokens("ids", tokenizer_file)),
        [(text,) for text in [*expected_texts, None, "a"]],
    )


def test_rejects_tokenizer_that_alters_input(spark):
    with pytest.raises(ValueError, match="byte-level"):
        encode_documents(documents(spark, []), tokenizer_path(WORD_TOKENIZER_FILE))


def test_ignores_truncation_setting_in_tokenizer_file():
    definition = json.loads(read_definition(tokenizer_path(BYTE_TOKENIZER_FILE)))
    definition["truncation"] = {
        "direction": "Right",
        "max_length": 2,
        "strategy": "LongestFirst",
        "stride": 0,
    }
    assert encoder.Encoder(json.dumps(definition)).encode_afresh(
        as_bytes(["a b c d"])
    ).sizes == [4]
