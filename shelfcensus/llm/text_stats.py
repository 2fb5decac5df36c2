"""Per-document text quality statistics: counts of words, symbols, duplicate lines and words in repeated phrases."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcensus.llm.frames import text_or_empty, with_derived_columns
from shelfcensus.llm.kernels import words
from shelfcensus.llm.kernels.words import Ragged

TEXT_STATS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = b"#*$%&|<>"
PHRASE_WORDS = 5


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(words.WHITESPACE)]
    return len(lines) - len(set(lines))


def _count_words_in_repeated_phrases(word_hashes: Ragged) -> np.ndarray:
    phrases = words.ngram_hashes(word_hashes, PHRASE_WORDS)
    sorted_phrases, is_repeat = words.sort_within_rows(phrases)
    repeated_phrases = sorted_phrases.where(is_repeat)
    word_counts = np.zeros(len(word_hashes.sizes), np.int64)
    for row in np.flatnonzero(repeated_phrases.sizes):
        starts = np.flatnonzero(np.isin(phrases.row(row), repeated_phrases.row(row)))
        word_counts[row] = (
            np.minimum(np.diff(starts), PHRASE_WORDS).sum() + PHRASE_WORDS
        )
    return word_counts


def _compute_text_stats(texts: pa.Array) -> pa.Array:
    data = words.to_utf8_bytes(texts)
    starts, sizes = words.word_spans(data)
    continuation_bytes = data.where(data.values >> 6 == 0b10).sizes
    stats = [
        starts.sizes,
        np.diff(words.sizes_to_offsets(sizes)[starts.bounds]) - continuation_bytes,
        data.where(words.is_byte_in(data.values, SYMBOLS)).sizes,
        [_count_duplicate_lines(text) for text in data.as_binary().to_pylist()],
        _count_words_in_repeated_phrases(
            Ragged(words.span_hashes(data.values, starts.values, sizes), starts.bounds)
        ),
    ]
    return pa.StructArray.from_arrays(
        [pa.array(stat, pa.int64()) for stat in stats], TEXT_STATS
    )


def with_text_stats(documents: DataFrame) -> DataFrame:
    """Add or replace the ``TEXT_STATS`` columns, computed over the full ``text``. Words are split on ASCII whitespace.

    ``word_chars`` counts the code points in words, and ``n_symbols`` the occurrences of ``SYMBOLS``. ``n_dup_lines``
    counts non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the words covered by a 5-gram
    that occurs more than once in the text. All statistics are zero for a null or empty text.
    """

    @F.arrow_udf(", ".join(f"{name} long" for name in TEXT_STATS))
    def text_stats_udf(texts: pa.Array) -> pa.Array:
        return words.apply_in_batches(_compute_text_stats, texts)

    return with_derived_columns(
        documents,
        text_stats_udf(text_or_empty()),
        lambda stats: {name: stats[name] for name in TEXT_STATS},
    )
