"""Batch text encoding with the tokenizers library, using a cache to avoid re-encoding repeated words."""

import codecs
import json
import os
import re
from collections.abc import Callable
from operator import attrgetter
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from shelfcensus.llm.kernels import words
from shelfcensus.llm.kernels.words import Ragged

# Capacity of an encoder's word cache, at about 60 bytes per word. The cache is reset when full.
REMEMBERED_WORDS = 2**20 + 2**19

# Byte-level vocabularies map printable Latin-1 bytes to themselves, and all other bytes to U+0100 and up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_BYTE_TO_CHAR = {
    byte: 256 + rank
    for rank, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
}
_BYTE_CHARS = bytes(range(256)).decode("latin-1").translate(_BYTE_TO_CHAR)
_CHAR_TO_BYTE = {char: byte for byte, char in _BYTE_TO_CHAR.items()}

# The two preprocessing pipelines for which find_word_boundaries is known to be safe, in tokenizer JSON format.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_SPACE_PRESERVING_STEPS = [{**_BYTE_LEVEL, "use_regex": True}]
_LOWERCASING_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {**_BYTE_LEVEL, "use_regex": False},
]

# A plain word is one that neither pipeline splits. An inert added token contains no word boundary and is not a plain word.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"
_INERT_TOKEN_PATTERN = re.compile(r"<[^\s.,]+>")


def find_word_boundaries(texts: Ragged) -> np.ndarray:
    """Return the offsets of text boundaries and of positions where pre-tokenizers always split.

    They split at whitespace after a printable one- or two-byte character, and at a period or comma after a letter.
    """
    data = texts.values
    positions = np.flatnonzero(words.is_byte_in(data[2:], words.WHITESPACE + b".,")) + 2
    prev_byte = data[positions - 1]
    lead_byte = data[positions - 2]
    is_printable = (prev_byte > 0x20) & (prev_byte < 0x7F) | (lead_byte >= 0xC3) & (
        lead_byte <= 0xDF
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[positions] = words.is_byte_in(
        prev_byte, ascii_letters.encode()
    ) | is_printable & (data[positions] <= 0x20)
    is_boundary[texts.bounds] = True
    return np.flatnonzero(is_boundary)


def _plain_form(definition: dict) -> Callable[[str], str] | None:
    """Return a function that preprocesses plain words like the tokenizer, or None if per-word encoding may be unsafe."""
    parts = (definition["normalizer"], definition["pre_tokenizer"])
    steps = [
        step
        for part in parts
        if part
        for step in part.get("normalizers") or part.get("pretokenizers") or [part]
    ]
    for token in definition["added_tokens"]:
        if (
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or not _INERT_TOKEN_PATTERN.fullmatch(token["content"])
        ):
            return None
    if steps == _LOWERCASING_STEPS:
        return lambda text: text.replace(" ", "").lower()
    return str if steps == _SPACE_PRESERVING_STEPS else None


class _WordCache:
    """Cache of token ids per word, keyed by the word's 64-bit hash and eight-byte prefix.

    Entry 0 marks a cache miss. A word evicted by a slot collision is re-encoded the next time it appears.
    """

    def __init__(self, capacity: int) -> None:
        self.capacity, self.size = capacity, 1
        self._slots = np.zeros(2 ** (2 * capacity).bit_length(), np.int32)
        self._names = np.zeros((capacity, 2), np.uint64)
        self.ids = Ragged(np.zeros(0, np.int32), np.zeros(capacity + 1, np.int64))

    def _slot(self, hashes: np.ndarray) -> np.ndarray:
        return hashes.view(np.int64) & (len(self._slots) - 1)

    def find(self, hashes: np.ndarray, prefixes: np.ndarray) -> np.ndarray:
        entries = self._slots.take(self._slot(hashes)).astype(np.intp)
        keys = self._names.take(entries, axis=0)
        entries[(keys[:, 0] != hashes) | (keys[:, 1] != prefixes)] = 0
        return entries

    def add(self, hashes: np.ndarray, prefixes: np.ndarray, ids: Ragged) -> np.ndarray:
        entries = self.size + np.arange(len(hashes))
        bounds = self.ids.bounds[self.size] + ids.bounds
        if bounds[-1] > len(self.ids.values):
            self.ids = self.ids._replace(
                values=np.resize(self.ids.values, bounds[-1] * 5 // 4)
            )
        self.ids.values[bounds[0] : bounds[-1]], self.ids.bounds[entries + 1] = (
            ids.values,
            bounds[1:],
        )
        self._slots[self._slot(hashes)], self._names[entries] = (
            entries,
            np.column_stack([hashes, prefixes]),
        )
        self.size += len(entries)
        return entries


class Encoder:
    """Caching encoder that matches the library's token ids exactly, without special tokens added, truncation or padding."""

    def __init__(self, definition: str) -> None:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._plain_form = _plain_form(json.loads(definition))
        self._memory = _WordCache(REMEMBERED_WORDS)

    def encode_afresh(self, texts: Ragged) -> Ragged:
        """Encode each full text with the tokenizer, bypassing the cache."""
        strings = (
            texts.as_binary().cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        )
        encodings = self.tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        return words.from_lists([encoding.ids for encoding in encodings])

    def encode(self, texts: Ragged) -> Ragged:
        """Return the token ids of each text, using the word cache if the tokenizer supports per-word encoding."""
        if self._plain_form is None:
            return self.encode_afresh(texts)
        word_bounds = find_word_boundaries(texts)
        spans = texts.values, word_bounds[:-1], np.diff(word_bounds)
        hashes = words.span_hashes(*spans)
        prefixes = words.span_prefixes(*spans)
        entries = self._memory.find(hashes, prefixes)
        if self._memory.size + np.count_nonzero(entries == 0) > self._memory.capacity:
            self._memory, entries = _WordCache(
                max(REMEMBERED_WORDS, len(word_bounds))
            ), np.zeros_like(entries)

        misses = np.flatnonzero(entries == 0)
        distinct = (
            Ragged(texts.values, word_bounds)
            .take(misses)
            .as_binary()
            .dictionary_encode()
        )
        first_idx = misses[np.unique(distinct.indices.to_numpy(), return_index=True)[1]]
        new_entries = self._memory.add(
            hashes[first_idx],
            prefixes[first_idx],
            self._encode_words(distinct.dictionary),
        )
        entries[misses] = new_entries[distinct.indices.to_numpy()]
        return self._memory.ids.take(entries).grouped(
            np.searchsorted(word_bounds, texts.bounds)
        )

    def _encode_words(self, unseen: pa.Array) -> Ragged:
        """Encode uncached words.

        Plain words are preprocessed in bulk and passed directly to the tokenizer's model, which is 3x as fast.
        """
        unseen = unseen.cast(pa.string())
        is_plain = pc.match_substring_regex(unseen, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        normalised = self._plain_form(
            "|".join([*unseen.filter(is_plain).to_numpy(zero_copy_only=False), ""])
        )
        byte_level_words = codecs.charmap_decode(
            normalised.encode(), "strict", _BYTE_CHARS
        )[0].split("|")[:-1]
        ids, bounds, get_id = [], [0], attrgetter("id")
        for tokens in map(self.tokenizer.model.tokenize, byte_level_words):
            ids += map(get_id, tokens)
            bounds.append(len(ids))
        non_plain_ids = self.encode_afresh(
            words.to_utf8_bytes(unseen.filter(~is_plain))
        )
        all_ids = words.concat_rows(
            [non_plain_ids, Ragged(np.array(ids, np.int32), np.array(bounds))]
        )
        return all_ids.take(np.argsort(is_plain, kind="stable").argsort(kind="stable"))


def token_bytes(definition: str) -> Ragged:
    """Return the raw bytes of each token in a byte-level tokenizer, indexed by token id."""
    config = json.loads(definition)
    if (
        config["normalizer"]
        or (config["pre_tokenizer"] or {}).get("type") != "ByteLevel"
    ):
        raise ValueError(
            "this needs a byte-level tokenizer that doesn't normalise its input"
        )
    if config["pre_tokenizer"]["add_prefix_space"]:
        raise ValueError("this needs a tokenizer that adds no space to its input")
    vocabulary = config["model"]["vocab"]
    id_to_bytes = {
        token_id: token.translate(_CHAR_TO_BYTE).encode("latin-1")
        for token, token_id in vocabulary.items()
    }
    id_to_bytes |= {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    return words.to_utf8_bytes(
        pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)]
        )
    )
