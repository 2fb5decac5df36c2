"""Vectorised word and n-gram operations on batches of texts, stored as UTF-8 byte arrays."""

from collections.abc import Callable, Iterator, Sequence
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

Batches = Iterator[pa.RecordBatch]

# Texts are processed in batches of about this many bytes; a longer text gets its own batch.
BATCH_BYTES = 2**20

WHITESPACE = b" \t\n\x0b\x0c\r"

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class Ragged(NamedTuple):
    """An array of variable-length rows: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.sizes)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    def take(self, indices: np.ndarray) -> "Ragged":
        starts = self.bounds.take(indices)
        return gather(self.values, starts, self.bounds[1:].take(indices) - starts)

    def grouped(self, group_bounds: np.ndarray) -> "Ragged":
        """Concatenate the rows between consecutive ``group_bounds`` into one row per group."""
        return Ragged(self.values, self.bounds[group_bounds])

    def where(self, mask: np.ndarray) -> "Ragged":
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.bounds))

    def as_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)

    def as_binary(self) -> pa.Array:
        offsets = pa.array(self.bounds * self.values.itemsize, pa.int32()).buffers()[1]
        return pa.Array.from_buffers(
            pa.binary(),
            len(self.bounds) - 1,
            [None, offsets, pa.py_buffer(self.values)],
        )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=bounds[1:])
    return bounds


def ranges(starts: np.ndarray, sizes: np.ndarray) -> Ragged:
    """Return a row of consecutive integers for each start and size."""
    bounds = sizes_to_offsets(sizes)
    values = np.repeat(starts - bounds[:-1], sizes)
    values += np.arange(bounds[-1])
    return Ragged(values, bounds)


def gather(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> Ragged:
    """Copy each span of ``values`` into its own row."""
    indices = ranges(starts, sizes)
    return Ragged(values.take(indices.values), indices.bounds)


def from_lists(lists: Sequence[Sequence[int]]) -> Ragged:
    """Build a ragged array from lists of token ids."""
    bounds = sizes_to_offsets(np.fromiter(map(len, lists), np.int64, len(lists)))
    return Ragged(np.fromiter(chain.from_iterable(lists), np.int32, bounds[-1]), bounds)


def concat_rows(parts: Sequence[Ragged]) -> Ragged:
    """Concatenate ragged arrays, preserving row order."""
    sizes = np.concatenate([part.sizes for part in parts])
    return Ragged(
        np.concatenate([part.values for part in parts]), sizes_to_offsets(sizes)
    )


def is_byte_in(data: np.ndarray, members: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes of ``data`` that are in ``members``."""
    return np.frombuffer(
        data.tobytes().translate(bytes(byte in members for byte in range(256))), bool
    )


def slices_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Return slices of consecutive rows totalling about ``target_size`` each. Empty input gives one empty slice."""
    bounds = [
        0,
        *(np.flatnonzero(np.diff(np.cumsum(sizes) // target_size)) + 1).tolist(),
        len(sizes),
    ]
    return map(slice, bounds, bounds[1:])


def split_batches(batches: Batches, target_bytes: int = BATCH_BYTES) -> Batches:
    """Split the input into non-empty batches of about ``target_bytes`` bytes of ``text``."""
    for batch in filter(len, batches):
        yield from (
            batch[rows]
            for rows in slices_by_size(
                pc.binary_length(batch["text"]).to_numpy(), target_bytes
            )
        )


def apply_in_batches(func: Callable[[pa.Array], pa.Array], texts: pa.Array) -> pa.Array:
    """Apply ``func`` in batches to keep its intermediate arrays small."""
    slices = slices_by_size(pc.binary_length(texts).to_numpy(), BATCH_BYTES)
    return pa.concat_arrays([func(texts[rows]) for rows in slices])


def to_utf8_bytes(texts: pa.Array) -> Ragged:
    """Return a zero-copy view of the bytes of ``texts``, which must not contain nulls."""
    bounds = sizes_to_offsets(pc.binary_length(texts).to_numpy())
    if not bounds[-1]:
        return Ragged(np.empty(0, np.uint8), bounds)
    _, offsets, data = texts.buffers()
    is_large_type = texts.type in (pa.large_string(), pa.large_binary())
    start_offset = np.frombuffer(
        offsets, np.int64 if is_large_type else np.int32, texts.offset + 1
    )[-1]
    return Ragged(np.frombuffer(data, np.uint8, bounds[-1], start_offset), bounds)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finaliser."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def compute_fingerprints(rows: Ragged) -> pa.Array:
    """Return a 128-bit hash of each row."""
    data = memoryview(rows.values)
    bounds = rows.bounds.tolist()
    return pa.array(
        [xxhash.xxh3_128_digest(data[start:stop]) for start, stop in pairwise(bounds)],
        pa.binary(),
    )


def _sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a sliding-window view that reads the 8 bytes at each offset of ``data`` as a uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=1)


def word_spans(
    texts: Ragged, separators: bytes = WHITESPACE
) -> tuple[Ragged, np.ndarray]:
    """Return the start offsets of each text's words, and their sizes in bytes."""
    is_word_byte = ~is_byte_in(texts.values, separators)
    continues_word = np.zeros(len(is_word_byte) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[texts.bounds] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    last_idx = np.flatnonzero(is_word_byte & ~continues_word[1:])
    return Ragged(starts, np.searchsorted(starts, texts.bounds)), last_idx - starts + 1


def span_prefixes(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Pack up to eight leading bytes of each span of ``data`` into a uint64."""
    return _sliding_uint64_view(data)[starts] & _LOW_BYTE_MASKS.take(sizes, mode="clip")


def span_hashes(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of all the bytes in each span of ``data``."""
    hashes = (
        mix64(span_prefixes(data, starts, sizes))
        + sizes.view(np.uint64) * _HASH_MULTIPLIER
    )
    long_spans = np.flatnonzero(sizes > 8)
    tail_blocks = ranges(
        np.ones(len(long_spans), np.int64), (sizes[long_spans] - 1) >> 3
    )
    span_idx = np.repeat(long_spans, tail_blocks.sizes)
    block_offsets = tail_blocks.values * 8
    tail_hashes = mix64(
        span_prefixes(
            data, starts[span_idx] + block_offsets, sizes[span_idx] - block_offsets
        )
    )
    hashes[long_spans] += np.add.reduceat(
        mix64(tail_hashes + block_offsets.view(np.uint64)), tail_blocks.bounds[:-1]
    )
    return hashes


def ngram_hashes(word_hashes: Ragged, n: int) -> Ragged:
    """Hash the word n-grams of each row. A non-empty row shorter than ``n`` counts as a single n-gram."""
    counts = np.maximum(word_hashes.sizes - n + 1, word_hashes.sizes > 0)
    # Zero-pad between rows so that a short row's n-gram doesn't extend into the next row.
    padded = np.insert(word_hashes.values, np.repeat(word_hashes.bounds[1:], n - 1), 0)
    hashes = padded[: max(len(padded) - n + 1, 0)].copy()
    for offset in range(1, n):
        hashes *= _HASH_MULTIPLIER
        hashes += padded[offset : offset + len(hashes)]
    indices = ranges(word_hashes.bounds[:-1] + np.arange(len(counts)) * (n - 1), counts)
    return Ragged(mix64(hashes[indices.values]), indices.bounds)


def sort_within_rows(rows: Ragged) -> tuple[Ragged, np.ndarray]:
    """Return each row sorted in ascending order, and a mask of values that duplicate the previous one in the row."""
    values = rows.values.copy()
    for start, stop in pairwise(rows.bounds.tolist()):
        values[start:stop].sort()
    is_duplicate = np.zeros(len(values) + 1, bool)
    is_duplicate[1:-1] = values[1:] == values[:-1]
    is_duplicate[rows.bounds] = False
    return Ragged(values, rows.bounds), is_duplicate[:-1]


def deduplicate_within_rows(rows: Ragged) -> Ragged:
    """Return the distinct values of each row, in ascending order."""
    sorted_rows, is_duplicate = sort_within_rows(rows)
    return sorted_rows.where(~is_duplicate)
