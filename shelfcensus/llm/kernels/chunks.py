"""Content-defined chunking of texts, and repair of the token ids at chunk boundaries."""

from collections.abc import Callable

import numpy as np

from shelfcensus.llm.kernels import words
from shelfcensus.llm.kernels.encoder import find_word_boundaries
from shelfcensus.llm.kernels.words import Ragged

# Window size of the rolling hash. Also the minimum chunk size, except for a text's last chunk.
WINDOW_BYTES = 32

_GEAR_TABLE = words.mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the 32-bit rolling hash ``h = 2 * h + gear[byte]`` at each byte by doubling the window five times."""
    hashes = _GEAR_TABLE.take(data)
    for width in (1, 2, 4, 8, 16):
        hashes[width:] += hashes[:-width] << np.uint32(width)
    return hashes


def split_into_chunks(texts: Ragged, chunk_bytes: int) -> tuple[Ragged, np.ndarray]:
    """Return chunks averaging ``chunk_bytes`` in size, and the index of each text's first chunk.

    A boundary depends only on the bytes just before it, so a passage is split the same way wherever it appears.
    Boundaries may fall inside a word or token, but never inside a UTF-8 character.
    """
    positions = (
        np.flatnonzero(gear_hashes(texts.values[:-1]) < 2**32 // chunk_bytes) + 1
    )
    text_start = texts.bounds[np.searchsorted(texts.bounds, positions, "right") - 1]
    positions = positions[
        (positions - text_start >= WINDOW_BYTES)
        & (texts.values[positions] >> 6 != 0b10)
    ]
    chunk_bounds = np.union1d(
        positions[np.diff(positions, prepend=0) >= WINDOW_BYTES], texts.bounds
    )
    return Ragged(texts.values, chunk_bounds), np.searchsorted(
        chunk_bounds, texts.bounds
    )


def _get_boundary_windows(
    anchors: np.ndarray, boundaries: np.ndarray, text_bounds: np.ndarray, margin: int
) -> tuple[np.ndarray, ...]:
    """Return the start and stop offsets of the windows around chunk boundaries.

    Each window extends ``margin`` anchors past those adjacent to its boundary. Windows that touch or overlap
    within a text are merged.
    """
    text_idx = np.searchsorted(text_bounds, boundaries, "right")
    starts = anchors.take(
        np.searchsorted(anchors, boundaries, "left") - 1 - margin, mode="clip"
    )
    stops = anchors.take(
        np.searchsorted(anchors, boundaries, "right") + margin, mode="clip"
    )
    starts = np.maximum(starts, text_bounds[text_idx - 1])
    stops = np.minimum(stops, text_bounds[text_idx])
    is_disjoint = (starts[1:] > stops[:-1]) | (text_idx[1:] != text_idx[:-1])
    return starts[np.append(True, is_disjoint)], stops[np.append(is_disjoint, True)]


def _splice_patches(
    ids: np.ndarray, patch_starts: np.ndarray, patch_stops: np.ndarray, patches: Ragged
) -> np.ndarray:
    """Return ``ids`` with each span from ``patch_starts`` up to ``patch_stops`` replaced by its patch."""
    unchanged_starts = np.append(0, patch_stops)
    unchanged_stops = np.append(patch_starts, len(ids))
    insert_idx = np.arange(1, len(unchanged_starts))
    starts = np.insert(unchanged_starts, insert_idx, len(ids) + patches.bounds[:-1])
    sizes = np.insert(unchanged_stops - unchanged_starts, insert_idx, patches.sizes)
    return words.gather(np.concatenate([ids, patches.values]), starts, sizes).values


def repair_chunk_boundaries(
    texts: Ragged,
    chunk_bounds: np.ndarray,
    ids: np.ndarray,
    token_sizes: np.ndarray,
    encode: Callable[[Ragged], Ragged],
) -> Ragged:
    """Convert the token ``ids`` of independently encoded chunks into those of the full texts.

    A window around each chunk boundary is re-encoded. Windows start and stop at anchors: offsets where both a word
    and a token start. If the new ids begin and end with the same tokens as the old ones, they are spliced in;
    otherwise the window is doubled, up to the full text. The result is exact because a sequence is a valid BPE
    encoding whenever each adjacent token pair is one, and every pair here comes from a valid encoding.
    """
    pending_bounds = np.setdiff1d(chunk_bounds, texts.bounds)
    word_starts = find_word_boundaries(texts)
    offsets = words.sizes_to_offsets(token_sizes.take(ids))
    margin = 1
    while len(pending_bounds):
        is_token_start = np.zeros(len(texts.values) + 1, bool)
        is_token_start[offsets] = True
        starts, stops = _get_boundary_windows(
            word_starts[is_token_start[word_starts]],
            pending_bounds,
            texts.bounds,
            margin,
        )
        patches = encode(words.gather(texts.values, starts, stops - starts))
        patch_starts = np.searchsorted(offsets, starts)
        patch_stops = np.searchsorted(offsets, stops)
        is_valid = (patches.values[patches.bounds[:-1]] == ids[patch_starts]) | np.isin(
            starts, texts.bounds
        )
        is_valid &= (
            patches.values[patches.bounds[1:] - 1] == ids[patch_stops - 1]
        ) | np.isin(stops, texts.bounds)
        ids = _splice_patches(
            ids,
            patch_starts[is_valid],
            patch_stops[is_valid],
            patches.take(np.flatnonzero(is_valid)),
        )
        offsets = words.sizes_to_offsets(token_sizes.take(ids))
        pending_bounds = pending_bounds[
            ~is_valid[np.searchsorted(starts, pending_bounds, "right") - 1]
        ]
        margin *= 2
    return Ragged(ids, np.searchsorted(offsets, texts.bounds))
