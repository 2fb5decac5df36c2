"""Shingle sets and their parity sketches.

Each shingle flips the bit indexed by its hash. Shingles shared by two sets cancel out, so the Hamming
distance between their sketches is at most the size of their symmetric difference, however the bits are folded.
"""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcensus.llm.kernels import words
from shelfcensus.llm.kernels.words import Ragged

# The low bits of a block's key hold its size band.
BAND_MASK = 63


def build_shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return each text's sorted, distinct hashes of ``width``-word shingles, after ASCII lowercasing."""
    data = words.to_utf8_bytes(pc.ascii_lower(texts))
    starts, sizes = words.word_spans(data)
    hashes = Ragged(words.span_hashes(data.values, starts.values, sizes), starts.bounds)
    return words.deduplicate_within_rows(words.ngram_hashes(hashes, width))


class SizeBands:
    """Set-size bands, with each band's upper bound in ``tops`` and its number of sketch blocks in ``blocks``.

    Two similar sets are matched in the smaller set's band. If they differ in d shingles, at most d blocks differ,
    so at least 1 + ``spare`` of each set's d + 1 + ``spare`` densest blocks are identical. Each set can therefore
    drop its ``spare`` most frequent blocks and is still guaranteed to share a key with the other.
    """

    def __init__(self, threshold: Fraction) -> None:
        self.threshold = threshold
        upper_bounds = [1]
        while upper_bounds[-1] < 2**31:
            upper_bounds.append(
                math.ceil(upper_bounds[-1] * max(Fraction(3, 2), 1 / threshold))
            )
        self.tops = np.array(upper_bounds)
        self.spare = 1 + self.max_difference(self.tops) // 4
        self.blocks = (self.max_difference(self.tops) + 1 + self.spare) * 5 // 4

    def max_difference(self, sizes: np.ndarray) -> np.ndarray:
        """Return the largest symmetric difference that meets the similarity threshold for each set size."""
        return (
            sizes
            * (self.threshold.denominator - self.threshold.numerator)
            // self.threshold.numerator
        )

    def block_keys(self, sets: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and keys for each set's densest blocks, in every band where it could have a match.

        The sketch is left unfolded, with one bit per hash, so that blocks never match by chance. A block is
        identified by its index in the sketch and the XOR of the positions of its set bits.
        """
        non_empty_rows = np.flatnonzero(sets.sizes)
        sizes = sets.sizes[non_empty_rows]
        min_band = np.searchsorted(
            self.tops,
            -(-sizes * self.threshold.numerator // self.threshold.denominator),
        )
        candidate_bands = words.ranges(
            min_band, np.searchsorted(self.tops, sizes) - min_band + 1
        )
        band = candidate_bands.values
        row = non_empty_rows[candidate_bands.owners]

        bits = sets.take(row)
        block_ids = words.ranges(np.zeros_like(band), self.blocks[band])
        local_block = (bits.values >> 32) * np.repeat(
            block_ids.sizes.astype(np.uint64), bits.sizes
        ) >> 32
        global_block = np.repeat(block_ids.bounds[:-1], bits.sizes) + local_block.view(
            np.int64
        )
        weights = np.bincount(global_block, minlength=len(block_ids.values))
        prefix_xor = np.bitwise_xor.accumulate(np.insert(bits.values, 0, 0))[
            words.sizes_to_offsets(weights)
        ]

        ranked_blocks = np.sort(
            block_ids.owners << 40
            | (255 - np.minimum(weights, 255)) << 32
            | np.arange(len(weights))
        )
        num_keys = (
            self.max_difference(np.minimum(bits.sizes, self.tops[band]))
            + 1
            + self.spare[band]
        )
        selected = (
            words.gather(ranked_blocks, block_ids.bounds[:-1], num_keys).values
            & 0xFFFFFFFF
        )
        keys = words.mix64(
            prefix_xor[selected]
            ^ prefix_xor[selected + 1]
            ^ words.mix64(block_ids.values[selected].view(np.uint64))
        )
        return np.repeat(row, num_keys), keys.view(np.int64) & ~BAND_MASK | np.repeat(
            band, num_keys
        )


def build_folded_sketches(sets: Ragged) -> np.ndarray:
    """Return each set's sketch as a row of uint64 values, folded to about four bits per shingle."""
    num_columns = len(sets.values) // (16 * len(sets.sizes)) + 1
    sketches = np.zeros(len(sets.sizes) * num_columns, np.uint64)
    column = ((sets.values >> 6) % num_columns).view(np.int64)
    np.bitwise_xor.at(
        sketches, sets.owners * num_columns + column, np.uint64(1) << (sets.values & 63)
    )
    return sketches.reshape(-1, num_columns)


def find_similar_pairs(
    sets: Ragged, sides: np.ndarray, threshold: Fraction, spanning: bool
) -> np.ndarray:
    """Find pairs of sets on different ``sides`` whose Jaccard similarity is at least ``threshold``.

    Returns rows of (set index, other set index, intersection size, union size). Candidates are prefiltered by
    sketch distance. With ``spanning``, sets already in the same connected component are skipped too, so
    a cluster of near-duplicates costs one comparison per set.
    """
    sketches = build_folded_sketches(sets)
    sizes = sets.sizes
    numerator = threshold.numerator
    denominator = threshold.denominator
    component = np.arange(len(sizes))
    edges = []
    for current in range(1, len(sizes)):
        candidates = np.flatnonzero(sides[:current] != sides[current])
        distance = np.bitwise_count(sketches[candidates] ^ sketches[current]).sum(
            axis=1, dtype=np.int64
        )
        is_close = distance * (denominator + numerator) <= (
            sizes[candidates] + sizes[current]
        ) * (denominator - numerator)
        candidates = candidates[is_close][np.argsort(distance[is_close])]
        while len(candidates):
            candidate = candidates[0]
            candidates = candidates[1:]
            left = sets.row(current)
            right = sets.row(candidate)
            intersection_size = np.count_nonzero(
                right.take(right.searchsorted(left), mode="clip") == left
            )
            union_size = len(left) + len(right) - intersection_size
            if intersection_size * denominator >= union_size * numerator:
                edges.append((current, candidate, intersection_size, union_size))
                if spanning:
                    component[component == component[candidate]] = current
                    candidates = candidates[component[candidates] != current]
    return np.array(edges, np.int64).reshape(-1, 4)
