"""Re-Pair compression (Larsson and Moffat, 2000): encode ids as a shorter sequence plus pair-replacement rules."""

from typing import NamedTuple

import numpy as np

from shelfcensus.llm.kernels.words import sizes_to_offsets

# A rule takes three integers to store, so it only saves space with four or more uses.
MIN_RULE_USES = 4
# Compression stops after the first pass that shortens the sequence by less than this fraction.
MIN_GAIN = 0.01

_MAX_SLOT_BITS = 20


class Grammar(NamedTuple):
    """A compressed sequence and the rules needed to decode it.

    Terminal symbol ``s`` maps to the id ``alphabet[s]``, and symbol ``len(alphabet) + r`` refers to rule ``r``.
    Rule ``r`` expands to the symbols ``left[r]`` and ``right[r]``, and to ``lengths[r]`` ids when fully expanded.
    """

    alphabet: np.ndarray
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray


def _count_pairs(
    sequence: np.ndarray, positions: np.ndarray, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash slot of the pair at each position, and the number of those pairs in the same slot."""
    bits = min(len(positions).bit_length() + 1, _MAX_SLOT_BITS)
    factors = np.random.default_rng(seed).integers(2**32, size=2, dtype=np.uint32) | 1
    slots = (
        (
            sequence.take(positions) * factors[0]
            + sequence[1:].take(positions) * factors[1]
        )
        >> 32 - bits
    ).astype(np.intp)
    counts = np.zeros(2**bits, np.uint32)
    np.add.at(counts, slots, np.uint32(1))
    return slots, counts.take(slots)


def _select_non_overlapping_pairs(
    positions: np.ndarray, slots: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return the indices of frequent pairs that occur more often than both overlapping neighbours.

    Ties are broken by slot, which is the same in every copy of a passage. In a run of one symbol, alternate
    pairs are selected.
    """
    rank = np.minimum(counts, 2**24 - 1) << 8 | (
        slots.astype(np.uint8) << 1 | positions.astype(np.uint8) & 1
    )
    is_disjoint = np.diff(positions) > 1
    is_selected = counts >= MIN_RULE_USES
    is_selected[1:] &= is_disjoint | (rank[1:] > rank[:-1])
    is_selected[:-1] &= is_disjoint | (rank[:-1] > rank[1:])
    return np.flatnonzero(is_selected)


def _create_rules(
    sequence: np.ndarray, positions: np.ndarray, slots: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the pairs that become rules, the positions to replace, and the rule index for each position.

    A slot's rule applies to exactly one distinct pair; colliding pairs are deferred to a later pass.
    """
    pairs = sequence.take(positions).astype(np.uint64) << 32 | sequence[1:].take(
        positions
    )
    slot_owners = np.empty(2**_MAX_SLOT_BITS, np.int32)
    slot_owners[slots] = np.arange(len(positions), dtype=np.int32)
    owner_idx = slot_owners.take(slots).astype(np.intp)
    matches_owner = pairs.take(owner_idx) == pairs
    has_rule = np.bincount(owner_idx, matches_owner, len(positions)) >= MIN_RULE_USES
    selected = np.flatnonzero(matches_owner & has_rule.take(owner_idx))
    return (
        pairs[has_rule],
        positions.take(selected),
        np.cumsum(has_rule).take(owner_idx.take(selected)) - 1,
    )


def compress(ids: np.ndarray) -> Grammar:
    """Compress ``ids`` by repeatedly replacing frequent pairs with new symbols.

    Each pass replaces every pair that is more frequent than its neighbours, batching thousands of individual
    replacements. A rare pair stays rare however its symbols are merged, so it is not counted again.
    """
    is_present = np.bincount(ids) > 0
    alphabet = np.flatnonzero(is_present)
    sequence = (np.cumsum(is_present) - 1).astype(np.uint32).take(ids)
    rules = np.empty(0, np.uint64)
    lengths = np.ones(len(alphabet), np.int64)
    is_frequent = np.arange(len(ids)) < len(ids) - 1
    while len(candidates := np.flatnonzero(is_frequent)):
        slots, counts = _count_pairs(sequence, candidates, seed=len(lengths))
        is_frequent[candidates] = counts >= MIN_RULE_USES
        selected = _select_non_overlapping_pairs(candidates, slots, counts)
        pairs, positions, rule_idx = _create_rules(
            sequence, candidates.take(selected), slots.take(selected)
        )
        sequence[positions + 1] = len(lengths) + rule_idx
        keep_mask = np.ones(len(sequence), bool)
        keep_mask[positions] = False
        remaining = np.flatnonzero(keep_mask)
        sequence = sequence.take(remaining)
        is_frequent = is_frequent.take(remaining)
        rules = np.append(rules, pairs)
        lengths = np.append(lengths, lengths[pairs >> 32] + lengths[pairs & 0xFFFFFFFF])
        if len(positions) < MIN_GAIN * len(sequence):
            break
    return Grammar(
        alphabet, rules >> 32, rules & 0xFFFFFFFF, lengths[len(alphabet) :], sequence
    )


class GrammarDecoder:
    """Random-access decoder that expands only the rules overlapping the requested range."""

    def __init__(self, grammar: Grammar) -> None:
        self._alphabet = grammar.alphabet
        self._sequence = grammar.sequence
        padding = np.ones(len(grammar.alphabet), np.int64)
        self._left, self._right, self._lengths = (
            np.append(padding, field.astype(np.int64)) for field in grammar[1:4]
        )
        self._offsets = sizes_to_offsets(self._lengths.take(grammar.sequence))

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Decode the ids in ``[start, stop)``. Both positions must be within the uncompressed sequence."""
        decoded = np.empty(stop - start, "<u4")
        first = np.searchsorted(self._offsets, start, "right") - 1
        end = np.searchsorted(self._offsets, stop)
        symbols = self._sequence[first:end].astype(np.int64)
        positions = self._offsets[first:end] - start
        is_full_range = len(decoded) == self._offsets[-1]
        while len(symbols):
            if not is_full_range:
                in_range = (positions < len(decoded)) & (
                    positions + self._lengths[symbols] > 0
                )
                symbols = symbols[in_range]
                positions = positions[in_range]
            is_rule = symbols >= len(self._alphabet)
            terminals = np.flatnonzero(~is_rule)
            nonterminals = np.flatnonzero(is_rule)
            decoded[positions[terminals]] = self._alphabet[symbols[terminals]]
            symbols = symbols[nonterminals]
            positions = positions[nonterminals]
            left = self._left[symbols]
            symbols = np.append(left, self._right[symbols])
            positions = np.append(positions, positions + self._lengths[left])
        return decoded
