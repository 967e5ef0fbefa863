"""Suffix array construction by induced sorting (SA-IS) and permuted LCP arrays, for one shard in one task.

Based on Nong, Zhang and Chan, "Two efficient algorithms for linear time suffix array construction" (2011), and
Kärkkäinen, Manzini and Puglisi, "Permuted longest-common-prefix array" (2009). A *text* here is a
signed integer array of non-negative values, terminated by a unique zero sentinel.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_LOOKAHEAD_BITS = 12
_LOOKAHEAD = 1 << _LOOKAHEAD_BITS
_COMPARISON_BATCH_SIZE = 1 << 22


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of the text's suffixes in lexicographic order."""
    if len(text) == 1:
        return np.zeros(1, np.int32)
    is_s_type = _classify_suffixes(text)
    lms_positions = np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1

    # Inducing from LMS (leftmost S-type) suffixes sorted only by their first symbol sorts them by LMS substring.
    by_symbol = (
        np.sort(text.take(lms_positions).astype(np.int64) << 32 | lms_positions)
        & 0xFFFFFFFF
    )
    _, suffix_array = _induce_l_and_s_suffixes(text, is_s_type, by_symbol)
    lms_indices = np.full(len(text), -1, np.int32)
    lms_indices[lms_positions] = np.arange(len(lms_positions))
    lms_indices = lms_indices.take(suffix_array)
    by_substring = lms_indices.compress(lms_indices >= 0)
    ranks = _rank_lms_substrings(text, lms_positions, by_substring)
    by_suffix = (
        by_substring if ranks.max() + 1 == len(ranks) else build_suffix_array(ranks)
    )
    l_suffixes, s_suffixes = _induce_l_and_s_suffixes(
        text, is_s_type, lms_positions.take(by_suffix)
    )
    suffix_array, _ = _init_buckets(text, ~is_s_type, s_suffixes)
    suffix_array[np.flatnonzero(suffix_array < 0)] = l_suffixes
    return suffix_array


def compute_permuted_lcp(
    text: np.ndarray, suffix_array: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each position's predecessor in ``suffix_array`` and the length of their longest common prefix."""
    predecessors = np.empty_like(suffix_array)
    predecessors[suffix_array] = np.roll(suffix_array, 1)
    # If both suffixes are preceded by the same symbol, their match ends where the previous position's does.
    pending = np.flatnonzero(np.roll(text, 1) != text[predecessors - 1])
    match_ends = np.r_[np.zeros(len(text) - 1, np.int64), len(text) - 1]
    padded = np.r_[text, np.zeros_like(text)]
    offset = 0
    while len(pending):
        width = min(
            max(_COMPARISON_BATCH_SIZE // len(pending), 1), max(offset, 8), len(text)
        )
        windows = sliding_window_view(padded, width)
        mismatches = (
            windows[pending + offset] != windows[predecessors[pending] + offset]
        )
        first_mismatch = mismatches.argmax(axis=1)
        match_ends[pending] = pending + offset + first_mismatch
        pending = pending[(first_mismatch == 0) & ~mismatches[:, 0]]
        offset = offset + width
    return predecessors, np.maximum.accumulate(match_ends) - np.arange(len(text))


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes, which are smaller than the next suffix. The last suffix is S-type."""
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    return np.r_[
        np.repeat(text[run_ends] < text[run_ends + 1], np.diff(run_ends, prepend=-1)),
        True,
    ]


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, sorted_indices: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each LMS substring, which runs from one LMS position to the next."""
    starts = lms_positions[sorted_indices]
    lengths = np.diff(lms_positions, append=lms_positions[-1])[sorted_indices]
    is_duplicate = lengths[1:] == lengths[:-1]
    offset = 0
    pending = np.flatnonzero(is_duplicate)
    while len(pending):
        matches = text[offset:].take(starts.take(pending)) == text[offset:].take(
            starts[1:].take(pending)
        )
        is_duplicate[pending] = matches
        pending = pending.compress(matches & (lengths.take(pending) > offset))
        offset = offset + 1
    ranks = np.empty(len(lms_positions), np.int32)
    ranks[sorted_indices] = np.r_[0, np.cumsum(~is_duplicate)]
    return ranks


def _induce_l_and_s_suffixes(
    text: np.ndarray, is_s_type: np.ndarray, seeds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Induce the sorted L-type suffixes from the LMS ``seeds``, then the sorted S-type suffixes from those."""
    l_ascending = _induced_sort(text, ~is_s_type, seeds)
    s_descending = _induced_sort(
        text.max() - text,
        np.r_[is_s_type[:-1], False],
        l_ascending.compress(is_s_type.take(l_ascending - 1))[::-1],
    )
    return l_ascending, np.r_[np.int32(len(text) - 1), s_descending[::-1]]


def _init_buckets(
    symbols: np.ndarray, target_mask: np.ndarray, seeds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the slots and bucket offsets. Each symbol's bucket holds -1 per target suffix, then its seeds."""
    alphabet_size = int(symbols.max()) + 1
    seed_symbols = symbols.take(seeds).astype(np.intp)
    target_counts = np.bincount(symbols.compress(target_mask), minlength=alphabet_size)
    sizes = target_counts + np.bincount(seed_symbols, minlength=alphabet_size)
    slots = np.full(sizes.sum(), -1, np.int32)
    slots[np.cumsum(target_counts).take(seed_symbols) + np.arange(len(seeds))] = seeds
    return slots, np.cumsum(sizes) - sizes


def _induced_sort(
    symbols: np.ndarray, target_mask: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Sort the target suffixes in one scan, in which each suffix inserts the preceding one into its bucket.

    The scan processes all slots up to the next empty one as a batch, so that numpy can vectorize it.
    """
    slots, heads = _init_buckets(symbols, target_mask, seeds)
    preceding_buckets = np.roll((symbols + 1) * target_mask - 1, 1)
    indices, cursor = np.arange(_LOOKAHEAD), 0
    while cursor < len(slots):
        batch = slots[cursor : cursor + _LOOKAHEAD]
        if batch[first_empty := batch.argmin()] < 0:
            batch = batch[:first_empty]
        cursor += len(batch)
        buckets = preceding_buckets.take(batch)
        (inducing_indices,) = (buckets >= 0).nonzero()
        # Pack the batch index into the low bits to keep the sort stable within each bucket.
        sort_keys = (
            buckets.take(inducing_indices).astype(np.intp) << _LOOKAHEAD_BITS
            | inducing_indices
        )
        sort_keys.sort()
        buckets = sort_keys >> _LOOKAHEAD_BITS
        offsets = indices[: len(sort_keys)]
        # A bucket's new suffixes end before the next bucket's head, so the running maximum restarts at each bucket.
        destinations = np.maximum.accumulate(heads.take(buckets) - offsets) + offsets
        slots[destinations] = batch.take(sort_keys & _LOOKAHEAD - 1) - 1
        np.add.at(heads, buckets, 1)
    return slots.compress(target_mask.take(slots))
