"""Suffix array construction by induced sorting (SA-IS) and the permuted LCP array, for a single shard."""

import numpy as np

from cohortloom.llm.arrays import (
    run_offsets,
    run_start_mask,
    sliding_uint64,
    concat_ranges,
)

_EMPTY = -1
# With fewer filled slots ahead than this threshold, the scan uses a scalar loop, which is cheaper than NumPy calls.
_FEWEST_AT_ONCE, _SINGLE_STEPS = 24, 96


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the suffix start positions of a string of small non-negative integers, in lexicographic order."""
    if len(symbols) < 2:
        return np.arange(len(symbols))
    is_s_type = _classify_suffixes(symbols)
    lms_starts = np.flatnonzero(is_s_type[1:] > is_s_type[:-1]) + 1
    if len(lms_starts) > 1:
        ranks = _rank_lms_substrings(
            symbols, lms_starts, _induced_sort(symbols, is_s_type, lms_starts)
        )
        lms_starts = lms_starts[
            suffix_array(ranks) if ranks.max() + 1 < len(ranks) else np.argsort(ranks)
        ]
    return _induced_sort(symbols, is_s_type, lms_starts)


def permuted_lcp(text: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix and its sorted predecessor, in text order.

    If both suffixes are preceded by the same byte, the LCP is one less than at the previous position. Only the
    remaining positions need a byte comparison.
    """
    size, positions = len(text), np.arange(len(text))
    previous = np.full(size, size)
    previous[suffixes[1:]] = suffixes[:-1]
    is_reducible = np.zeros(size, bool)
    is_reducible[1:] = (previous[1:] == previous[:-1] + 1) & (
        text[:-1] == text[previous[1:] - 1]
    )
    match_ends = np.zeros(size, np.int64)
    words = sliding_uint64(text)
    start = np.flatnonzero(~is_reducible)
    left, right = start, previous[start]
    while len(start):
        diff = words[left] ^ words[right]
        n_matched = np.minimum(
            np.bitwise_count(~diff & (diff - np.uint64(1))) >> 3,
            size - np.maximum(left, right),
        )
        match_ends[start] = left + n_matched
        active = np.flatnonzero(n_matched == 8)
        start = start[active]
        left = left[active] + 8
        right = right[active] + 8
    return np.maximum.accumulate(match_ends) - positions


def _classify_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes, which are smaller than the next suffix. The empty suffix sorts first."""
    run_starts = np.flatnonzero(run_start_mask(symbols))
    run_symbols = symbols[run_starts]
    return np.repeat(
        np.append(run_symbols[:-1] < run_symbols[1:], False),
        np.diff(run_starts, append=len(symbols)),
    )


def _rank_lms_substrings(
    symbols: np.ndarray, lms_starts: np.ndarray, induced_order: np.ndarray
) -> np.ndarray:
    """Rank the substrings between consecutive leftmost S-type (LMS) positions, given an order that sorts them."""
    lms_index = np.full(len(symbols), _EMPTY, np.int32)
    lms_index[lms_starts] = np.arange(len(lms_starts))
    order = lms_index[induced_order]
    order = order[order != _EMPTY].astype(np.int64)
    # The last substring reaches the end of the string and is always unique, so give it a sentinel length.
    starts = lms_starts[order]
    lengths = np.append(np.diff(lms_starts) + 1, 0)[order]
    is_new = run_start_mask(lengths)
    ties = np.flatnonzero(~is_new)
    counts = lengths[ties]
    positions = concat_ranges(starts[ties], counts)
    is_mismatch = (
        symbols[positions]
        != symbols[positions + np.repeat(starts[ties - 1] - starts[ties], counts)]
    )
    is_new[
        ties[
            np.searchsorted(run_offsets(counts), np.flatnonzero(is_mismatch), "right")
            - 1
        ]
    ] = True
    ranks = np.empty(len(lms_starts), np.min_scalar_type(np.count_nonzero(is_new)))
    ranks[order] = np.cumsum(is_new) - 1
    return ranks


def _induced_sort(
    symbols: np.ndarray, is_s_type: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Place the seeds at their bucket tails, then induce the L-type suffixes followed by the S-type suffixes.

    The second pass runs right to left, so it reuses the same scan on the reversed array.
    """
    bounds = run_offsets(np.bincount(symbols))
    heads = bounds[:-1]
    tails = len(symbols) - bounds[1:]
    slots = np.zeros(len(symbols), np.int64)
    _append_to_buckets(slots[::-1], tails.copy(), symbols, seeds[::-1])
    _scan(slots, heads, symbols, ~is_s_type)
    _scan(slots[::-1], tails, symbols, is_s_type)
    return slots


def _append_to_buckets(
    slots: np.ndarray, next_free: np.ndarray, symbols: np.ndarray, suffixes: np.ndarray
) -> None:
    """Append each suffix, in order, to the bucket for its first symbol and advance ``next_free``."""
    buckets = symbols[suffixes]
    order = buckets.argsort(kind="stable")
    buckets = buckets[order].astype(np.int64)
    indices = np.arange(len(order))
    positions = (
        next_free[buckets]
        + indices
        - np.maximum.accumulate(indices * run_start_mask(buckets))
    )
    slots[positions] = suffixes[order]
    next_free[buckets] = positions + 1


def _scan(
    slots: np.ndarray,
    heads: np.ndarray,
    symbols: np.ndarray,
    is_target_type: np.ndarray,
) -> None:
    """Scan the slots once, appending each suffix's predecessor in the text to its bucket if it has the target type.

    New entries are only written to empty slots, so everything up to the next empty slot can be processed as a batch.
    """
    slots[
        concat_ranges(heads, np.bincount(symbols[is_target_type], minlength=len(heads)))
    ] = _EMPTY
    induces = np.append(False, is_target_type[:-1])
    next_free = heads.copy()
    if is_target_type[-1]:
        # The empty suffix has no slot, but it sorts first and induces the last suffix.
        _append_to_buckets(slots, next_free, symbols, np.array([len(symbols) - 1]))
    slots_view, next_free_view, symbols_view, induces_view = map(
        memoryview, (slots, next_free, symbols, induces)
    )
    position, look_ahead = 0, _SINGLE_STEPS
    while position < len(slots):
        window = slots[position : position + look_ahead]
        min_index = int(window.argmin())
        batch = window[:min_index] if window[min_index] == _EMPTY else window
        if len(batch) >= _FEWEST_AT_ONCE:
            _append_to_buckets(
                slots, next_free, symbols, batch.compress(induces[batch]) - 1
            )
            position += len(batch)
        else:
            for suffix in slots_view[position : position + _SINGLE_STEPS]:
                if induces_view[suffix]:
                    bucket = symbols_view[suffix - 1]
                    slots_view[next_free_view[bucket]] = suffix - 1
                    next_free_view[bucket] += 1
            position += _SINGLE_STEPS
        look_ahead = 4 * len(batch) + 1024
