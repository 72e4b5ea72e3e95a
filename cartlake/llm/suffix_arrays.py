"""Suffix array construction by induced sorting (SA-IS) and the permuted LCP array for a single shard.

A suffix is *S-type* (smaller) if it sorts before the next suffix, and *L-type* (larger) otherwise. An S-type suffix
preceded by an L-type suffix is *leftmost S-type* (LMS). Once the LMS suffixes are sorted, two scans induce the order
of all others (Nong, Zhang and Chan, 2009). At most half of all suffixes are LMS, and they are sorted recursively.
"""

from __future__ import annotations

import numpy as np

from cartlake.llm.arrays import lengths_to_offsets, concat_ranges

# Average bucket size at which a vectorized per-bucket scan becomes faster than a per-suffix scan.
_WIDE_BUCKET = 256


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return suffix start positions in sorted order. `text` must be positive integers followed by a zero sentinel."""
    if len(text) == 1:
        return np.zeros(1, np.int32)
    is_s_type = _classify_suffixes(text)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)
    borders = lengths_to_offsets(np.bincount(text))

    initial_order = _induced_sort(
        text, is_s_type, borders, lms_positions[np.argsort(text[lms_positions])]
    )
    lms_order = (np.cumsum(is_lms, dtype=np.int32) - 1)[
        initial_order[is_lms[initial_order]]
    ]
    reduced_text = _name_lms_substrings(text, lms_positions, lms_order)
    if reduced_text.max() + 1 < len(reduced_text):
        lms_order = build_suffix_array(reduced_text)
    return _induced_sort(text, is_s_type, borders, lms_positions[lms_order])


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes. The symbol after a run of equal symbols determines the run's type."""
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    return np.append(
        np.repeat(text[run_ends] < text[run_ends + 1], np.diff(run_ends, prepend=-1)),
        True,
    )


def _name_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, lms_order: np.ndarray
) -> np.ndarray:
    """Build the reduced text by ranking each LMS substring (from one LMS position to the next, inclusive)."""
    starts = lms_positions[lms_order]
    lengths = (np.diff(lms_positions, append=lms_positions[-1]) + 1)[lms_order]
    differs_from_prev = np.append(False, lengths[1:] != lengths[:-1])
    candidates = np.flatnonzero(~differs_from_prev)[1:]
    if len(candidates):
        sizes = lengths[candidates]
        positions = concat_ranges(starts[candidates], sizes)
        mismatches = (
            text[positions]
            != text[
                positions
                + np.repeat(starts[candidates - 1] - starts[candidates], sizes)
            ]
        )
        differs_from_prev[np.repeat(candidates, sizes)[mismatches]] = True
    ranks = np.empty(len(lms_positions), np.int32)
    ranks[lms_order] = np.cumsum(differs_from_prev)
    return ranks


def _induced_sort(
    text: np.ndarray, is_s_type: np.ndarray, borders: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Place the LMS seeds at their bucket tails, then induce L-type suffixes forward and S-type suffixes backward.

    Empty slots hold 0, which is safe because the suffix at position 0 has no predecessor.
    """
    order = np.zeros(len(text), np.int32)
    symbols = text[seeds]
    cumulative_seed_counts = np.cumsum(np.bincount(symbols, minlength=len(borders) - 1))
    order[(borders[1:] - cumulative_seed_counts)[symbols] + np.arange(len(seeds))] = (
        seeds
    )
    # For each position, the bucket of the preceding suffix if it is L-type (respectively S-type), otherwise 0.
    prev_l_buckets = np.roll(text * ~is_s_type, 1)
    prev_s_buckets = np.roll(text * is_s_type, 1)
    scan = _scan_buckets if len(text) >= _WIDE_BUCKET * len(borders) else _scan_suffixes
    return scan(order, borders, prev_l_buckets, prev_s_buckets)


def _scan_suffixes(
    order: np.ndarray, borders: np.ndarray, larger: np.ndarray, smaller: np.ndarray
) -> np.ndarray:
    slots = memoryview(order)
    heads = memoryview(borders[:-1].copy())
    tails = memoryview(borders[1:] - 1)
    scans = (slots, memoryview(larger), heads, 1), (
        slots[::-1],
        memoryview(smaller),
        tails,
        -1,
    )
    for positions, prev_buckets, next_free, step in scans:
        for position in positions:
            if symbol := prev_buckets[position]:
                slot = next_free[symbol]
                slots[slot] = position - 1
                next_free[symbol] = slot + step
    return order


def _scan_buckets(
    order: np.ndarray, borders: np.ndarray, larger: np.ndarray, smaller: np.ndarray
) -> np.ndarray:
    """Like `_scan_suffixes`, but vectorized per bucket. Suffixes induced into the current bucket form a new batch."""
    nonempty_buckets = np.flatnonzero(np.diff(borders)).tolist()
    offsets_from_end = len(order) - borders
    scans = (
        (order, larger, borders[:-1], borders[1:], nonempty_buckets),
        (
            order[::-1],
            smaller,
            offsets_from_end[1:],
            offsets_from_end[:-1],
            nonempty_buckets[::-1],
        ),
    )
    for slots, prev_buckets, starts, ends, buckets in scans:
        next_free = starts.copy()
        for bucket in buckets:
            cursor = starts[bucket]
            while cursor < ends[bucket]:
                batch_end = (
                    next_free[bucket] if next_free[bucket] > cursor else ends[bucket]
                )
                batch, cursor = slots[cursor:batch_end], batch_end
                symbols = prev_buckets[batch]
                counts = np.bincount(symbols, minlength=len(next_free))
                induced = batch[np.argsort(symbols, kind="stable")[counts[0] :]] - 1
                slots[concat_ranges(next_free[1:], counts[1:])] = induced
                next_free[1:] += counts[1:]
    return order


def compute_permuted_lcp(text: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return, for each byte position, the length of its suffix's common prefix with the previous suffix in `order`.

    If the same byte precedes both suffixes, the value is the previous position's minus one. Only the remaining
    (irreducible) positions are compared, eight bytes at a time (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    byte_windows = np.ndarray(len(text), "<u8", padded, strides=(1,)).copy()
    preceding_bytes = text[order - 1]
    irreducible = np.flatnonzero(preceding_bytes[1:] != preceding_bytes[:-1])
    starts = positions = order[irreducible + 1].astype(np.intp)
    prev_positions = order[irreducible].astype(np.intp)
    match_ends = np.arange(len(text))
    while len(starts):
        diff_bits = byte_windows[positions] ^ byte_windows[prev_positions]
        trailing_zeros = np.bitwise_count(~diff_bits & (diff_bits - 1))
        match_ends[starts] = positions + (trailing_zeros >> 3)
        matching = np.flatnonzero(diff_bits == 0)
        starts = starts[matching]
        positions = positions[matching] + 8
        prev_positions = prev_positions[matching] + 8
    return np.maximum.accumulate(match_ends) - np.arange(len(text))
