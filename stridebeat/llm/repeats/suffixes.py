"""Build suffix arrays and longest-previous-factor arrays (Crochemore and Ilie, 2008)."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view


def sort_suffixes(
    data: bytes, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix and LCP arrays for the suffixes at `starts`, comparing `depth` bytes.

    The suffix array holds indices into `starts`. `lcp[n]` is the length of the longest common
    prefix of the suffixes at ranks `n - 1` and `n`.
    """
    prefixes = sliding_window_view(np.frombuffer(data, np.uint8), depth)[starts]
    suffix_array = np.argsort(prefixes.view(f"S{depth}").ravel())
    prefixes = prefixes[suffix_array]
    mismatches = np.ones((len(starts), depth + 1), bool)
    np.not_equal(prefixes[1:], prefixes[:-1], out=mismatches[1:, :depth])
    return suffix_array, mismatches.argmax(axis=1)


def longest_previous_factors(
    suffix_array: np.ndarray, lcp: np.ndarray, min_length: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length and source position of the longest earlier match at each position.

    The source is the nearest smaller position on either side in suffix order. Matches shorter
    than `min_length` are reported with length 0 and position -1.
    """
    lengths = np.zeros(len(lcp), np.int64)
    sources = np.full(len(lcp), -1)
    reversed_arrays = suffix_array[::-1], np.roll(lcp[::-1], 1)
    for positions, prefix_lengths in ((suffix_array, lcp), reversed_arrays):
        length, source = _find_previous_smaller(positions, prefix_lengths, min_length)
        is_longer = (length >= min_length) & (length > lengths[positions])
        lengths[positions[is_longer]], sources[positions[is_longer]] = (
            length[is_longer],
            source[is_longer],
        )
    return lengths, sources


def _find_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the LCP length and position of the previous smaller value at each rank.

    Uses vectorised pointer jumping. A rank stops once its LCP length drops below `min_length`.
    """
    pointers = np.arange(len(lcp)) - 1
    lengths = lcp.copy()
    active_ranks = np.flatnonzero(lengths >= min_length)
    while len(active_ranks):
        active_ranks = active_ranks[
            positions[pointers[active_ranks]] > positions[active_ranks]
        ]
        skipped_ranks = pointers[active_ranks]
        lengths[active_ranks] = np.minimum(
            lengths[active_ranks], lengths[skipped_ranks]
        )
        pointers[active_ranks] = pointers[skipped_ranks]
        active_ranks = active_ranks[lengths[active_ranks] >= min_length]
    return lengths, positions[pointers]
