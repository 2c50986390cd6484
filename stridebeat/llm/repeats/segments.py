"""Partition a text's suffixes so that those with a long common prefix share a bucket.

A *window* is the first `min_length` bytes of a suffix. Its *anchor* is its minimizer, the short
substring with the smallest hash, so identical windows have the same anchor at the same offset.
Consecutive windows usually share an anchor and are grouped into a single *segment*.
"""

from collections.abc import Iterator

import numpy as np
from xxhash import xxh3_64_intdigest

from stridebeat.llm.arrays import is_run_start

# A segment covers `n_windows` windows from byte `start`, with its anchor at `start + lead`. In
# periodic text, consecutive identical segments are run-length encoded with their count in `copies`.
SEGMENT_FIELDS = ("bucket", "start", "n_windows", "lead", "copies")

_WINDOW_BATCH_SIZE = 2**17
_GOLDEN_RATIO = 0x9E3779B1


def find_segments(text: bytes, min_length: int) -> Iterator[np.ndarray]:
    """Yield segment tables with columns `SEGMENT_FIELDS`, covering each window exactly once."""
    anchor_length = 1 << (max(1, min_length // 3).bit_length() - 1)
    for offset in range(0, len(text) - min_length + 1, _WINDOW_BATCH_SIZE):
        chunk = text[offset : offset + _WINDOW_BATCH_SIZE + min_length - 1]
        anchors = _sliding_argmin(
            _hash_windows(chunk, anchor_length), min_length - anchor_length + 1
        )
        starts = np.flatnonzero(is_run_start(anchors))
        sizes = np.diff(starts, append=len(anchors))
        anchors = anchors[starts]
        buckets = hash_ranges(chunk, anchors, anchors + anchor_length)

        is_new_run = is_run_start(buckets, sizes)
        for row in np.flatnonzero(~is_new_run).tolist():
            start, size = int(starts[row]), int(sizes[row])
            end = start + size + min_length - 1
            is_new_run[row] = chunk[start:end] != chunk[start - size : end - size]
        rows = np.flatnonzero(is_new_run)
        table = np.stack(
            [buckets, offset + starts, sizes, anchors - starts, sizes], axis=1
        )[rows]
        table[:, -1] = np.diff(rows, append=len(starts))
        yield table


def hash_ranges(
    data: bytes, starts: np.ndarray, ends: np.ndarray, seed: int = 0
) -> np.ndarray:
    """Return a signed 64-bit hash of each byte range."""
    bounds = zip(starts.tolist(), ends.tolist())
    hashes = [xxh3_64_intdigest(data[start:end], seed) for start, end in bounds]
    return np.array(hashes, np.uint64).view(np.int64)


def _hash_windows(data: bytes, length: int) -> np.ndarray:
    """Compute a 32-bit rolling hash over `length` bytes, doubling the window size at each step."""
    hashes = np.frombuffer(data, np.uint8).astype(np.uint32)
    factor = _GOLDEN_RATIO
    for level in range(length.bit_length() - 1):
        hashes = hashes[: -(1 << level)] * np.uint32(factor) + hashes[1 << level :]
        factor = factor * factor % 2**32
    return (hashes ^ hashes >> 15) * np.uint32(_GOLDEN_RATIO)


def _sliding_argmin(values: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window of `width` 32-bit values."""
    packed_minima = values.astype(np.int64) << 31 | np.arange(len(values))
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        packed_minima = np.minimum(packed_minima[:-step], packed_minima[step:])
        current_width += step
    return packed_minima & (2**31 - 1)
