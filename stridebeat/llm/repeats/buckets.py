"""Per-partition processing of segment buckets: sort suffixes and flag duplicate windows."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from stridebeat.llm.arrays import (
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    slice_by_size,
    is_run_start,
    to_numpy,
)
from stridebeat.llm.batches import Batches
from stridebeat.llm.corpus import DOCUMENT_KEY
from stridebeat.llm.repeats.segments import hash_ranges
from stridebeat.llm.repeats.suffixes import longest_previous_factors, sort_suffixes

PLACE = [*DOCUMENT_KEY, "start"]
SEGMENT_SCHEMA = "doc long, variant long, start long, n_windows long, bucket long, lead long, data binary"

_WINDOW_BATCH_SIZE = 2**15


@dataclass(frozen=True)
class DuplicateWindowFinder:
    """Finds the runs of windows to remove in `SEGMENT_SCHEMA` rows sorted by `shard`.

    Runs to remove are emitted with a null `bucket`. When a bucket has multiple shards, the first
    occurrences in each shard still need to be compared across shards. They are re-emitted as
    segments of at most `next_width` windows, bucketed by a hash of the bytes they must share.
    """

    min_length: int
    keep_first: bool
    next_width: int
    seed: int

    def __call__(self, batches: Batches) -> Iterator[dict]:
        for segments in _rebatch_by_shard(batches):
            segments = segments.sort_by([(name, "ascending") for name in PLACE])
            segments = segments.filter(
                is_run_start(*[to_numpy(segments[name]) for name in PLACE])
            )
            is_duplicate, is_source = self._match(segments)
            yield _get_removal_runs(
                segments, is_duplicate if self.keep_first else is_duplicate | is_source
            )
            is_sharded = to_numpy(segments["n_shards"]) > 1
            if is_sharded.any():
                is_unresolved = ~is_duplicate & np.repeat(
                    is_sharded, to_numpy(segments["n_windows"])
                )
                yield self._narrowed(segments, is_unresolved)

    def _match(self, segments: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return two window masks in corpus order: duplicates, and the sources they match."""
        sizes = to_numpy(segments["n_windows"])
        # Identical segments have identical suffixes, so only the first occurrence needs sorting.
        encoded = segments["data"].combine_chunks().dictionary_encode()
        codes = to_numpy(encoded.indices)
        _, first_indices, counts = np.unique(
            codes, return_index=True, return_counts=True
        )
        unique_sizes = sizes[first_indices]
        starts = concat_ranges(
            counts_to_offsets(unique_sizes + self.min_length - 1)[:-1], unique_sizes
        )
        data = b"".join(to_numpy(encoded.dictionary))
        suffix_array, lcp = sort_suffixes(data, starts, self.min_length)
        lengths, sources = longest_previous_factors(suffix_array, lcp, self.min_length)

        window_indices = concat_ranges(
            counts_to_offsets(sizes)[first_indices], unique_sizes
        )
        is_duplicate = np.ones(sizes.sum(), bool)
        is_duplicate[window_indices] = lengths > 0
        is_source = np.repeat(counts[codes] > 1, sizes)
        is_source[window_indices[sources[lengths > 0]]] = True
        return is_duplicate, is_source

    def _narrowed(self, segments: pa.Table, is_unresolved: np.ndarray) -> dict:
        sizes = to_numpy(segments["n_windows"])
        anchor_offsets = to_numpy(segments["lead"])
        bands = (
            np.repeat(anchor_offsets, sizes) - concat_ranges(0, sizes)
        ) // self.next_width
        rows, run_offsets, n_windows = _find_window_runs(sizes, is_unresolved, bands)
        data = b"".join(to_numpy(segments["data"]))
        starts = counts_to_offsets(sizes + self.min_length - 1)[rows] + run_offsets
        ends = starts + n_windows + self.min_length - 1
        anchor_offsets = anchor_offsets[rows] - run_offsets
        # Bucket on the substring shared by all windows whose anchor offsets are in the same band.
        key_starts = starts + anchor_offsets % self.next_width
        key_length = self.min_length - self.next_width + 1
        return _get_run_locations(segments, rows, run_offsets, n_windows) | {
            "bucket": hash_ranges(data, key_starts, key_starts + key_length, self.seed),
            "lead": anchor_offsets,
            "data": [
                data[start:end] for start, end in zip(starts.tolist(), ends.tolist())
            ],
        }


def _get_removal_runs(segments: pa.Table, is_removed: np.ndarray) -> dict:
    rows, run_offsets, n_windows = _find_window_runs(
        to_numpy(segments["n_windows"]), is_removed
    )
    null_columns = dict.fromkeys(["bucket", "lead", "data"], pa.nulls(len(rows)))
    return _get_run_locations(segments, rows, run_offsets, n_windows) | null_columns


def _find_window_runs(
    sizes: np.ndarray, is_selected: np.ndarray, *group_keys: np.ndarray
) -> tuple:
    """Return the segment index, offset in that segment and length of each selected window run."""
    segment_indices = parent_indices(sizes)
    starts = np.flatnonzero(is_run_start(segment_indices, is_selected, *group_keys))
    lengths = np.diff(starts, append=len(segment_indices))[is_selected[starts]]
    starts = starts[is_selected[starts]]
    return (
        segment_indices[starts],
        starts - counts_to_offsets(sizes)[segment_indices[starts]],
        lengths,
    )


def _get_run_locations(
    segments: pa.Table, rows: np.ndarray, run_offsets: np.ndarray, sizes: np.ndarray
) -> dict:
    doc, variant, start = (to_numpy(segments[name])[rows] for name in PLACE)
    return {
        "doc": doc,
        "variant": variant,
        "start": start + run_offsets,
        "n_windows": sizes,
    }


def _rebatch_by_shard(batches: Batches) -> Iterator[pa.Table]:
    """Rebatch rows sorted by `shard` into small tables without splitting any shard."""
    pending_batches = []
    for batch in batches:
        table = pa.Table.from_batches([*pending_batches, batch])
        shard_starts = np.flatnonzero(is_run_start(to_numpy(table["shard"])))
        sizes = np.diff(counts_to_offsets(to_numpy(table["n_windows"]))[shard_starts])
        for shard_slice in slice_by_size(sizes, _WINDOW_BATCH_SIZE):
            yield table[
                shard_starts[shard_slice.start] : shard_starts[shard_slice.stop]
            ]
        pending_batches = table[shard_starts[-1] :].to_batches()
    if pending_batches:
        yield pa.Table.from_batches(pending_batches)
