"""Array routines for substring deduplication: content-defined chunking, suffix arrays, LCP arrays and sorted runs."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from spanloom.llm.arrays import GOLDEN_GAMMA, sliding_uint64, run_start_mask

_INITIAL_DEPTH = 5


class Segments(NamedTuple):
    """Byte ranges of consecutive windows that share an anchor, with the anchor's occurrence count in each range."""

    starts: np.ndarray
    stops: np.ndarray
    anchors: np.ndarray
    occurrences: np.ndarray


def _doubling_steps(current_width: int, target_width: int) -> Iterator[int]:
    while current_width < target_width:
        step = min(current_width, target_width - current_width)
        yield step
        current_width += step


def _ngram_hashes(data: np.ndarray, ngram_size: int) -> np.ndarray:
    hashes = (
        sliding_uint64(data) << np.uint64(64 - 8 * min(ngram_size, 8))
    ) * GOLDEN_GAMMA
    for step in _doubling_steps(8, ngram_size):
        left = hashes[:-step]
        hashes = ((left >> 29) ^ left ^ hashes[step:]) * GOLDEN_GAMMA
    return hashes[: len(data) - ngram_size + 1]


def split_into_segments(data: np.ndarray, offsets: np.ndarray, length: int) -> Segments:
    """Group the `length`-byte windows of concatenated texts into segments, so that equal windows share an anchor.

    A window's anchor is its minimizer: the minimum hash over its n-grams of a quarter of its length. A window can
    therefore repeat only if its anchor does. Segments overlap by `length - 1` bytes and never cross the text
    boundaries in `offsets`.
    """
    if len(data) < length:
        return Segments(*np.zeros((4, 0), np.int64))
    ngram_size = max(length // 4, 1)
    hashes = _ngram_hashes(data, ngram_size)
    position_mask = np.uint64(2 ** len(data).bit_length() - 1)
    minimizers = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    for step in _doubling_steps(1, length - ngram_size + 1):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
    is_segment_start = run_start_mask(minimizers)
    boundaries = np.concatenate((offsets, offsets - length + 1))
    is_segment_start[boundaries[(boundaries >= 0) & (boundaries < len(minimizers))]] = (
        True
    )
    starts = np.flatnonzero(is_segment_start)
    stops = np.append(starts[1:], len(minimizers)) + length - 1
    text_ids = np.searchsorted(offsets, starts, "right")
    is_within_text = stops <= offsets[text_ids]
    starts = starts[is_within_text]
    stops = stops[is_within_text]
    text_ids = text_ids[is_within_text]
    anchors = hashes[minimizers[starts] & position_mask].view(np.int64)
    # Periodic text repeats the same anchor every few bytes, so merge consecutive segments with equal anchors.
    run_starts = np.flatnonzero(run_start_mask(anchors, text_ids))
    occurrences = np.diff(run_starts, append=len(starts))
    return Segments(
        starts[run_starts],
        stops[run_starts + occurrences - 1],
        anchors[run_starts],
        occurrences,
    )


def _sort_by(
    keys: np.ndarray, key_bits: int, suffixes: np.ndarray, suffix_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort by key, then by suffix. Pack both into one int64 when they fit, which is several times faster."""
    if key_bits + suffix_bits > 63:
        order = np.lexsort((suffixes, keys))
        return keys[order], suffixes[order]
    packed = keys << suffix_bits | suffixes
    packed.sort()
    return packed >> suffix_bits, packed & (2**suffix_bits - 1)


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start positions of the suffixes of `data`, sorted by at least their first `depth` bytes.

    Uses prefix doubling (Larsson and Sadakane, 2007): tied suffixes form a group, whose position in the array is
    their rank. Each pass sorts only the groups that still have multiple members, keyed by the rank of the suffix
    `sorted_depth` bytes ahead.
    """
    n, index_bits = len(data), len(data).bit_length()
    order = np.empty(n, np.int64)
    rank = np.zeros(n + 1, np.int32)
    slots = suffixes = np.arange(n)
    keys = (sliding_uint64(data).byteswap() >> np.uint64(64 - 8 * _INITIAL_DEPTH)).view(
        np.int64
    )
    key_bits = 8 * _INITIAL_DEPTH
    sorted_depth = _INITIAL_DEPTH
    while len(slots):
        keys, suffixes = _sort_by(keys, key_bits, suffixes, index_bits)
        order[slots] = suffixes
        if sorted_depth >= depth:
            break
        is_group_start = run_start_mask(keys)
        group_ranks = np.maximum.accumulate(slots * is_group_start) + 1
        rank[suffixes] = group_ranks
        tied = np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))
        slots, suffixes = slots[tied], suffixes[tied]
        keys = group_ranks[tied] << index_bits | rank.take(
            suffixes + sorted_depth, mode="clip"
        )
        key_bits = 2 * index_bits
        sorted_depth = 2 * sorted_depth
    return order


def _match_lengths(
    data: np.ndarray, left: np.ndarray, right: np.ndarray, limit: int
) -> np.ndarray:
    """Return the common prefix length in bytes for each pair of positions, capped at `limit`."""
    words = sliding_uint64(data)
    lengths = np.minimum(len(data) - np.maximum(left, right), limit)
    pending = np.flatnonzero(lengths)
    matched_bytes = 0
    while len(pending):
        diff_bits = (
            words[left[pending] + matched_bytes] ^ words[right[pending] + matched_bytes]
        )
        is_mismatch = diff_bits != 0
        finished = pending[is_mismatch]
        diff_bits = diff_bits[is_mismatch]
        equal_bytes = (
            np.bitwise_count(~diff_bits & (diff_bits - 1)).astype(np.int64) // 8
        )
        lengths[finished] = np.minimum(lengths[finished], matched_bytes + equal_bytes)
        matched_bytes += 8
        pending = pending[~is_mismatch]
        pending = pending[lengths[pending] > matched_bytes]
    return lengths


def compute_lcp_array(data: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix array entry and its predecessor, capped at `limit`.

    As in Kasai et al. (2001), suffixes are visited in text order, where the LCP drops by one per position as long as
    their predecessors in the array are also consecutive in the text. Bytes are compared only where such a chain ends.
    """
    n = len(data)
    predecessors = np.empty(n, np.int64)
    predecessors[order] = np.append(n, order[:-1])
    is_chained = (np.diff(predecessors) == 1) & (
        data[:-1] == data.take(predecessors[:-1], mode="clip")
    )
    chain_ends = np.flatnonzero(np.append(~is_chained, True))
    mismatch_positions = chain_ends + _match_lengths(
        data, chain_ends, predecessors[chain_ends], limit
    )
    permuted_lcp = np.repeat(
        mismatch_positions, np.diff(chain_ends, prepend=-1)
    ) - np.arange(n)
    return np.minimum(permuted_lcp, limit).astype(np.int32)[order]


class SortedRun(NamedTuple):
    """Distinct windows as fixed-width byte strings in ascending order, with one location per window."""

    windows: np.ndarray
    places: pa.Array


def _merge_runs(left: SortedRun, right: SortedRun) -> tuple[SortedRun, pa.Array]:
    """Return the union of two runs and the locations of the windows present in both."""
    insert_positions = np.searchsorted(left.windows, right.windows)
    is_duplicate = left.windows.take(insert_positions, mode="clip") == right.windows
    right_indices = len(left.windows) + np.arange(len(insert_positions))
    union_indices = np.insert(
        np.arange(len(left.windows)),
        insert_positions[~is_duplicate],
        right_indices[~is_duplicate],
    )
    locations = pa.concat_arrays([left.places, right.places])
    merged = SortedRun(
        np.concatenate((left.windows, right.windows))[union_indices],
        locations.take(union_indices),
    )
    return merged, locations.take(
        np.concatenate((insert_positions[is_duplicate], right_indices[is_duplicate]))
    )


def find_duplicate_locations(runs: Iterable[SortedRun]) -> Iterator[pa.Array]:
    """Merge runs by binary search and yield the locations of all windows that appear in more than one run."""
    stack: list[SortedRun] = []

    def merge_top() -> pa.Array:
        merged, duplicates = _merge_runs(stack.pop(-2), stack.pop())
        stack.append(merged)
        return duplicates

    for run in runs:
        stack.append(run)
        # Merge only runs of similar length, so that each window is copied O(log n) times.
        while len(stack) > 1 and len(stack[-2].windows) <= 2 * len(stack[-1].windows):
            yield merge_top()
    while len(stack) > 1:
        yield merge_top()
