"""SimHash fingerprints over sliding word windows, and an index for exact Hamming radius search."""

from collections.abc import Iterator

import numpy as np

from spanloom.llm.arrays import counts_to_offsets, slice_by_cost, expand_ranges

_NUM_BLOCKS = 4
_BLOCK_VALUES = 2**16
_CANDIDATE_BATCH_SIZE = 2**20


class SlidingSimHash:
    """Per-bit prefix sums of word hashes, so that any window's fingerprint needs only one subtraction."""

    def __init__(self, hashes: np.ndarray):
        # Pack eight one-byte bit counters into each uint64. Overflow into the next byte cancels out on subtraction.
        bits = np.unpackbits(hashes.view(np.uint8)).view(np.uint64).reshape(-1, 8)
        self._counts = np.zeros((len(hashes) + 1, 8), np.uint64)
        np.cumsum(bits, axis=0, out=self._counts[1:])

    def windows(self, window_size: int) -> np.ndarray:
        """Return the bitwise majority of the hashes in each window of `window_size` words (at most 255)."""
        bit_counts = (self._counts[window_size:] - self._counts[:-window_size]).view(
            np.uint8
        )
        return np.packbits(bit_counts > window_size // 2).view(np.uint64)


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _NUM_BLOCKS).T


class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012) over four blocks of 16 bits.

    The per-block distance thresholds sum to `radius + 1`. By the pigeonhole principle, two fingerprints within the
    radius are closer than the threshold in at least one block, so indexing each block under all values closer than
    its threshold gives no false negatives.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        self._tables = []
        all_values = np.arange(_BLOCK_VALUES, dtype=np.uint16)
        for block, values in enumerate(_split_into_blocks(fingerprints)):
            threshold = (radius + _NUM_BLOCKS - block) // _NUM_BLOCKS
            flip_masks = all_values[np.bitwise_count(all_values) < threshold]
            keys = (values[:, None] ^ flip_masks).ravel()
            counts = np.bincount(keys, minlength=_BLOCK_VALUES)
            entries = np.argsort(keys, kind="stable") // max(len(flip_masks), 1)
            self._tables.append(
                (
                    counts > 0,
                    counts_to_offsets(counts).astype(np.int32),
                    entries.astype(np.int32),
                )
            )

    def search(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (query indices, entry indices) for all pairs within the radius. Pairs may be duplicated."""
        for values, (is_occupied, offsets, entries) in zip(
            _split_into_blocks(queries), self._tables
        ):
            query_indices = np.flatnonzero(is_occupied.take(values))
            keys = values[query_indices].astype(np.intp)
            active_queries = queries[query_indices]
            starts = offsets[keys]
            counts = offsets[1:][keys] - starts
            for batch in slice_by_cost(counts, _CANDIDATE_BATCH_SIZE):
                batch_indices, slots = expand_ranges(starts[batch], counts[batch])
                candidates = entries[slots]
                distances = np.bitwise_count(
                    active_queries[batch][batch_indices]
                    ^ self._fingerprints.take(candidates)
                )
                matches = np.flatnonzero(distances <= self._radius)
                if len(matches):
                    yield query_indices[batch][batch_indices[matches]], candidates[
                        matches
                    ]
