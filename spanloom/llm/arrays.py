"""NumPy helpers for processing text as arrays of bytes, word hashes and shingle hashes on executors."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# 2^64 divided by the golden ratio, and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# Arrays derived from a chunk of this size fit in the CPU cache.
_CHUNK_BYTES = 2**18
_ROW_OVERHEAD_BYTES = 256

_IS_NON_WHITESPACE = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixing function, a pseudorandom bijection on unsigned 64-bit integers."""
    values = values + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the run index of each element, for runs delimited by `offsets`."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges into two parallel arrays: the range index and the position of each element."""
    offsets = counts_to_offsets(counts)
    range_ids = offsets_to_run_ids(offsets)
    return range_ids, np.arange(offsets[-1]) + (starts - offsets[:-1])[range_ids]


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and for each row that differs from the previous one in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def slice_by_cost(costs: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into slices that each cost at most `limit`, excluding their first element."""
    starts = np.flatnonzero(run_start_mask(np.cumsum(costs, dtype=np.int64) // limit))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(costs)])
    )


def iter_text_chunks(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of `texts` small enough to process at once. Individual texts are never split."""
    return slice_by_cost(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES,
        _CHUNK_BYTES,
    )


def flatten_to_bytes(
    texts: pa.Array, terminator: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate texts, each followed by `terminator`, and return the bytes and offsets. Nulls are treated as empty."""
    suffix_args = [pa.scalar(part, pa.large_binary()) for part in (b"", terminator)]
    joined = pc.binary_join_element_wise(
        texts.cast(pa.large_binary()).fill_null(b""), *suffix_args
    )
    _, offsets_buffer, data_buffer = joined.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1)
    return np.frombuffer(data_buffer or b"", np.uint8, offsets[-1]), offsets


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the eight-byte window at each position as a little-endian integer, zero-padded at the end."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


class Tokens(NamedTuple):
    """Word or shingle hashes for a batch of texts. The hashes of text i are `hashes[bounds[i]:bounds[i + 1]]`."""

    hashes: np.ndarray
    bounds: np.ndarray

    def distinct(self) -> "Tokens":
        """Deduplicate the hashes of each text and sort them in ascending order."""
        sorted_hashes = self.hashes.copy()
        for start, stop in pairwise(self.bounds.tolist()):
            sorted_hashes[start:stop].sort()
        is_first = run_start_mask(sorted_hashes, offsets_to_run_ids(self.bounds))
        return Tokens(sorted_hashes[is_first], counts_to_offsets(is_first)[self.bounds])

    def as_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            self.bounds.astype(np.int32), self.hashes.view(np.int64)
        )


def hash_words(texts: pa.Array) -> Tokens:
    """Split texts on ASCII whitespace and hash each word."""
    return hash_words_with_lengths(texts, _IS_NON_WHITESPACE)[0]


def hash_words_with_lengths(
    texts: pa.Array, is_word_byte: np.ndarray
) -> tuple[Tokens, np.ndarray]:
    """Return the hash and length of each maximal run of word bytes. `is_word_byte` must be false for a space."""
    data, offsets = flatten_to_bytes(texts, b" ")
    word_boundaries = np.flatnonzero(np.diff(is_word_byte.take(data), prepend=False))
    starts = word_boundaries[::2]
    lengths = word_boundaries[1::2] - word_boundaries[::2]
    blocks = sliding_uint64(data)

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        unused_bits = (64 - 8 * np.minimum(remaining, 8)).view(np.uint64)
        return mix64(
            (blocks[positions] << unused_bits)
            + remaining.view(np.uint64) * GOLDEN_GAMMA
        )

    hashes = hash_blocks(starts, lengths)
    long_word_ids = np.flatnonzero(lengths > 8)
    range_ids, block_indices = expand_ranges(
        np.ones(len(long_word_ids), np.int64), (lengths[long_word_ids] - 1) // 8
    )
    word_ids = long_word_ids[range_ids]
    np.add.at(
        hashes,
        word_ids,
        hash_blocks(
            starts[word_ids] + 8 * block_indices, lengths[word_ids] - 8 * block_indices
        ),
    )
    return Tokens(hashes, np.searchsorted(starts, offsets)), lengths


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute an order-sensitive hash of each sliding window of `width` hashes."""
    count = max(len(hashes) - width + 1, 0)
    combined = hashes[:count].copy()
    for offset in range(1, width):
        combined *= GOLDEN_GAMMA
        combined += hashes[offset : offset + count]
    return mix64(combined)


def hash_shingles(words: Tokens, width: int) -> Tokens:
    """Hash each text's shingles of `width` words. A shorter text yields one shingle, or none if it has no words."""
    n_words = np.diff(words.bounds)
    counts = np.where(n_words >= width, n_words - width + 1, n_words > 0)
    # Pad each text with zeros so that a short text's only shingle does not overlap the next text.
    padded = np.insert(words.hashes, np.repeat(words.bounds[1:], width - 1), 0)
    _, positions = expand_ranges(
        words.bounds[:-1] + np.arange(len(counts)) * (width - 1), counts
    )
    return Tokens(hash_ngrams(padded, width)[positions], counts_to_offsets(counts))
