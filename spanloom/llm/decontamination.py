"""Detect benchmark contamination in training documents.

Each sliding window of roughly an item's length is fingerprinted with SimHash and looked up in an index of item
windows. Every near match yields a candidate passage, which is verified by comparing its word shingles with the
item's exactly. The corpus is scanned map-side; only matches are shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    make_valid_utf8,
    min_by,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from spanloom.llm.arrays import (
    Tokens,
    counts_to_offsets,
    hash_ngrams,
    hash_words_with_lengths,
    offsets_to_run_ids,
    slice_by_cost,
    run_start_mask,
    mix64,
    hash_shingles,
    expand_ranges,
    iter_text_chunks,
)
from spanloom.llm.corpus import (
    DOC_KEY_COLUMNS,
    DOC_KEY_SCHEMA,
    DocumentFrame,
    join_null_safe,
)
from spanloom.llm.simhash import HammingIndex, SlidingSimHash
from spanloom.operators.sizing import MaterializedTable, materialize
from spanloom.operators.skew import join_with_aggregate

# Sizes are odd to avoid SimHash ties, and spaced so that a window covers about two thirds of an item, up to 255 words.
_WINDOW_SIZES = np.array([1, 3, 5, 7, 9, 13, 19, 27, 39, 55, 79, 115, 171, 255])

# Adjacent item windows are nearly identical, especially long ones, so they are indexed at these strides (in words).
# The stride grows by up to `_EXTRA_STRIDE` as long as every excerpt still contains a full window.
_MIN_STRIDES = 1 + _WINDOW_SIZES // 64
_EXTRA_STRIDE = 2

_IS_LETTER_OR_DIGIT = np.array(
    [byte > 127 or chr(byte).isalnum() for byte in range(256)]
)

# Spaces and punctuation from the Latin-1, General Punctuation and CJK blocks.
_UNICODE_PUNCTUATION_PATTERN = r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{3003}]"

_SHORT_WORD_BYTES = 3

_WINDOW_BATCH_SIZE = 2**15
_SHINGLE_BATCH_SIZE = 2**20

_MATCH_SCHEMA = (
    f"{DOC_KEY_SCHEMA}, item_id bigint, similarity double, first_word bigint"
)


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching a passage to a benchmark item.

    The 64-bit SimHash of a passage window must be within Hamming distance `radius` of an item window's, and the
    passage must contain at least `similarity` of the total weight of the item's distinct shingles. A shingle shared
    by n items has weight 1 / n, which downweights common template text.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    radius: int = 9

    def windows_for(self, item_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Choose each item's window size and stride so any excerpt with `similarity` of its shingles spans a window."""
        n_shingles = np.ceil(
            np.round(self.similarity * (item_lengths - self.shingle_words + 1), 9)
        ).astype(np.int64)
        excerpt_lengths = np.maximum(n_shingles + self.shingle_words - 1, 2)
        # The feature of an excerpt's last word may depend on the next word, so the window must exclude it.
        size_idx = (
            np.searchsorted(_WINDOW_SIZES + _MIN_STRIDES, excerpt_lengths, "right") - 1
        )
        sizes = _WINDOW_SIZES[size_idx]
        return sizes, np.minimum(
            excerpt_lengths - sizes, _MIN_STRIDES[size_idx] + _EXTRA_STRIDE
        )


def _tokenize_normalized(texts: pa.Array) -> tuple[Tokens, Tokens]:
    """Split texts into case-folded alphanumeric words and return their hashes and SimHash features.

    Short words are frequent enough to make all fingerprints similar, so their features also include the next word.
    """
    casefolded = pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
    words, lengths = hash_words_with_lengths(
        pc.replace_substring_regex(casefolded, _UNICODE_PUNCTUATION_PATTERN, " "),
        _IS_LETTER_OR_DIGIT,
    )
    features = words.hashes.copy()
    short_word_idx = np.flatnonzero(lengths[:-1] <= _SHORT_WORD_BYTES)
    features[short_word_idx] ^= mix64(words.hashes[short_word_idx + 1])
    return words, Tokens(features, words.bounds)


def _lists_to_tokens(lists: pa.ChunkedArray) -> Tokens:
    return Tokens(
        pc.list_flatten(lists).to_numpy().view(np.uint64),
        counts_to_offsets(pc.list_value_length(lists).to_numpy()),
    )


class _ItemIndex:
    """In-memory index over one block of benchmark items, built once per task."""

    def __init__(self, items: pa.Table, matching: MatchConfig):
        self._matching = matching
        features = _lists_to_tokens(items["features"])
        self._lengths = np.diff(features.bounds)
        sizes, strides = matching.windows_for(self._lengths)
        hasher = SlidingSimHash(features.hashes)
        self._windows = {}
        for size in np.unique(sizes).tolist():
            item_idx = np.flatnonzero(sizes == size)
            item_strides = strides[item_idx]
            local_idx, window_idx = expand_ranges(
                np.zeros_like(item_idx),
                (self._lengths[item_idx] - size - 1) // item_strides + 1,
            )
            offsets = window_idx * item_strides[local_idx]
            fingerprints = hasher.windows(size)[
                features.bounds[item_idx[local_idx]] + offsets
            ]
            self._windows[size] = (
                HammingIndex(fingerprints, matching.radius),
                item_idx[local_idx],
                offsets,
            )

        shingles = _lists_to_tokens(items["shingles"])
        weights = pc.list_flatten(items["weights"]).to_numpy()
        shingle_item_idx = offsets_to_run_ids(shingles.bounds)
        keys = shingles.hashes ^ mix64(shingle_item_idx.view(np.uint64))
        order = np.argsort(keys)
        self._keys = keys[order]
        self._shares = (
            weights / np.bincount(shingle_item_idx, weights)[shingle_item_idx]
        )[order]

    def _near_windows(self, features: Tokens) -> Iterator[np.ndarray]:
        """Yield candidate batches of (text index, item index, implied start of the item in `features`)."""
        for batch_start in range(0, len(features.hashes), _WINDOW_BATCH_SIZE):
            hasher = SlidingSimHash(
                features.hashes[
                    batch_start : batch_start + _WINDOW_BATCH_SIZE + _WINDOW_SIZES[-1]
                ]
            )
            for size, (index, item_idx, offsets) in self._windows.items():
                for window_idx, entry_idx in index.search(
                    hasher.windows(size)[:_WINDOW_BATCH_SIZE]
                ):
                    starts = batch_start + window_idx
                    text_idx = np.searchsorted(features.bounds, starts, "right") - 1
                    is_within_text = starts + size <= features.bounds[text_idx + 1]
                    yield np.stack(
                        (text_idx, item_idx[entry_idx], starts - offsets[entry_idx])
                    )[:, is_within_text]

    def _compare(
        self,
        item_idx: np.ndarray,
        starts: np.ndarray,
        counts: np.ndarray,
        shingles: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the matched fraction of item weight and the first match position for passages of `counts` shingles."""
        passage_idx, positions = expand_ranges(starts, counts)
        keys = shingles[positions] ^ mix64(item_idx.view(np.uint64))[passage_idx]
        key_idx = np.searchsorted(self._keys, keys).clip(max=len(self._keys) - 1)
        hits = np.flatnonzero(self._keys[key_idx] == keys)
        hits = hits[
            np.unique(
                passage_idx[hits] * len(self._keys) + key_idx[hits], return_index=True
            )[1]
        ]
        first_match = starts + counts
        np.minimum.at(first_match, passage_idx[hits], positions[hits])
        return (
            np.bincount(
                passage_idx[hits], self._shares[key_idx[hits]], len(item_idx)
            ).round(9),
            first_match,
        )

    def matches(
        self, words: Tokens, features: Tokens
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of (text index, item index, similarity, position of the first matching word)."""
        width = self._matching.shingle_words
        shingles = hash_ngrams(words.hashes, width)
        for candidates in self._near_windows(features):
            for chunk in slice_by_cost(
                self._lengths[candidates[1]], _SHINGLE_BATCH_SIZE
            ):
                text_idx, item_idx, item_starts = np.ascontiguousarray(
                    np.unique(candidates[:, chunk], axis=1)
                )
                # Pad the passage by a quarter of the item length on each side to allow for inserted words.
                margins = self._lengths[item_idx] // 4
                starts = np.maximum(item_starts - margins, words.bounds[text_idx])
                stops = np.minimum(
                    item_starts + self._lengths[item_idx] + margins,
                    words.bounds[text_idx + 1],
                )
                similarity, first_match = self._compare(
                    item_idx,
                    starts,
                    np.maximum(stops - starts - width + 1, 0),
                    shingles,
                )
                order = np.lexsort((first_match, -similarity, item_idx, text_idx))
                best = order[
                    run_start_mask(text_idx[order], item_idx[order])
                    & (similarity[order] >= self._matching.similarity)
                ]
                if len(best):
                    yield text_idx[best], item_idx[best], similarity[best], first_match[
                        best
                    ] - words.bounds[text_idx[best]]


def _scan(
    items: pa.Table, matching: MatchConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    index = _ItemIndex(items, matching)
    item_ids = items["item_id"].combine_chunks()
    for batch in batches:
        for chunk in iter_text_chunks(batch["text"]):
            for text_idx, item_idx, similarity, first_word in index.matches(
                *_tokenize_normalized(batch["text"][chunk])
            ):
                doc_keys = {
                    name: batch[name][chunk].take(text_idx) for name in DOC_KEY_COLUMNS
                }
                yield pa.record_batch(
                    doc_keys
                    | {
                        "item_id": item_ids.take(item_idx),
                        "similarity": similarity,
                        "first_word": first_word,
                    }
                )


def _tokenize_items(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_text_chunks(batch["text"]):
            words, features = _tokenize_normalized(batch["text"][chunk])
            list_columns = [
                tokens.as_lists()
                for tokens in (words, features, hash_shingles(words, width).distinct())
            ]
            yield pa.record_batch(
                [batch["item_id"][chunk], *list_columns],
                ["item_id", "words", "features", "shingles"],
            )


def _compute_item_weights(benchmark: DataFrame, width: int) -> DataFrame:
    """Return each item's SimHash features, distinct shingles and shingle weights."""
    schema = "item_id bigint, words array<bigint>, features array<bigint>, shingles array<bigint>"
    items = materialize(
        benchmark.select(
            col("item_id").cast("bigint"), make_valid_utf8("text").alias("text")
        )
        .mapInArrow(partial(_tokenize_items, width), schema)
        .where(F.size("words") >= max(width, 2))
        .select(
            xxhash64("item_id", "words").alias("item"),
            "item_id",
            "features",
            "shingles",
        )
        .dropDuplicates(["item"])
    )
    item_shingles = items.select("item", explode("shingles").alias("shingle"))
    shingle_weights = item_shingles.groupBy("shingle").agg(
        (1 / count("*")).alias("weight")
    )
    weighted_shingles = sort_array(collect_list(struct("shingle", "weight")))
    item_weights = (
        join_with_aggregate(item_shingles, shingle_weights, "shingle")
        .groupBy("item")
        .agg(
            weighted_shingles["shingle"].alias("shingles"),
            weighted_shingles["weight"].alias("weights"),
        )
    )
    return items.drop("shingles").join(item_weights, "item")


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: MatchConfig = MatchConfig(),
    block_words: int = 200_000,
) -> DataFrame:
    """Add a `leaks` column listing the `benchmark` (item_id, text) items found in each document, sorted by id.

    Each entry has the `item_id`, the `similarity` of the best-matching passage, and that passage's zero-based
    `first_word`. Case, punctuation and whitespace are ignored. A verbatim copy is always found. A contiguous excerpt
    with `matching.similarity` of an item's shingles is always selected as a candidate, and an edited copy almost
    always is. Tasks load the benchmark in blocks of about `block_words` words; the corpus is scanned once per block.

    Null and empty texts have no leaks, and long texts are never truncated. Items that are empty or shorter than one
    shingle never match. Duplicate items count once, and a null `item_id` is reported as null.
    """
    documents = DocumentFrame(docs)
    texts = documents.texts().withColumn("text", make_valid_utf8("text"))
    items = MaterializedTable(
        _compute_item_weights(benchmark, matching.shingle_words),
        words=F.sum(F.size("features")),
    )
    n_blocks = math.ceil((items.figures["words"] or 1) / block_words)

    def find_block_matches(block_id: int) -> DataFrame:
        scan_fn = partial(
            _scan,
            items.rows.where(pmod("item", n_blocks) == block_id).toArrow(),
            matching,
        )
        return materialize(texts.mapInArrow(scan_fn, _MATCH_SCHEMA))

    matches = reduce(DataFrame.unionByName, map(find_block_matches, range(n_blocks)))
    best_match = min_by(
        struct("item_id", "similarity", "first_word"),
        struct(-col("similarity"), "first_word"),
    )
    item_matches = matches.groupBy(*DOC_KEY_COLUMNS, "item_id").agg(
        best_match.alias("leak")
    )
    leaks = MaterializedTable(
        item_matches.groupBy(*DOC_KEY_COLUMNS).agg(
            sort_array(collect_list("leak")).alias("leaks")
        )
    )
    joined = join_null_safe(documents.rows, leaks.for_join())
    return documents.restore(joined, leaks=coalesce("leaks", array()))
