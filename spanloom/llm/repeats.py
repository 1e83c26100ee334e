"""Exact substring deduplication: remove long strings that occur more than once in a corpus, using sharded suffix arrays.

1. Split texts into overlapping segments such that equal strings fall in segments with the same anchor (minimizer).
   A segment whose anchor is unique in the corpus contains no duplicates, so its content is not shuffled.
2. Partition the remaining segments into shards by anchor. Build a suffix array per shard, where duplicates are adjacent.
3. Salt anchors with more text than fits in one shard across several shards. Their suffix arrays yield sorted runs
   of distinct strings, which are merged by binary search to find cross-shard duplicates.

Hashes are used only for partitioning. Equality is always checked on the actual bytes.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    inline,
    isnull,
    lit,
    pmod,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    xxhash64,
    zip_with,
)

from spanloom.llm.arrays import (
    flatten_to_bytes,
    offsets_to_run_ids,
    run_start_mask,
    mix64,
    expand_ranges,
    iter_text_chunks,
)
from spanloom.llm.corpus import (
    DOC_KEY_COLUMNS,
    DOC_KEY_SCHEMA,
    DocumentFrame,
    join_null_safe,
)
from spanloom.llm.suffix_arrays import (
    SortedRun,
    compute_lcp_array,
    split_into_segments,
    find_duplicate_locations,
    suffix_array,
)
from spanloom.operators.bloom import possibly_among
from spanloom.operators.sizing import materialize

_LOCATION_SCHEMA = f"{DOC_KEY_SCHEMA}, start int, stop int"

# Materialized windows are many times larger than their shard, so the merge is split into this many lanes (hash buckets).
_LANES_PER_SHARD = 32
_WINDOW_BATCH_SIZE = 2**16

# Long texts are segmented in chunks of this many windows.
_SEGMENT_BATCH_BYTES = 2**19


def _segment_documents(docs: pa.RecordBatch, length: int) -> Iterator[pa.RecordBatch]:
    data, offsets = flatten_to_bytes(docs["text"])
    for chunk_start in range(0, len(data), _SEGMENT_BATCH_BYTES):
        chunk = data[chunk_start : chunk_start + _SEGMENT_BATCH_BYTES + length - 1]
        segments = split_into_segments(
            chunk, (offsets - chunk_start).clip(0, len(chunk)), length
        )
        doc_indices = (
            np.searchsorted(offsets, chunk_start + segments.starts, "right") - 1
        )
        yield pa.record_batch(
            {name: docs[name].take(doc_indices) for name in DOC_KEY_COLUMNS}
            | {
                "start": (chunk_start + segments.starts - offsets[doc_indices]).astype(
                    np.int32
                ),
                "size": (segments.stops - segments.starts).astype(np.int32),
                "anchor": segments.anchors,
                "occurrences": segments.occurrences,
            }
        )


def _segment_batches(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_text_chunks(batch["text"]):
            yield from _segment_documents(batch[chunk], length)


def _find_candidate_segments(
    texts_df: DataFrame, length: int, shard_bytes: int
) -> DataFrame:
    """Return segments whose anchor is not unique, with their `content` and the anchor's salt bucket count, `shares`."""
    segments_df = texts_df.mapInArrow(
        partial(_segment_batches, length),
        f"{DOC_KEY_SCHEMA}, start int, size int, anchor bigint, occurrences bigint",
    )
    repeated_anchors_df = materialize(
        segments_df.groupBy("anchor")
        .agg(
            F.sum("occurrences").alias("total"),
            ceil(F.sum("size") / shard_bytes).alias("shares"),
        )
        .where("total > 1")
    )
    segments_agg = collect_set(struct("start", "size", "anchor", "shares")).alias(
        "wanted"
    )
    candidates_df = possibly_among(segments_df, repeated_anchors_df, ["anchor"]).join(
        repeated_anchors_df, "anchor"
    )
    joined_df = join_null_safe(
        texts_df, candidates_df.groupBy(*DOC_KEY_COLUMNS).agg(segments_agg), how="inner"
    )
    exploded_df = joined_df.select(
        *DOC_KEY_COLUMNS, col("text").cast("binary"), "wanted"
    ).select(*DOC_KEY_COLUMNS, "text", inline("wanted"))
    return exploded_df.select(
        *DOC_KEY_COLUMNS,
        "start",
        "anchor",
        "shares",
        substring("text", col("start") + 1, col("size")).alias("content"),
    )


class _Shard:
    """Suffix array over deduplicated segment contents, with equal windows grouped into equivalence classes."""

    def __init__(self, segments: pa.RecordBatch, length: int):
        self._segments, self._length = segments, length
        encoded = segments["content"].dictionary_encode()
        self._content_of_row = encoded.indices.to_numpy()
        self._data, self._bounds = flatten_to_bytes(encoded.dictionary)
        self._content_at = offsets_to_run_ids(self._bounds).astype(np.int32)
        order = suffix_array(self._data, length)
        class_ids = np.cumsum(
            compute_lcp_array(self._data, order, length) < length, dtype=np.int32
        )
        is_full_window = order + length <= self._bounds[1:][self._content_at[order]]
        self._windows = order[is_full_window]
        self._classes = class_ids[is_full_window]

    def _places(
        self, row_indices: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> pa.StructArray:
        """Map byte ranges in the shard to locations in the documents of the given rows."""
        shift = (
            self._segments["start"].to_numpy()[row_indices]
            - self._bounds[self._content_of_row[row_indices]]
        )
        keys = [self._segments[name].take(row_indices) for name in DOC_KEY_COLUMNS]
        endpoints = [
            pa.array(endpoint + shift, pa.int32()) for endpoint in (starts, stops)
        ]
        return pa.StructArray.from_arrays(
            [*keys, *endpoints], [*DOC_KEY_COLUMNS, "start", "stop"]
        )

    def repeats(self) -> pa.StructArray:
        """Return the locations covered by windows that occur more than once in this shard."""
        copy_counts = np.bincount(self._content_of_row)[self._content_at[self._windows]]
        is_duplicate = np.zeros(len(self._data), bool)
        is_duplicate[self._windows] = (
            np.bincount(self._classes, copy_counts)[self._classes] > 1
        )
        boundaries = np.flatnonzero(np.diff(is_duplicate, prepend=False, append=False))
        starts = boundaries[::2]
        stops = boundaries[1::2] + self._length - 1
        span_offsets = np.searchsorted(starts, self._bounds)
        row_indices, span_indices = expand_ranges(
            span_offsets[self._content_of_row],
            np.diff(span_offsets)[self._content_of_row],
        )
        return self._places(row_indices, starts[span_indices], stops[span_indices])

    def runs(self) -> Iterator[pa.RecordBatch]:
        """Yield the distinct windows of salted anchors as sorted runs, one per lane in each batch."""
        _, first_row_by_content = np.unique(self._content_of_row, return_index=True)
        anchors, salt_counts = (
            self._segments[name].to_numpy().view(np.uint64)
            for name in ("anchor", "shares")
        )
        distinct_starts = self._windows[run_start_mask(self._classes)]
        distinct_starts = distinct_starts[
            salt_counts[first_row_by_content][self._content_at[distinct_starts]] > 1
        ]
        hash_coefficients = mix64(np.arange(self._length, dtype=np.uint64))
        for batch_start in range(0, len(distinct_starts), _WINDOW_BATCH_SIZE):
            starts = distinct_starts[batch_start : batch_start + _WINDOW_BATCH_SIZE]
            row_indices = first_row_by_content[self._content_at[starts]]
            windows = np.lib.stride_tricks.sliding_window_view(
                self._data, self._length
            )[starts]
            buckets = mix64(np.einsum("ij,j->i", windows, hash_coefficients)) % (
                salt_counts[row_indices] * _LANES_PER_SHARD
            )
            lanes = (anchors[row_indices] + buckets).view(np.int64)
            order = np.argsort(lanes, kind="stable")
            offsets = np.append(
                np.flatnonzero(run_start_mask(lanes[order])), len(order)
            ).astype(np.int32)
            locations = self._places(
                row_indices[order], starts[order], starts[order] + self._length
            )
            compressed_runs = [
                pa.compress(run, "zstd", asbytes=True)
                for run in np.split(windows[order], offsets[1:-1])
            ]
            yield _build_result_batch(
                lanes[order][offsets[:-1]],
                compressed_runs,
                pa.ListArray.from_arrays(offsets, locations),
            )


def _build_result_batch(
    lanes: np.ndarray, windows: list[bytes | None], locations: pa.ListArray
) -> pa.RecordBatch:
    """Build a shard's output rows: a run to merge if compressed `windows` is set, or duplicate locations if it is null."""
    return pa.record_batch(
        {"lane": lanes, "windows": pa.array(windows, pa.binary()), "places": locations}
    )


def _pack_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Pack segments sorted by the salted key `share` into shards of about `shard_bytes`, never splitting a key."""
    buffered: list[pa.RecordBatch] = []
    remaining_bytes, last_key = shard_bytes, None
    for batch in batches:
        salted_keys = batch["share"].to_numpy()
        key_starts = np.flatnonzero(run_start_mask(salted_keys))[
            int(salted_keys[0] == last_key) :
        ]
        offsets = flatten_to_bytes(batch["content"])[1]
        cursor = 0
        while (
            split_index := np.searchsorted(
                offsets[key_starts], offsets[cursor] + remaining_bytes
            )
        ) < len(key_starts):
            yield pa.concat_batches(
                [*buffered, batch[cursor : key_starts[split_index]]]
            )
            buffered = []
            remaining_bytes = shard_bytes
            cursor = key_starts[split_index]
        buffered.append(batch[cursor:])
        remaining_bytes = remaining_bytes - (offsets[-1] - offsets[cursor])
        last_key = salted_keys[-1]
    if buffered:
        yield pa.concat_batches(buffered)


def _search_shards(
    length: int, shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for segments in _pack_shards(batches, shard_bytes):
        shard = _Shard(segments, length)
        duplicates = shard.repeats()
        yield _build_result_batch(
            segments["share"][:1].to_numpy(),
            [None],
            pa.ListArray.from_arrays([0, len(duplicates)], duplicates),
        )
        yield from shard.runs()


def _merge_lanes(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def decompress_run(windows: pa.BinaryScalar, locations: pa.Array) -> SortedRun:
        content = pa.decompress(windows.as_buffer(), len(locations) * length, "zstd")
        return SortedRun(np.frombuffer(content, f"S{length}"), locations)

    rows = (
        row
        for batch in batches
        for row in zip(batch["lane"].to_pylist(), batch["windows"], batch["places"])
    )
    for (_, is_run), lane_rows in groupby(rows, lambda row: (row[0], row[1].is_valid)):
        entries = ((windows, locations.values) for _, windows, locations in lane_rows)
        duplicates = (
            find_duplicate_locations(starmap(decompress_run, entries))
            if is_run
            else (locations for _, locations in entries)
        )
        yield from (
            pa.RecordBatch.from_struct_array(locations)
            for locations in duplicates
            if len(locations)
        )


def _merge_overlapping_spans(locations_df: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent spans into the sorted array `removed`."""
    doc_window = Window.partitionBy(*DOC_KEY_COLUMNS).orderBy("start", "stop")
    previous_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = locations_df.withColumn(
        "follows_gap", col("start") > previous_max_stop
    )
    numbered_df = flagged_df.withColumn(
        "span", count_if("follows_gap").over(doc_window)
    )
    spans_df = numbered_df.groupBy(*DOC_KEY_COLUMNS, "span").agg(
        F.min("start").alias("start"), F.max("stop").alias("stop")
    )
    return spans_df.groupBy(*DOC_KEY_COLUMNS).agg(
        sort_array(collect_list(struct("start", "stop"))).alias("removed")
    )


def _remove_spans(content: Column, spans: Column) -> Column:
    starts = array_prepend(spans["stop"], 0)
    stops = array_append(spans["start"], F.length(content))
    # Casting between binary and string preserves the bytes, and strings can be concatenated in a single pass.
    fragments = zip_with(
        starts,
        stops,
        lambda start, stop: substring(content, start + 1, stop - start).cast("string"),
    )
    return array_join(fragments, "").cast("binary")


def remove_repeats(
    docs: DataFrame, length: int = 200, shard_bytes: int = 2**19
) -> DataFrame:
    """Remove every byte covered by a substring of `length` bytes that occurs more than once in the corpus.

    Adds `removed`, the maximal half-open spans removed from the text's UTF-8 bytes, and `kept_bytes`, the remaining
    content. The latter is binary because a span may end inside a character. All occurrences are removed, including
    the first. Occurrences may overlap or be in the same text, but never cross text boundaries.

    Null text is treated as empty, and text shorter than `length` is unchanged. A duplicate row counts as another
    occurrence of all its substrings. Memory per task is about 200 times `shard_bytes`, regardless of text length.
    """
    if length < 2:
        raise ValueError("a repeated string is at least 2 bytes long")
    documents = DocumentFrame(docs)
    segments_df = _find_candidate_segments(documents.texts(), length, shard_bytes)
    # Include the partition ID in the salt so that copies of a heavily duplicated row are also spread across shards.
    salted_key = xxhash64(
        "anchor",
        pmod(xxhash64(*DOC_KEY_COLUMNS, "start", spark_partition_id()), "shares"),
    )
    shard_results_df = (
        segments_df.withColumn("share", salted_key)
        .repartition("share")
        .sortWithinPartitions("share")
        .mapInArrow(
            partial(_search_shards, length, shard_bytes),
            f"lane bigint, windows binary, places array<struct<{_LOCATION_SCHEMA}>>",
        )
    )
    lanes_df = shard_results_df.repartition("lane").sortWithinPartitions(
        "lane", isnull("windows")
    )
    joined_df = join_null_safe(
        documents.rows,
        _merge_overlapping_spans(
            lanes_df.mapInArrow(partial(_merge_lanes, length), _LOCATION_SCHEMA)
        ),
    )
    filled_df = joined_df.withColumns(
        {
            "removed": coalesce("removed", array()),
            "content": coalesce("text", lit("")).cast("binary"),
        }
    )
    return documents.restore(
        filled_df,
        removed=col("removed"),
        kept_bytes=_remove_spans(col("content"), col("removed")),
    )
