"""Deduplicate blocks of lines that repeat across a corpus, such as licences, menus and quoted passages.

Texts are split by content-defined chunking, using a rolling hash over their line hashes. Boundaries depend on content
rather than position, so a passage produces the same chunks wherever it appears. There are two kinds of boundary:

- Between two lines whose rolling hash is unique in the corpus. No duplicate chunk can span them, and splitting there
  separates a passage's first and last lines from the surrounding text. The lines between such boundaries form a *run*.
- Within a run, where the hash is divisible by a constant, so that partially overlapping runs share chunks.

Single lines are not deduplicated, since short ones repeat by chance.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_prepend,
    array_size,
    col,
    collect_set,
    explode,
    flatten,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    nvl,
    posexplode,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from spanloom.llm.corpus import (
    DOC_KEY_COLUMNS,
    WORD_PATTERN,
    DocumentFrame,
    join_null_safe,
)
from spanloom.operators.sizing import with_column_evaluated_once
from spanloom.operators.skew import join_with_aggregate

_MULTILINE_TEXT_PATTERN = r"\S[^\S\n]*+\n\s*+\S"


@dataclass(frozen=True)
class ChunkingConfig:
    """Parameters for content-defined chunking.

    A candidate boundary occurs where the hash of the preceding `window` lines is divisible by `divisor`. Only the
    first of consecutive candidates is used, and none next to either end of a run, so every chunk has at least two
    lines. The defaults give four lines on average. A boundary is forced after `max_lines` lines without one.
    """

    window: int = 2
    divisor: int = 2
    max_lines: int = 32

    def proposals(self, hashes: Column) -> Column:
        """Flag each line that is followed by a candidate boundary."""
        return transform(
            _rolling_hashes(hashes, self.window),
            lambda value: (value % self.divisor).eqNullSafe(0),
        )

    def bounds(self, candidates: Column) -> Column:
        """Return the zero-based index of each chunk's first line, followed by the total line count."""
        n_lines = size(candidates)

        def is_boundary(line_idx: Column) -> Column:
            is_split_point = (
                line_idx.between(2, n_lines - 2)
                & get(candidates, line_idx - 1)
                & ~get(candidates, line_idx - 2)
            )
            return (line_idx == 0) | (line_idx == n_lines) | is_split_point

        return F.filter(sequence(lit(0), n_lines), is_boundary)


def _rotate_left(value: Column, bits: int) -> Column:
    return (
        shiftleft(value, bits).bitwiseOR(shiftrightunsigned(value, 64 - bits))
        if bits
        else value
    )


def _rolling_hashes(hashes: Column, window: int) -> Column:
    """Compute the cyclic polynomial hash of the `window` lines ending at each line, or null if there are fewer."""

    def hash_window(line_idx: Column) -> Column:
        rotated = [
            _rotate_left(get(hashes, line_idx - lag), lag) for lag in range(window)
        ]
        return reduce(lambda left, right: left.bitwiseXOR(right), rotated)

    return transform(hashes, lambda _, line_idx: hash_window(line_idx))


def _split_lines() -> Column:
    return split("text", "\n")


def _line_hashes() -> Column:
    return transform(_split_lines(), lambda line: xxhash64(line))


def _span_text() -> Column:
    return array_join(
        F.slice("lines", col("start") + 1, col("stop") - col("start")), "\n"
    )


def split_into_chunks(
    texts: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Explode `text` into one row per multi-line chunk, with its line range (`start`, `stop`) and `content`."""
    other_columns = [name for name in texts.columns if name != "text"]
    with_hashes = with_column_evaluated_once(texts, "hashes", _line_hashes())
    with_candidates = with_column_evaluated_once(
        with_hashes, "proposals", config.proposals(col("hashes"))
    )
    chunk_starts = (
        with_column_evaluated_once(
            with_candidates, "bounds", config.bounds(col("proposals"))
        )
        .select(*other_columns, "bounds", _split_lines().alias("lines"))
        .select("*", posexplode("bounds").alias("number", "first"))
        .withColumn("end", get("bounds", col("number") + 1))
        .where(col("end") - col("first") > 1)
        .withColumn(
            "start", explode(sequence("first", col("end") - 2, lit(config.max_lines)))
        )
    )
    forced_stop = col("start") + config.max_lines
    chunks = chunk_starts.withColumn(
        "stop", when(forced_stop <= col("end") - 2, forced_stop).otherwise(col("end"))
    )
    return chunks.select(*other_columns, "start", "stop", _span_text().alias("content"))


def _find_repeated_line_runs(texts: DataFrame) -> DataFrame:
    """Return the `text` and starting line `offset` of each maximal run whose adjacent line pairs all occur elsewhere."""
    line_pairs = (
        with_column_evaluated_once(texts, "hashes", _line_hashes())
        .select(
            *DOC_KEY_COLUMNS,
            posexplode(_rolling_hashes(col("hashes"), 2)).alias("line", "pair_hash")
        )
        .where(isnotnull("pair_hash"))
    )
    occurrence_id = xxhash64(*DOC_KEY_COLUMNS, "line")
    repeated_pairs = (
        line_pairs.groupBy("pair_hash")
        .agg((F.min(occurrence_id) < F.max(occurrence_id)).alias("recurs"))
        .where("recurs")
    )
    pair_end_lines = col("tied")

    def find_run_endpoints(direction: int) -> Column:
        return F.filter(
            pair_end_lines,
            lambda line_idx, i: ~get(pair_end_lines, i + direction).eqNullSafe(
                line_idx + direction
            ),
        )

    def build_span(second_line: Column, last_line: Column) -> Column:
        return struct((second_line - 1).alias("start"), (last_line + 1).alias("stop"))

    spans = (
        join_with_aggregate(line_pairs, repeated_pairs, "pair_hash", "left_semi")
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(sort_array(collect_set("line")).alias("tied"))
        .select(
            *DOC_KEY_COLUMNS,
            zip_with(find_run_endpoints(-1), find_run_endpoints(1), build_span).alias(
                "spans"
            )
        )
    )
    return (
        join_null_safe(texts, spans, how="inner")
        .withColumn("lines", _split_lines())
        .select(*DOC_KEY_COLUMNS, "lines", inline("spans"))
        .select(
            *DOC_KEY_COLUMNS, col("start").alias("offset"), _span_text().alias("text")
        )
        .where(col("text").rlike(_MULTILINE_TEXT_PATTERN))
    )


def _find_duplicate_spans(texts: DataFrame, config: ChunkingConfig) -> DataFrame:
    """Return, per document, the line `spans` of chunks that are byte-identical to an earlier chunk."""
    chunks = (
        split_into_chunks(_find_repeated_line_runs(texts), config)
        .select(
            *DOC_KEY_COLUMNS,
            *[(col("offset") + col(name)).alias(name) for name in ("start", "stop")],
            "content"
        )
        .where(col("content").rlike(WORD_PATTERN))
    )
    sort_key = struct(isnull("doc_id").alias("lacks_id"), *DOC_KEY_COLUMNS, "start")
    first_occurrences = chunks.groupBy("content").agg(
        F.min(sort_key).alias("first_place")
    )
    duplicates = join_with_aggregate(chunks, first_occurrences, "content").where(
        sort_key > col("first_place")
    )
    return duplicates.groupBy(*DOC_KEY_COLUMNS).agg(
        sort_array(collect_set(struct("start", "stop"))).alias("spans")
    )


def remove_repeated_chunks(
    docs: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Deduplicate chunks of lines, keeping the first occurrence. Overwrites `text` and adds `n_lines_removed`.

    Occurrences are ordered by `doc_id` (nulls last), then by line within a document. Lines are split on `\\n` and
    compared byte for byte. Null and empty texts are unchanged, as are whitespace-only chunks and a single line
    surrounded by blank lines. A later exact copy of a text with words on multiple lines has all its words removed.
    Duplicate rows count as one document, not as copies of each other.
    """
    documents = DocumentFrame(docs)
    duplicate_spans = _find_duplicate_spans(documents.texts(), config)
    joined = with_column_evaluated_once(
        join_null_safe(documents.rows, duplicate_spans),
        "lines",
        when(isnotnull("spans"), _split_lines()),
    )
    starts = array_prepend(col("spans.stop"), 0)
    stops = array_append(col("spans.start"), size("lines"))
    retained_lines = flatten(
        zip_with(
            starts, stops, lambda start, stop: F.slice("lines", start + 1, stop - start)
        )
    )
    return documents.restore(
        with_column_evaluated_once(joined, "kept", retained_lines),
        text=nvl(array_join("kept", "\n"), "text"),
        n_lines_removed=nvl(array_size("lines") - array_size("kept"), lit(0)).cast(
            "bigint"
        ),
    )
