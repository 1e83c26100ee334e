"""Source mixing to target weights using Pareto order sampling (Rosén, 1997).

A source upsampled to 1.4 times its size contributes one guaranteed copy of every document. For the remaining 0.4,
documents are ranked by random odds divided by their inclusion odds and selected in that order. The sample size is
fixed in words, so a source misses its target by at most half a document, unlike with Bernoulli sampling.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    nanvl,
    nvl,
    sequence,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from spanloom.llm.corpus import (
    DOC_KEY_COLUMNS,
    DocumentFrame,
    join_null_safe,
    word_count,
)
from spanloom.operators.sections import with_running_totals
from spanloom.operators.sizing import materialize
from spanloom.operators.skew import LookupTable

# Running totals over a source's ranked documents are computed in sections of about this many documents.
_DOCS_PER_SECTION = 256
_MAX_SECTIONS = 2**18


def _source_key() -> Column:
    """Return `source` as a non-null string join key, so that a null source joins like any other."""
    return nvl(concat(lit("="), col("source").cast("string")), lit(""))


def _clamp_non_negative(column: Column | str) -> Column:
    """Return the column as a double, replacing null, NaN and negative values with 0."""
    return greatest(nanvl(column, lit(0.0)), lit(0.0))


def _allocate_word_targets(
    sources: DataFrame, size_ratio: float, max_copies: int
) -> DataFrame:
    """Allocate the word budget by `weight`, redistributing the excess until no source exceeds its cap."""
    cap = (max_copies * col("source_size")).cast("double")
    is_capped, prev_n_capped = lit(False), -1
    while True:
        total_words, capped_words, uncapped_weight, n_capped = sources.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
            count_if(is_capped),
        ).first()
        target = col("weight") * (
            (size_ratio * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", when(is_capped, cap).otherwise(least(target, cap))
            )
        is_capped = is_capped | (target > cap)
        prev_n_capped = n_capped


def _odds(probability: Column) -> Column:
    return try_divide(probability, 1 - probability)


def _add_sampling_rank(units: DataFrame, seed: int) -> DataFrame:
    """Add guaranteed copies (`whole`), words still to sample (`left`), a `rank` uniform on 0-1, and its `section`."""
    rate = nvl(try_divide("target", "source_size"), lit(0.0))
    base_copies = floor(rate)
    inclusion_prob = nvl(
        try_divide((rate - base_copies) * col("importance"), "mean_importance"),
        lit(0.0),
    )
    uniform = (
        shiftrightunsigned(xxhash64(lit(seed), *DOC_KEY_COLUMNS), 12) + 0.5
    ) / 2**52
    # Scaling by the source's average odds and converting odds to a probability both preserve the sort order.
    ratio = _odds(uniform) / _odds(inclusion_prob) * _odds(rate - base_copies)
    # Documents with inclusion probability 1 or 0 would tie at the endpoints, so spread them outside the range.
    rank = (
        when(inclusion_prob >= 1, -uniform)
        .when(inclusion_prob <= 0, 1 + uniform)
        .otherwise(ratio / (1 + ratio))
    )
    n_sections = least(ceil(col("n_units") / _DOCS_PER_SECTION), lit(_MAX_SECTIONS))
    return units.withColumns(
        {
            "whole": base_copies,
            "left": when(
                inclusion_prob > 0, col("target") - base_copies * col("source_size")
            ),
            "rank": rank,
            "section": floor(rank * n_sections),
        }
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    size_ratio: float = 1.0,
    max_copies: int = 2,
    importance: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute the `copies` of each document needed for a mix of `size_ratio` times the corpus word count.

    `weights` has columns `source` and `weight`. Sources missing from it are not sampled, and null is a valid source.
    No document gets more than `max_copies` copies. The probability of one copy beyond the guaranteed ones is
    proportional to `importance`, an expression over the columns of `docs`. It is uniform by default, and null or 0
    means no extra copy. Also adds `size` (the document's word count), `source_size` and the source's `target`.

    Null or blank text has size 0. Duplicate rows of a document are all counted and get the same number of copies. The
    result depends only on the rows and `seed`, not on row order or partitioning.
    """
    doc_frame = DocumentFrame(docs, ["source"])
    importance_col = lit(1.0) if importance is None else _clamp_non_negative(importance)
    keys = [*DOC_KEY_COLUMNS, "source_key"]
    units = materialize(
        docs.select(
            "doc_id",
            xxhash64("text"),
            _source_key(),
            word_count("text"),
            importance_col,
        )
        .toDF(*keys, "size", "importance")
        .groupBy(*keys, "size")
        .agg(F.sum("size").alias("words"), F.max("importance").alias("importance"))
    )
    # Decimal addition is order-independent, so reruns produce identical sums.
    weighted_words = F.sum(
        (col("words") * col("importance")).cast("decimal(38,12)")
    ).cast("double")
    sources = units.groupBy("source_key").agg(
        count("*").alias("n_units"),
        F.sum("words").alias("source_size"),
        try_divide(weighted_words, F.sum("words")).alias("mean_importance"),
    )
    source_weights = weights.groupBy(_source_key().alias("source_key")).agg(
        F.max("weight").cast("double").alias("weight")
    )
    weighted_sources = materialize(
        sources.join(source_weights, "source_key", "left").withColumn(
            "weight", _clamp_non_negative("weight")
        )
    )
    ranked = _add_sampling_rank(
        LookupTable(
            _allocate_word_targets(weighted_sources, size_ratio, max_copies),
            ["source_key"],
        ).join_to(units),
        seed,
    )
    cumulative = with_running_totals(
        ranked,
        "source_key",
        "section",
        ["rank", *DOC_KEY_COLUMNS],
        reached=col("words"),
    )
    is_sampled = (col("reached") - col("words") / 2 < col("left")).eqNullSafe(True)
    stat_columns = ["size", "source_size", "target"]
    copy_counts = cumulative.select(
        *keys,
        *stat_columns,
        (col("whole") + is_sampled.cast("int")).cast("int").alias("copies")
    )
    joined = join_null_safe(
        doc_frame.rows.withColumn("source_key", _source_key()), copy_counts, keys
    )
    return doc_frame.restore(
        joined, **{name: col(name) for name in (*stat_columns, "copies")}
    )


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Repeat each row `copies` times, numbering the copies from 1 in `copy`."""
    return mixed.where("copies > 0").withColumn(
        "copy", explode(sequence(lit(1), "copies"))
    )
