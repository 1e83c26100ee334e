"""Pre-filter a large table before any shuffle, using a Bloom filter built from a smaller table's keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr

from spanloom.session import get_broadcast_threshold

# Four keys per 64-bit word and five bits per key give a false positive rate of about 1 in 200.
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 5
_BYTES_PER_WORD = 16

# At this many keys per word, nearly every bit is set.
_SATURATING_KEYS = 32


def possibly_among(
    rows: DataFrame,
    members: DataFrame,
    keys: Sequence[str],
    n_members: int | None = None,
) -> DataFrame:
    """Return all `rows` whose keys occur in `members`, plus some false positives, using a blocked Bloom filter.

    The filter size is capped at `spark.spanloom.broadcastBytes`. Once the member count exceeds a quarter of that
    value, the false positive rate rises, and a saturated filter is skipped entirely.
    Triggers a count of `members` unless `n_members` is provided.
    """
    if n_members is None:
        n_members = members.count()
    n_words = max(
        min(
            n_members // _KEYS_PER_WORD,
            get_broadcast_threshold(rows.sparkSession) // _BYTES_PER_WORD,
        ),
        1,
    )
    if n_members > _SATURATING_KEYS * n_words:
        return rows
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = expr(
        f"shiftrightunsigned({key_hash}, {6 * _BITS_PER_KEY}) % {n_words}"
    )
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({key_hash}, {6 * n}) & 63))"
            for n in range(_BITS_PER_KEY)
        )
    )
    bloom_filter_df = members.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    has_all_bits = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return rows.join(broadcast(bloom_filter_df), has_all_bits, "left_semi")
