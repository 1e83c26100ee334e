"""Weighted MinHash fingerprints for estimating the similarity of two texts from their term counts.

Each fingerprint position is one draw of improved consistent weighted sampling (Ioffe, 2010). Two texts agree on a
draw with probability equal to their generalised Jaccard similarity: the sum over all terms of the minimum count,
divided by the sum of the maximum count.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    btrim,
    col,
    expr,
    get,
    length,
    lit,
    lower,
    lpad,
    nvl,
    pmod,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    split,
    substring,
    transform,
    xxhash64,
)

_WHITESPACE = " \t\n\v\f\r"

# Each draw is stored as 16 bits, so different draws collide with probability 1 / 65,536.
_HEX_DIGITS_PER_DRAW = 4

# A text's minimum hash value times its word count is exponentially distributed, and exceeds this once in 10^10 draws.
_PRUNE_THRESHOLD = 23


def _term_counts(docs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per distinct term of each text, counting run lengths in the sorted words to avoid a shuffle."""
    text = btrim(lower(nvl("text", lit(""))), lit(_WHITESPACE))
    hashes = transform(split(text, f"[{_WHITESPACE}]+"), lambda word: xxhash64(word))
    words = col("words")
    run_bounds = F.filter(
        sequence(lit(0), size(words)),
        lambda i: ~get(words, i).eqNullSafe(get(words, i - 1)),
    )
    return (
        docs.select(*keys, sort_array(hashes).alias("words"))
        .withColumn("bounds", run_bounds)
        .select("*", posexplode_outer("bounds").alias("number", "start"))
        .where(col("start") < size(words))
        .select(
            *keys,
            get(words, "start").alias("term"),
            (get("bounds", col("number") + 1) - col("start"))
            .cast("double")
            .alias("weight"),
            (_PRUNE_THRESHOLD / size(words)).alias("hopeless"),
        )
    )


def _uniform_sql(source: str, lowest_bit: int, n_bits: int) -> str:
    """Build a SQL expression that maps `n_bits` bits of a hash to a uniform value in the open interval (0, 1)."""
    return f"(((shiftright({source}, {lowest_bit}) & {2**n_bits - 1}) + 0.5D) * {2.0**-n_bits!r}D)"


def _weighted_minhash_value(draw: int) -> Column:
    """Compute a term's hash value for one draw, or null if it is pruned. The minimum over a text's terms is selected.

    Four uniform values, determined by the term and the draw, give the algorithm's variables: r = -ln(u1 u2) and
    c = -ln(u3 u4) are Gamma(2, 1), and beta = -ln(u1) / r is uniform and independent of r. With
    t = floor(ln(weight) / r + beta), the hash value c / exp(r (t - beta + 1)) equals c u2 (u1 u2)^t. It depends on
    the weight only through t, so the minimum value itself identifies the sample (term, t).
    """
    hash_a = f"xxhash64(term ^ xxhash64({draw}))"
    hash_b = f"xxhash64(term ^ xxhash64({~draw}))"
    u1 = _uniform_sql(hash_b, 0, 32)
    u2 = _uniform_sql(hash_a, 36, 28)
    u3 = _uniform_sql(hash_a, 18, 18)
    u4 = _uniform_sql(hash_a, 0, 18)
    c, step = f"-ln({u3} * {u4})", f"({u1} * {u2})"
    # Avoid slow logarithms: detect t = 0 and t = 1 by comparison, and prune most terms using 1 - u3 u4, a lower
    # bound on c. The `hopeless` column holds the pruning cutoff.
    fast_paths = [
        f"WHEN weight * {scale} < 1 THEN if((1 - {u3} * {u4}) * {scale} < hopeless, {c} * {scale}, NULL)"
        for scale in (u2, f"{u2} * {step}")
    ]
    return expr(
        f"CASE {' '.join(fast_paths)} ELSE {c} * {u2} * pow({step}, floor(log({step}, {u1} / weight))) END"
    )


def fingerprint_texts(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",), draws: int = 64
) -> DataFrame:
    """Return the `keys` columns and a `fingerprint` of the full `text`, with four hex digits for each of `draws`.

    Words are split on ASCII whitespace, and case is ignored. Null, empty and blank texts share one fingerprint that
    is distinct from all others. Rows with the same keys and text are deduplicated; keys may be null. Only
    fingerprints are shuffled, and no shuffle is needed if `docs` is already partitioned by a subset of the keys.
    """
    key_aliases = [f"key_{i}" for i in range(len(keys))]
    texts = docs.select(*keys, xxhash64("text"), "text").toDF(
        *key_aliases, "text_hash", "text"
    )
    min_hashes = array(
        *[F.min(_weighted_minhash_value(draw)) for draw in range(draws)]
    ).alias("winners")
    signatures = (
        _term_counts(texts, [*key_aliases, "text_hash"])
        .groupBy(*key_aliases, "text_hash")
        .agg(min_hashes)
    )
    hex_digits = transform(
        "winners",
        lambda min_hash: lpad(
            F.hex(pmod(F.hash(min_hash), 16**_HEX_DIGITS_PER_DRAW)),
            _HEX_DIGITS_PER_DRAW,
            "0",
        ),
    )
    return signatures.select(*key_aliases, lower(array_join(hex_digits, ""))).toDF(
        *keys, "fingerprint"
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching draws in two equal-length fingerprints, or null if either is null."""
    starts = sequence(lit(1), length(left), lit(_HEX_DIGITS_PER_DRAW))
    matches = transform(
        starts,
        lambda pos: substring(left, pos, _HEX_DIGITS_PER_DRAW)
        == substring(right, pos, _HEX_DIGITS_PER_DRAW),
    )
    return aggregate(
        matches, lit(0), lambda acc, is_match: acc + is_match.cast("int")
    ) / size(starts)
