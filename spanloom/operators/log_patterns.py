"""Mine templates from log messages so that search results can be summarized as a few patterns.

Obvious variables are masked first, reducing the logs to far fewer distinct patterns before any shuffle.
Remaining variables are detected by counting the distinct tokens at each position across otherwise identical
messages. Message frequency is ignored, so rare events keep their own pattern.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    bit_xor,
    bool_or,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    posexplode,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from spanloom.functions.json_text import strip_whitespace
from spanloom.functions.predicates import is_error_log
from spanloom.operators.sizing import materialize
from spanloom.operators.skew import Skew, salted_join

WILDCARD = "<*>"

# Minimum number of distinct tokens at a position for it to be treated as a variable.
MIN_VARIANTS = 8

_DELIMITERS = r'\s=,"{}\[\]'

# (regex, replacement) pairs, applied in order: JSON values, tokens containing a digit, consecutive duplicate
# lines such as masked stack trace frames, and consecutive whitespace.
_MASKS = (
    (
        r'":\s*+(?:"(?:[^"\\]++|\\.)*+"|-?[0-9][0-9.eE+-]*+|true|false|null)',
        f'":{WILDCARD}',
    ),
    (rf"(?<![^{_DELIMITERS}])[^{_DELIMITERS}0-9]*+[0-9][^{_DELIMITERS}]*+", WILDCARD),
    (r"(\n[^\n]*+)(?:\1(?![^\n]))++", "$1"),
    (r"\s++", " "),
)


def mask_variables(body: Column) -> Column:
    """Return the full log message with obvious variables replaced by wildcards."""
    for pattern, replacement in _MASKS:
        body = regexp_replace(body, pattern, replacement)
    return strip_whitespace(body)


def _tokenize_patterns(templates: DataFrame) -> DataFrame:
    """Explode each distinct `pattern` into one row per token. Rows carry hashes of the message, not its full text."""
    tokenized_df = (
        templates.select("pattern")
        .distinct()
        .select(_digest("pattern"), split("pattern", " ").alias("words"))
    )
    token_hashes = transform("words", lambda token, position: xxhash64(position, token))
    message_hash = aggregate(
        token_hashes,
        xxhash64(size("words")),
        lambda acc, token_hash: acc.bitwiseXOR(token_hash),
    )
    hashed_df = tokenized_df.withColumns(
        {"length": size("words"), "whole": message_hash}
    )
    return hashed_df.select(
        "digest", "length", "whole", posexplode("words").alias("position", "text")
    )


def _digest(column: str) -> Column:
    return unhex(sha2(column, 256)).alias("digest")


def _with_group_aggregate(
    words: DataFrame, keys: list[str], agg_expr: Column
) -> DataFrame:
    """Aggregate tokens by `keys` and join the result back to each token row."""
    return salted_join(words, words.groupBy(*keys).agg(agg_expr), Skew.of(words, keys))


def _with_single_token_context(words: DataFrame) -> DataFrame:
    """Add `context`, the hash of the message excluding the current token."""
    return words.withColumn(
        "context", col("whole").bitwiseXOR(xxhash64("position", "text"))
    )


def _with_rare_token_context(words: DataFrame) -> DataFrame:
    """Add `context`, which for a rare token is the hash of the message excluding all rare tokens.

    This allows multiple variables to be detected in one message. The message must contain at least one common
    token as an anchor; otherwise all unique messages of the same length would collapse into one template.
    """
    token_keys = ["length", "position", "text"]
    flagged_df = _with_group_aggregate(
        materialize(words), token_keys, (count("*") < MIN_VARIANTS).alias("is_rare")
    )
    message_window = Window.partitionBy("digest")
    is_rare = col("is_rare")
    rare_tokens_hash = bit_xor(when(is_rare, xxhash64("position", "text"))).over(
        message_window
    )
    has_anchor = bool_or(~is_rare & (col("text") != WILDCARD)).over(message_window)
    return flagged_df.withColumn(
        "context",
        col("whole").bitwiseXOR(
            when(is_rare & has_anchor, rare_tokens_hash).otherwise(0)
        ),
    )


def _generalize_patterns(
    templates: DataFrame, with_context: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Replace tokens in each `pattern` with wildcards at positions that vary within the same context."""
    words = materialize(with_context(_tokenize_patterns(templates)))
    variant_counts_df = _with_group_aggregate(
        words, ["context", "position"], count_distinct("text").alias("variants")
    )
    masked_token = (
        when(col("variants") >= MIN_VARIANTS, WILDCARD)
        .otherwise(col("text"))
        .alias("shown")
    )
    ordered_tokens = sort_array(collect_list(struct("position", masked_token)))["shown"]
    generalized_df = variant_counts_df.groupBy("digest").agg(
        array_join(ordered_tokens, " ").alias("pattern")
    )
    keyed_df = templates.select("*", _digest("pattern")).drop("pattern")
    return materialize(keyed_df.join(generalized_df, "digest", "left").drop("digest"))


def count_patterns(logs: DataFrame) -> DataFrame:
    """Return the log count, error count, time range and an example message per service and `pattern`.

    Logs without a body have a null pattern.
    """
    masked_df = logs.groupBy(
        "service_name", mask_variables(col("body")).alias("pattern")
    ).agg(
        count("*").alias("log_count"),
        count_if(is_error_log()).alias("error_logs"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.min("body").alias("example"),
    )
    templates = reduce(
        _generalize_patterns,
        (
            _with_rare_token_context,
            _with_single_token_context,
            _with_single_token_context,
        ),
        materialize(masked_df),
    )
    return templates.groupBy("service_name", "pattern").agg(
        F.sum("log_count").alias("log_count"),
        F.sum("error_logs").alias("error_logs"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.min("example").alias("example"),
    )
