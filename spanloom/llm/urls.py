"""URL filtering: allow or block pages by explicit rules, falling back to gradient-boosted trees when none matches.

The model uses only lexical URL features, so it also detects hosts that are not yet on any blocklist.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    arrays_overlap,
    avg,
    col,
    count_if,
    floor,
    least,
    length,
    lit,
    log2,
    lower,
    nvl,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    transform,
    translate,
    try_divide,
    when,
)

from spanloom.llm.boosting import BoostingParams, Ensemble, fit_ensemble
from spanloom.llm.corpus import PassthroughFrame
from spanloom.operators.sizing import with_column_evaluated_once, materialize
from spanloom.operators.skew import LookupTable

ALLOW, BLOCK = "allow", "block"

# Hostname keywords that indicate advertising, adult, gambling, loan, pharmacy and counterfeit sites.
SPAM_TERMS = (
    "ads adult bet bets betting casino escort jackpot loans payday pills poker porn replica slots spam viagra warez xxx"
).split()

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_MAX_FEATURE_VALUE = 255
_SUFFIX_COLUMNS = ("host_suffix", "path_suffix")

# Each suffix's block rate is smoothed towards the overall rate, which is weighted as this many labelled URLs.
_SMOOTHING = 20


class Rule(NamedTuple):
    """An allow or block rule matching a host and all its subdomains, for paths that start with `path`."""

    verdict: str
    host: str
    path: str = "/"


def extract_host(url: Column) -> Column:
    """Extract the text from the first `://` up to `/`, `?` or `#`, lowercasing A-Z. Empty if null or without `://`."""
    host = regexp_extract(nvl(url, lit("")), _HOST_AND_PATH_PATTERN, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the text after the host up to `?` or `#`. Empty if the URL is null or has no `://`."""
    return regexp_extract(nvl(url, lit("")), _HOST_AND_PATH_PATTERN, 2)


def has_host_term(url: Column, terms: Sequence[str] = SPAM_TERMS) -> Column:
    """Check whether the host contains any of `terms` as a whole word. Useful as a weak label when no reviewed labels exist."""
    return arrays_overlap(split(extract_host(url), "[^a-z]+"), lit(list(terms)))


def _entropy(text: Column) -> Column:
    """Compute character-level Shannon entropy in bits, using the run lengths of the sorted characters as counts."""
    sorted_chars = array_join(sort_array(split(text, "")), "")
    counts = transform(
        regexp_extract_all(sorted_chars, lit(r"(?s)(.)\1*+"), 0),
        lambda run: length(run),
    )
    weighted_log_sum = aggregate(
        counts, lit(0.0), lambda acc, count: acc + count * log2(count)
    )
    return log2(length(text)) - try_divide(weighted_log_sum, length(text))


def _lexical_features() -> dict[str, Column]:
    url = col("address")
    host = col("host")
    path = col("path")

    def count_matches(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    return {
        "url_length": length(url) / 4,
        "host_length": length(host),
        "host_depth": count_matches(host, r"[^.]+"),
        "path_depth": count_matches(path, r"[^/]+"),
        "host_hyphens": count_matches(host, "-"),
        "digit_percent": try_divide(100.0 * count_matches(url, r"\d"), length(url)),
        "host_digit_percent": try_divide(
            100.0 * count_matches(host, r"\d"), length(host)
        ),
        "entropy_tenths": 10 * _entropy(url),
        "host_entropy_tenths": 10 * _entropy(host),
        "parameters": count_matches(
            regexp_extract(url, r"^[^?#]*\?([^#]*)", 1), r"[^&;]+"
        ),
    }


def _bin_feature(value: Column) -> Column:
    return least(floor(nvl(value, lit(0)) + 0.5), lit(_MAX_FEATURE_VALUE)).cast("int")


def _with_url_features(df: DataFrame) -> DataFrame:
    url = col("url")
    parsed_df = df.withColumns(
        {
            "address": nvl(url, lit("")),
            "host": extract_host(url),
            "path": extract_path(url),
        }
    )
    suffixes = {
        "host_suffix": regexp_extract("host", r"\.([^.:]*+)(:\d*)?$", 1),
        "path_suffix": lower(regexp_extract("path", r"\.(\w{1,8})$", 1)),
    }
    return parsed_df.withColumns(
        suffixes
        | {name: _bin_feature(value) for name, value in _lexical_features().items()}
    )


def _suffix_statistics(
    labelled_df: DataFrame, suffix_col: str, overall_rate: float
) -> LookupTable:
    """Compute each suffix's log-scaled label count and smoothed block percentage plus one. Unseen suffixes get 0 for both."""
    smoothed_rate = (count_if("blocked") + _SMOOTHING * overall_rate) / (
        F.count("*") + _SMOOTHING
    )
    statistics_df = labelled_df.groupBy(suffix_col).agg(
        _bin_feature(log2(F.count("*") + 1)).alias(f"{suffix_col}_support"),
        _bin_feature(100 * smoothed_rate + 1).alias(f"{suffix_col}_risk"),
    )
    return LookupTable(statistics_df, [suffix_col])


def _statistic_names() -> list[str]:
    return [
        f"{suffix_col}_{statistic}"
        for suffix_col in _SUFFIX_COLUMNS
        for statistic in ("support", "risk")
    ]


def _with_statistics(
    features_df: DataFrame, statistics: Sequence[LookupTable]
) -> DataFrame:
    for lookup in statistics:
        features_df = lookup.join_to(features_df, "left")
    return features_df.fillna(0, _statistic_names())


@dataclass(frozen=True)
class UrlModel:
    """Gradient-boosted trees, with the top-level domain and file extension statistics used to train them."""

    ensemble: Ensemble
    suffix_statistics: Sequence[LookupTable]

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, params: BoostingParams = BoostingParams()
    ) -> "UrlModel":
        """Train on `url` and `blocked`, ignoring rows with null labels. If no rows remain, the model allows every URL."""
        lexical_cols = list(_lexical_features())
        train_df = _with_url_features(
            labelled_df.select("url", "blocked").where(col("blocked").isNotNull())
        )
        train_df = materialize(
            train_df.select("blocked", *_SUFFIX_COLUMNS, *lexical_cols)
        )
        overall_rate = train_df.agg(avg(col("blocked").cast("int"))).first()[0] or 0.0
        statistics = [
            _suffix_statistics(train_df, suffix_col, overall_rate)
            for suffix_col in _SUFFIX_COLUMNS
        ]
        feature_cols = [*lexical_cols, *_statistic_names()]
        return cls(
            fit_ensemble(
                _with_statistics(train_df, statistics), feature_cols, "blocked", params
            ),
            statistics,
        )


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    host, path = col("host"), col("path")
    matched_rule = when(
        lit(False), struct(lit("").alias("name"), lit("").alias("verdict"))
    )
    for rule in sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
    ):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        rule_struct = struct(
            lit(rule.host + rule.path).alias("name"), lit(rule.verdict).alias("verdict")
        )
        matched_rule = matched_rule.when(is_match, rule_struct)
    return matched_rule


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict` and `risk` columns to a DataFrame with a `url` column.

    The longest matching rule applies, and block rules take precedence on ties. If no rule matches, a URL is blocked
    when `risk`, the predicted probability, exceeds `threshold`. Rows are classified independently. Null or malformed
    URLs have an empty host and path and match no rule. They are still scored as usual, as are very long URLs.
    """
    passthrough = PassthroughFrame(pages, ["url"])
    features_df = _with_statistics(
        _with_url_features(passthrough.rows), model.suffix_statistics
    )
    scored_df = with_column_evaluated_once(
        features_df, "risk", model.ensemble.probability()
    ).withColumn("rule", _longest_matching_rule(rules))
    return passthrough.restore(
        scored_df,
        host=col("host"),
        path=col("path"),
        rule=col("rule.name"),
        verdict=nvl(
            "rule.verdict", when(col("risk") > threshold, BLOCK).otherwise(ALLOW)
        ),
        risk=col("risk"),
    )
