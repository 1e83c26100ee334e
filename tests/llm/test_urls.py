"""Tests for gradient-boosted trees and URL classification. All URLs are synthetic."""

import math
import random

import pytest
from pyspark.sql.functions import col, concat, lit

from spanloom.llm.boosting import BoostingParams, fit_ensemble
from spanloom.llm.queries import URL_RULES, url_verdicts
from spanloom.llm.urls import UrlModel, has_host_term, classify_urls
from tests.builders import make_df
from tests.llm.builders import collect_checking_passthrough, with_clashing_columns
from tests.support import assert_rows, physical_plan


def _make_labelled_urls_df(spark, seed: int, n_rows: int):
    rng = random.Random(seed)

    def make_word() -> str:
        return "".join(
            rng.choice("bdklmnrst") + rng.choice("aeio")
            for _ in range(rng.randint(2, 4))
        )

    row_factories = [
        lambda: (
            f"https://www.{make_word()}.test/{make_word()}/{make_word()}.html",
            False,
        ),
        lambda: (f"https://{make_word()}.example/{rng.randrange(99)}?page=2", False),
        lambda: (f"http://{rng.getrandbits(60):x}.test/{make_word()}", True),
        lambda: (
            f"https://{make_word()}.test/{make_word()}?a=1&b=2&c=3&d={make_word()}",
            True,
        ),
        lambda: (
            f"https://www.{make_word()}.invalid/{make_word()}/{make_word()}.html",
            True,
        ),
    ]
    return make_df(
        spark,
        "url string, blocked boolean",
        [rng.choice(row_factories)() for _ in range(n_rows)],
    )


@pytest.fixture(scope="module")
def untrained(spark):
    return UrlModel.fit(
        make_df(
            spark, "url string, blocked boolean", [("https://unlabelled.test/", None)]
        )
    )


def test_single_tree_matches_hand_computed_newton_step(spark):
    train_df = make_df(
        spark,
        "x int, noise int, label boolean",
        [(x, x % 2, x > 3) for x in range(8)] * 2,
    )
    (tree,) = fit_ensemble(
        train_df, ["x", "noise"], "label", BoostingParams(trees=1, shrinkage=1.0)
    ).trees
    assert tree.splits == {1: ("x", 3)}
    assert math.isclose(tree.values[3], 4 / (2 + 1)) and math.isclose(
        tree.values[2], -4 / (2 + 1)
    )


def test_classifies_unseen_urls_by_lexical_features_and_tld(spark):
    classified_df = classify_urls(
        _make_labelled_urls_df(spark, 2, 500),
        UrlModel.fit(_make_labelled_urls_df(spark, 1, 1000), BoostingParams(trees=4)),
    )
    assert (
        classified_df.where((col("verdict") == "block") != col("blocked")).count() <= 5
    )
    assert "Python" not in physical_plan(classified_df)


def test_parses_host_and_path_and_applies_longest_matching_rule(spark, untrained):
    long_path = "/" + "a1/" * 100_000
    cases = [
        (
            "HTTPS://WWW.Example.ORG/es/x?y=/en/1",
            "www.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        (
            "https://example.org/en/12#top",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("https://example.org/EN/1", "example.org", "/EN/1", "org/", "allow"),
        ("https://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        (
            "https://example.org?to=https://example.com/de/",
            "example.org",
            "",
            None,
            "allow",
        ),
        ("https://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
        (
            "x://É.example.com/de/\nmore",
            "É.example.com",
            "/de/\nmore",
            "com/de/",
            "block",
        ),
        (f"https://example.net{long_path}", "example.net", long_path, None, "allow"),
        ("example.com/de/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ] * 2
    pages = with_clashing_columns(
        make_df(spark, "url string", cases), "host", "rule", "risk"
    )
    classified_df = classify_urls(pages, untrained, URL_RULES)
    assert_rows(
        collect_checking_passthrough(
            classified_df, "url", "host", "path", "rule", "verdict"
        ),
        cases,
    )


def test_handles_empty_input(spark, untrained):
    assert classify_urls(make_df(spark, "url string", []), untrained).isEmpty()


def test_blocks_sample_spam_hosts_when_no_rule_matches(spark, data_dir):
    unmatched_df = url_verdicts(spark, str(data_dir / "sf0.01")).where("rule IS NULL")
    is_spam = has_host_term(concat(lit("https://"), "host"))
    assert_rows(
        unmatched_df.select(is_spam, "verdict").distinct(),
        [(True, "block"), (False, "allow")],
    )
