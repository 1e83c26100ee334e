"""Tests that queries expressible in plain SQL match their reference SQL."""

import pytest

from spanloom.llm.queries import near_duplicate_groups, rendered_conversations
from spanloom.plans.catalog import load_reference_sql
from tests.support import assert_matches_sql


@pytest.mark.parametrize(
    "query",
    [rendered_conversations, near_duplicate_groups],
    ids=lambda query: query.__name__,
)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(
        query(spark, str(data_dir / "sf0.01")),
        load_reference_sql(query),
        data_dir / "sf0.01",
    )
