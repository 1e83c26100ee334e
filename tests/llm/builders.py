"""Builders for small test corpora. All text is synthetic."""

import random
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from spanloom.llm.corpus import TABLE_SCHEMAS
from tests.builders import make_df

# Column names that the operators use internally, or that Spark parses specially.
CLASHING_COLUMNS = (
    "text_hash _other_0 _twin_doc_id source_key lines spans kept content start stop rank section copy lane node group "
    "weight words address host_suffix a.b"
).split()


def make_prose(n_words: int, seed: object, words_per_line: int = 10**9) -> str:
    rng = random.Random(str(seed))
    words = [
        "".join(rng.choices(string.ascii_lowercase + "éß", k=rng.randint(2, 11)))
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[i : i + words_per_line]) + "."
        for i in range(0, n_words, words_per_line)
    )


def replace_random_words(text: str, n_edits: int, seed: object) -> str:
    """Return the text with `n_edits` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_df(spark, "doc_id bigint, text string", enumerate(texts))


REPEATED = make_prose(80, "repeated", 10)
LONG = make_prose(120_000, "long", 12)

EDGE_CASE_ROWS = [
    (1, None, None, None, None),
    (2, "", "en", "a", 0),
    (3, " \n\t\n ", "en", "a", 5),
    (4, REPEATED, "en", "a", len(REPEATED)),
    (4, REPEATED, "en", "a", len(REPEATED)),
    (5, REPEATED, None, "b", None),
    (None, REPEATED, "en", None, len(REPEATED)),
    (None, "alone", "en", "b", 5),
    (6, LONG, "en", "b", len(LONG)),
    (7, "one id", "en", "a", 6),
    (7, "two texts", "en", "a", 9),
]


def with_clashing_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add clashing columns whose values are their own names. The operator is expected to overwrite `output_columns`."""
    return df.select(
        "*",
        *[
            lit(name).alias(name)
            for name in dict.fromkeys([*CLASHING_COLUMNS, *output_columns])
        ],
    )


def make_edge_case_documents(spark: SparkSession, *output_columns: str) -> DataFrame:
    """Build documents with nulls in every column, empty and very long texts, duplicate rows and ids, and clashing columns."""
    return with_clashing_columns(
        make_df(spark, TABLE_SCHEMAS["documents"], EDGE_CASE_ROWS), *output_columns
    )


def collect_checking_passthrough(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect `columns` as tuples, asserting that the other clashing columns passed through unchanged."""
    rows = result.collect()
    assert len(set(result.columns)) == len(result.columns)
    assert all(
        row[name] == name
        for row in rows
        for name in CLASHING_COLUMNS
        if name not in columns
    )
    return [tuple(row[name] for name in columns) for row in rows]
