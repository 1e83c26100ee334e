"""Convert chat logs into training text.

A service that logs each request with its history stores a conversation once per exchange, with each copy a prefix
of the next. Training on all copies would oversample the early turns, so only the longest are rendered.

Input turns have the columns `conv_id`, `turn`, `role` and `text`. Rows with a null `conv_id` are dropped. A null
role defaults to `unknown`, null text defaults to an empty string, and duplicate rows are removed. Turns are ordered
by `turn` (nulls last), with ties broken by role and text. Other columns are ignored.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    count,
    expr,
    isnotnull,
    length,
    lit,
    replace,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from spanloom.operators.sections import with_running_totals
from spanloom.operators.skew import Skew

# To limit skew, very long conversations are numbered and hashed in sections of this many turn numbers.
_TURNS_PER_SECTION = 1024

# Turns with a null turn number go in a separate section that sorts last.
_LAST_SECTION = 2**62


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as `opening`, role, newline, text, `closing`, newline."""

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    trained_role: str = "assistant"

    def defused(self, column: str) -> Column:
        """Escape template markers in a role or text column by inserting a space, so they cannot be read as turn delimiters."""
        escaped = col(column)
        for marker in (self.opening, self.closing):
            escaped = replace(escaped, lit(marker), lit(f"{marker[:1]} {marker[1:]}"))
        return escaped


def add_turn_positions(turns: DataFrame) -> DataFrame:
    """Deduplicate turns and add each turn's 1-based `position` within its conversation.

    Non-skewed conversations are shuffled once by `conv_id`, so later steps do not need to shuffle their text again.
    """
    sort_order = [asc_nulls_last("turn"), "role", "text"]

    def number_with_window(df: DataFrame) -> DataFrame:
        position = row_number().over(Window.partitionBy("conv_id").orderBy(*sort_order))
        return (
            df.repartition("conv_id")
            .distinct()
            .withColumn("position", position.cast("bigint"))
        )

    def number_by_section(df: DataFrame) -> DataFrame:
        sectioned_df = df.distinct().withColumn(
            "section", expr(f"nvl(turn div {_TURNS_PER_SECTION}, {_LAST_SECTION})")
        )
        return with_running_totals(
            sectioned_df, "conv_id", "section", sort_order, position=lit(1)
        ).drop("section")

    filled_df = turns.selectExpr(
        "conv_id", "turn", "nvl(role, 'unknown') AS role", "nvl(text, '') AS text"
    )
    valid_df = filled_df.where(isnotnull("conv_id"))
    return Skew.of(valid_df, ["conv_id"]).route(
        valid_df, number_with_window, number_by_section
    )


def drop_prefix_conversations(turns: DataFrame) -> DataFrame:
    """Drop conversations that are a prefix of a longer one, and return the remaining turns with their positions.

    Conversations are compared by the roles and texts of their turns, in order. Among exact duplicates, the one with
    the smallest ID is kept.
    """
    numbered_turns = add_turn_positions(turns)
    hash_columns = {
        salt: xxhash64(lit(salt), "position", "role", "text").cast("decimal(38,0)")
        for salt in ("a", "b")
    }
    turn_hashes = numbered_turns.withColumns(
        hash_columns | {"section": expr(f"position div {_TURNS_PER_SECTION}")}
    ).drop("role", "text")
    # A prefix's hash is the sum of its turn hashes under each of two salts, so it can be computed as a running total.
    cumulative_hashes = with_running_totals(
        turn_hashes,
        "conv_id",
        "section",
        ["position"],
        hash_a=col("a"),
        hash_b=col("b"),
    )
    prefix_hashes = (
        cumulative_hashes.where("position > 1")
        .selectExpr("hash_a - a AS hash_a", "hash_b - b AS hash_b")
        .distinct()
    )
    conversation_hashes = turn_hashes.groupBy("conv_id").agg(
        F.sum("a").alias("hash_a"), F.sum("b").alias("hash_b")
    )
    deduplicated_df = conversation_hashes.groupBy("hash_a", "hash_b").agg(
        F.min("conv_id").alias("conv_id")
    )
    return numbered_turns.join(
        deduplicated_df.join(prefix_hashes, ["hash_a", "hash_b"], "left_anti"),
        "conv_id",
        "left_semi",
    )


def render_conversations(
    numbered_turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = 1024,
) -> DataFrame:
    """Render numbered turns as text, returning `conv_id`, `part`, `n_turns`, `text` and `trained_spans`.

    `trained_spans` holds the 0-based, half-open character ranges used as training targets: the trained role's
    texts and their closing markers. To bound row size, a conversation with more than `part_turns` turns is split
    across multiple rows, with `part` numbered from 0.
    """
    header = concat(lit(template.opening), template.defused("role"), lit("\n"))
    body = concat(template.defused("text"), lit(template.closing))
    rendered_turns = numbered_turns.select(
        "conv_id",
        "position",
        expr(f"(position - 1) div {part_turns}").alias("part"),
        concat(header, body, lit("\n")).alias("piece"),
        when(col("role") == template.trained_role, length(body)).alias("n_trained"),
    )
    end_offset = (
        F.sum(length("piece")).over(
            Window.partitionBy("conv_id", "part").orderBy("position")
        )
        - 1
    )
    span = struct((col("stop") - col("n_trained")).alias("start"), "stop")
    return (
        rendered_turns.withColumn("stop", end_offset)
        .groupBy("conv_id", "part")
        .agg(
            count("*").alias("n_turns"),
            array_join(
                sort_array(collect_list(struct("position", "piece")))["piece"], ""
            ).alias("text"),
            sort_array(collect_list(when(col("n_trained").isNotNull(), span))).alias(
                "trained_spans"
            ),
        )
    )
