"""Deduplicate cumulative snapshots in a chat log and render the remaining conversations.

A service that logs the full history with every request stores each conversation once per turn.
Each turn is assigned a rolling hash of the conversation prefix that ends with it. A conversation
whose final hash matches an earlier prefix hash of another is a snapshot of that conversation and is
dropped with an anti-join. Only hashes are compared, the texts are shuffled once, and everything
runs in the JVM.

The input needs `conv_id`, `turn`, `role` and `text`; other columns are ignored. Turns are ordered
by turn number, nulls last, with ties broken by content hash. Only role and text are compared, so a
snapshot may use different turn numbers. A null role becomes `unknown`, null text becomes empty,
rows with a null `conv_id` form one conversation, and exact duplicate rows count once.
"""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    length,
    lit,
    max_by,
    row_number,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from gapmart.llm.expressions import array_cumsum, text_or_empty
from gapmart.operators.joins import lookup, prepare_lookup_table
from gapmart.operators.staging import checkpoint

# Conversations are partitioned into blocks of 2 ** 10 turn numbers so long ones do not cause skew.
_BLOCK_BITS = 10
_BLOCK_KEY_COLUMNS = ["conv_id", "block"]

# Each turn, and each prefix of turns, is identified by two independent 64-bit hashes.
_HASH_COLUMNS = ["hash_a", "hash_b"]


class ChatTemplate(NamedTuple):
    """Delimiters inserted before a turn's role, between the role and text, and after the text."""

    before_role: str
    before_text: str
    after_text: str


CHATML = ChatTemplate("<|im_start|>", "\n", "<|im_end|>\n")


def deduplicate_conversations(chat_log: DataFrame) -> DataFrame:
    """Return `conv_id` and `n_turns` for each conversation that is not a prefix of a longer one.

    Among identical conversations the lowest id is kept, and `n_copies` holds their count.
    """
    turns = checkpoint(_prepare_turns(chat_log).drop("role", "text").distinct())
    numbered_turns = _add_running_totals(
        turns, {"position": lit(1)}, F.sum, lambda a, b: a + b
    )
    positional_hashes = {name: xxhash64("position", name) for name in _HASH_COLUMNS}
    prefixes = _add_running_totals(
        numbered_turns, positional_hashes, bit_xor, lambda a, b: a.bitwiseXOR(b)
    )

    prefix_key = ["position", *_HASH_COLUMNS]
    conversations = prefixes.groupBy("conv_id").agg(
        *[max_by(c, "position").alias(c) for c in prefix_key]
    )
    deduplicated = conversations.groupBy(*prefix_key).agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("n_copies")
    )
    deduplicated = checkpoint(deduplicated)

    # A prefix is a snapshot if more conversations start with it than end at it.
    prefix_counts = prefixes.groupBy(*prefix_key).agg(count("*").alias("reached"))
    snapshots = prefix_counts.join(deduplicated, prefix_key).filter(
        col("reached") > col("n_copies")
    )
    maximal = deduplicated.join(snapshots.select(*prefix_key), prefix_key, "left_anti")
    return maximal.select("conv_id", col("position").alias("n_turns"), "n_copies")


def render_conversations(
    chat_log: DataFrame,
    template: ChatTemplate = CHATML,
    trained_role: str = "assistant",
) -> DataFrame:
    """Render the deduplicated conversations as training text.

    Returns `conv_id`, `part`, `n_turns`, `n_copies`, `text` and `trained_spans`, which holds the
    `start` and `end` code point offsets of each `trained_role` message. A conversation with turn
    numbers above 1,023, or with unnumbered turns, is split into parts numbered from 0.
    Concatenating the parts in order gives the full conversation.
    """
    turns = _prepare_turns(chat_log)
    conversation_window = Window.partitionBy("conv_id").orderBy("block")
    blocks = (
        turns.select(*_BLOCK_KEY_COLUMNS)
        .distinct()
        .withColumn("part", row_number().over(conversation_window) - 1)
    )
    retained_blocks = prepare_lookup_table(
        lookup(blocks, deduplicate_conversations(chat_log), ["conv_id"], "inner")
    )

    turn_struct = struct("turn", *_HASH_COLUMNS, "role", "text")
    grouped = lookup(turns, retained_blocks, _BLOCK_KEY_COLUMNS, "inner").groupBy(
        "conv_id", "part", "n_turns", "n_copies"
    )
    parts = grouped.agg(sort_array(collect_set(turn_struct)).alias("turns"))

    def render_turn(turn: Column) -> Column:
        before_role, before_text, after_text = map(lit, template)
        return concat(before_role, turn.role, before_text, turn.text, after_text)

    def get_trained_span(turn: Column, turn_end: Column) -> Column:
        end = turn_end - len(template.after_text)
        span = struct((end - length(turn.text)).alias("start"), end.alias("end"))
        return when(turn.role == trained_role, span)

    turn_ends = array_cumsum(transform("turns", lambda turn: length(render_turn(turn))))
    return parts.withColumns(
        {
            "text": array_join(transform("turns", render_turn), ""),
            "trained_spans": array_compact(
                zip_with("turns", turn_ends, get_trained_span)
            ),
        }
    ).drop("turns")


def _prepare_turns(chat_log: DataFrame) -> DataFrame:
    role = coalesce("role", lit("unknown"))
    text = text_or_empty()
    block = coalesce(shiftright(col("turn").cast("long"), _BLOCK_BITS), lit(2**63 - 1))
    hashes = [xxhash64(lit(name), role, text).alias(name) for name in _HASH_COLUMNS]
    return chat_log.select(
        "conv_id",
        block.alias("block"),
        "turn",
        role.alias("role"),
        text.alias("text"),
        *hashes,
    )


def _add_running_totals(
    turns: DataFrame,
    values: Mapping[str, Column],
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Set each column in `values` to its running aggregate over the conversation up to this turn.

    Aggregates are computed within blocks, then across them, so no task holds a whole conversation.
    """
    carry_columns = {name: f"carried_{name}" for name in values}
    block_totals = turns.groupBy(*_BLOCK_KEY_COLUMNS).agg(
        *[aggregate(v).alias(name) for name, v in values.items()]
    )
    conversation_window = Window.partitionBy("conv_id").orderBy("block")
    preceding_blocks = conversation_window.rowsBetween(Window.unboundedPreceding, -1)
    carries = block_totals.select(
        *_BLOCK_KEY_COLUMNS,
        *[
            aggregate(n).over(preceding_blocks).alias(c)
            for n, c in carry_columns.items()
        ],
    )
    joined = lookup(
        turns,
        prepare_lookup_table(carries.dropna(subset=list(carry_columns.values()))),
        _BLOCK_KEY_COLUMNS,
    )

    block_window = Window.partitionBy(*_BLOCK_KEY_COLUMNS).orderBy(
        "turn", *_HASH_COLUMNS
    )
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = {
        name: combine(
            aggregate(value).over(running_window), zeroifnull(carry_columns[name])
        )
        for name, value in values.items()
    }
    return checkpoint(joined.withColumns(running_totals).drop(*carry_columns.values()))
