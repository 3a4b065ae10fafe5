"""Rebuild conversations from their event logs and format them for training. Native Spark only.

A log has the columns ``conv_id, message_id, seq, event, role, text``. ``seq``, of any orderable
type, orders the events of a conversation:

- ``message`` creates a message, ``edit`` replaces its text, and ``regenerate`` restarts it. Each
  discards the previous text and may supply new text.
- ``delta`` appends streamed text.
- ``delete`` removes the message, unless a later edit or regeneration restores it.

A turn is rendered as ``<|im_start|>role\\ntext<|im_end|>\\n``.
"""

from __future__ import annotations

import operator
import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinefold.llm.spans import extract_spans, bind_once, prefix_scan, span
from cinefold.operators.ordering import number_rows
from cinefold.operators.skew import Salting

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
EVENTS = ("message", "delta", "edit", "regenerate", "delete")


def escape_control_tokens(text: Column) -> Column:
    """Escape control tokens by inserting an extra backslash into each ``<|``, ``<\\|``, etc."""
    return F.regexp_replace(text, r"<(\\*+\|)", r"<\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+\|)", "<$1")


def format_chats(
    events: DataFrame,
    trained_roles: tuple[str, ...] = ("assistant",),
    max_turns: int | None = None,
) -> DataFrame:
    """Replay an event log and render it as ``conv_id, part, n_turns, text, loss_spans``.

    Each non-empty conversation produces one row or, with ``max_turns``, consecutive parts numbered
    from 0. Turns are ordered by ``seq``, role and text. Null is treated as a regular conversation id.
    Loss spans cover the escaped text of ``trained_roles``, excluding the turn markers. Roles are
    percent-encoded, so they may also contain any character. An empty log produces no rows. Long texts
    are never split, so a task needs enough memory for a few copies of the largest message.

    The log is shuffled once, by conversation. Hot conversations are instead partitioned by message
    and numbered in sorted blocks, so no task holds more than one output row's worth of their data.
    """
    log = events.select("conv_id", "message_id", "seq", "event", "role", "text")
    salting = Salting.measure(log, "conv_id")
    order_cols = ["seq", "role", "text"]
    regular_df = replay_events(log.filter(~salting.is_hot).repartition("conv_id"))
    hot_df = replay_events(log.filter(salting.is_hot))
    part = F.lit(0).cast("long")
    if max_turns:
        turn_window = Window.partitionBy("conv_id").orderBy(*order_cols)
        regular_df = regular_df.withColumn("place", F.row_number().over(turn_window))
        hot_df = number_rows(hot_df, ["conv_id"], order_cols)
        part = F.expr(f"(place - 1) DIV {max_turns}")
    return _render_messages(regular_df, part, trained_roles).union(
        _render_messages(hot_df, part, trained_roles)
    )


def replay_events(events: DataFrame) -> DataFrame:
    """Return each message's final state as ``conv_id, seq, role, text``, with its first event's ``seq``.

    Redelivered events are deduplicated. A null event type is treated as ``message``, and unknown
    types are ignored. Null text is treated as empty, as is the role if no event sets one. A null
    ``seq`` sorts first; ties put deltas last, then sort by event type, role and text. Events without
    a message id are grouped by ``seq``. Other columns are ignored.
    """
    event_type = F.coalesce("event", F.lit("message"))
    entry = F.struct(
        "seq",
        (event_type == "delta").alias("appends"),
        event_type.alias("event"),
        "role",
        "text",
    )
    logs = (
        events.filter(event_type.isin(*EVENTS))
        .groupBy(
            "conv_id",
            "message_id",
            F.when(F.isnull("message_id"), F.col("seq")).alias("lone_seq"),
        )
        .agg(F.sort_array(F.collect_set(entry)).alias("log"))
    )
    log = F.col("log")
    last_reset_idx = F.array_max(
        F.transform(log, lambda event, i: F.when(event["appends"], 0).otherwise(i))
    )
    return logs.filter(F.get(log, last_reset_idx)["event"] != "delete").select(
        "conv_id",
        log[0]["seq"].alias("seq"),
        F.coalesce(F.get(F.array_compact(log["role"]), 0), F.lit("")).alias("role"),
        F.array_join(F.slice(log["text"], last_reset_idx + 1, F.size(log)), "").alias(
            "text"
        ),
    )


def _render_messages(
    messages: DataFrame, part: Column, trained_roles: tuple[str, ...]
) -> DataFrame:
    role, text = F.col("role"), F.col("text")
    turn_struct = F.struct(
        "seq",
        F.concat(F.lit(TURN_START), F.url_encode(role), F.lit("\n")).alias("head"),
        escape_control_tokens(text).alias("body"),
        role.isin(*trained_roles).alias("trained"),
    )
    turns = F.col("turns")
    rendered = F.transform(
        turns, lambda turn: F.concat(turn["head"], turn["body"], F.lit(TURN_END))
    )
    lengths = F.transform(
        turns,
        lambda turn: F.length(turn["head"]) + F.length(turn["body"]) + len(TURN_END),
    )

    def to_loss_span(turn: Column, turn_end: Column) -> Column:
        end = turn_end - len(TURN_END)
        return F.when(turn["trained"], span(end - F.length(turn["body"]), end))

    grouped = messages.groupBy("conv_id", part.alias("part"))
    return grouped.agg(F.sort_array(F.collect_list(turn_struct)).alias("turns")).select(
        *("conv_id", "part"),
        F.size(turns).cast("long").alias("n_turns"),
        F.array_join(rendered, "").alias("text"),
        F.array_compact(
            F.zip_with(turns, prefix_scan(lengths, operator.add), to_loss_span)
        ).alias("loss_spans"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse formatted chat text back into the original ``role, text`` of each turn."""

    def parse_turn(parts: Column) -> Column:
        role = F.url_decode(F.substr(parts[0], F.lit(len(TURN_START) + 1)))
        return F.struct(role.alias("role"), unescape(parts[1]).alias("text"))

    turns = F.array_remove(F.split(formatted, re.escape(TURN_END)), "")
    return F.transform(
        turns, lambda turn: bind_once(F.split(turn, "\n", 2), parse_turn)
    )


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Extract and unescape the text covered by each loss span."""
    return F.transform(extract_spans(formatted, loss_spans), unescape)
