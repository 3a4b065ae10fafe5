"""Tests for chat event replay and formatting. All messages are synthetic."""

from __future__ import annotations

import random

import pytest

from cinefold.llm.chat import replay_events, format_chats
from tests.comparison import assert_rows
from tests.llm.corpus import with_conflicting_columns

SCHEMA = (
    "conv_id long, message_id long, seq long, event string, role string, text string"
)


def test_applies_deltas_edits_and_regenerations(spark):
    event_rows = [
        (1, 10, 1, "message", "user", "helo"),
        (1, 11, 2, "message", "assistant", None),
        (1, 11, 3, "delta", None, "wrong"),
        (1, 10, 4, "edit", None, "hello"),
        (1, 11, 5, "regenerate", None, None),
        (1, 11, 6, "delta", None, "h"),
        (1, 11, 7, "delta", None, "i"),
        (1, 11, 7, "delta", None, "i"),
        (1, 12, 8, "message", "user", "oops"),
        (1, 12, 9, "delete", None, None),
        (1, 11, 10, "typing", None, "..."),
    ]
    expected_text = (
        "<|im_start|>user\nhello<|im_end|>\n<|im_start|>assistant\nhi<|im_end|>\n"
    )
    formatted = format_chats(
        with_conflicting_columns(spark.createDataFrame(event_rows[::-1], SCHEMA))
    )
    assert "Python" not in formatted._jdf.queryExecution().executedPlan().toString()
    assert_rows(formatted, [(1, 0, 2, expected_text, [(55, 57)])])


def test_handles_nulls_and_sequence_ties(spark):
    event_rows = [
        (None, None, None, None, None, None),
        (None, None, 1, None, "user", "alone"),
        (2, 1, 5, "delta", "assistant", "b"),
        (2, 1, 5, "message", "assistant", "a"),
        (2, 2, 6, "delta", "user", "no opening"),
    ]
    events = spark.createDataFrame(event_rows, SCHEMA)
    expected = [
        (None, None, "", ""),
        (None, 1, "user", "alone"),
        (2, 5, "assistant", "ab"),
    ]
    assert_rows(replay_events(events), [*expected, (2, 6, "user", "no opening")])
    assert format_chats(events.limit(0)).count() == 0
