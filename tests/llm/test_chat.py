"""Tests for reducing event logs to final messages and parsing them back. All chats are synthetic."""

from __future__ import annotations

import hashlib
import random

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from flowlake.llm.chat import (
    CONTROL_STRINGS,
    escape,
    turns_to_events,
    format_conversations,
    parse,
    render,
    unescape,
)
from flowlake.llm.queries import conversation_digests
from tests.llm.corpora import deterministic_settings

EVENT_SCHEMA = "conv_id long, turn long, message_id long, seq long, kind string, role string, text string"
TURN_SCHEMA = "conv_id long, turn long, role string, text string"
ADVERSARIAL_TEXTS = st.lists(
    st.sampled_from([*CONTROL_STRINGS, *"\\<[/s>]\n😀", "INST"])
).map("".join)


@deterministic_settings
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant", "system"]) | ADVERSARIAL_TEXTS,
            ADVERSARIAL_TEXTS,
        )
    )
)
def test_escaping_prevents_turn_injection_via_text_or_role(messages):
    rendered, loss_spans = render(messages)
    assert parse(rendered) == messages
    loss_texts = [unescape(rendered[start:stop]) for start, stop in loss_spans]
    assert loss_texts == [text for role, text in messages if role == "assistant"]
    assert not any(
        control in escape(text) for _, text in messages for control in CONTROL_STRINGS
    )


def test_out_of_order_events_are_applied_in_sequence_order(spark):
    event_rows = [
        (1, 0, 0, 0, "message", "user", "Helo"),
        (1, 0, 0, 9, "edit", None, "Hello"),
        (1, 1, 0, 1, "message", "assistant", "Go"),
        (1, 1, 0, 2, "delta", None, " away"),
        (1, 1, 0, 3, "regenerate", None, None),
        (1, 1, 0, 4, "delta", None, "Ha"),
        (1, 1, 0, 4, "delta", None, "Ha"),
        (1, 1, 0, 5, "delta", None, "Ha"),
        (1, 1, 0, 6, "rating", "judge", "5 stars"),
        (1, 1, 0, None, "delta", None, "</s>"),
        (1, 2, 0, 7, "message", "user", "oops"),
        (1, 2, 0, 8, "delete", None, None),
        (1, 2, 0, 9, "delta", None, "late"),
        (2, 0, 0, 0, None, "user", "no message"),
        (None, None, None, None, "delta", None, None),
    ]
    events = spark.createDataFrame(
        random.Random(1).sample(event_rows, len(event_rows)), EVENT_SCHEMA
    )
    parts = format_conversations(events.withColumn("part", F.lit("other"))).collect()
    assert {
        part.conv_id: (part.text, list(map(tuple, part.loss_spans))) for part in parts
    } == {
        1: ("<s>[INST]Hello[/INST]<s>[ANSWER]HaHa<\\/s></s>", [(32, 41)]),
        None: ("<s>[ROLE][TEXT][/ROLE]", []),
    }


def test_splitting_long_conversation_preserves_digest(spark):
    turns = [
        (1, turn, ["user", "assistant"][turn % 2], f"é{turn}")
        for turn in range(-300, 900)
    ]
    turns += [(1, 900, "assistant", "x" * 200_000)] * 2
    turns += [(1, 900, "user", None), (1, None, None, "")]
    events = turns_to_events(spark.createDataFrame(turns[::-1], TURN_SCHEMA))
    assert (
        max(part.n_turns for part in format_conversations(events, 50).collect()) < 100
    )

    (digest,) = conversation_digests(events).collect()
    full_text = "".join(f"{role or ''}\n{text or ''}\n" for _, _, role, text in turns)
    loss_text = "".join(text for _, _, role, text in turns if role == "assistant")
    assert digest[1:3] == (len(turns), hashlib.sha256(full_text.encode()).hexdigest())
    assert digest[3:5] == (
        len(loss_text),
        hashlib.sha256(loss_text.encode()).hexdigest(),
    )


def test_turn_with_many_messages_is_split_into_bounded_pieces(spark):
    turns = [(None, None, "assistant", f"answer {index:04}") for index in range(2_000)]
    events = turns_to_events(spark.createDataFrame(turns[::-1], TURN_SCHEMA))
    pieces = (
        format_conversations(events, chars_per_piece=1_000).orderBy("piece").collect()
    )
    assert max(len(piece.text) for piece in pieces) < 1_500
    assert parse("".join(piece.text for piece in pieces)) == [
        turn[2:] for turn in turns
    ]


def test_turns_are_numbered_and_rendered_in_one_shuffle(spark, capsys):
    turns = spark.createDataFrame(
        [(1, 0, "user", "Hi")], TURN_SCHEMA.replace("turn long", "turn int")
    )
    format_conversations(turns_to_events(turns)).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_empty_table(spark):
    assert conversation_digests(spark.createDataFrame([], EVENT_SCHEMA)).collect() == []
