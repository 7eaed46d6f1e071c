"""Reconstruct conversations from event logs and render them for training.

An event has `conv_id`, `turn` and `message_id` (together the message key), `seq` (its order among
the message's events), `kind`, `role` and `text`. The event kinds are:

    message      starts the message with this text
    delta        appends a streamed chunk
    edit         replaces the text
    regenerate   restarts the message from this event's text and the deltas that follow
    delete       removes the message, including late deltas, until it is rewritten

The chat template wraps each message in its role's markers. Control strings inside a text are
escaped with an inserted backslash and existing backslashes are doubled, so message content cannot
inject a turn and `parse` recovers every message exactly.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flowlake.llm.frames import limit_arrow_batch_size

BEGIN = "<s>"
MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[ANSWER]", "</s>"),
}
# Any other role is rendered by name: [ROLE]tool[TEXT]...[/ROLE]
FALLBACK_MARKERS = ("[ROLE]", "[TEXT]", "[/ROLE]")
CONTROL_STRINGS = (
    BEGIN,
    *(marker for pair in MARKERS.values() for marker in pair),
    *FALLBACK_MARKERS,
)

TURNS_PER_PART = 256
CHARS_PER_PIECE = 1 << 20

_EVENT_TYPES = {
    "conv_id": "long",
    "turn": "long",
    "message_id": "long",
    "seq": "long",
    "kind": "string",
    "role": "string",
    "text": "string",
}
_PART_SCHEMA = (
    "conv_id long, part long, piece long, n_turns long, text string,"
    " loss_spans array<struct<start: long, stop: long>>"
)
_LAST_PART = 2**63 - 1
_CHARS_PER_BATCH = 1 << 22
_CONTROL_PATTERN = re.compile("(" + "|".join(map(re.escape, CONTROL_STRINGS)) + ")")
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_ROLE_BY_MARKER = {opening: role for role, (opening, _) in MARKERS.items()}


def turns_to_events(
    turns: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Convert each row of `conv_id`, `turn`, `role` and `text` to a `message` event.

    Rows in the same turn, including duplicates, become separate messages ordered by role and text.
    The output is already partitioned for `format_conversations`, so both steps share one shuffle.
    """
    columns = ("conv_id", "turn", "role", "text")
    part_index = _part_index(turns_per_part)
    turns = turns.select(*(F.col(name).cast(_EVENT_TYPES[name]) for name in columns))
    turns = turns.repartition("conv_id", part_index)
    turn_window = Window.partitionBy("conv_id", part_index, "turn").orderBy(
        "role", "text"
    )
    return turns.withColumns(
        {
            "message_id": F.row_number().over(turn_window),
            "seq": F.lit(0),
            "kind": F.lit("message"),
        }
    )


def format_conversations(
    events: DataFrame,
    turns_per_part: int = TURNS_PER_PART,
    chars_per_piece: int = CHARS_PER_PIECE,
) -> DataFrame:
    """Replay the events into final messages and render them in order.

    Returns `conv_id`, `part`, `piece`, `n_turns`, `text` and `loss_spans` (the code point offsets
    of assistant content in `text`). Each part covers `turns_per_part` turn numbers, which spreads
    long conversations across tasks. Parts are split into pieces, each ending with the message that
    reaches `chars_per_piece`, which bounds task memory however many messages share a turn.
    Concatenating the texts by part and piece gives the full conversation.

    Redelivered events are deduplicated, and ties on `seq` are broken by event content. Null turns,
    message ids and sequence numbers sort last; all rows with a null `conv_id` form one
    conversation. Null text is treated as empty. A message takes the last non-empty role among its
    events, defaulting to an empty string. Unknown kinds and extra columns are ignored. Parts with
    no messages produce no rows.
    """
    schema = StructType.fromDDL(_PART_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def render_pieces(batches):
        for key, part_events in groupby(
            iter_rows(batches), itemgetter("conv_id", "part")
        ):
            folded = (
                fold_events(group)
                for _, group in groupby(part_events, itemgetter("turn", "message_id"))
            )
            message_batches = _batch_by_weight(
                filter(None, folded), _min_rendered_length, chars_per_piece
            )
            for piece_index, messages in enumerate(message_batches):
                yield *key, piece_index, len(messages), *render(messages)

    def render_partition(batches):
        for rows in _batch_by_weight(
            render_pieces(batches), lambda row: len(row[-2]), _CHARS_PER_BATCH
        ):
            yield pa.RecordBatch.from_struct_array(
                pa.array(rows, pa.struct(arrow_schema))
            )

    limit_arrow_batch_size(events.sparkSession)
    typed_events = events.select(
        *(F.col(name).cast(dtype) for name, dtype in _EVENT_TYPES.items())
    )
    return (
        typed_events.withColumn("part", _part_index(turns_per_part))
        .repartition("conv_id", "part")
        .sortWithinPartitions(*map(F.asc_nulls_last, _EVENT_TYPES))
        .mapInArrow(render_partition, schema)
    )


def _part_index(turns_per_part: int) -> Column:
    if turns_per_part < 1:
        raise ValueError("a part has at least one turn")
    return F.coalesce(F.expr(f"turn div {turns_per_part:d}"), F.lit(_LAST_PART))


def _min_rendered_length(message: tuple[str, str]) -> int:
    return len(BEGIN) + sum(map(len, message))


def _batch_by_weight(
    items: Iterable, get_weight: Callable, limit: int
) -> Iterator[list]:
    """Yield consecutive batches of items, ending each once its total weight reaches `limit`."""
    batch, total = [], 0
    for item in items:
        batch.append(item)
        total += get_weight(item)
        if total >= limit:
            yield batch
            batch, total = [], 0
    if batch:
        yield batch


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def fold_events(events: Iterable[dict]) -> tuple[str, str] | None:
    """Replay a message's ordered events into (role, text), or None if deleted or never written."""
    role, chunks, is_deleted = "", [], False
    for event, _ in groupby(events):
        kind, text = event["kind"], event["text"] or ""
        if kind in ("message", "edit", "regenerate"):
            chunks, is_deleted = [text], False
        elif kind == "delta":
            chunks.append(text)
        elif kind == "delete":
            is_deleted = True
        else:
            continue
        role = event["role"] or role
    return (role, "".join(chunks)) if chunks and not is_deleted else None


def render(messages: Iterable[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """Apply the chat template and return the text with the spans of its assistant content."""
    turns, spans, offset = [], [], 0
    for role, text in messages:
        prefix, separator, suffix = FALLBACK_MARKERS
        opening, closing = MARKERS.get(role) or (
            prefix + escape(role) + separator,
            suffix,
        )
        turns.append(BEGIN + opening + escape(text) + closing)
        if role == "assistant":
            spans.append(
                (offset + len(BEGIN + opening), offset + len(turns[-1]) - len(closing))
            )
        offset += len(turns[-1])
    return "".join(turns), spans


def parse(rendered: str) -> list[tuple[str, str]]:
    """Parse text produced by `render` back into (role, text) messages."""
    messages = []
    for turn in rendered.split(BEGIN)[1:]:
        _, opening, *fields, _, _ = _CONTROL_PATTERN.split(turn)
        role = _ROLE_BY_MARKER.get(opening) or unescape(fields[0])
        messages.append((role, unescape(fields[-1])))
    return messages


def escape(text: str) -> str:
    return _CONTROL_PATTERN.sub(
        lambda match: f"{match[0][0]}\\{match[0][1:]}", text.replace("\\", "\\\\")
    )


def unescape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(r"\1", text)
