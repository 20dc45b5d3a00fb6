"""Chat formatting: conversations to training text by a declarative template.

A finite-state machine over roles follows each conversation turn by turn.  The output is one row
per text segment with a flag that says whether the segment counts towards the training loss; the
segments of a conversation, joined in order, are its formatted text.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """How a turn is written and which role may follow which.

    A turn is ``turn + role + body + text + end``.  ``follows`` maps a role ("" at the start) to the
    roles allowed next.  Only the texts of ``trained`` roles count towards the loss.

    Inside roles and texts, a control string gets a backslash after its first character, and one more
    where backslashes stand there already, so that removing one restores any text.
    """

    turn: str = "<|turn|>"
    body: str = "<|text|>"
    end: str = "<|end|>"
    trained: tuple[str, ...] = ("assistant",)
    follows: dict = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})

    def __post_init__(self):
        marks = (self.turn, self.body, self.end)
        if any(len(m) < 2 or m[0] == "\\" or m[1] == "\\" or any(m[0] in other[1:] for other in marks) for m in marks):
            raise ValueError("a control string needs two characters or more, no leading backslash, and a first "
                             "character that stands nowhere else in a control string")

    def _inner(self) -> str:
        return "|".join(f"(?<={re.escape(m[0])})(?=\\\\*{re.escape(m[1:])})" for m in (self.turn, self.body, self.end))

    def escape(self, text: str) -> str:
        return re.sub(self._inner(), r"\\", text)

    def unescape(self, text: str) -> str:
        marks = (self.turn, self.body, self.end)
        return re.sub("|".join(f"(?<={re.escape(m[0])})\\\\(?=\\\\*{re.escape(m[1:])})" for m in marks), "", text)


def _by_conversation(rows: DataFrame, *order: str) -> DataFrame:
    """Each conversation's rows in order in one task, which reads them as a stream: however long a
    conversation is, a task holds one turn of it."""
    return rows.repartition("conv_id").sortWithinPartitions("conv_id", *order)


def format_conversations(turns: DataFrame, template: Template = Template()) -> DataFrame:
    """Segments ``(conv_id, position, text, loss, in_order)`` of all conversations in ``turns``
    (conv_id, turn, role, text).

    ``in_order`` is false from the first turn on whose role may not follow the one before it; such
    conversations are formatted all the same and left to the caller.  Null roles and texts count as
    empty, a null turn number comes first, and rows with equal numbers are ordered by role and text.
    Repeated rows are turns of their own.  Other columns are ignored.
    """
    def run(stream):
        current, state, in_order, position = object(), "", True, 0
        for batch in stream:
            out = {"conv_id": [], "position": [], "text": [], "loss": [], "in_order": []}
            for conv, role, text in zip(*(batch.column(i).to_pylist() for i in (0, 2, 3))):
                if conv != current:
                    current, state, in_order, position = conv, "", True, 0
                in_order = in_order and role in template.follows.get(state, ())
                state = role
                before = template.turn + template.escape(role) + template.body
                for piece, loss in ((before, False), (template.escape(text), role in template.trained), (template.end, False)):
                    for name, value in zip(out, (conv, position, piece, loss, in_order)):
                        out[name].append(value)
                    position += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(out["conv_id"], batch.schema.field(0).type), pa.array(out["position"], pa.int64()),
                 pa.array(out["text"], pa.string()), pa.array(out["loss"], pa.bool_()), pa.array(out["in_order"], pa.bool_())],
                list(out))

    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    rows = _by_conversation(turns.select("conv_id", "turn", text("role"), text("text")), "turn", "role", "text")
    kind = rows.schema["conv_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"conv_id {kind}, position bigint, text string, loss boolean, in_order boolean")


def read_back(segments: DataFrame, template: Template = Template()) -> DataFrame:
    """Parse formatted conversations again and sum them up, to verify a formatted corpus.

    One row per conversation: ``n_turns``; ``turns_sha256`` of role, line feed, text and line feed of
    every turn; ``loss_chars`` and ``loss_sha256`` of the unescaped text under the loss mask;
    ``formatted_chars``; and ``in_order``.
    """
    turn = re.compile(f"{re.escape(template.turn)}(.*?){re.escape(template.body)}(.*?){re.escape(template.end)}", re.S)
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "in_order"]

    def run(stream):
        conv, kind, state = None, None, None

        def rows(done):
            return pa.RecordBatch.from_arrays([pa.array(column, t) for column, t in zip(zip(*done), (
                kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_()))], names)

        def close():
            n, turns, loss_chars, loss, chars, in_order, rest = state
            if rest:
                raise ValueError(f"conversation {conv} ends inside a turn")
            return conv, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars, in_order

        for batch in stream:
            done, kind = [], batch.schema.field(0).type
            for new, text, trained, in_order in zip(*(batch.column(i).to_pylist() for i in (0, 2, 3, 4))):
                if state is None or new != conv:
                    if state:
                        done.append(close())
                    conv, state = new, [0, hashlib.sha256(), 0, hashlib.sha256(), 0, True, ""]
                state[4] += len(text)
                state[5] = state[5] and in_order
                state[6] += text
                if trained:
                    plain = template.unescape(text)
                    state[2] += len(plain)
                    state[3].update(plain.encode())
                if text.endswith(template.end) and (found := turn.fullmatch(state[6])):
                    state[0] += 1
                    state[1].update("".join(template.unescape(x) + "\n" for x in found.groups()).encode())
                    state[6] = ""
            if done:
                yield rows(done)
        if state:
            yield rows([close()])

    ordered = _by_conversation(segments.select("conv_id", "position", "text", "loss", "in_order"), "position")
    kind = ordered.schema["conv_id"].dataType.simpleString()
    return ordered.mapInArrow(run, f"conv_id {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, "
                                   "loss_sha256 string, formatted_chars bigint, in_order boolean")
