"""Formatting conversations for training, with any template used as a black box.

A template is a function from a list of turns to text; nothing else is assumed
about it. After each turn the conversation so far is rendered again and
compared with the previous output. What was added is the turn's span. If
earlier output changed, the template rewrites history: the turn is marked, and
its row replaces everything after ``start``. So the output up to a turn is
always the output before it, cut at ``start``, followed by ``piece``.

Where a turn's own text lies is found by rendering the conversation once more
with a single marker character as that text. That gives the loss mask. A piece
that rewrites history has a span for every learned text that it shows again. So
the mask up to a turn is the mask before it, cut at ``start``, followed by the
piece's spans. A text that the template drops has no span, and one that it
shortens has the span of what is left.

Turns stream through the task in order, one conversation in memory at a time. A
template may depend on any earlier turn, so each turn renders the conversation
from its start; the work grows with the square of a conversation's length, and
where a turn rewrites history, the conversation is rendered once for each learned
turn.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geolens.llm.common import python_workers

Turn = tuple[str, str]
Template = Callable[[list[Turn]], str]

# Private-use characters; one that the output lacks stands for a turn's text.
MARKERS = range(0xE000, 0xF900)

FORMATTED = """conv_id bigint, position bigint, role string, start bigint, piece string,
    rewrites boolean, loss array<struct<start:int,end:int>>"""
DIGESTS = """conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,
    formatted_chars bigint"""


def escape(text: str) -> str:
    """Doubles the bar after each ``<``, so no control string is left."""
    return text.replace("<|", "<||")


def unescape(text: str) -> str:
    return text.replace("<||", "<|")


def marked_turns(turns: list[Turn]) -> str:
    """Template: each turn between control strings, which texts and roles cannot imitate."""
    return "".join(
        f"<|im_start|>{escape(role).replace(chr(10), '<|n|>')}\n{escape(text)}<|im_end|>\n" for role, text in turns
    )


_TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def parse_marked_turns(text: str) -> list[Turn]:
    """The turns that ``marked_turns`` wrote."""
    return [(unescape(role.replace("<|n|>", "\n")), unescape(said)) for role, said in _TURN.findall(text)]


class Formatter:
    """Renders one conversation turn by turn; ``learned`` is the role whose texts get spans."""

    def __init__(self, template: Template, learned: str = "assistant"):
        self.template, self.learned, self.turns, self.shown = template, learned, [], ""

    def place(self, shown: str, k: int) -> tuple[int, int] | None:
        """Where the text of turn ``k`` lies in ``shown``; ``None`` if the template drops it."""
        marker = next(c for c in map(chr, MARKERS) if c not in shown)
        probe = self.template([*self.turns[:k], (self.turns[k][0], marker), *self.turns[k + 1 :]])
        at = probe.find(marker)
        return None if at < 0 else (at, len(shown) - (len(probe) - at - 1))

    def add(self, role: str, text: str) -> tuple[int, int, str, bool, list[dict[str, int]]]:
        """Position, start, piece, whether history changed, and the learned spans in the piece."""
        self.turns.append((role, text))
        now, last = self.template(list(self.turns)), len(self.turns) - 1
        rewrites = not now.startswith(self.shown)
        start = len(commonprefix([now, self.shown])) if rewrites else len(self.shown)
        places = [
            self.place(now, k) for k in range(0 if rewrites else last, last + 1) if self.turns[k][0] == self.learned
        ]
        loss = [
            {"start": max(a, start) - start, "end": b - start}
            for a, b in sorted(filter(None, places)) if b > start or a == b == start
        ]
        self.shown = now
        return last, start, now[start:], rewrites, loss


def format_conversations(df: DataFrame, template: Template = marked_turns, learned: str = "assistant") -> DataFrame:
    """One row per turn, a conversation's rows together and in order (columns: ``FORMATTED``).

    ``loss`` holds the places in ``piece`` of texts of the role ``learned``, in
    order. Null roles and texts are empty; turns of
    equal number are ordered by role and text; rows without ``conv_id`` form
    one conversation.
    """
    python_workers(df.sparkSession)

    def render(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, formatter = object(), None
        for batch in batches:
            rows = []
            for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if conv != current:
                    current, formatter = conv, Formatter(template, learned)
                position, *found = formatter.add(role, text)
                rows.append((conv, position, role, *found))
            yield _batch(rows, _FORMATTED_TYPES)

    turns = df.select(
        F.col("conv_id").cast("long"), "turn",
        *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")),
    )
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(render, FORMATTED)


_FORMATTED_TYPES = pa.schema([
    ("conv_id", pa.int64()), ("position", pa.int64()), ("role", pa.string()), ("start", pa.int64()),
    ("piece", pa.string()), ("rewrites", pa.bool_()),
    ("loss", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
])
_DIGEST_TYPES = pa.schema([
    ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
    ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
])


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types)], schema=schema)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Reads formatted conversations back, one row for each (columns: ``DIGESTS``).

    Takes the rows as ``format_conversations`` returns them with its own
    template, which only ever appends.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = object(), None

        def done() -> tuple:
            turns, said, learned, chars, n = state
            return current, n, turns.hexdigest(), learned, said.hexdigest(), chars

        for batch in batches:
            rows = []
            for row in batch.select(["conv_id", "piece", "loss"]).to_pylist():
                if row["conv_id"] != current or state is None:
                    if state is not None:
                        rows.append(done())
                    current, state = row["conv_id"], [hashlib.sha256(), hashlib.sha256(), 0, 0, 0]
                piece = row["piece"]
                for role, text in parse_marked_turns(piece):
                    state[0].update(f"{role}\n{text}\n".encode())
                    state[4] += 1
                for span in row["loss"]:
                    text = unescape(piece[span["start"] : span["end"]])
                    state[1].update(text.encode())
                    state[2] += len(text)
                state[3] += len(piece)
            yield _batch(rows, _DIGEST_TYPES)
        if state is not None:
            yield _batch([done()], _DIGEST_TYPES)

    return formatted.mapInArrow(read, DIGESTS)
