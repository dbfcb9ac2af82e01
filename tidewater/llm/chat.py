r"""Chat formatting: every assistant turn becomes a training example.

An example has all preceding turns as context, and only its own reply is
trainable.  It is self-contained, so the examples of a conversation take space
that grows with the square of its length.  They are made one after another from
the sorted turns, and only turns are shuffled, never examples.  Turns after the
last reply form a closing row with the whole conversation and no trainable part.

A turn is written ``<s>[INST] role [/INST]text</s>``.  Control strings inside a
role or text get a backslash after their first character, and backslashes are
doubled, which ``unescape`` reverts exactly.

Turns are ordered by ``turn``; repeated turn numbers by role, then text.  A null
role or text counts as empty.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CONTROL = ("<s>", "</s>", "[INST]", "[/INST]")
REPLY_ROLE = "assistant"
_TURN = re.compile(r"<s>\[INST\] (.*?) \[/INST\](.*?)</s>", re.S)
EXAMPLES = "conv_id long, example long, text string, loss_start long, loss_end long, is_last boolean"
REPLIES = "conv_id long, example long, chars long, reply string, n_turns long, turns_sha256 string"
DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, n_examples long"
_TYPES = {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_()}
#: Characters after which a task hands on the rows it has made.
_FLUSH_CHARS = 8_000_000


def escape(text: str) -> str:
    """Make ``text`` free of control strings."""
    text = text.replace("\\", "\\\\")
    for mark in CONTROL:
        text = text.replace(mark, f"{mark[0]}\\{mark[1:]}")
    return text


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return re.sub(r"\\(\\?)", r"\1", text)


def _in_order(df: DataFrame, *order: str) -> DataFrame:
    return df.repartition("conv_id").sortWithinPartitions("conv_id", *order)


def _stream(make: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Run a row generator over Arrow batches, handing on its rows in batches of bounded size."""
    names = [c.split()[0] for c in schema.split(", ")]
    types = [_TYPES[c.split()[1]] for c in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        size = 0

        def flushed() -> pa.RecordBatch:
            columns = zip(*rows, strict=True) if rows else [[] for _ in names]
            return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types, strict=True)], names)

        for row in make(tuple(v.as_py() for v in r) for b in batches for r in zip(*b.columns, strict=True)):
            rows.append(row)
            size += 64 + sum(len(v) for v in row if isinstance(v, str))
            if size > _FLUSH_CHARS:
                yield flushed()
                rows, size = [], 0
        yield flushed()

    return run


def _examples(turns: Iterator[tuple]) -> Iterator[tuple]:
    for conv, own in groupby(turns, key=itemgetter(0)):
        text, example, reply = "", 0, None
        for _, role, said in own:
            if reply:
                yield conv, example, text, *reply, False
                example, reply = example + 1, None
            text += f"<s>[INST] {escape(role)} [/INST]"
            start = len(text)
            text += escape(said)
            if role == REPLY_ROLE:
                reply = start, len(text)
            text += "</s>"
        yield conv, example, text, *(reply or (None, None)), True


def prefix_examples(conversations: DataFrame) -> DataFrame:
    """One row per assistant turn, and one for turns after the last; see EXAMPLES.

    ``loss_start`` and ``loss_end`` frame the reply within ``text``.  The row
    that holds the whole conversation is marked ``is_last``.
    """
    turns = conversations.select(F.col("conv_id").cast("long"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return _in_order(turns, "turn", "role", "text").select("conv_id", "role", "text").mapInArrow(_stream(_examples, EXAMPLES), EXAMPLES)


def _replies(examples: Iterator[tuple]) -> Iterator[tuple]:
    for conv, example, text, start, end, is_last in examples:
        turns = [f"{unescape(t[1])}\n{unescape(t[2])}\n" for t in _TURN.finditer(text)] if is_last else []
        digest = hashlib.sha256("".join(turns).encode()).hexdigest() if is_last else None
        yield conv, example, len(text), None if start is None else unescape(text[start:end]), len(turns), digest


def _digests(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conv, own in groupby(rows, key=itemgetter(0)):
        loss, loss_chars, formatted, examples, turns, digest = hashlib.sha256(), 0, 0, 0, 0, None
        for _, chars, reply, n_turns, turns_sha256 in own:
            formatted += chars
            if reply is not None:
                loss.update(reply.encode())
                loss_chars, examples = loss_chars + len(reply), examples + 1
            turns, digest = turns + n_turns, digest or turns_sha256
        yield conv, turns, digest, loss_chars, loss.hexdigest(), formatted, examples


def read_back(examples: DataFrame) -> DataFrame:
    """Per conversation, counts and digests of the turns and trainable texts parsed from the formatted examples."""
    columns = [c.split()[0] for c in EXAMPLES.split(", ")]
    replies = _in_order(examples.select(*columns).mapInArrow(_stream(_replies, REPLIES), REPLIES), "example")
    return replies.drop("example").mapInArrow(_stream(_digests, DIGESTS), DIGESTS)
