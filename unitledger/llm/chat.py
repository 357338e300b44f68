"""Format conversations for supervised fine-tuning: one example per assistant turn.

An example is the text of all turns up to one assistant turn, and only that turn's reply is trainable: its place
in the text is ``loss_start`` to ``loss_end``, in characters. Turns after the last assistant turn make a
closing example without a trainable part, so that the examples of a conversation hold all of it.

A turn reads ``### role: text</turn>``. The strings that mark turns may also stand inside a text; there
a backslash goes before each of them, and before each backslash, so ``read_turns`` gives back what went in.

A null role or text is empty. Turns with equal numbers keep the order of ``conversations.in_order``, and repeated
rows are repeated turns. The examples of a long conversation grow with the square of its turns, as each
repeats its context; they leave the task in batches of bounded size.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from unitledger.llm.conversations import batched, by_first_column, in_order

ASSISTANT = "assistant"
OPEN, AFTER_ROLE, CLOSE = "### ", ": ", "</turn>"
_IN_TEXT = re.compile(r"\\|### |</turn>")
_IN_ROLE = re.compile(r"\\|### |</turn>|: ")
_ESCAPED = re.compile(r"\\(\\|### |</turn>|: )")
_TURN = re.compile(
    r"### (?P<role>(?:[^\\:]+|\\(?:\\|### |</turn>|: )|:(?! ))*+): (?P<text>(?:[^\\<]+|\\(?:\\|### |</turn>)|<(?!/turn>))*+)</turn>\n"
)

_EXAMPLE = "conv_id long, example long, text string, loss_start long, loss_end long"
_REPORT = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def escape(text: str, marks: re.Pattern = _IN_TEXT) -> str:
    return marks.sub(r"\\\g<0>", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text) if "\\" in text else text


def read_turns(text: str) -> list[tuple[str, str]]:
    """The (role, text) pairs that a formatted text holds."""
    return [(unescape(m["role"]), unescape(m["text"])) for m in _TURN.finditer(text)]


def _examples(turns: Iterator[tuple]) -> Iterator[tuple[int, tuple]]:
    text, number, open_ = "", 0, False
    for conv_id, _, role, said in turns:
        start = f"{OPEN}{escape(role or '', _IN_ROLE)}{AFTER_ROLE}"
        reply = escape(said or "")
        first = len(text) + len(start)
        text = f"{text}{start}{reply}{CLOSE}\n"
        open_ = role != ASSISTANT
        if not open_:
            yield len(text), (conv_id, number, text, first, first + len(reply))
            number += 1
    if open_:
        yield len(text), (conv_id, number, text, None, None)


def training_examples(turns: DataFrame) -> DataFrame:
    """One row per example: conv_id, its number in the conversation from 0, text, loss_start and loss_end.

    The examples of a conversation stand side by side and in order.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("example", pa.int64()), ("text", pa.string()), ("loss_start", pa.int64()), ("loss_end", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return batched((e for _, rows in by_first_column(batches) for e in _examples(rows)), schema)

    return in_order(turns).mapInArrow(run, _EXAMPLE)


def _report(conv_id: int | None, examples: Iterator[tuple]) -> tuple:
    loss, loss_chars, formatted, text = hashlib.sha256(), 0, 0, ""
    for _, _, text, start, end in examples:
        formatted += len(text)
        if start is not None:
            reply = unescape(text[start:end])
            loss_chars += len(reply)
            loss.update(reply.encode())
    turns, n = hashlib.sha256(), 0
    for role, said in read_turns(text):
        turns.update(f"{role}\n{said}\n".encode())
        n += 1
    return conv_id, n, turns.hexdigest(), loss_chars, loss.hexdigest(), formatted


def example_report(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation hold, read back from them: all turns, and all trainable text.

    ``examples`` come as ``training_examples`` returns them. The last one holds every turn.
    """
    schema = pa.schema([
        ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
        ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return batched(((0, _report(conv_id, rows)) for conv_id, rows in by_first_column(batches)), schema)

    return examples.mapInArrow(run, _REPORT)
